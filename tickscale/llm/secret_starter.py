"""Synthetic labelled findings to bootstrap secret scanning on a corpus with no reviewed findings.

Real credentials cannot be shipped as training data. Instead, random strings in common credential
formats and typical false positives are embedded in text sampled from the corpus. Long words built
from that text also serve as negative examples. Add reviewed findings as they become available.
"""

import random
import re
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, substr, xxhash64

from tickscale.llm.documents import doc_id, sample_by_hash, sanitized_text
from tickscale.llm.secret_features import find_candidates

_HEX = string.hexdigits[:16]
_BASE36 = string.ascii_uppercase + string.digits
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

# Published access key formats as (prefix, alphabet, length after the prefix).
_KEY_FORMATS = (
    *((prefix, _BASE36, 16) for prefix in ("AKIA", "ASIA")),
    *((prefix, _BASE62, 36) for prefix in ("ghp_", "gho_", "ghs_", "npm_")),
    *((prefix, _BASE62, 24) for prefix in ("sk_live_", "rk_live_", "xoxb-", "glpat-")),
    ("AIza", _BASE62 + "-_", 35),
    ("sk-", _BASE62, 48),
    ("eyJhbGciOi", _BASE62 + "-_", 80),
)

# Variable names and placeholders commonly found in code and configuration.
_SECRET_NAMES = (
    """password passwd pwd db_password secret client_secret secret_key token auth_token
    access_token api_key apiKey access_key private_key credential""".split()
)
_NON_SECRET_NAMES = (
    """commit sha256 md5 checksum digest etag id request_id revision build version name
    class title file user host order trace""".split()
)
_PLACEHOLDERS = """changeme your_api_key_here YOUR-TOKEN-HERE <password> ${SECRET_KEY} xxxxxxxxxxxx
    XXXXXXXXXXXXXXXXXXXX ******** [REDACTED] 0000000000000000 example-password os.environ[
    get_password() settings.SECRET_KEY {{token}} placeholder required undefined""".split()
_PRODUCTION_PATHS = (
    ".env config/production.yaml deploy/secrets.json src/settings.py".split()
)
_SAMPLE_PATHS = (
    "docs/guide.md README.md tests/fixtures.py examples/demo.js yarn.lock".split()
)
_ASSIGNMENT_TEMPLATES = ("{}={}", '{} = "{}"', "{}: {}", '"{}": "{}",', "{} = '{}'")

_EXCERPT_CHARS = 400


def generate_synthetic_findings(
    docs: DataFrame, count: int = 6000, sample_docs: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate about `count` findings labelled with `is_secret`.

    The surrounding text is sampled from at most `sample_docs` documents.
    """
    sample_key = xxhash64(doc_id(), lit(seed)).alias("draw")
    excerpt_start = greatest(
        (F.length(sanitized_text()) - _EXCERPT_CHARS) / 2, lit(1)
    ).cast("int")
    excerpts = docs.select(
        sample_key, substr(sanitized_text(), excerpt_start, lit(_EXCERPT_CHARS))
    )
    sample = sample_by_hash(excerpts, sample_docs, col("draw")).toArrow()
    sample_text = " ".join(sample.column(1).to_pylist())
    generator = _SnippetGenerator(
        [word for word in sample_text.split() if not re.search(r"[\d=:]", word)], seed
    )

    rows = []
    for index in range(count):
        is_secret = index % 3 == 0
        snippet = generator.secret() if is_secret else generator.false_alarm()
        before = generator.prose()
        after = generator.prose()
        for start, candidate in find_candidates(
            f"{before} {snippet} {after}", generator.path(is_secret)
        ):
            if len(before) < start <= len(before) + len(snippet):
                rows.append({**candidate._asdict(), "is_secret": is_secret})
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows))


class _SnippetGenerator:
    """Generates secret and non-secret snippets, plus context text that does not leak the label."""

    def __init__(self, words: list[str], seed: int):
        self.words = words + _SECRET_NAMES + _NON_SECRET_NAMES
        self.random = random.Random(seed)

    def prose(self) -> str:
        return " ".join(
            self.random.choices(self.words, k=self.random.choice((0, 10, 10, 10)))
        )

    def path(self, is_secret: bool) -> str:
        likely_paths = _PRODUCTION_PATHS if is_secret else _SAMPLE_PATHS
        return self._one(
            "", self._one(*likely_paths, *_PRODUCTION_PATHS, *_SAMPLE_PATHS)
        )

    def secret(self) -> str:
        prefix, alphabet, length = self._one(*_KEY_FORMATS)
        key = prefix + self._drawn(alphabet, length)
        value = self._drawn(self._one(_HEX, _HEX, _BASE62, _BASE64), self._length())
        password = self._drawn(_BASE62 + "!#$%&*", self.random.randint(8, 20))
        pem_body = "\n".join(
            self._drawn(_BASE64, 64) for _ in range(self.random.randint(1, 6))
        )
        return self._one(
            *(key, key, key, self._assigned(_SECRET_NAMES + _NON_SECRET_NAMES, key)),
            *[self._shouted(self._assigned(_SECRET_NAMES, value))] * 3,
            self._assigned(_SECRET_NAMES, password),
            self._one(
                f"Authorization: Bearer {value}",
                f"postgres://{self._word()}:{password}@{self._word()}/db",
                f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----",
            ),
        )

    def false_alarm(self) -> str:
        parts = [self._word() for _ in range(self.random.randint(2, 5))]
        while len("".join(parts)) < 16:
            parts.append(self._word())
        long_word = self._one(str.lower, str.lower, str.capitalize, str.upper)(
            "".join(parts)
        )
        identifier = self._one(
            "".join(map(str.capitalize, parts)), *(s.join(parts) for s in "_-/")
        )
        random_id = self._one(
            self._drawn(_HEX, self._one(32, 40, 64)),
            self._drawn(string.digits, self.random.randint(13, 20)),
            str(uuid.UUID(int=self.random.getrandbits(128))),
        )
        placeholder = self._one(*_PLACEHOLDERS)
        return self._one(
            *(
                long_word,
                long_word[: self.random.randint(16, 20)],
                identifier,
                random_id,
            ),
            self._shouted(
                self._assigned(
                    _NON_SECRET_NAMES, self._one(random_id, random_id, identifier)
                )
            ),
            self._assigned(
                _SECRET_NAMES, self._one(placeholder, placeholder, identifier)
            ),
            self._one(
                f"{self._word()}: {long_word[: self.random.randint(8, 14)]}",
                f"{self._one(*_NON_SECRET_NAMES)} {random_id}",
                f"postgres://user:{self._one(placeholder, 'password')}@host/db",
                self._one(*_KEY_FORMATS)[0]
                + self._one(*"xX0") * self.random.randint(16, 36),
            ),
        )

    def _one(self, *options):
        return self.random.choice(options)

    def _word(self) -> str:
        return re.sub("[^a-z]", "", self.random.choice(self.words).lower()) or "a"

    def _length(self) -> int:
        return self._one(
            32, 40, 64, self.random.randint(12, 24), self.random.randint(12, 48)
        )

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.random.choices(alphabet, k=length))

    def _assigned(self, names: list[str], value: str) -> str:
        name = self._one(*names)
        return self._one(*_ASSIGNMENT_TEMPLATES).format(
            self._one(name, name, name.upper()), value
        )

    def _shouted(self, snippet: str) -> str:
        return snippet.upper() if self.random.random() < 0.1 else snippet
