"""License scanning by conditional compression.

Candidate blocks are extracted around license keywords. Each block is compressed with every template
as a raw Zstandard dictionary: the more bytes saved, the more of the template the block contains.
A single changed word barely affects compression but can change a license, so candidate templates
are verified with a word-level diff, in descending order of bytes saved. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tickscale.llm.documents import Columns, map_texts
from tickscale.llm.license_templates import TEMPLATES, LicenseTemplate

# License text contains one of these keywords at least every few lines.
LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]|copyright|rights\s+reserved|permission|redistribut|public\s+domain"
    r"|creative\s+commons|\bcc[ -]?(?:by|0)|\bgpl|(?:released|distributed|available)\s+under"
)

# Like version numbers, these words change a license's meaning when added or removed.
_NEGATIONS = {"not", "no", "never", "nor", "neither", "t"}
_SIGNIFICANT_WORDS = _NEGATIONS | {
    *("without", "except", "only", "later", "must", "lesser", "affero"),
    *(
        "nc",
        "nd",
        "sa",
        "non",
        "commercial",
        "noncommercial",
        "noderivatives",
        "sharealike",
    ),
}

_WORD_PATTERN = re.compile(r"v?\d+(?:\.\d+)*|(?:(?!v\d)[^\W\d_])+", re.IGNORECASE)
_MARGIN_CHARS = 200
_FINDINGS_SCHEMA = """findings array<struct<license: string, start: long, end: long, saved_bytes: int,
    confirmed: boolean, missing: array<string>, added: array<string>>>"""


class LicenseFinding(NamedTuple):
    """A template match at code points [start, end), with its word-level differences."""

    license: str
    start: int
    end: int
    saved_bytes: int
    confirmed: bool
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    min_saving: float = 0.15,
    max_difference: float = 0.15,
) -> DataFrame:
    """Return `doc_id`, confirmed `licenses` in alphabetical order, and all `findings` per row.

    A template is a candidate if the bytes it saves on a block are at least `min_saving` times
    those it saves on its own text. It is confirmed if no essential or significant word differs and
    the number of differing words is at most `max_difference` times its word count, or two if that
    is greater. If a block has no confirmed match, its best candidate is reported as unconfirmed,
    for review.

    Null or empty texts have no findings. Tied templates are tried in input order. Null ids and
    duplicate rows are passed through. Other columns are ignored, and empty input produces no rows.
    """
    scanner = _LicenseScanner(templates, keyword_pattern, min_saving, max_difference)
    return map_texts(docs, scanner.scan_all, _FINDINGS_SCHEMA).selectExpr(
        "doc_id",
        "array_sort(array_distinct(filter(findings, f -> f.confirmed).license)) AS licenses",
        "findings",
    )


def _tokenize_with_spans(
    text: str, start: int = 0, end: int | None = None
) -> tuple[list[str], list[tuple]]:
    """Return the normalized words in `text[start:end]` and their spans, ignoring punctuation."""
    words, spans = [], []
    for match in _WORD_PATTERN.finditer(text, start, len(text) if end is None else end):
        word = match[0].lower().replace("licenc", "licens")
        if word not in ("v", "version"):
            words.append(
                word.lstrip("v").removesuffix(".0") if word[-1].isdigit() else word
            )
            spans.append(match.span())
    return words, spans


def _build_compressor(dictionary: Sequence[str] = ()) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(
        _encode_words(dictionary), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=5, dict_data=zstd_dict)


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode words as bytes, space-padded because Zstandard cannot match the last few bytes."""
    return f" {' '.join(words)}{' ' * 8}".encode()


class _CompiledTemplate:
    """A tokenized template and its compressor, used to score and diff candidate blocks."""

    def __init__(self, template: LicenseTemplate, baseline: zstandard.ZstdCompressor):
        self.license = template.license
        self.words = _tokenize_with_spans(template.text)[0]
        numbers = {word for word in self.words if word[0].isdigit()}
        self.essential = numbers | set(_tokenize_with_spans(template.essential)[0])
        self.compressor = _build_compressor(self.words)
        encoded = _encode_words(self.words)
        self.own_saving = len(baseline.compress(encoded)) - len(
            self.compressor.compress(encoded)
        )

    def differences(
        self, words: list[str]
    ) -> tuple[int, int, list[str], list[str]] | None:
        """Diff a block's words against the template.

        Return the first and last matched word indices in the block and the missing and added
        words, or None if no more than half of the template matches.
        """
        runs = SequenceMatcher(
            None, self.words, words, autojunk=False
        ).get_matching_blocks()[:-1]
        # Trim short, isolated runs at either end: they are spurious matches in surrounding text.
        while len(runs) > 1:
            weakest_side = min((0, -1), key=lambda side: _reach(runs, side))
            if _reach(runs, weakest_side) > 0:
                break
            del runs[weakest_side]
        template_idx = {run.a + offset for run in runs for offset in range(run.size)}
        if 2 * len(template_idx) <= len(self.words):
            return None
        block_idx = {run.b + offset for run in runs for offset in range(run.size)}
        missing = [word for i, word in enumerate(self.words) if i not in template_idx]
        added = [
            words[i]
            for i in range(min(block_idx), max(block_idx))
            if i not in block_idx
        ]
        return min(block_idx), max(block_idx), missing, added


def _reach(runs: list, side: int) -> int:
    """Score an outer run as twice its length minus the extra words between it and its neighbour."""
    left, right = runs[:2] if side == 0 else runs[-2:]
    return 2 * runs[side].size - ((right.b - left.b) - (right.a - left.a))


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        keyword_pattern: str,
        min_saving: float,
        max_difference: float,
    ):
        self.templates = templates
        self.cues = re.compile(keyword_pattern, re.IGNORECASE | re.ASCII)
        self.min_saving = min_saving
        self.max_difference = max_difference
        self.overlap = (
            2 * max(len(template.text) for template in templates) + _MARGIN_CHARS
        )

    @cached_property
    def plain(self) -> zstandard.ZstdCompressor:
        return _build_compressor()

    @cached_property
    def wordings(self) -> list[_CompiledTemplate]:
        return [_CompiledTemplate(template, self.plain) for template in self.templates]

    def scan_all(self, texts: pa.Array) -> Columns:
        mask = pc.match_substring_regex(
            texts, self.cues.pattern, ignore_case=True
        ).to_pylist()
        return [
            [
                self._scan(text.as_py()) if has_keyword else []
                for text, has_keyword in zip(texts, mask)
            ]
        ]

    def _scan(self, text: str) -> list[LicenseFinding]:
        """Return findings in text order. On overlap, prefer confirmed ones, then the longest."""
        findings = [
            finding
            for block in self._blocks(text)
            for finding in self._match(text, *block)
        ]
        deduped: list[LicenseFinding] = []
        for finding in sorted(findings, key=lambda f: f.start):
            if deduped and finding.start < deduped[-1].end:
                finding = max(
                    deduped.pop(), finding, key=lambda f: (f.confirmed, f.end - f.start)
                )
            deduped.append(finding)
        return deduped

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) spans of candidate blocks around keyword matches.

        Long regions are split into chunks that overlap by at least one template length.
        """
        regions: list[list[int]] = []
        for match in self.cues.finditer(text):
            if not regions or match.start() - _MARGIN_CHARS > regions[-1][1]:
                regions.append([max(match.start() - _MARGIN_CHARS, 0), 0])
            regions[-1][1] = match.end() + _MARGIN_CHARS
        for start, end in regions:
            for block_start in range(
                start, max(end - self.overlap, start + 1), self.overlap
            ):
                yield block_start, min(block_start + 2 * self.overlap, end)

    def _match(self, text: str, start: int, end: int) -> list[LicenseFinding]:
        words, spans = _tokenize_with_spans(text, start, end)
        block, word_set = _encode_words(words), set(words)
        baseline_size = len(self.plain.compress(block))
        savings = [
            (baseline_size - len(t.compressor.compress(block)), t)
            for t in self.wordings
        ]
        candidates = [
            (saved, t)
            for saved, t in savings
            if saved >= self.min_saving * t.own_saving
        ]
        confirmed, unconfirmed = [], []
        for rank, (saved, template) in enumerate(
            sorted(candidates, key=lambda c: -c[0])
        ):
            should_diff = rank == 0 or template.essential <= word_set
            while should_diff and (diff := template.differences(words)):
                first, last, missing, added = diff
                if not text[spans[first][0]].isupper():
                    added = [
                        w for w in words[max(first - 2, 0) : first] if w in _NEGATIONS
                    ] + added
                is_confirmed = self._agrees(template, missing, added)
                span = (spans[first][0], spans[last][1])
                finding = LicenseFinding(
                    template.license, *span, saved, is_confirmed, missing, added
                )
                (confirmed if is_confirmed else unconfirmed).append(finding)
                if not is_confirmed:
                    break
                words[first : last + 1] = [""] * (last + 1 - first)
        return confirmed or unconfirmed[:1]

    def _agrees(
        self, template: _CompiledTemplate, missing: list[str], added: list[str]
    ) -> bool:
        if template.essential.intersection(missing) or _SIGNIFICANT_WORDS.intersection(
            missing + added
        ):
            return False
        return len(missing) + len(added) <= max(
            2, self.max_difference * len(template.words)
        )
