"""Candidate detection and feature extraction for secret scanning."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

CONTEXT_CHARS = 60

# Deliberately broad for high recall: matches private key bodies, URL passwords, assigned values,
# and any long run of characters commonly used in keys.
_CANDIDATE_PATTERN = re.compile(
    r"""(?<![\w+/-])(?=[\w+/-]{10})(?:
        -----BEGIN\ [A-Z ]{0,20}PRIVATE\ KEY(?:\ BLOCK)?-----(?:\s|\\n)*+
            (?P<private_key>[\w+/=\s\\]{40,8000}?(?=(?:\s|\\n){0,8}-----END)
                           |[\w+/=]{40,}+(?:(?:\s|\\n)++[\w+/=]{40,}+)*+)
        | (?P<token>[A-Za-z0-9_+/-]{16,}+(?:\.[A-Za-z0-9_-]{16,}+)*+={0,2}+)(?![\w=]|\ ?[=:][ "']))
    | ://[^\s/:@]{1,64}+:(?P<url_password>[^\s/@]{3,256}+)@
    | [=:][ \t]{0,4}+["']?(?!//|-----)(?P<assigned>[^\s"',;]{8,}+)""",
    re.VERBOSE,
)
CANDIDATE_KINDS = tuple(_CANDIDATE_PATTERN.groupindex)

_WORD_PATTERN = re.compile(r"[A-Z]?[a-zß-ÿ]+|[^\W\d_]+")
_ASSIGNMENT_PATTERN = re.compile(r"""[=:]\s*["']?$""")
_HEX_PATTERN = re.compile(r"[0-9a-fA-F]+")

# Character classes (lowercase, uppercase, digit, other) and the transitions counted as features.
_CHAR_CLASSES = (
    dict.fromkeys(range(256), "-")
    | dict.fromkeys(b"0123456789", "9")
    | {code: "a" for code in range(256) if chr(code).islower()}
    | {code: "A" for code in range(256) if chr(code).isupper()}
)
_CHAR_CLASS_TRANSITIONS = (
    ("a9", "A9"),
    ("9a", "9A"),
    ("aA",),
    ("Aa",),
    ("-a", "-A", "-9"),
)

_MIN_DICTIONARY_LETTERS = 3
_MIN_CUE_COUNT = 15


class Candidate(NamedTuple):
    """A potential secret `value`, its same-line context `before` and `after`, and its file path."""

    kind: str
    value: str
    before: str
    after: str
    path: str


def find_candidates(text: str, path: str) -> Iterator[tuple[int, Candidate]]:
    """Yield (start offset, candidate) pairs in text order. Candidates never overlap."""
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span(match.lastgroup)
        before = text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
        after = text[end : end + CONTEXT_CHARS].partition("\n")[0]
        yield start, Candidate(match.lastgroup, text[start:end], before, after, path)


def _split_words(text: str) -> list[str]:
    """Tokenize text into lowercase words, splitting snake_case and camelCase identifiers."""
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _extract_context_words(candidate: Candidate) -> dict[str, list[str]]:
    """Return a candidate's context words, keyed by location."""
    before = _split_words(candidate.before)
    return {
        "prefix": [candidate.value[:4]],
        "nearest": before[-1:],
        "before": before[-3:],
        "after": _split_words(candidate.after)[:2],
        "path": _split_words(candidate.path),
    }


@dataclass
class Vocabulary:
    """Common words and the log-odds that context cues indicate a secret, learned from findings."""

    dictionary: list[str]
    log_odds: dict[tuple[str, str], float]

    @classmethod
    def learn(
        cls, findings: Sequence[Candidate], labels: Sequence[bool]
    ) -> "Vocabulary":
        """Build a dictionary of recurring context words and compute log-odds for frequent cues."""
        word_counts = Counter(
            word
            for f in findings
            for word in set(_split_words(f"{f.before} {f.after}"))
        )
        dictionary = [
            w
            for w, n in word_counts.items()
            if n > 1 and len(w) >= _MIN_DICTIONARY_LETTERS
        ]
        cue_counts, secret_counts = Counter(), Counter()
        for finding, is_secret in zip(findings, labels):
            cues = {
                (location, word)
                for location, words in _extract_context_words(finding).items()
                for word in words
            }
            cue_counts.update(cues)
            secret_counts.update(cues if is_secret else ())
        prior = math.log(sum(labels) / (len(labels) - sum(labels)))
        log_odds = {
            cue: math.log((secret_counts[cue] + 2) / (count - secret_counts[cue] + 2))
            - prior
            for cue, count in cue_counts.items()
            if count >= _MIN_CUE_COUNT
        }
        return cls(sorted(dictionary), log_odds)

    def features(self, candidate: Candidate) -> list[float]:
        """Extract length, character, transition, dictionary coverage, context and path features."""
        value = candidate.value
        length = max(len(candidate.value), 1)
        classes = value.translate(_CHAR_CLASSES)
        lowercase = value.lower()
        code_point_deltas = [right - left for left, right in pairwise(map(ord, value))]
        context_log_odds = [
            [self.log_odds.get((location, word), 0.0) for word in words] or [0.0]
            for location, words in _extract_context_words(candidate).items()
        ]
        return [
            length,
            *(classes.count(char_class) / length for char_class in "aA9-"),
            len(set(value)) / min(length, 64),
            bool(_HEX_PATTERN.fullmatch(value)),
            *(
                sum(map(classes.count, transitions)) / length
                for transitions in _CHAR_CLASS_TRANSITIONS
            ),
            (code_point_deltas.count(0) + code_point_deltas.count(1)) / length,
            sum(map(self._letter_pairs.__contains__, pairwise(lowercase))) / length,
            self._covered(lowercase) / length,
            *(candidate.kind == kind for kind in CANDIDATE_KINDS),
            bool(_ASSIGNMENT_PATTERN.search(candidate.before[-8:])),
            *map(max, context_log_odds),
            *map(min, context_log_odds[2:]),
        ]

    def _covered(self, value: str) -> int:
        """Count the characters covered by at least one dictionary word."""
        covered = bytearray(len(value))
        for last_index, length in (
            self._automaton.iter(value) if self.dictionary else ()
        ):
            covered[last_index + 1 - length : last_index + 1] = b"\1" * length
        return covered.count(1)

    @cached_property
    def _letter_pairs(self) -> set[tuple[str, str]]:
        return {pair for word in self.dictionary for pair in pairwise(word)}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in self.dictionary:
            automaton.add_word(word)
        automaton.make_automaton()
        return automaton
