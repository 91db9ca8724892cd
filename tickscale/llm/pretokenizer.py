"""Vectorized pre-tokenization of text batches for a byte-level tokenizer.

A word is a run of letters, digits or other symbols with at most one leading space; a run of
whitespace; an English contraction; or one of the tokenizer's added tokens.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from tickscale.llm import arrays

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# A letter, a digit and a symbol. A character takes the class of the probe it forms a single word
# with, or the whitespace class if there is none.
_PROBE_CHARS = "a1!"
_SPACE_CLASS = len(_PROBE_CHARS)


class Pretokenizer:
    """Split texts into words using the character classes and Unicode version of `tokenizers`."""

    def __init__(self, added_tokens: Sequence[bytes]):
        self._added = sorted(added_tokens, key=len, reverse=True)
        self._class_of: dict[bytes, int] = {}
        self._ascii = self._character_classes([bytes([byte]) for byte in range(128)])

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words as bytes, and per-text offsets into it."""
        data, offsets = arrays.flatten_bytes(texts)
        classes = self._byte_classes(data)
        added_spans = self._added_spans(texts, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[added_spans] = True
        is_word_start = (
            np.append(arrays.mark_run_starts(classes), True) | is_hard_boundary
        )

        # Split off the last whitespace character before a word; a plain space joins that word.
        is_space = classes == _SPACE_CLASS
        last_space = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
        )
        is_word_start[last_space + 1] = data[last_space] != ord(" ")
        for _ in range(2):
            last_space -= data[last_space] & 0xC0 == 0x80
        is_word_start[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        for contraction in _CONTRACTIONS:
            starts = apostrophes
            for i in range(1, len(contraction)):
                starts = starts[~is_hard_boundary[starts + i]]
                starts = starts[data[starts + i] == contraction[i]]
            is_word_start[starts + 1], is_word_start[starts + len(contraction)] = (
                False,
                True,
            )

        is_word_start[
            arrays.concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        splits = np.flatnonzero(is_word_start)
        return arrays.bytes_to_arrow(data, splits), np.searchsorted(splits, offsets)

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the UTF-8 character it belongs to."""
        classes = self._ascii.take(data, mode="clip")
        non_ascii = np.flatnonzero(data > 127)
        char_offsets = np.append(
            np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii)
        )
        codes, characters = arrays.dictionary_encode(
            arrays.bytes_to_arrow(data[non_ascii], char_offsets)
        )
        char_classes = self._character_classes(characters.to_pylist())[codes]
        classes[non_ascii] = char_classes.repeat(np.diff(char_offsets))
        return classes

    def _character_classes(self, characters: list[bytes]) -> np.ndarray:
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for character in set(characters) - self._class_of.keys():
            matches_probe = [
                len(split(probe + character.decode())) == 1 for probe in _PROBE_CHARS
            ]
            self._class_of[character] = [*matches_probe, True].index(True)
        return np.array(
            [self._class_of[character] for character in characters], np.uint8
        )

    def _added_spans(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return the (start, end) byte spans of added tokens, using leftmost-longest matching."""
        pattern = re.compile(b"|".join(map(re.escape, self._added)))
        matching_rows = {
            row
            for token in self._added
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist()
        }
        spans = [
            offsets[row] + np.array(match.span())
            for row in matching_rows
            for match in pattern.finditer(texts[row].as_buffer())
        ]
        return np.array(spans, np.int64).reshape(-1, 2)
