"""Executor-side code for the Jaccard join: MinHash, Bayesian pruning and exact verification."""

import hashlib
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from tickscale.llm import arrays

_IS_WORD_BYTE = ~arrays.build_byte_mask(arrays.WHITESPACE)

# Limit the size of the temporary arrays allocated per tile.
_PAIR_BATCH_SIZE = 2**16
_SHINGLE_BATCH_SIZE = 2**11


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match criteria and MinHash LSH search for near-duplicate texts.

    Texts are split on ASCII whitespace and represented as sets of `shingle_words`-word shingles;
    a shorter text is a single shingle. Texts match at a Jaccard similarity of `threshold` or more.

    There are no false positives. A pair exactly at the threshold is missed by all `bands` of
    `band_values` MinHash values with probability `miss_probability`, 3e-6 by default and 7e-9 at a
    similarity of 0.85. Candidates are compared `step` values at a time, and pruned once their
    posterior probability of reaching the threshold is below `tolerance`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 5
    step: int = 32
    tolerance: float = 1e-7

    @property
    def values(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_values

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the threshold does not collide in any band."""
        return (1 - self.threshold**self.band_values) ** self.bands

    def posterior(self, num_matches: int, num_compared: int) -> float:
        """Return P(similarity >= threshold) under a uniform prior (Beta tail as a binomial sum)."""
        n, p = num_compared + 1, self.threshold
        return sum(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(num_matches + 1)
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by the number of values compared."""
        min_matches = {}
        for num_compared in (*range(self.step, self.values, self.step), self.values):
            is_pruned = (
                self.posterior(m, num_compared) < self.tolerance
                for m in range(num_compared)
            )
            min_matches[num_compared] = sum(is_pruned)
        return min_matches

    def sign(self, texts: pa.Array) -> list:
        """Return each text's word-sequence digest, shingle count and 16-bit MinHash values."""
        shingle_offsets, hashes = self._shingle_hashes(texts)
        hashes = hashes.astype(np.uint32)
        seeds = arrays.mix_bits(
            np.arange(1, self.values + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        )
        minhashes = np.empty((len(texts), self.values), np.uint32)
        for i, (factor, shift) in enumerate(seeds.view(np.uint32).reshape(-1, 2)):
            minhashes[:, i] = np.minimum.reduceat(
                hashes * (factor | 1) + shift, shingle_offsets[:-1]
            )
        signatures = (minhashes ^ minhashes >> 16).astype("<u2")
        digests = [
            hashlib.sha256(b" ".join(text.split())).digest()
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return [
            digests,
            np.diff(shingle_offsets),
            [row.tobytes() for row in signatures],
        ]

    def shingle_holders(self, texts: pa.Array, nodes: np.ndarray) -> list[np.ndarray]:
        """Return each distinct shingle hash and the node that contains it, or -1 if several do."""
        offsets, hashes = self._shingle_hashes(texts)
        codes, unique_hashes = arrays.dictionary_encode(hashes.view(np.int64))
        node_ids = nodes.repeat(np.diff(offsets))
        node_by_code = np.empty(len(unique_hashes), np.int64)
        node_by_code[codes] = node_ids
        node_by_code[codes[node_by_code[codes] != node_ids]] = -1
        return [unique_hashes.to_numpy(), node_by_code]

    def plausible_pairs(
        self, signatures: np.ndarray, pair_mask: np.ndarray, band: int
    ) -> np.ndarray:
        """Filter `pair_mask` to pairs that first collide in `band` and pass Bayesian pruning."""
        bands = signatures.view(f"S{2 * self.band_values}")[:, : band + 1]
        codes = (
            np.unique(bands, return_inverse=True)[1]
            .reshape(bands.shape)
            .T.astype(np.int32)
        )
        is_candidate = pair_mask & (codes[band, :, None] == codes[band])
        for prev_codes in codes[:band]:
            if not is_candidate.any():
                return is_candidate
            is_candidate &= prev_codes[:, None] != prev_codes

        pairs = np.argwhere(is_candidate)
        for batch_start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            left, right = pairs[batch_start : batch_start + _PAIR_BATCH_SIZE].T
            is_candidate[left, right], matches, prev_compared = False, 0, 0
            for num_compared, min_matches in self.least_matches.items():
                values = signatures[:, prev_compared:num_compared]
                matches = matches + np.count_nonzero(
                    values[left] == values[right], axis=1
                )
                keep_mask = matches >= min_matches
                left = left[keep_mask]
                right = right[keep_mask]
                matches = matches[keep_mask]
                prev_compared = num_compared
            is_candidate[left, right] = True
        return is_candidate

    def linked(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the threshold, using exact words rather than hashes."""
        data, offsets = arrays.flatten_bytes(texts)
        starts, ends, word_offsets = arrays.find_class_runs(
            _IS_WORD_BYTE.take(data), offsets
        )
        words_and_gaps = arrays.bytes_to_arrow(
            data, np.append(np.stack((starts, ends), 1), len(data))
        )
        codes, vocab = arrays.dictionary_encode(words_and_gaps[::2])
        shingle_offsets, columns = self._shingles(codes + 1, word_offsets)
        shingles = next(columns)
        for words in columns:
            shingles, _ = arrays.dictionary_encode(shingles * (len(vocab) + 1) + words)

        postings = np.sort(
            shingles * len(texts) + arrays.offsets_to_parent_indices(shingle_offsets)
        )
        shingles, text_ids = np.divmod(
            postings[arrays.mark_run_starts(postings)], len(texts)
        )
        sizes = np.bincount(text_ids)
        num_shared = _count_shared_shingles(shingles, text_ids, len(texts))[
            left, right
        ].astype(np.int64)
        numerator, denominator = self.ratio
        return (
            num_shared * denominator
            >= (sizes[left] + sizes[right] - num_shared) * numerator
        )

    def clique(self, texts: Sequence[bytes]) -> tuple[bytes, list[bool]]:
        """Return a digest of the consensus shingles and a clique membership flag per text.

        The consensus is the c shingles found in a majority of the texts. Two texts that together
        lack m of them and have e others have a similarity of at least (c - m) / (c + e). A text is
        a member if it uses at most half of the slack that this bound allows, so any two members
        with the same digest match, even if they were evaluated separately.
        """
        doc_freq, sizes = Counter(), []
        for shingles in map(self._shingle_set, texts):
            doc_freq.update(shingles)
            sizes.append(len(shingles))
        consensus = {
            shingle for shingle, count in doc_freq.items() if 2 * count > len(texts)
        }
        num_shared = np.array(
            [len(self._shingle_set(text) & consensus) for text in texts]
        )
        numerator, denominator = self.ratio
        slack_used = denominator * (len(consensus) - num_shared) + numerator * (
            sizes - num_shared
        )
        digest = hashlib.sha256(b"\n".join(sorted(consensus))).digest()
        return (
            digest,
            (2 * slack_used <= (denominator - numerator) * len(consensus)).tolist(),
        )

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text shingle offsets and a flat array of 64-bit shingle hashes."""
        data, offsets = arrays.flatten_bytes(texts)
        starts, ends, word_offsets = arrays.find_class_runs(
            _IS_WORD_BYTE.take(data), offsets
        )
        shingle_offsets, columns = self._shingles(
            arrays.hash_spans(data, starts, ends), word_offsets
        )
        hashes = np.zeros(shingle_offsets[-1], np.uint64)
        for words in columns:
            hashes = hashes * arrays.GOLDEN_RATIO_64 + words
        return shingle_offsets, arrays.mix_bits(hashes)

    def _shingle_set(self, text: bytes) -> set[bytes]:
        words, width = text.split(), self.shingle_words
        return {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
        }

    def _shingles(
        self, words: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return per-text shingle offsets and one zero-padded word column per shingle position."""
        counts = np.maximum(np.diff(word_offsets) - self.shingle_words + 1, 1)
        starts = arrays.concat_ranges(word_offsets[:-1], counts)
        text_ends = word_offsets[1:].repeat(counts)
        words = np.concatenate((words, np.zeros(self.shingle_words, words.dtype)))
        columns = (
            words[starts + k] * (starts + k < text_ends)
            for k in range(self.shingle_words)
        )
        return arrays.lengths_to_offsets(counts), columns


def _count_shared_shingles(
    shingles: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the shingles shared by each pair of different texts.

    The input (shingle, text id) pairs must be distinct and sorted by shingle.
    """
    is_run_start = arrays.mark_run_starts(shingles)
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    columns = np.cumsum(is_run_start[is_shared]) - 1
    text_ids = text_ids[is_shared]
    splits = np.flatnonzero(arrays.mark_run_starts(columns // _SHINGLE_BATCH_SIZE))[1:]
    overlaps = np.zeros((num_texts, num_texts), np.int32)
    for batch_cols, batch_text_ids in np.hsplit(
        np.stack((columns % _SHINGLE_BATCH_SIZE, text_ids)), splits
    ):
        unique_ids = np.flatnonzero(np.bincount(batch_text_ids))
        incidence = np.zeros(
            (len(unique_ids), batch_cols.max(initial=0) + 1), np.float32
        )
        incidence[np.searchsorted(unique_ids, batch_text_ids), batch_cols] = 1
        overlaps[np.ix_(unique_ids, unique_ids)] += (incidence @ incidence.T).astype(
            np.int32
        )
    return overlaps


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of a small graph with the minimum node id in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
