"""NumPy routines for a text shard: suffix arrays, LCP arrays and merging of sorted runs."""

import numpy as np

from tickscale.llm.arrays import mark_run_starts

# Two ranks and a position must fit into one 63-bit sort key.
MAX_TEXT_BYTES = 2**21 - 1

_LANE_BYTES = 128


def read_uint64_words(text: np.ndarray, padding: int) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, followed by `padding` zero words."""
    padded = np.concatenate((text, np.zeros(padding + 8, np.uint8)))
    return np.ndarray(len(text) + padding, "<u8", padded, strides=(1,))


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions, sorted by at least the first `depth` bytes of each suffix.

    Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007): sort by as many
    symbols as fit into a word, then double the prefix length, re-sorting only the tied groups.
    """
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(f"a shard holds at most {MAX_TEXT_BYTES} bytes")
    bits = len(text).bit_length()
    keys, prefix_length = _pack_symbols(text, 63 - bits)
    slots = suffixes = np.arange(len(text))
    suffix_array = slots.copy()
    rank_by_suffix = np.zeros(len(text) + 1, np.int32)
    while len(slots):
        packed = np.sort(keys << bits | suffixes)
        suffix_array[slots] = suffixes = packed & ((1 << bits) - 1)
        if prefix_length >= depth:
            break
        is_group_start = mark_run_starts(packed >> bits)
        rank_by_suffix[suffixes] = ranks = (
            np.maximum.accumulate(slots * is_group_start) + 1
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[tied] << bits | rank_by_suffix[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _pack_symbols(text: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack the symbols starting at each position into a sort key of at most `bits` bits.

    Symbols are encoded in the text's own alphabet. Returns the keys and the symbol count per key.
    """
    alphabet = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = max(int(alphabet[-1]).bit_length(), 1)
    symbols_per_key = bits // symbol_bits
    symbols = np.concatenate((alphabet[text], np.zeros(symbols_per_key, np.int64)))
    keys = np.zeros(len(text), np.int64)
    for step in range(symbols_per_key):
        keys <<= symbol_bits
        keys |= symbols[step : step + len(text)]
    return keys, symbols_per_key


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, capped at `depth` bytes.

    Based on Kasai et al., "Linear-time longest-common-prefix computation" (2001): in text order,
    the LCP decreases by at most one per position. Vectorized over fixed-size lanes of the text.
    """
    size = len(text)
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    words = read_uint64_words(text, depth + 1)
    lcp_by_position = np.zeros(size, np.int64)
    lcp = np.zeros(-(-size // _LANE_BYTES), np.int64)
    for step in range(min(_LANE_BYTES, size)):
        pos = np.arange(step, size, _LANE_BYTES)
        pred_pos, lcp = predecessor[pos], lcp[: len(pos)]
        # Suffixes tied up to `depth` are unordered, so the lower bound holds only for that pair.
        invalid_bound = (lcp == depth) & (pred_pos != predecessor[pos - 1] + 1)
        lcp = np.where(invalid_bound, 0, np.maximum(lcp - 1, 0))
        max_lcp = np.minimum(depth, size - np.maximum(pos, pred_pos))
        lanes = np.arange(len(pos))
        while len(lanes):
            matched = lcp[lanes]
            diff = words[pos[lanes] + matched] ^ words[pred_pos[lanes] + matched]
            lcp[lanes] = matched = matched + (np.bitwise_count(~diff & (diff - 1)) >> 3)
            lanes = lanes[(diff == 0) & (matched < max_lcp[lanes])]
        lcp_by_position[pos] = lcp = np.minimum(lcp, max_lcp)
    return lcp_by_position[suffix_array]


def as_fixed_width_strings(rows: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that compare bytewise."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def compute_merge_order(rows: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort a byte matrix made of sorted runs, numbered upwards from 0.

    Runs are merged pairwise: a row's merged position is its index in its own run plus its insertion
    point in the other. Keys are prefixed with the pair id, so one binary search call handles all
    pairs of a merge level.
    """
    order = np.arange(len(rows))
    while run_ids.any():
        is_right, run_ids = run_ids % 2 == 1, run_ids // 2
        pair_prefix = run_ids.astype(">u4").view(np.uint8).reshape(-1, 4)
        keys = as_fixed_width_strings(np.hstack((pair_prefix, rows[order])))
        positions = np.searchsorted(keys[~is_right], keys[is_right]) + np.arange(
            is_right.sum()
        )
        from_right = np.zeros(len(rows), bool)
        from_right[positions] = True
        order[from_right], order[~from_right] = order[is_right], order[~is_right]
    return order
