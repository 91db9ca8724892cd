"""NumPy views of Arrow string arrays, and vectorized helpers shared by several operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of `texts`, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_arrow(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous slices to boundary offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the slice that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_class_runs(classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the starts and ends of runs of one non-zero class, and each text's run offsets."""
    is_boundary = np.append(mark_run_starts(classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[nonzero_runs]
    return starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, offsets)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    values = (values ^ (values >> 29)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each byte span using a single prefix sum."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(data)), out=sums[1:])
    sums[1:] *= data
    np.cumsum(sums, out=sums)
    inverse_powers = np.cumprod(np.broadcast_to(_GOLDEN_RATIO_64_INVERSE, len(data)))[
        starts
    ]
    return mix_bits(
        (sums[ends] - sums[starts]) * inverse_powers
        ^ (ends - starts).view(np.uint64) << 40
    )


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning the indices and the dictionary of distinct values."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists, returning the values and each value's parent list index."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), offsets_to_parent_indices(
        lengths_to_offsets(lengths)
    )
