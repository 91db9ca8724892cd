"""Per-key detection of duplicate and out-of-order messages, using bounded state."""

import zlib
from typing import NamedTuple

import numpy as np

# Each key's state holds the `seq` values of its latest micro-batch, plus this many earlier ones.
MAX_TRACKED_POSITIONS = 1024


class ClassifiedArrivals(NamedTuple):
    """New and out-of-order row indices, deduplicated and sorted by `seq`, and the updated state."""

    fresh: np.ndarray
    overtaken: np.ndarray
    memory: bytes


def classify_arrivals(seq: np.ndarray, state: bytes | None) -> ClassifiedArrivals:
    """Classify rows above the highest tracked `seq` as new, and drop duplicates of tracked values.

    All other rows are reported as out-of-order, even though they may be very old duplicates: only
    confirmed duplicates are dropped.
    """
    seen = np.cumsum(np.frombuffer(zlib.decompress(state) if state else b"", "<i8"))
    unique_seqs, indices = np.unique(seq, return_index=True)
    first_new = np.searchsorted(unique_seqs, seen[-1], "right") if len(seen) else 0
    is_duplicate = (
        seen[np.searchsorted(seen, unique_seqs[:first_new])] == unique_seqs[:first_new]
    )
    if first_new < len(unique_seqs):
        seen = np.concatenate((seen[-MAX_TRACKED_POSITIONS:], unique_seqs[first_new:]))
    deltas = np.diff(seen, prepend=0).astype("<i8")
    return ClassifiedArrivals(
        indices[first_new:],
        indices[:first_new][~is_duplicate],
        zlib.compress(deltas.tobytes(), 1),
    )
