"""A minimal acyclic transducer from words to token ids, stored in a single memory-mapped file.

Ids are emitted as soon as the input prefix determines them, and equivalent states are
deduplicated, so words share both prefixes and suffixes (Mihov and Maurel, "Direct construction of
minimal acyclic subsequential transducers", 2000).
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tickscale.llm import arrays

# An arc label is either a byte or the end-of-word marker, which leads to the single final state.
_END, _LABELS, _FINAL = 256, 257, 0

_ARCS_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int64(), "ids": pa.list_(pa.int32())}
)


def compile_transducer(ids_by_word: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build an Arrow IPC file of arcs sorted by state and label. The start state comes last."""
    states = {(): _FINAL}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(
            entries, key=lambda entry: entry[0][depth : depth + 1]
        ):
            group = list(group)
            ids = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            target = build_state(group, depth + 1, len(ids)) if label else _FINAL
            arcs.append((label[0] if label else _END, target, ids[num_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    build_state(sorted((word, tuple(ids)) for word, ids in ids_by_word.items()), 0, 0)
    rows = [
        {"key": state_id * _LABELS + label, "target": target, "ids": ids}
        for arcs, state_id in states.items()
        for label, target, ids in arcs
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARCS_SCHEMA) as writer:
        writer.write_batch(pa.RecordBatch.from_pylist(rows, _ARCS_SCHEMA))
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a host share one copy."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._bounds = arcs["ids"].offsets.to_numpy()
        self._ids = arcs["ids"].values.to_numpy()

    def __len__(self) -> int:
        """Return the number of arcs."""
        return len(self._keys)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of the matched words and their token ids. Vectorized across words."""
        data, offsets = arrays.flatten_bytes(words)
        labels = np.insert(data.astype(np.int64), offsets[1:], _END)
        offsets = offsets + np.arange(len(offsets))
        arc_by_pos = np.full(len(labels), -1)
        pos = offsets[:-1] if len(self) else offsets[:0]
        states = np.repeat(self._keys[-1:] // _LABELS, len(pos))
        while len(pos):
            keys = states * _LABELS + labels[pos]
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self) - 1)
            has_arc = self._keys[arcs] == keys
            arc_by_pos[pos[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[pos] != _END)
            pos = pos[is_active] + 1
            states = self._targets[arcs[is_active]]

        matched_idx = np.flatnonzero(arc_by_pos[offsets[1:] - 1] >= 0)
        path_lengths = np.diff(offsets)[matched_idx]
        path = arc_by_pos[arrays.concat_ranges(offsets[matched_idx], path_lengths)]
        counts = self._bounds[path + 1] - self._bounds[path]
        ids = self._ids[arrays.concat_ranges(self._bounds[path], counts)]
        return matched_idx, arrays.to_list_array(
            ids,
            arrays.lengths_to_offsets(counts)[arrays.lengths_to_offsets(path_lengths)],
        )
