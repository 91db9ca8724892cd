"""Exact substring deduplication across documents, using suffix arrays.

Based on Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Candidate
shared substrings (stretches) are sorted by their grouping key, `family`, and split into shards.
Each shard builds a suffix array and an LCP array to find identical windows. A family too large for
one shard is split across several; each emits its distinct windows in suffix order, and these sorted
runs are merged by binary search. Hashes only partition the text; every removal is decided by exact
byte comparison.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tickscale.llm import arrays, suffix_arrays
from tickscale.llm.documents import Batches, Columns, map_partitions, iter_sorted_groups
from tickscale.llm.shared_stretches import (
    Blocks,
    get_text_start,
    assign_text_offsets,
    find_shared_stretches,
)

MAX_SHARD_BYTES = 2**19

_SHARDS_PER_BLOCK = 16

# `lot` is the hash bucket. A row holds either resolved spans, or one sorted run of `windows` with
# each window's minimum doc_id and the `counts` of its `starts` in that document.
_FINDINGS_SCHEMA = """lot long, doc_ids array<long>, starts array<long>, ends array<long>,
    windows binary, counts array<long>"""
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = 2**18
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, the `removed` byte spans [start, end) and `kept_bytes` per row.

    A byte is removed if it lies within `window` consecutive UTF-8 bytes that also occur in a
    document with a smaller id. Spans are maximal and may split a character, so `kept_bytes` is
    binary.

    Nothing is removed from texts that are null, empty or shorter than `window`, and repetition
    within a single text is ignored. Rows that share an id are not deduplicated against each other,
    and each has only its own duplicate spans removed. Rows with a null id never match other rows.
    Other columns are ignored, and empty input returns no rows. `shard_bytes` controls per-task
    memory and never affects the result.
    """
    if not (16 <= window <= 2**12 and 0 < shard_bytes <= MAX_SHARD_BYTES):
        raise ValueError(
            f"window must be 16 to 4096, and shard_bytes 1 to {MAX_SHARD_BYTES}"
        )
    blocks = Blocks.of(docs, _SHARDS_PER_BLOCK * shard_bytes)
    # The sort order has no ties, so a retried task produces the same shards and buckets. This
    # matters because some buckets may already have been read downstream.
    stretches = (
        find_shared_stretches(blocks, window)
        .repartitionByRange("family", xxhash64("bytes"), "doc_id", "start")
        .sortWithinPartitions("family", "bytes", "doc_id", "start")
    )
    search = partial(_search_range, window, shard_bytes, blocks.count * 2)
    spans = (
        map_partitions(stretches, search, _FINDINGS_SCHEMA)
        .groupBy("lot")
        .applyInArrow(
            lambda bucket: _merge_shards(bucket, window),
            "doc_id long, start long, end long",
        )
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>"
    return blocks.with_rows(spans, _remove_spans, f"{schema}, kept_bytes binary")


@dataclass
class _Shard:
    """A batch of stretches (family, doc_id, start, bytes) indexed by one suffix array.

    `copies` holds the (doc_id, start, end) of exact duplicates of an earlier document's stretch.
    `open_families` holds the families that may also appear in other shards.
    """

    stretches: list[tuple[int, int, int, bytes]] = field(default_factory=list)
    copies: list[tuple[int, int, int]] = field(default_factory=list)
    open_families: set[int] = field(default_factory=set)
    size: int = 0


def _iter_shards(batches: Batches, shard_bytes: int) -> Iterator[_Shard]:
    """Split a sorted partition into shards at family boundaries.

    A family is split only when a shard reaches twice `shard_bytes`.
    """
    shard = family = None
    for (family,), stretches in iter_sorted_groups(batches, 1):
        if shard is None:
            shard = _Shard(open_families={family})
        elif shard.size >= shard_bytes:
            yield shard
            shard = _Shard()
        prev_content = first_doc_id = None
        for doc_id, start, content in stretches:
            if shard.size >= 2 * shard_bytes:
                shard.open_families.add(family)
                yield shard
                shard = _Shard(open_families={family})
            if content == prev_content and doc_id > first_doc_id:
                shard.copies.append((doc_id, start, start + len(content)))
                shard.size += 8
            else:
                prev_content, first_doc_id = content, doc_id
                shard.stretches.append((family, doc_id, start, content))
                shard.size += len(content)
    if shard is not None:
        shard.open_families.add(family)
        yield shard


def _search_range(
    window: int, shard_bytes: int, num_buckets: int, batches: Batches
) -> Iterable[Columns]:
    for shard in _iter_shards(batches, shard_bytes):
        if shard.copies:
            yield _build_resolved_spans(*np.array(shard.copies).T, num_buckets)
        if shard.stretches:
            yield from _search_shard(shard, window, num_buckets)


def _search_shard(shard: _Shard, window: int, num_buckets: int) -> Iterable[Columns]:
    """Yield the duplicate spans within this shard, then the windows to compare across shards."""
    families, stretch_doc_ids, stretch_starts, contents = zip(*shard.stretches)
    text, offsets = arrays.flatten_bytes(pa.array(contents))
    order = suffix_arrays.build_suffix_array(text, window)
    window_ids = np.cumsum(
        suffix_arrays.compute_lcp_array(text, order, window) < window
    )

    stretch_idx = arrays.offsets_to_parent_indices(offsets)[order]
    in_bounds = order + window <= offsets[stretch_idx + 1]
    order = order[in_bounds]
    window_ids = window_ids[in_bounds]
    stretch_idx = stretch_idx[in_bounds]
    doc_ids = np.array(stretch_doc_ids)[stretch_idx]
    starts = order + (np.array(stretch_starts) - offsets[:-1])[stretch_idx]
    is_duplicate = _exceeds_group_min(doc_ids, arrays.mark_run_starts(window_ids))
    duplicate_idx = np.flatnonzero(is_duplicate)[np.argsort(order[is_duplicate])]
    yield _build_resolved_spans(
        *_merge_consecutive_windows(
            doc_ids[duplicate_idx], starts[duplicate_idx], window
        ),
        num_buckets,
    )

    pending = ~is_duplicate & np.isin(families, list(shard.open_families))[stretch_idx]
    run_starts = np.flatnonzero(arrays.mark_run_starts(window_ids[pending]))
    windows = np.lib.stride_tricks.sliding_window_view(text, window)[
        order[pending][run_starts]
    ]
    occurrences = arrays.to_list_array(
        starts[pending], np.append(run_starts, pending.sum())
    )
    yield _partition_sorted_windows(
        windows, doc_ids[pending][run_starts], occurrences, num_buckets
    )


def _exceeds_group_min(doc_ids: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the ids that exceed the minimum of their contiguous group."""
    group_min = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
    return doc_ids > group_min[np.cumsum(is_group_start) - 1]


def _merge_consecutive_windows(
    doc_ids: np.ndarray, starts: np.ndarray, window: int
) -> list[np.ndarray]:
    """Merge windows at consecutive byte offsets into (doc_id, start, end) spans."""
    is_span_start = arrays.mark_run_starts(doc_ids) | arrays.mark_run_starts(
        starts - np.arange(len(starts))
    )
    return [
        doc_ids[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + window,
    ]


def _group_by_bucket(
    bucket_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by bucket, the non-empty buckets, and their offsets."""
    buckets, counts = np.unique(bucket_ids, return_counts=True)
    return (
        np.argsort(bucket_ids, kind="stable"),
        buckets.astype(np.int64),
        arrays.lengths_to_offsets(counts),
    )


def _build_resolved_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_buckets: int
) -> Columns:
    order, buckets, bucket_offsets = _group_by_bucket(
        arrays.mix_bits(doc_ids.view(np.uint64)) % num_buckets
    )
    spans = (
        arrays.to_list_array(column[order], bucket_offsets)
        for column in (doc_ids, starts, ends)
    )
    return [buckets, *spans, pa.nulls(len(buckets)), pa.nulls(len(buckets))]


def _partition_sorted_windows(
    windows: np.ndarray, doc_ids: np.ndarray, starts: pa.Array, num_buckets: int
) -> Columns:
    """Hash-partition sorted windows so that identical windows from all shards share a bucket."""
    window_offsets = np.arange(len(windows) + 1) * windows.shape[1]
    order, buckets, bucket_offsets = _group_by_bucket(
        arrays.hash_spans(windows.ravel(), window_offsets[:-1], window_offsets[1:])
        % num_buckets
    )
    starts = starts.take(order)
    list_offsets = starts.offsets.to_numpy()
    return [
        buckets,
        arrays.to_list_array(doc_ids[order], bucket_offsets),
        arrays.to_list_array(starts.flatten(), list_offsets[bucket_offsets]),
        pa.nulls(len(buckets)),
        arrays.bytes_to_arrow(windows[order].ravel(), window_offsets[bucket_offsets]),
        arrays.to_list_array(np.diff(list_offsets), bucket_offsets),
    ]


def _merge_shards(bucket: pa.Table, window: int) -> pa.Table:
    """Return a bucket's resolved spans plus the spans of its cross-shard duplicate windows."""
    resolved = bucket.filter(bucket["ends"].is_valid())
    runs = bucket.filter(bucket["ends"].is_null())
    windows = np.frombuffer(b"".join(runs["windows"].to_pylist()), np.uint8).reshape(
        -1, window
    )
    doc_ids, run_ids = arrays.flatten_lists(runs["doc_ids"])
    order = suffix_arrays.compute_merge_order(windows, run_ids)
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = _exceeds_group_min(
        doc_ids[order],
        arrays.mark_run_starts(suffix_arrays.as_fixed_width_strings(windows[order])),
    )
    counts, starts = (
        arrays.flatten_lists(runs[name])[0] for name in ("counts", "starts")
    )
    doc_ids = doc_ids.repeat(counts * is_duplicate)
    starts = starts[is_duplicate.repeat(counts)]
    text_order = np.lexsort((starts, doc_ids))
    merged_spans = _merge_consecutive_windows(
        doc_ids[text_order], starts[text_order], window
    )
    resolved_spans = (
        arrays.flatten_lists(resolved[name])[0]
        for name in ("doc_ids", "starts", "ends")
    )
    return pa.table(
        list(map(np.concatenate, zip(resolved_spans, merged_spans))),
        ["doc_id", "start", "end"],
    )


def _remove_spans(docs: pa.Table, spans: pa.Table) -> pa.Table:
    spans_by_text = defaultdict(list)
    for doc_id, start, end in zip(
        *spans.select(["doc_id", "start", "end"]).to_pydict().values()
    ):
        text_start = get_text_start(start)
        spans_by_text[doc_id, text_start].append((start - text_start, end - text_start))
    sizes, removed, kept_bytes = [], [], []
    for doc_id, text_start, text in assign_text_offsets(docs):
        merged_spans = spans_by_text[doc_id, text_start] = _merge_spans(
            spans_by_text[doc_id, text_start]
        )
        boundaries = [
            0,
            *(offset for span in merged_spans for offset in span),
            len(text),
        ]
        sizes.append(len(text))
        removed.append(merged_spans)
        kept_bytes.append(
            b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": pa.array(sizes, pa.int64()),
            "removed": pa.array(removed, pa.list_(_SPAN_TYPE)),
            "kept_bytes": pa.array(kept_bytes, pa.binary()),
        }
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge those that are adjacent or overlapping."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
