"""Find text spans that may also occur in another document, with no false negatives.

Each byte window is represented by its *anchor*, or minimizer: the minimum hash of its half-length
substrings (Schleimer et al., "Winnowing", 2003). Identical windows share an anchor, and adjacent
windows usually do too, so only about one anchor per fourteen bytes is shuffled. Windows whose
anchor occurs in only one document are pruned. Every other anchor is assigned a *family*: the
minimum label of the text pages that contain it. Identical windows therefore belong to the same
family, and a duplicated passage stays contiguous.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, shiftright, xxhash64

from tickscale.llm import arrays
from tickscale.llm.documents import doc_id, slice_batches, sanitized_text
from tickscale.llm.suffix_arrays import read_uint64_words

PAGE_BYTES = 2**12
MAX_STRETCH_WINDOWS = 2**16

# A position packs a salt from the text's hash, the text's rank within its (ID, salt) group, and a
# byte offset. An ID and position therefore identify one text and its block, even if IDs repeat.
_SALT_BITS, _RANK_BITS, _OFFSET_BITS = 14, 18, 31

_BLOCKS_PER_BUCKET = 2
_HASHING_SLICE_BYTES = 2**17
_LOW_32_BITS_MASK = 2**32 - 1
_ENTRIES_SCHEMA = "block long, bucket long, entries array<long>"
_STRETCHES_SCHEMA = pa.schema(
    {
        "family": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "bytes": pa.binary(),
    }
)


@dataclass(frozen=True)
class Blocks:
    """Documents hashed by ID and salt into `count` bounded blocks, shuffled once for all passes."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int) -> "Blocks":
        """Partition documents into blocks of about `block_bytes`, including per-row overhead."""
        texts = docs.select(doc_id(), sanitized_text().cast("binary").alias("text"))
        total_bytes = texts.select(F.sum(length("text") + 64)).first()[0] or 1
        n_blocks = math.ceil(total_bytes / block_bytes)
        salted = texts.withColumn("salt", pmod(xxhash64("text"), lit(2**_SALT_BITS)))
        return cls(
            _with_block(salted, col("salt"), n_blocks).repartition("block"), n_blocks
        )

    def with_rows(self, other: DataFrame, func, schema: str) -> DataFrame:
        """Cogroup the documents with `other` by block and apply `func` to each group.

        If `other` has no `block` column, it is derived from `doc_id` and `start`.
        """
        if "block" not in other.columns:
            salt = shiftright("start", _RANK_BITS + _OFFSET_BITS)
            other = _with_block(other, salt, self.count)
        cogrouped = self.rows.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(func, schema)


def _with_block(df: DataFrame, salt: Column, n_blocks: int) -> DataFrame:
    return df.withColumn("block", pmod(xxhash64("doc_id", salt), lit(n_blocks)))


def assign_text_offsets(block: pa.Table) -> list[tuple[int | None, int, bytes]]:
    """Return (ID, start position, text) for each row. Duplicate rows share a position."""
    ids, salts, texts = (block[name].to_pylist() for name in ("doc_id", "salt", "text"))
    rows = [
        (document_id or 0, salt, text)
        for document_id, salt, text in zip(ids, salts, texts)
    ]
    text_starts = {
        row: (salt << _RANK_BITS | rank) << _OFFSET_BITS
        for (_, salt), group in groupby(sorted(set(rows)), key=lambda row: row[:2])
        for rank, row in enumerate(group)
    }
    return list(zip(ids, map(text_starts.get, rows), texts))


def get_text_start(position: int) -> int:
    """Return the start position of the text that contains `position`."""
    return position >> _OFFSET_BITS << _OFFSET_BITS


def find_shared_stretches(blocks: Blocks, window: int) -> DataFrame:
    """Return spans (`family`, `doc_id`, `start`, `bytes`) covering every window documents share.

    `start` uses the position encoding of `assign_text_offsets`. A block emits each anchor at most
    twice, regardless of how many duplicates it contains.
    """
    anchor_index = _AnchorIndex(window, math.ceil(blocks.count / _BLOCKS_PER_BUCKET))
    by_block = blocks.rows.groupBy("block")
    anchor_entries = by_block.applyInArrow(
        lambda docs: anchor_index.report(docs), _ENTRIES_SCHEMA
    )
    families = anchor_entries.groupBy("bucket").applyInArrow(
        _assign_family_labels, _ENTRIES_SCHEMA
    )
    return blocks.with_rows(
        families,
        lambda docs, family_entries: anchor_index.stretches(docs, family_entries),
        "family long, doc_id long, start long, bytes binary",
    )


@dataclass(frozen=True)
class _AnchorIndex:
    """Extracts anchors and candidate spans from one block.

    An anchor packs a bucket number and a 32-bit hash. An *entry* packs that hash and a page label
    or, after family assignment, a family label.
    """

    window: int
    buckets: int

    def report(self, docs: pa.Table) -> pa.Table:
        """Emit each anchor with its minimum label: twice if in multiple documents, else once."""
        anchors, rows, starts, _ = self._segments(docs)
        ids = docs["doc_id"].fill_null(0).to_numpy().view(np.uint64)[rows]
        labels = (
            arrays.mix_bits(
                ids * arrays.GOLDEN_RATIO_64 + (starts // PAGE_BYTES).view(np.uint64)
            )
            >> 32
        )
        order = np.argsort(anchors)
        run_starts = np.flatnonzero(arrays.mark_run_starts(anchors[order]))
        rows = rows[order]
        is_shared = np.minimum.reduceat(rows, run_starts) < np.maximum.reduceat(
            rows, run_starts
        )
        labels = np.repeat(
            np.minimum.reduceat(labels[order], run_starts), 1 + is_shared
        ).view(np.int64)
        anchors = np.repeat(anchors[order[run_starts]], 1 + is_shared)
        block_ids = np.full(len(anchors), docs["block"][0].as_py())
        return _group_entries(block_ids, anchors >> 32, anchors << 32 | labels)

    def stretches(self, docs: pa.Table, family_entries: pa.Table) -> pa.Table:
        """Return spans of consecutive windows whose anchors belong to the same family."""
        _, buckets, entries = _flatten_entries(family_entries)
        if not len(entries):
            return _STRETCHES_SCHEMA.empty_table()
        shared_anchors, entry_indices = np.unique(
            buckets << 32 | entries >> 32 & _LOW_32_BITS_MASK, return_index=True
        )
        anchors, rows, starts, counts = self._segments(docs)
        indices = np.minimum(
            np.searchsorted(shared_anchors, anchors), len(shared_anchors) - 1
        )
        families = np.where(
            shared_anchors[indices] == anchors,
            entries[entry_indices[indices]] & _LOW_32_BITS_MASK,
            -1,
        )
        run_starts = np.flatnonzero(
            arrays.mark_run_starts(families) | arrays.mark_run_starts(rows)
        )
        runs = np.stack((families[run_starts], rows[run_starts], starts[run_starts]))
        runs = np.vstack((runs, runs[2] + np.add.reduceat(counts, run_starts)))[
            :, runs[0] >= 0
        ]
        texts_with_offsets = assign_text_offsets(docs)
        spans = []
        for family, row, start, end in runs.T.tolist():
            document_id, text_start, text = texts_with_offsets[row]
            for span_start in range(start, end, MAX_STRETCH_WINDOWS):
                span_end = min(span_start + MAX_STRETCH_WINDOWS, end) + self.window - 1
                spans.append(
                    (
                        family,
                        document_id,
                        text_start + span_start,
                        text[span_start:span_end],
                    )
                )
        return pa.table(list(zip(*spans)), schema=_STRETCHES_SCHEMA)

    def _segments(self, docs: pa.Table) -> np.ndarray:
        """Return the anchor, row index, start and length of each run of same-anchor windows."""
        return np.hstack([np.empty((4, 0), np.int64), *self._segment_slices(docs)])

    def _segment_slices(self, docs: pa.Table) -> Iterator[np.ndarray]:
        row_offset = 0
        for batch in slice_batches(docs.to_batches(), size=_HASHING_SLICE_BYTES):
            data, offsets = arrays.flatten_bytes(batch["text"])
            hashes = _compute_minimizers(data, self.window)
            has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            limits = (
                offsets[:-1]
                + np.maximum(np.diff(offsets) - self.window + 1, 0) * has_id
            )
            is_boundary = np.append(arrays.mark_run_starts(hashes), True)
            is_boundary[offsets] = is_boundary[limits] = True
            boundaries = np.flatnonzero(is_boundary)
            rows = arrays.offsets_to_parent_indices(
                np.searchsorted(boundaries, offsets)
            )
            mixed_hashes = (arrays.mix_bits(hashes[boundaries[:-1]]) >> 1).view(
                np.int64
            )
            columns = (
                mixed_hashes % (self.buckets << 32),
                rows + row_offset,
                boundaries[:-1] - offsets[rows],
            )
            yield np.stack((*columns, np.diff(boundaries)))[
                :, boundaries[:-1] < limits[rows]
            ]
            row_offset += len(batch)


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum k-gram hash in each sliding window, with k about half the window size."""
    kgram_bytes = 8 * (window // 16)
    words = read_uint64_words(data, window) * arrays.GOLDEN_RATIO_64
    words ^= words >> 29
    hashes = np.zeros(len(data) + window - kgram_bytes, np.uint64)
    for offset in range(0, kgram_bytes, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= arrays.GOLDEN_RATIO_64
    covered, n_kgrams = 1, window - kgram_bytes + 1
    while covered < n_kgrams:
        step = min(covered, n_kgrams - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _assign_family_labels(anchor_entries: pa.Table) -> pa.Table:
    """Return the minimum label of each repeated anchor to every block that emitted it."""
    blocks, buckets, entries = _flatten_entries(anchor_entries)
    order = np.argsort(entries)
    run_starts = np.flatnonzero(arrays.mark_run_starts(entries[order] >> 32))
    counts = np.diff(run_starts, append=len(order))
    min_entries = np.empty_like(entries)
    is_shared = np.empty(len(entries), bool)
    min_entries[order], is_shared[order] = entries[order[run_starts]].repeat(counts), (
        counts > 1
    ).repeat(counts)
    return _group_entries(blocks[is_shared], buckets[is_shared], min_entries[is_shared])


def _group_entries(
    blocks: np.ndarray, buckets: np.ndarray, entries: np.ndarray
) -> pa.Table:
    """Group consecutive entries with the same block and bucket into one row."""
    run_starts = np.flatnonzero(
        arrays.mark_run_starts(blocks) | arrays.mark_run_starts(buckets)
    )
    entry_lists = arrays.to_list_array(entries, np.append(run_starts, len(entries)))
    return pa.table(
        {
            "block": blocks[run_starts],
            "bucket": buckets[run_starts],
            "entries": entry_lists,
        }
    )


def _flatten_entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries, parent_indices = arrays.flatten_lists(table["entries"])
    return (
        table["block"].to_numpy()[parent_indices],
        table["bucket"].to_numpy()[parent_indices],
        entries,
    )
