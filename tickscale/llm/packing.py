"""Pack tokenized documents into training sequences with little truncation or padding.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split. The piece lengths, without their tokens, are hash-partitioned into shards
of bounded size, and each shard is bin-packed independently using `bin_exchange`.
"""

import math
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tickscale.llm import arrays, bin_exchange
from tickscale.llm.byte_bpe import ByteBpe
from tickscale.llm.documents import (
    Batches,
    Columns,
    doc_id,
    map_partitions,
    slice_batches,
    sanitized_text,
)
from tickscale.llm.tokenization import ENCODING_SLICE_BYTES
from tickscale.scratch import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)


def tokenize_into_pieces(
    docs: DataFrame,
    bpe: ByteBpe,
    capacity: int = SEQUENCE_TOKENS,
    eod_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each document, append `eod_id` and split the token ids into pieces.

    Every piece after a document's first has exactly `capacity` tokens. Each output row has
    `doc_id`, the `piece` index, its token offset in the document (`start`), `length`, `ids` and
    `ids_crc32`, the checksum of the ids as little-endian 32-bit integers.

    A null or empty text produces one piece containing only `eod_id`. Rows with null or duplicate
    ids are split independently. Other columns are ignored, and empty input produces no rows.
    """

    def tokenize_partition(batches: Batches) -> Iterable[Columns]:
        for batch in slice_batches(batches, size=ENCODING_SLICE_BYTES):
            encoded = bpe.encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], eod_id).astype(
                "<i4"
            )
            num_full_pieces, remainders = np.divmod(np.diff(offsets), capacity)
            piece_offsets = arrays.lengths_to_offsets(num_full_pieces + 1)
            rows = arrays.offsets_to_parent_indices(piece_offsets)
            piece_idx = np.arange(len(rows)) - piece_offsets[rows]
            lengths = np.where(piece_idx == 0, remainders[rows] + 1, capacity).astype(
                np.int64
            )
            token_offsets = arrays.lengths_to_offsets(lengths)
            checksums = [
                zlib.crc32(piece) for piece in np.split(ids, token_offsets[1:-1])
            ]
            starts = token_offsets[:-1] - token_offsets[piece_offsets[rows]]
            pieces = arrays.to_list_array(ids, token_offsets)
            yield [
                batch["doc_id"].take(rows),
                piece_idx,
                starts,
                lengths,
                checksums,
                pieces,
            ]

    return map_partitions(
        docs.select(doc_id(), sanitized_text()), tokenize_partition, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = 2**16,
    max_sweeps: int = 32,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in it, replacing any such columns.

    Every `length` must be from 1 to `capacity`. Each piece is assigned exactly once, and each
    sequence is contiguous from offset 0. Pieces of equal length are assigned in arbitrary order.
    `shard_pieces` and `max_sweeps` bound a task's memory and runtime; they affect only packing
    efficiency.
    """
    piece_struct = struct(pieces.drop("sequence_id", "offset")["*"])
    indexed_pieces = materialize(
        pieces.select(
            monotonically_increasing_id().alias("item"),
            "length",
            piece_struct.alias("piece"),
        )
    )
    num_shards = max(1, math.ceil(indexed_pieces.count() / shard_pieces))
    assignments = (
        indexed_pieces.select(
            "item", "length", pmod(xxhash64("item"), lit(num_shards)).alias("shard")
        )
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity, max_sweeps),
            "item long, sequence_id long, offset long",
        )
    )
    return indexed_pieces.join(assignments, "item").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, with `doc_ids` and `offsets` for an attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def build_packing_plan(
    docs: DataFrame, bpe: ByteBpe, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign pieces from `tokenize_into_pieces` to sequences, keeping checksums but not `ids`."""
    return pack_pieces(tokenize_into_pieces(docs, bpe, capacity).drop("ids"), capacity)


def build_packed_sequences(
    docs: DataFrame, bpe: ByteBpe, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize and pack documents into training sequences with the `assemble_sequences` schema."""
    return assemble_sequences(
        pack_pieces(tokenize_into_pieces(docs, bpe, capacity), capacity)
    )


def _pack_shard(shard: pa.Table, capacity: int, max_sweeps: int) -> pa.Table:
    lengths = shard["length"].to_numpy()
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    bins = bin_exchange.pack_bins(lengths.tolist(), capacity, max_sweeps)

    slot_sizes, sequence_ids = arrays.flatten_lists(pa.array(bins))
    flat_offsets = arrays.lengths_to_offsets(slot_sizes)[:-1]
    offsets = (
        flat_offsets - flat_offsets[arrays.mark_run_starts(sequence_ids)][sequence_ids]
    )
    # Bin packing only tracks sizes, so match pieces to slots by sorting both by size.
    slot_order = np.argsort(slot_sizes, kind="stable")
    return pa.table(
        {
            "item": shard.sort_by([("length", "ascending"), ("item", "ascending")])[
                "item"
            ],
            "sequence_id": shard["shard"][0].as_py() << 32 | sequence_ids[slot_order],
            "offset": offsets[slot_order],
        }
    )
