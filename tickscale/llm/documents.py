"""Helpers for reading document tables and applying vectorized functions in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickscale.llm.arrays import mark_run_starts

# Target bytes of text per batch slice. A slice can exceed this by at most one document.
SLICE_BYTES = 2**20

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: `doc_id` and `quality` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def doc_id() -> Column:
    """Return `doc_id` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key() -> Column:
    """Build a join key that handles null and duplicate ids. It sorts by id, nulls last."""
    is_null_id = col("doc_id").isNull().alias("unnamed")
    return struct(is_null_id, doc_id(), xxhash64("text").alias("text_hash")).alias(
        "row_key"
    )


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row of `docs` for each `row_key` in `keys`.

    Rows are deduplicated map-side before the single shuffle, so duplicates cannot skew a task.
    """
    deduplicated = docs.select(row_key(), struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    return deduplicated.join(keys.select("row_key"), "row_key", "left_semi").select(
        "row.*"
    )


def sample_by_hash(df: DataFrame, size: int, hash_col: Column) -> DataFrame:
    """Sample up to `size` rows with the smallest `hash_col`, which must be uniformly distributed.

    Rows unlikely to qualify are filtered out first, so the final top-k step has a small input
    regardless of the partition count.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.where(hash_col / 2.0**64 + 0.5 <= fraction).orderBy(hash_col).limit(size)


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into non-empty slices that each hold about `size` bytes of `column`."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(end_offsets // size)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Batches, num_keys: int
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Group a sorted partition by its first `num_keys` columns, yielding (key, value tuples)."""
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in zip(
            *(column.to_pylist() for column in batch.slice(start, 256).columns)
        )
    )
    for key, group in groupby(rows, key=lambda row: row[:num_keys]):
        yield key, (row[num_keys:] for row in group)


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields lists of columns in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_array(column, dtype: pa.DataType) -> pa.Array:
        return (
            column.cast(dtype)
            if isinstance(column, pa.Array)
            else pa.array(column, dtype)
        )

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                list(map(to_arrow_array, columns, arrow_schema.types)),
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    key: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each document's `key` (default `doc_id`) and the columns `func` computes from its text."""
    keyed_texts = docs.select(doc_id() if key is None else key, sanitized_text())

    def process_partition(batches: Batches) -> Iterable[Columns]:
        for batch in slice_batches(batches, size=slice_bytes):
            yield [batch.column(0), *func(batch["text"])]

    return map_partitions(
        keyed_texts,
        process_partition,
        StructType([keyed_texts.schema[0], *StructType.fromDDL(schema)]),
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group through `func` as tuples, which is cheaper than Arrow for tiny groups."""

    def process_partition(batches: Batches) -> Iterable[Columns]:
        groups = iter_sorted_groups(batches, len(keys))
        results = (result for key, group in groups for result in func(key, group))
        while chunk := list(islice(results, 4096)):
            yield list(zip(*chunk))

    keys_first = df.select(*keys, *df.drop(*keys).columns)
    return map_partitions(
        keys_first.repartition(*keys).sortWithinPartitions(*keys),
        process_partition,
        schema,
    )
