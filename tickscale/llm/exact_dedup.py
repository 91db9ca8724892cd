"""Sort-based exact deduplication that compares full texts rather than relying on hash equality.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort makes equal
texts adjacent, and each is compared in full with the previous one. The partition key includes the
row key, so a large duplicate group can span multiple partitions. The runs at both boundaries of
each partition are then compared, also in full, to merge such groups.
"""

from collections.abc import Callable, Iterable
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    replace,
    sha2,
    struct,
    substring,
)
from pyspark.sql.types import StructType

from tickscale.llm.arrays import WHITESPACE
from tickscale.llm.documents import (
    Batches,
    Columns,
    map_partitions,
    row_key,
    select_rows_by_key,
    slice_batches,
    sanitized_text,
)
from tickscale.scratch import materialize

# Range partition keys use a text prefix of this length plus a digest, to keep the sample small.
SPLITTER_BYTES = 64

Normaliser = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, line breaks and form feeds from `text`."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE.decode(), text)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_whitespace,
    prefer_longest: bool = False,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised `text_sha256` per row.

    Among rows with the same normalised text, exactly one is kept: the one with the smallest id,
    nulls last. With `prefer_longest`, rows with the most code points in the original text take
    priority. Null and empty texts form one group. Identical rows are each counted, but at most
    one is kept. Other columns are ignored, and empty input returns no rows.
    """
    return _rank_duplicates(docs, normalise, prefer_longest).select(
        "place.row_key.doc_id",
        col("best.row_key.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_whitespace,
    prefer_longest: bool = False,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all original columns."""
    kept_rows = _rank_duplicates(docs, normalise, prefer_longest).where("kept")
    return select_rows_by_key(docs, kept_rows.select("place.row_key"))


def _rank_duplicates(
    docs: DataFrame, normalise: Normaliser, prefer_longest: bool
) -> DataFrame:
    """Return each row's ranking key (`place`) and the minimum key in its duplicate group (`best`)."""
    sorted_runs = materialize(_build_sorted_runs(docs, normalise, prefer_longest))
    members = sorted_runs.where("border IS NULL")
    boundaries = sorted_runs.where("border IS NOT NULL").select("run", "border")
    merged_runs = boundaries.join(
        boundaries.groupBy("border").agg(F.min("run").alias("group")), "border"
    )

    run_stats = (
        members.groupBy("run")
        .agg(count("*").alias("size"), F.min("place").alias("best"))
        .join(merged_runs.select("run", "group"), "run", "left")
        .withColumn("group", coalesce("group", "run"))
    )
    # A group has at most one run per range partition, so the window stays small for any group size.
    group_stats = run_stats.selectExpr(
        "run",
        "sum(size) OVER (PARTITION BY group) AS group_size",
        "min(struct(best, run)) OVER (PARTITION BY group) AS winner",
    )
    return members.join(group_stats, "run").selectExpr(
        "place",
        "winner.best",
        "group_size",
        "leads AND run = winner.run AS kept",
        "text_sha256",
    )


def _build_sorted_runs(
    docs: DataFrame, normalise: Normaliser, prefer_longest: bool
) -> DataFrame:
    rank = -length(sanitized_text()) if prefer_longest else lit(0)
    normalised = docs.select(
        struct(rank.alias("rank"), row_key()).alias("place"),
        normalise(sanitized_text()).cast("binary").alias("content"),
    ).withColumn("text_sha256", sha2("content", 256))
    prefix = substring("content", 1, SPLITTER_BYTES)
    partitioned = normalised.repartitionByRange(prefix, "text_sha256", "place")
    schema = StructType.fromDDL(
        "run long, leads boolean, border binary, text_sha256 string"
    )
    schema.add("place", normalised.schema["place"].dataType.toNullable())
    return map_partitions(
        partitioned.sortWithinPartitions("content", "place"), _number_runs, schema
    )


def _number_runs(batches: Batches) -> Iterable[Columns]:
    """Assign an id to each run of equal texts, then emit the texts at the partition boundaries."""
    run_id = TaskContext.get().partitionId() << 36
    previous = min_entry = max_entry = None
    for batch in slice_batches(batches, "content"):
        run_ids, is_run_start = [], []
        for content, digest in zip(
            batch["content"].to_pylist(), batch["text_sha256"].to_pylist()
        ):
            is_run_start.append(content != previous)
            if is_run_start[-1]:
                run_id, previous = run_id + 1, content
                entry = (content[:SPLITTER_BYTES], digest, run_id, content)
                min_entry = min(min_entry or entry, entry)
                max_entry = max(max_entry or entry, entry)
            run_ids.append(run_id)
        yield [
            run_ids,
            is_run_start,
            pa.nulls(len(batch)),
            batch["text_sha256"],
            batch["place"],
        ]
    for _, _, run_id, content in {min_entry, max_entry} - {None}:
        yield [[run_id], [None], [content], [None], [None]]
