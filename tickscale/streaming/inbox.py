"""Deliver any number of stored messages to a running query in `seq` order, in bounded chunks.

Spark's file source can limit a micro-batch only by whole files in modification time order, which
does not guarantee message order.
"""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tickscale.folders import Folder
from tickscale.session import get_task_slots
from tickscale.sources.tables import MESSAGE_COLUMNS, MESSAGE_SCHEMA

_MAX_FILES_PER_BATCH = 32
_MIN_FILE_MESSAGES = 2_000
_MESSAGE_OVERHEAD_BYTES = 32


class Inbox:
    """A private input folder for one query. Each chunk moved into it becomes a micro-batch.

    Place it next to the query's checkpoint, since both rely on atomic renames.
    """

    def __init__(self, folder: Folder):
        self._staged = folder / "staged"
        self._due = folder / "due"
        self._emptied: Folder | None = None

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Return the delivered messages as a stream. An inbox holds one topic, so `topic` is ignored."""
        self._due.create()
        # With a glob path, a processed chunk can safely be deleted while Spark is listing it.
        messages_df = spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            f"{self._due.path}/*"
        )
        return messages_df.withColumn("partition", lit(0))

    def deliver(
        self,
        messages_df: DataFrame,
        delivery_id: int,
        queries: Sequence[StreamingQuery],
        chunk_bytes: int,
        min_chunks: int = 1,
    ) -> None:
        """Process all messages with `queries`: this inbox's query, then any downstream queries.

        Retrying a delivery sends only its remaining chunks.
        """
        staging_dir = self._staged / f"delivery={delivery_id}"
        is_new = not staging_dir.exists()
        if is_new:
            attempt_dir = self._staged / f"attempt-{uuid.uuid4().hex}"
            chunked_df = _with_seq_range_partition(messages_df, chunk_bytes, min_chunks)
            chunked_df.write.partitionBy("portion").parquet(attempt_dir.path)
            attempt_dir.move_to(staging_dir)
        for chunk_id in staging_dir.numbered_children("portion"):
            input_dir = self._due / f"{delivery_id}-{chunk_id}"
            (staging_dir / f"portion={chunk_id}").move_to(input_dir)
            for query in queries:
                query.processAllAvailable()
            if is_new:
                input_dir.remove()
        # The empty staging folder is a completion marker until the next delivery confirms the commit.
        if self._emptied is not None:
            self._emptied.remove()
        self._emptied = staging_dir if is_new else None


def _with_seq_range_partition(
    messages_df: DataFrame, chunk_bytes: int, min_chunks: int
) -> DataFrame:
    """Range-partition messages by `seq` into numbered chunks. Large chunks span several partitions."""
    message_bytes = zeroifnull(octet_length("msg_value")) + _MESSAGE_OVERHEAD_BYTES
    message_count, total_bytes = messages_df.agg(
        count("*"), zeroifnull(F.sum(message_bytes))
    ).first()
    num_chunks = max(
        min_chunks, min(message_count, math.ceil(total_bytes / chunk_bytes))
    )
    max_files = min(get_task_slots(messages_df.sparkSession), _MAX_FILES_PER_BATCH)
    files_per_chunk = min(
        message_count // (num_chunks * _MIN_FILE_MESSAGES) + 1, max_files
    )
    # The second key avoids skew by spreading a heavily duplicated message across several files.
    return (
        messages_df.withColumn("copy_no", monotonically_increasing_id())
        .repartitionByRange(num_chunks * files_per_chunk, "seq", "copy_no")
        .select(
            *MESSAGE_COLUMNS,
            expr(f"spark_partition_id() div {files_per_chunk} AS portion"),
        )
    )
