"""Shared streaming job infrastructure: subscriptions, checkpoints and query lifecycle."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickscale.folders import Folder
from tickscale.scratch import get_shared_folder
from tickscale.session import session_settings
from tickscale.sources.stored import KeyedTable
from tickscale.sources.topics import FolderTopics, get_last_committed_batch_id
from tickscale.streaming.inbox import Inbox
from tickscale.streaming.settings import StreamSettings

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Subscription:
    """A named job's stream of `messages` from a single topic, along with its checkpoint folder.

    Folder topics with a batch size limit are read through an `inbox`, which orders the messages.
    """

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, name: str, topic: str
    ):
        self.spark = spark
        self.settings = settings
        self.topic = topic
        self.query_name = f"{settings.application_id}-{name}"
        checkpoint_root = (
            settings.checkpoint_dir
            or f"{get_shared_folder(spark)}/tickscale/applications"
        )
        self.progress = Folder(spark, checkpoint_root) / settings.application_id / name
        source = settings.source
        has_batch_limit = (
            isinstance(source, FolderTopics) and source.max_batch_bytes is not None
        )
        self.inbox = Inbox(self.progress / "inbox") if has_batch_limit else None
        self.messages = (self.inbox or source).subscribe(spark, topic)

    def start_intake(self, main_query: StreamingQuery, **trigger) -> StreamingQuery:
        """Start the query that reads all new topic files and delivers them to the inbox."""
        source = self.settings.source

        def deliver_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.inbox.deliver(batch_df, batch_id, [main_query], source.max_batch_bytes)

        writer = source.subscribe(self.spark, self.topic).writeStream.foreachBatch(
            deliver_batch
        )
        return self.start(writer, "intake", **trigger)

    def start(self, writer: DataStreamWriter, role: str, **trigger) -> StreamingQuery:
        """Start one of the job's queries from its checkpoint."""
        writer = writer.option("checkpointLocation", (self.progress / role).path)
        return writer.trigger(**trigger).start(queryName=f"{self.query_name}-{role}")


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, consisting of a subscription and an output writer.

    `result()` reads the output written so far. `last_written()` returns the last committed batch
    ID, or -1 if there is none. The sink treats batches up to that ID as replays and skips them.
    """

    subscription: Subscription
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    last_written: Callable[[], int]
    spark_settings: dict[str, str] = field(default_factory=dict)

    def with_view(self, transform: Callable[[DataFrame], DataFrame]) -> "StreamJob":
        """Return a copy of the job whose `result()` applies `transform` to the stored rows."""
        return replace(self, result=lambda: transform(self.result()))

    def with_state_on_disk(self) -> "StreamJob":
        """Return a copy of the job that uses the RocksDB state store, for unbounded state."""
        return replace(self, spark_settings=_ROCKSDB_STATE_STORE_CONF)

    def start(self) -> list[StreamingQuery]:
        """Start the job's queries in the background and return them, upstream first."""
        interval = f"{self.subscription.settings.commit_interval_ms} milliseconds"
        main_query = self._start_main(processingTime=interval)
        if self.subscription.inbox is None:
            return [main_query]
        with ExitStack() as on_failure:
            on_failure.callback(main_query.stop)
            intake_query = self.subscription.start_intake(
                main_query, processingTime=interval
            )
            on_failure.pop_all()
        return [intake_query, main_query]

    def run(self) -> None:
        """Run until one of the queries is stopped or fails."""
        with _stop_queries_on_exit(*self.start()) as queries:
            while not any(query.awaitTermination(timeout=1) for query in queries):
                continue

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        if self.subscription.inbox is None:
            with _stop_queries_on_exit(self._start_main(availableNow=True)) as (
                main_query,
            ):
                main_query.awaitTermination()
            return
        with self.waiting() as main_query:
            with _stop_queries_on_exit(
                self.subscription.start_intake(main_query, availableNow=True)
            ) as (intake_query,):
                intake_query.awaitTermination()

    @contextmanager
    def waiting(self) -> Iterator[StreamingQuery]:
        """Run only the main query within the block, processing inbox input as soon as it arrives."""
        with _stop_queries_on_exit(self._start_main(processingTime="0 seconds")) as (
            main_query,
        ):
            yield main_query
            main_query.processAllAvailable()

    def _start_main(self, **trigger) -> StreamingQuery:
        subscription = self.subscription
        self._check_progress()
        # A query copies the session configuration at startup, so the overrides can be temporary.
        query_conf = {**self.spark_settings, **subscription.settings.spark_settings}
        with session_settings(subscription.spark, query_conf):
            return subscription.start(self.writer, "main", **trigger)

    def _check_progress(self) -> None:
        """Raise if starting from this checkpoint would skip output or miss existing state."""
        checkpoint_dir = self.subscription.progress
        num_splits = self.subscription.settings.key_splits
        if self.last_written() > (checkpoint_dir / "main/offsets").last_batch():
            raise ValueError(
                f"the output is already in use, by a job that did not save to {checkpoint_dir.path}: "
                "give the earlier application id and checkpoint folder, or a new output"
            )
        if (saved_splits := checkpoint_dir.numbered_children("key_splits")) not in (
            [],
            [num_splits],
        ):
            raise ValueError(
                f"the state in {checkpoint_dir.path} was saved with key_splits={saved_splits[0]}"
            )
        (checkpoint_dir / f"key_splits={num_splits}").create()


@contextmanager
def _stop_queries_on_exit(
    *queries: StreamingQuery,
) -> Iterator[tuple[StreamingQuery, ...]]:
    """Stop the queries on exit. On failure, prefer the last query's error as the root cause."""
    try:
        yield queries
    except StreamingQueryException as exc:
        raise queries[-1].exception() or exc from None
    finally:
        for query in reversed(queries):
            query.stop()


def create_append_job(
    subscription: Subscription, df: DataFrame, folder: str, *partition_by: str
) -> StreamJob:
    """Create a job that appends a stream to a Parquet folder with exactly-once semantics."""
    spark = subscription.spark
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", folder)
    )
    reader = spark.read.schema(df.schema)
    return StreamJob(
        subscription,
        writer,
        result=lambda: reader.parquet(folder),
        last_written=lambda: get_last_committed_batch_id(spark, folder),
    )


def create_upsert_job(
    subscription: Subscription,
    df: DataFrame,
    table: KeyedTable,
    output_mode: str = "append",
) -> StreamJob:
    """Create a job that idempotently upserts each micro-batch into a table.

    Replays are detected by batch ID, so a table must be written by only one application ID.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    def read_result() -> DataFrame:
        if table.exists():
            return table.read()
        return table.folded(subscription.spark.createDataFrame([], df.schema))

    writer = df.writeStream.outputMode(output_mode).foreachBatch(upsert_batch)
    return StreamJob(subscription, writer, read_result, table.last_batch)
