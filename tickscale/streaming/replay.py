"""Replay a stored message log through a streaming job, for reprocessing or testing."""

from collections.abc import Sequence
from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tickscale.folders import Folder
from tickscale.scratch import new_scratch_path
from tickscale.session import (
    SHUFFLE_PARTITIONS_SETTING,
    UNSORTED_WRITE_SETTINGS,
    session_settings,
    get_task_slots,
)
from tickscale.sources.topics import MAX_BATCH_BYTES
from tickscale.streaming.inbox import Inbox
from tickscale.streaming.jobs import StreamJob
from tickscale.streaming.settings import StreamSettings

# A hot key with a third of the rows is split until each part fits one core, up to one split per
# default scale.
_MAX_KEY_SPLITS = 25


class ReplaySource:
    """An isolated source for stored logs. Offsets and state persist until the application exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        self._folder.create()
        self._folder.remove_at_exit()
        self._inbox = Inbox(self._folder / "inbox")
        self._deliveries = count()

    def settings(self, **options) -> StreamSettings:
        """Build settings for a job that reads this source. All such jobs share an application ID."""
        # Replay state is short-lived, so size it for the available cores and skip checksums.
        task_slots = get_task_slots(self.spark)
        spark_settings = {
            SHUFFLE_PARTITIONS_SETTING: str(task_slots),
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        }
        return StreamSettings(
            source=self._inbox,
            application_id=self._folder.name,
            checkpoint_dir=(self._folder / "checkpoints").path,
            key_splits=min(task_slots // 3 + 1, _MAX_KEY_SPLITS),
            spark_settings=spark_settings,
            **options,
        )

    def play(
        self,
        log_df: DataFrame,
        job: StreamJob,
        min_batches: int,
        followers: Sequence[StreamJob] = (),
    ) -> DataFrame:
        """Start a job, replay a log in micro-batches of consecutive `seq`, and return the result.

        `followers` are downstream jobs. They catch up after each batch to avoid a backlog.
        """
        with session_settings(
            self.spark, UNSORTED_WRITE_SETTINGS
        ), ExitStack() as stack:
            queries = [
                stack.enter_context(stream_job.waiting())
                for stream_job in (job, *followers)
            ]
            self._inbox.deliver(
                log_df, next(self._deliveries), queries, MAX_BATCH_BYTES, min_batches
            )
        return job.result()
