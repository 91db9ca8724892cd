"""Persisted log of published trend states, with pruning of older daily partitions."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickscale.analytics.state_feed import get_trend_boundaries
from tickscale.folders import Folder
from tickscale.functions.clock import utc_date
from tickscale.sources.stored import SUPERSEDED_DIR, replace_output

_SCHEMA = """
    instrument string, scale double, seq bigint, log_time timestamp,
    direction int, prev_ext double, ext double, price double, log_day date
"""


class StateLog:
    """Decoded states in the plain Parquet table `folder/states`, partitioned by `log_day`.

    Pruning writes the new partitions to a staging directory, adds a `_READY` marker, and then swaps
    them in one at a time. An interrupted swap is completed on the next read or write.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        self._states, self._prunings = (
            self._folder / "states",
            self._folder / "_prunings",
        )
        self._own_days: set[str] = set()

    def store(self, states: DataFrame) -> None:
        """Overwrite the log with the given decoded states."""
        dated_states = states.withColumn("log_day", utc_date("log_time"))
        self._finish_prunings()
        replace_output(dated_states, self._folder.path, self._states.name, "log_day")
        self._own_days = set(_list_day_partitions(self._states))

    def read(self) -> DataFrame:
        """Return all stored states, including the `log_day` partition column."""
        self._finish_prunings()
        return self._folder.spark.read.schema(_SCHEMA).parquet(self._states.path)

    def prune(self) -> None:
        """Keep only the first and last state of each trend in all but the latest partition.

        Pruning is idempotent and preserves each series' latest state and all its reversals.
        Replaced files are deleted if this instance wrote them, otherwise moved to `_superseded`.
        """
        states = self.read()
        older_partitions = _list_day_partitions(self._states)[:-1]
        if not older_partitions:
            return
        staging_dir = self._prunings / uuid.uuid4().hex
        cutoff_date = lit(older_partitions[-1].partition("=")[2]).cast("date")
        pruned_states = get_trend_boundaries(states).where(
            col("log_day") <= cutoff_date
        )
        pruned_states.write.partitionBy("log_day").parquet(staging_dir.path)
        for partition in older_partitions:
            (staging_dir / partition).create()
        (staging_dir / "_READY").write_bytes(b"")
        self._finish_prunings()
        staging_dir.remove()

    def _finish_prunings(self) -> None:
        for name in self._prunings.child_names():
            staging_dir = self._prunings / name
            backup_dir = self._folder / f"{SUPERSEDED_DIR}/pruned-{name}"
            for partition in (
                _list_day_partitions(staging_dir)
                if (staging_dir / "_READY").exists()
                else ()
            ):
                if partition in self._own_days:
                    (self._states / partition).remove()
                elif (self._states / partition).exists():
                    backup_dir.create()
                    (self._states / partition).move_to(backup_dir / partition)
                (staging_dir / partition).move_to(self._states / partition)


def _list_day_partitions(table_dir: Folder) -> list[str]:
    """Return the names of a table's `log_day` partition directories, oldest first."""
    return sorted(
        name for name in table_dir.child_names() if name.startswith("log_day=")
    )
