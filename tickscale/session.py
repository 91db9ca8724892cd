"""Spark session creation and configuration."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import SparkSession

# One concurrent writer per topic lets a task skip sorting its messages by topic before writing.
# The streaming file sink reads this from the original session, not from the query's cloned one.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# Arrow batches of ticks sent to Python are already bounded by row count. This value disables
# Spark's per-row batch size check, which halves the transfer cost.
RECOMMENDED_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    **UNSORTED_WRITE_SETTINGS,
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str = "tickscale",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session with the recommended settings.

    Results never depend on the session's time zone or ANSI mode, so any other session works too.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    # In local mode, Spark's default of 200 state partitions makes every micro-batch very slow.
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, get_task_slots(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def built_once(func: Callable) -> Callable:
    """Cache a function's column expressions per application to avoid repeated JVM calls."""
    cached = cache(lambda _context, *args: func(*args))
    return wraps(func)(lambda *args: cached(SparkContext.getOrCreate(), *args))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
