"""Schemas and readers for the input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickscale.scales import MAX_SCALES, validate_scales
from tickscale.session import get_task_slots

TICK_SCHEMA = "seq bigint, instrument string, ts timestamp, bid double, ask double"
MESSAGE_SCHEMA = "seq bigint, msg_key string, msg_value string, log_time timestamp"
MESSAGE_COLUMNS = ("seq", "msg_key", "msg_value", "log_time")
PAIR_SCHEMA = (
    "instrument string, base_currency string, quote_currency string, pip_size double"
)


@dataclass(frozen=True)
class MarketData:
    """Reads input tables from `folder`, each stored as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def ticks(self) -> DataFrame:
        """Read the archive of decoded quotes, without validation."""
        return self._read("ticks", TICK_SCHEMA)

    def pricing(self) -> DataFrame:
        """Read the log of raw JSON quotes, keyed by instrument."""
        return self._read("pricing", MESSAGE_SCHEMA)

    def overshoot_feed(self) -> DataFrame:
        """Read the log of published trend states, keyed by series."""
        return self._read("overshoot_feed", MESSAGE_SCHEMA)

    def dchange_feed(self) -> DataFrame:
        """Read the log of published directional changes, keyed by series."""
        return self._read("dchange_feed", MESSAGE_SCHEMA)

    def paired_overshoot_feed(self) -> DataFrame:
        """Read the published trend states for the days covered by both logs."""
        return self._read("paired_overshoot_feed", MESSAGE_SCHEMA)

    def paired_dchange_feed(self) -> DataFrame:
        """Read the published directional changes for the days covered by both logs."""
        return self._read("paired_dchange_feed", MESSAGE_SCHEMA)

    def currency_pairs(self) -> DataFrame:
        """Read the catalog of listed currency pairs."""
        return self._read("currency_pairs", PAIR_SCHEMA)

    def scales(self) -> tuple[float, ...]:
        """Read the thresholds, largest first. Raises rather than truncating above `MAX_SCALES`."""
        rows = self._read("scales", "scale double").take(MAX_SCALES + 1)
        return validate_scales(row.scale for row in rows)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def ensure_min_partitions(messages: DataFrame) -> DataFrame:
    """Repartition batch input if it has too few partitions to use every core for parsing."""
    task_slots = get_task_slots(messages.sparkSession)
    if messages.isStreaming or messages.rdd.getNumPartitions() >= task_slots:
        return messages
    return messages.repartition(task_slots)


def get_seq_range(df: DataFrame) -> tuple[int, int]:
    """Return the minimum and maximum `seq`, or (0, 0) if the DataFrame is empty."""
    min_seq, max_seq = df.selectExpr("min(seq)", "max(seq)").first()
    return min_seq or 0, max_seq or 0
