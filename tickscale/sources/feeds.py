"""Encoding, decoding and validation of the keyed JSON messages in the two published feeds."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, when

from tickscale.functions.json import extract_flat_json_number, with_json_object
from tickscale.functions.prices import is_finite_positive
from tickscale.functions.series import (
    parse_key_instrument,
    key_matches_scale,
    series_key,
)
from tickscale.operators.timeline import Timeline
from tickscale.session import built_once
from tickscale.sources.screening import filter_valid
from tickscale.sources.tables import ensure_min_partitions

SERIES_KEY_COLUMNS = ("instrument", "scale")


@dataclass(frozen=True, eq=False)
class Feed:
    """A message format with `scale`, `direction` and price fields, keyed by series.

    `prices` maps each price column to its JSON field name.
    """

    name: str
    prices: dict[str, str]

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns of a decoded message."""
        return (*SERIES_KEY_COLUMNS, "seq", "log_time", "direction", *self.prices)

    @property
    def json_fields(self) -> str:
        """The DDL schema of the JSON payload."""
        price_fields = ", ".join(f"{field} double" for field in self.prices.values())
        return f"scale double, direction int, {price_fields}"

    def message_value(
        self, omit: str | None = None, source: Column | None = None
    ) -> Column:
        """Serialize this feed's payload columns to JSON, optionally omitting one price.

        If `source` is given, values are read from that struct instead of top-level columns.
        """
        get_col = col if source is None else source.getField
        fields = {"scale": "scale", "direction": "direction", **self.prices}
        json_cols = [
            get_col(name).alias(field) for name, field in fields.items() if name != omit
        ]
        return to_json(struct(*json_cols))

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode rows with this feed's columns as messages."""
        return df.select(
            "seq",
            series_key(col("instrument"), col("scale")).alias("msg_key"),
            self.message_value().alias("msg_value"),
            "log_time",
        )

    def contents(self, messages: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Parse well-formed messages into `series_key`, `seq`, `passthrough_cols` and values."""
        return messages.select(
            col("msg_key").alias("series_key"),
            "seq",
            *passthrough_cols,
            extract_flat_json_number("msg_value", "scale", "double").alias("scale"),
            extract_flat_json_number("msg_value", "direction", "int").alias(
                "direction"
            ),
            *(
                extract_flat_json_number("msg_value", field, "double").alias(name)
                for name, field in self.prices.items()
            ),
        )

    def screen(self, messages: DataFrame) -> DataFrame:
        """Add decoded columns and a rejection `reason`: `not_json`, `bad_fields` or `bad_key`."""
        parsed = with_json_object(
            ensure_min_partitions(messages), "payload", "msg_value", self.json_fields
        )
        return parsed.withColumns(self._screening_columns()).drop("payload")

    @built_once
    def _screening_columns(self) -> dict[str, Column]:
        fields = {"scale": "scale", **self.prices}
        key, payload = col("msg_key"), col("payload")
        has_valid_fields = reduce(
            and_,
            (is_finite_positive(payload[field]) for field in fields.values()),
            payload.direction.isNotNull() & payload.direction.isin(1, -1),
        )
        reason = (
            when(payload.isNull(), "not_json")
            .when(~has_valid_fields, "bad_fields")
            .when(key.isNull() | ~key_matches_scale(key, payload.scale), "bad_key")
        )
        return {
            "instrument": parse_key_instrument(key),
            "direction": payload.direction,
            **{column: payload[field] for column, field in fields.items()},
            "reason": reason,
        }

    def valid(self, messages: DataFrame, strict: bool = False) -> DataFrame:
        """Return valid messages as typed rows, without deduplicating."""
        return filter_valid(self.screen(messages), strict).select(*self.columns)

    def decode(self, messages: DataFrame, strict: bool = False) -> DataFrame:
        """Return valid messages as deduplicated, typed rows."""
        return self.valid(messages, strict).distinct()

    def timeline(
        self, messages: DataFrame, order: tuple[str, ...] = ("seq",)
    ) -> Timeline:
        """Build a per-series timeline of valid, deduplicated messages.

        Series are identified by `msg_key`. Spark normalizes doubles such as `scale` when they are
        used as window partition keys, which would cause a second shuffle.
        """
        valid_df = filter_valid(self.screen(messages)).select("msg_key", *self.columns)
        return Timeline.cut(
            valid_df, ["msg_key"], order, sized_by=messages, costly=True
        ).distinct()


# The JSON field names that consumers of the two feeds expect.
OVERSHOOT_FEED = Feed(
    "overshoot", {"prev_ext": "prevExt", "ext": "ext", "price": "price"}
)
DCHANGE_FEED = Feed("dchange", {"prev_ext": "prevExt"})
