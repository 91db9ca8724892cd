"""Strict parsing of JSON messages."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    substring_index,
    when,
)

from tickscale.functions.planning import prevent_inlining

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The field name is random so that a message cannot spoof the end sentinel.
_END_SENTINEL_FIELD = f"end_{secrets.token_hex(8)}"


def is_well_formed(text: Column | str) -> Column:
    """Check JSON syntax at every depth, since parsing with a schema misses nested array errors."""
    return json_array_length(concat(lit("["), text, lit("]"))).isNotNull()


def with_json_object(
    df: DataFrame, output_col: str, text: Column | str, schema_ddl: str
) -> DataFrame:
    """Parse `text` into the struct column `output_col`, with the fields in `schema_ddl`.

    The struct is null unless the entire text is a single JSON object. A missing, malformed or
    wrongly typed field is null without affecting the other fields.
    """
    # Spark's parser stops after the first value, so append a sentinel to detect trailing content.
    wrapped_json = concat(lit("["), text, lit(f',{{"{_END_SENTINEL_FIELD}":true}}]'))
    schema = f"array<struct<{schema_ddl}, {_END_SENTINEL_FIELD} boolean>>"
    parsed_df = df.withColumn(
        output_col,
        prevent_inlining(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
    )
    is_valid = (array_size(output_col) == 2) & get(output_col, 1)[_END_SENTINEL_FIELD]
    return parsed_df.withColumn(
        output_col, prevent_inlining(when(is_valid, get(output_col, 0)))
    )


def extract_flat_json_number(json_col: str, field: str, dtype: str) -> Column:
    """Extract a numeric field from a flat, well-formed JSON object.

    Substring extraction is tried first because it is much cheaper than parsing. The JSON parser
    is used only as a fallback.
    """
    suffix = substring_index(json_col, f'"{field}":', -1)
    number_text = substring_index(substring_index(suffix, ",", 1), "}", 1)
    return coalesce(
        number_text.try_cast(dtype), from_json(json_col, f"{field} {dtype}")[field]
    )
