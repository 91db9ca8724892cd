"""Filtering and quarantining of validated input rows.

A validated DataFrame holds every input row, its decoded columns and a `reason` column, which is
null for valid rows and contains the rejection reason for invalid ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    raise_error,
    when,
)

from tickscale.scratch import materialize
from tickscale.sources.stored import replace_output
from tickscale.sources.tables import MESSAGE_COLUMNS


def filter_valid(validated: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid rows. In strict mode, the first invalid row fails the job."""
    is_valid = col("reason").isNull()
    if strict:
        error_message = format_string("bad input at seq %d: %s", "seq", "reason")
        is_valid = when(is_valid, True).otherwise(raise_error(error_message))
    return validated.where(is_valid)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.where(col("reason").isNotNull())


def null_if_valid(col_name: str) -> Column:
    """Null out a column for valid rows, which no longer need their raw text."""
    return when(col("reason").isNotNull(), col(col_name)).alias(col_name)


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the distinct invalid messages, unchanged, with their rejection reason."""
    return filter_rejected(validated).select(*MESSAGE_COLUMNS, "reason").distinct()


def quarantine_invalid(
    validated: DataFrame, columns: Sequence[str], output_dir: str, strict: bool
) -> DataFrame:
    """Write invalid messages to `output_dir/rejected` and return `columns` of the valid ones.

    The validated messages are materialized first to avoid parsing them twice.
    """
    staged_cols = dict.fromkeys([*MESSAGE_COLUMNS, *columns, "reason"])
    staged = materialize(
        validated.withColumn("msg_value", null_if_valid("msg_value")).select(
            *staged_cols
        )
    )
    replace_output(get_rejected_messages(staged), output_dir, "rejected")
    return filter_valid(staged, strict).select(*columns)


def count_by_verdict(validated: DataFrame, key_col: str) -> DataFrame:
    """Count distinct and duplicate rows per `verdict`, which is `good` or a rejection reason."""
    verdict = coalesce("reason", lit("good")).alias("verdict")
    row_counts = validated.groupBy(verdict, key_col, "seq").count()
    return row_counts.groupBy("verdict").agg(
        count("*").alias("distinct_rows"), expr("sum(count - 1) AS repeated_rows")
    )
