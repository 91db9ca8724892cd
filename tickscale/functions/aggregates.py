"""Short forms for lists of aggregates and other named columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, max_by


def sql_columns(**formulas: str) -> list[Column]:
    """One column per SQL expression, named by its keyword."""
    return [expr(f"{formula} AS {name}") for name, formula in formulas.items()]


def latest_by(order: Column | str, *names: str) -> list[Column]:
    """The named columns of the row with the greatest `order`, which must identify one row.

    One aggregate per column, not one over a struct, keeps numeric rows in a hash aggregation.
    """
    return [max_by(name, order).alias(name) for name in names]


def direction_counts() -> list[Column]:
    """The aggregates `upturns` and `downturns`: how many rows have `direction` 1 and -1."""
    return sql_columns(
        upturns="count_if(direction = 1)", downturns="count_if(direction = -1)"
    )
