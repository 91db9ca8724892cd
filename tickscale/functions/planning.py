"""Workarounds for the Catalyst optimizer."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Catalyst inlines an ordinary projection into each filter that references it, but does not push
    such a filter down through a generator.
    """
    return explode_outer(array(expression))
