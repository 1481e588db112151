"""Null-safe count expressions that default to zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(column: str) -> Column:
    """Replace nulls, such as those from an outer join, with 0 and preserve the column name."""
    return F.expr(f"coalesce({column}, 0) as {column}")


def weighted_count(weight: str, condition: Column | None = None) -> Column:
    """Sum ``weight`` over rows matching the optional condition, returning 0 if there are none."""
    row_weight = (
        F.col(weight) if condition is None else F.when(condition, F.col(weight))
    )
    return F.coalesce(F.sum(row_weight), F.lit(0))
