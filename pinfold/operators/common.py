"""DataFrame and Column helpers shared across operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the ``order_cols`` and ``value_cols`` of the latest row per key, ordered by ``order_cols``.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    latest_row = F.max(F.struct(*order_cols, *value_cols)).alias("_winner")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*")


def first_match(otherwise: str | Column | None = None, /, **cases: Column) -> Column:
    """Return the name of the first case whose condition is true, falling back to ``otherwise``."""
    case_expr = F
    for name, condition in cases.items():
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def explode_matches(**cases: Column) -> Column:
    """Emit one row with the name of each case whose condition is true."""
    return F.explode(
        F.array_compact(
            F.array(*(F.when(condition, name) for name, condition in cases.items()))
        )
    )
