"""Deterministic deduplication: keep one row per key according to an explicit ordering.

Every strategy reduces each key to one row per input partition before the shuffle. However many
duplicates a key has, its reducer therefore receives at most one row per upstream task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

_FIXED_WIDTH_TYPES = {"bigint", "int", "double", "boolean", "timestamp", "date"}
_MAX_HASHED_COLUMNS = 14


def has_unique_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    return df.groupBy(*keys).count().filter("count > 1").isEmpty()


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def descending_order(columns: Sequence[str]) -> list[Column]:
    return [desc(name) for name in columns]


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key."""
    return keep_first(df, keys, descending_order(order_by))


def keep_first_ingested(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the lowest ``sequence_col`` for each key. Tied rows must be exact duplicates."""
    return (
        _deduplicate_by_aggregate(df, keys, "min_by", sequence_col)
        if _is_narrow(df, keys)
        else keep_first(df, keys, [sequence_col])
    )


def keep_last_gameweek(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest gameweek per key. Gameweeks must be non-null and tied rows exact duplicates."""
    return (
        _deduplicate_by_aggregate(df, keys, "max_by", "gameweek")
        if _is_narrow(df, keys)
        else keep_latest(df, keys, ["gameweek"])
    )


def _is_narrow(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the non-key columns are few and fixed-width, so a hash aggregate can avoid a sort.

    The aggregation buffer holds the ordering value once per column, so wide rows are cheaper to sort.
    """
    value_types = [dtype for name, dtype in df.dtypes if name not in keys]
    return len(value_types) <= _MAX_HASHED_COLUMNS and _FIXED_WIDTH_TYPES.issuperset(
        value_types
    )


def _deduplicate_by_aggregate(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_col: str
) -> DataFrame:
    agg_exprs = [
        expr(f"{agg_func}(`{name}`, `{order_col}`) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)
