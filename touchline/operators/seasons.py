"""Per-season aggregates and lookups. With one season per year, these stay small regardless of table size."""

import json
from collections.abc import Collection, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, from_json, lit


def with_season_summary(
    df: DataFrame, source: DataFrame, *aggregates: Column, how: str = "inner"
) -> DataFrame:
    """Compute ``aggregates`` per season in ``source`` and join them to ``df``.

    The summary has one row per season by construction, so it is always safe to broadcast.
    """
    return df.join(broadcast(source.groupBy("season").agg(*aggregates)), "season", how)


def list_seasons(df: DataFrame) -> list[str]:
    """Return the distinct seasons in ``df`` in ascending order."""
    return sorted(row["season"] for row in df.select("season").distinct().collect())


def filter_seasons(df: DataFrame, seasons: Collection[str] | None) -> DataFrame:
    """Filter ``df`` to the given seasons, or return it unchanged if ``seasons`` is None."""
    return df if seasons is None else df.filter(col("season").isin(sorted(seasons)))


def previous_seasons(df: DataFrame) -> dict[str, str]:
    """Map each season except the earliest to the preceding season in ``df``."""
    return {current: previous for previous, current in pairwise(list_seasons(df))}


def lookup_by_season(values: Mapping[str, object], data_type: str = "string") -> Column:
    """Look up the row's season in ``values`` and return the value as ``data_type``, or null if missing."""
    return from_json(lit(json.dumps(values)), f"map<string, {data_type}>")[
        col("season")
    ]
