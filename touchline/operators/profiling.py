"""Profiling statistics for tables and model inputs, each computed in a single pass with map-side aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from touchline.functions.values import is_missing_sql
from touchline.operators.facts import filter_played
from touchline.operators.team_form import appearances
from touchline.operators.training import LABEL

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def _aggregate_and_unpivot(
    df: DataFrame, keys: Sequence[str], select_lists: Sequence[str]
) -> DataFrame:
    """Aggregate once per key and return a separate row for each SQL select list in ``select_lists``."""
    structs = ", ".join(f"struct({select_list})" for select_list in select_lists)
    return (
        df.groupBy(*keys)
        .agg(expr(f"array({structs}) AS summaries"))
        .select(*keys, inline("summaries"))
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's data type and missing count per season, with the table's row and column counts."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name != "season"}
    select_lists = [
        f"'{name}' AS column_name, '{dtype}' AS data_type, count(*) AS num_rows, "
        f"{len(dtypes)}L AS num_columns, count_if({is_missing_sql(name, dtype)}) AS num_missing"
        for name, dtype in dtypes.items()
    ]
    return _aggregate_and_unpivot(df, ["season"], select_lists).select(
        lit(table_name).alias("table_name"), "*"
    )


def stat_quantiles(facts: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Compute approximate quantiles of each stat over appearances, per season and position."""
    probabilities = ", ".join(f"{probability}D" for probability in QUANTILES.values())
    select_lists = [
        f"'{stat}' AS stat, count({stat}) AS num_values, "
        f"percentile_approx(double({stat}), array({probabilities}), {_QUANTILE_ACCURACY}) AS quantiles"
        for stat in stats
    ]
    return (
        _aggregate_and_unpivot(
            appearances(facts).filter("element_type IS NOT NULL"),
            ["season", "element_type"],
            select_lists,
        )
        .filter("num_values > 0")
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def estimate_active_players(histories: DataFrame, lookback: int = 5) -> DataFrame:
    """Estimate distinct players who appeared per gameweek, over the last ``lookback`` gameweeks and season to date.

    One HyperLogLog sketch is built per gameweek and merged for longer periods, so no player IDs are shuffled.
    """
    weekly = (
        appearances(filter_played(histories))
        .groupBy("season", "gameweek")
        .agg(
            count("*").alias("num_rows"),
            hll_sketch_agg("player_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    season_window = Window.partitionBy("season").orderBy("gameweek")
    merged_sketch = hll_union_agg("sketch")
    sketches = {
        "players_week": col("sketch"),
        f"players_last_{lookback}": merged_sketch.over(
            season_window.rangeBetween(1 - lookback, 0)
        ),
        "players_to_date": merged_sketch.over(season_window),
    }
    return weekly.withColumns(
        {name: hll_sketch_estimate(sketch) for name, sketch in sketches.items()}
    ).drop("sketch")


def label_correlations(
    df: DataFrame, features: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute each feature's Pearson correlation with the label over non-null pairs, per season and position."""
    pairs = df.filter("element_type IS NOT NULL").unpivot(
        ["season", "element_type", label], features, "feature", "x"
    )
    x = f"if({label} IS NULL, NULL, x)"
    y = f"if(x IS NULL, NULL, {label})"
    pearson = f"try_divide(covar_pop(x, {label}), stddev_pop({x}) * stddev_pop({y}))"
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return pairs.groupBy("season", "element_type", "feature").agg(
        expr(f"count({x}) AS num_pairs"),
        expr(
            f"if({has_variance}, greatest(-1D, least(1D, {pearson})), NULL) AS correlation"
        ),
    )


def compute_feature_drift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's null count, mean and stddev per split, and its mean shift from train in train stddevs."""
    feature_stats = (
        df.unpivot(["season", "set"], features, "feature", "x")
        .groupBy("season", "set", "feature")
        .agg(
            count("*").alias("num_rows"),
            expr("count_if(x IS NULL) AS num_missing"),
            avg("x").alias("mean_value"),
            expr("if(min(x) = max(x), 0D, stddev_pop(x)) AS std_value"),
        )
    )
    train_stat_sql = (
        "max(if(set = 'train', {}, NULL)) OVER (PARTITION BY season, feature)".format
    )
    shift = f"try_divide(mean_value - {train_stat_sql('mean_value')}, {train_stat_sql('std_value')})"
    return feature_stats.withColumn("shift", expr(shift))
