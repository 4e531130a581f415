"""Build the training table: pre-match features, labels and a time-based train/test split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from touchline.operators import team_form
from touchline.operators.player_form import (
    MATCH_ORDER,
    shift_to_next_gameweek,
    form_column,
    form_columns,
    with_lagged_form,
    with_weighted_label,
)
from touchline.operators.seasons import with_season_summary
from touchline.schemas import CATEGORICAL_COLUMNS, FACT_ID, STANDARD_STATS
from touchline.scratch import materialize

DEFAULT_WINDOW = 1
DEFAULT_TRAIN_SHARE = 0.8

LABEL = "total_points"
# Supported training targets: the current match's points and two forward-looking labels.
CURRENT_POINTS = "total_points_current"
LABEL_HORIZON = 5
LONG_RANGE_LABELS = (f"total_points_next_{LABEL_HORIZON}", "total_points_weighted")

TRAINING_INPUTS = [*CATEGORICAL_COLUMNS, "minutes", *STANDARD_STATS]


def numeric_features(window: int = DEFAULT_WINDOW) -> list[str]:
    return [*form_columns(window), *team_form.TEAM_FEATURES]


def assign_split(last_gameweek: Column, window: int, train_share: float) -> Column:
    """Assign ``cold_start`` up to gameweek ``window``, ``train`` up to the ``train_share`` cutoff, then ``test``."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"The train share lies between 0 and 1, not at {train_share}")
    gameweek = col("gameweek")
    cutoff = last_gameweek * float(train_share)
    return (
        when(gameweek <= window, "cold_start")
        .when(gameweek <= cutoff, "train")
        .when(gameweek > cutoff, "test")
    )


def with_split(
    df: DataFrame,
    source: DataFrame,
    window: int = DEFAULT_WINDOW,
    train_share: float = DEFAULT_TRAIN_SHARE,
) -> DataFrame:
    """Add the ``set`` column, splitting each season at ``train_share`` of its maximum gameweek in ``source``."""
    df = with_season_summary(df, source, F.max("gameweek").alias("last_gameweek"))
    return df.withColumn(
        "set", assign_split(col("last_gameweek"), window, train_share)
    ).drop("last_gameweek")


def build_training_table(
    facts: DataFrame,
    window: int = DEFAULT_WINDOW,
    train_share: float = DEFAULT_TRAIN_SHARE,
    totals: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one training row per fact, with player, team and opponent form lagged by exactly one gameweek.

    Player form uses a window over the facts. Team form and the split use the small weekly ``totals``
    (computed first if not provided), which avoids shuffling the facts by team. ``keep`` lists additional
    fact columns to include in the output.
    """
    totals = materialize(team_form.weekly_totals(facts)) if totals is None else totals
    df = with_lagged_form(facts, window)
    df = team_form.with_team_form(
        df, shift_to_next_gameweek(team_form.running_form(totals))
    )
    columns = [
        "season",
        *CATEGORICAL_COLUMNS,
        "player_id",
        "gameweek",
        *form_columns(window),
        LABEL,
        *team_form.TEAM_FEATURES,
    ]
    return with_split(df, totals, window, train_share).selectExpr(
        *columns, "set", *keep
    )


def require_labels(labels: Sequence[str]) -> None:
    supported = (CURRENT_POINTS, *LONG_RANGE_LABELS)
    if unknown := sorted(set(labels) - {LABEL, *supported}):
        raise ValueError(
            f"Unknown label {', '.join(unknown)}; choose from {', '.join(supported)}"
        )


def with_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add the requested label columns to the training table.

    If any label is forward-looking, train rows whose horizon overlaps the test gameweeks are dropped to
    prevent label leakage.
    """
    require_labels(labels)
    if CURRENT_POINTS in labels:
        df = df.withColumn(CURRENT_POINTS, col(LABEL))
    if set(labels).isdisjoint(LONG_RANGE_LABELS):
        return df
    horizon_split = expr(f"lead(set, {LABEL_HORIZON - 1}) OVER ({MATCH_ORDER})")
    renames = dict(
        zip(
            [form_column(LABEL, LABEL_HORIZON, "next"), "weighted_label"],
            LONG_RANGE_LABELS,
        )
    )
    labelled = with_weighted_label(
        df.withColumn("reach", horizon_split), LABEL_HORIZON
    ).withColumnsRenamed(renames)
    return labelled.filter("set = 'test' OR set = 'train' AND reach = 'train'").drop(
        "reach", "weight"
    )


def build_gap_tolerant_features(
    facts: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Build the training features from the most recent prior form, forward-filling across gameweek gaps."""
    form = team_form.form_before_gameweek(materialize(team_form.weekly_totals(facts)))
    df = team_form.with_team_form(
        with_lagged_form(facts, window, across_gaps=True), form
    )
    return df.selectExpr(*FACT_ID, "form_gameweek", *numeric_features(window))


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    return df.filter(col("set").isin(*splits))


def filter_labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.filter(col(label).isNotNull())
