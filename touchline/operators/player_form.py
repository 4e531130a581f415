"""Rolling and cumulative window features over a player's matches.

Facts have one row per player and gameweek, so season length bounds every window partition. All
windows share one partitioning and sort order, which the join with the players table also uses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.functions.labels import label_weight
from touchline.schemas import (
    APPEARANCE_MINUTES,
    FACT_ID,
    FIRST_GAMEWEEK,
    LAST_GAMEWEEK,
    PLAYER_KEY,
    STANDARD_STATS,
)

CUMULATIVE_STATS = [
    "total_points",
    "minutes",
    "goals_scored",
    "assists",
    "bps",
    "expected_goal_involvements",
]

MATCH_ORDER = f"PARTITION BY {', '.join(PLAYER_KEY)} ORDER BY gameweek"


def form_column(stat: str, window: int, direction: str = "previous") -> str:
    return f"{stat}_rolling_{direction}_{window}"


def form_columns(
    window: int, stats: Sequence[str] = tuple(STANDARD_STATS)
) -> list[str]:
    return [form_column(stat, window) for stat in stats]


def window_sum_sql(expr: str, window: int, end_offset: int = 0) -> str:
    """Return SQL that sums ``expr`` over ``window`` matches, ending ``end_offset`` matches from the current row.

    The window is row-based, so it spans blank gameweeks. Adding ``lead`` terms yields null if any value is
    missing, and is faster than a sliding frame, which Spark re-aggregates for each row.
    """
    if window < 1:
        raise ValueError(f"A window holds at least one match, not {window}")
    offsets = range(end_offset - window + 1, end_offset + 1)
    return f"({' + '.join(f'lead({expr}, {n}) OVER ({MATCH_ORDER})' if n else expr for n in offsets)})"


def window_mean_sql(stat: str, window: int, end_offset: int = 0) -> str:
    return f"double({window_sum_sql(f'`{stat}`', window, end_offset)}) / {window}"


def rolling_means(
    facts: DataFrame,
    window: int,
    stats: Sequence[str] = tuple(STANDARD_STATS),
    forward: bool = False,
) -> DataFrame:
    """Return each stat's rolling mean over the current and preceding matches (following matches if ``forward``)."""
    direction, end_offset = ("next", window - 1) if forward else ("previous", 0)
    means = [
        f"{window_mean_sql(stat, window, end_offset)} AS {form_column(stat, window, direction)}"
        for stat in stats
    ]
    return facts.selectExpr(*FACT_ID, *means)


def with_lagged_form(
    facts: DataFrame, window: int, across_gaps: bool = False
) -> DataFrame:
    """Add rolling means lagged by one match, and ``form_gameweek``, the gameweek of the player's previous match.

    The means are null after a blank gameweek unless ``across_gaps`` is set.
    """
    form_exprs = {
        form_column(stat, window): window_mean_sql(stat, window, -1)
        for stat in STANDARD_STATS
    }
    means = [f"{expr} AS {name}" for name, expr in form_exprs.items()]
    df = facts.selectExpr(
        "*", f"lag(gameweek) OVER ({MATCH_ORDER}) AS form_gameweek", *means
    )
    if across_gaps:
        return df
    return df.withColumns(
        {
            name: F.expr(f"if(form_gameweek + 1 = gameweek, {name}, NULL)")
            for name in form_exprs
        }
    )


def shift_to_next_gameweek(form: DataFrame) -> DataFrame:
    """Increment ``gameweek`` so that form rows are keyed by the gameweek in which they become available."""
    return form.withColumn("gameweek", col("gameweek") + 1)


def season_to_date(
    facts: DataFrame, stats: Sequence[str] = tuple(CUMULATIVE_STATS)
) -> DataFrame:
    """Return each player's matches, appearances, totals and points per match up to and including each gameweek."""
    cumulative_window = f"OVER ({MATCH_ORDER} ROWS UNBOUNDED PRECEDING)"
    return facts.selectExpr(
        *FACT_ID,
        f"count(*) {cumulative_window} AS num_matches",
        f"count_if(minutes > {APPEARANCE_MINUTES}) {cumulative_window} AS appearances",
        *[
            f"sum(coalesce(`{stat}`, 0)) {cumulative_window} AS {stat}_cumulative"
            for stat in stats
        ],
        f"avg(total_points) {cumulative_window} AS points_per_match",
    )


def with_weighted_label(facts: DataFrame, horizon: int = 5) -> DataFrame:
    """Add ``weighted_label``, a weighted average of match points and their forward mean over ``horizon`` matches.

    Only regular gameweeks have a weight and are returned, but later matches still count towards the mean.
    """
    forward_mean_col = form_column("total_points", horizon, "next")
    return (
        facts.withColumn("weight", label_weight(col("gameweek")))
        .withColumn(
            forward_mean_col,
            F.expr(window_mean_sql("total_points", horizon, horizon - 1)),
        )
        .filter(col("gameweek").between(FIRST_GAMEWEEK, LAST_GAMEWEEK))
        .withColumn(
            "weighted_label",
            F.expr(
                f"round(total_points * weight + {forward_mean_col} * (1 - weight), 6)"
            ),
        )
    )
