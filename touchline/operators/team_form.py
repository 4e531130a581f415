"""Team form features: points scored and conceded by each team, per position.

All features derive from :func:`weekly_totals`, which uses map-side aggregation to reduce the facts to a few
rows per team and gameweek. Window functions run over those aggregates, so large squads do not cause skew.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from touchline.schemas import APPEARANCE_MINUTES


class Side(NamedTuple):
    """Attribution of player points to a team: the team column to group by and the output feature name."""

    name: str
    team: str
    feature: str


AGAINST = Side("against", "opponent_team", "total_points_against_team_element")
BY = Side("by", "team_id", "total_points_by_team_element")
SIDES = (AGAINST, BY)

TEAM_FEATURES = [side.feature for side in SIDES]
TEAM_FORM_INPUTS = [
    "opponent_team",
    "team_id",
    "element_type",
    "minutes",
    "total_points",
]
SERIES_KEY = ["season", "side", "team", "element_type"]


def appearances(facts: DataFrame) -> DataFrame:
    """Keep matches with more than ``APPEARANCE_MINUTES`` played, as shorter ones carry little signal."""
    return facts.filter(col("minutes") > APPEARANCE_MINUTES)


def weekly_totals(facts: DataFrame, sides: tuple[Side, ...] = SIDES) -> DataFrame:
    """Aggregate ``appearances``, ``scored`` and ``mean_points`` per side, team, position and gameweek.

    ``scored`` and ``mean_points`` are the count and mean of non-null points from appearances. Facts below the
    appearance threshold still produce a group, so the totals also show which gameweeks exist.
    """
    stack_args = ", ".join(f"'{side.name}', {side.team}" for side in sides)
    return (
        facts.selectExpr(
            "season",
            f"stack({len(sides)}, {stack_args}) AS (side, team)",
            "element_type",
            "gameweek",
            f"minutes > {APPEARANCE_MINUTES} AS appeared",
            f"if(minutes > {APPEARANCE_MINUTES}, total_points, NULL) AS points",
        )
        .groupBy(*SERIES_KEY, "gameweek")
        .agg(
            count_if("appeared").alias("appearances"),
            count("points").alias("scored"),
            avg("points").alias("mean_points"),
        )
    )


def weekly_means(totals: DataFrame) -> DataFrame:
    """Keep weekly totals with at least one appearance and a non-null team and position."""
    return totals.filter(
        "appearances > 0 AND team IS NOT NULL AND element_type IS NOT NULL"
    )


def running_form(totals: DataFrame) -> DataFrame:
    """Compute ``form`` as the cumulative average of weekly means, for each gameweek with an appearance.

    Gameweeks are weighted equally, regardless of how many players appeared.
    """
    window_spec = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("gameweek")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return weekly_means(totals).select(
        *SERIES_KEY, "gameweek", avg("mean_points").over(window_spec).alias("form")
    )


def form_before_gameweek(totals: DataFrame) -> DataFrame:
    """Compute ``form`` for each row of ``totals`` from the season's earlier gameweeks, regardless of gaps."""
    window_spec = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("gameweek")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return totals.select(
        *SERIES_KEY, "gameweek", avg("mean_points").over(window_spec).alias("form")
    )


def overall_form(totals: DataFrame) -> DataFrame:
    """Compute ``form`` over all gameweeks in ``totals``, along with sample sizes and the last gameweek used."""
    return (
        weekly_means(totals)
        .filter("scored > 0")
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("scored").alias("appearances"),
            count("*").alias("num_gameweeks"),
            F.max("gameweek").alias("last_gameweek"),
            avg("mean_points").alias("form"),
        )
    )


def select_side(form: DataFrame, side: Side) -> DataFrame:
    """Filter ``form`` to one side and rename its columns to match the fact and feature schemas."""
    period_columns = ["gameweek"] if "gameweek" in form.columns else []
    return form.filter(col("side") == side.name).selectExpr(
        "season",
        f"team AS {side.team}",
        "element_type",
        *period_columns,
        f"form AS {side.feature}",
    )


def with_team_form(rows: DataFrame, form: DataFrame) -> DataFrame:
    """Left join the points conceded by the opponent and scored by the player's team at each row's position."""
    for side in SIDES:
        lookup = select_side(form, side)
        rows = rows.join(
            lookup, [name for name in lookup.columns if name != side.feature], "left"
        )
    return rows
