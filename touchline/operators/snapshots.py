"""Point-in-time lookups of player attributes from historical snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lit,
    struct,
    when,
)

from touchline.operators.ordering import as_of_join
from touchline.operators.seasons import with_season_summary
from touchline.schemas import APPEARANCE_MINUTES, PLAYER_KEY

SNAPSHOT_ORDER = ["fetched_at", "snapshot_id"]


def with_kickoff_snapshot(
    facts: DataFrame, snapshots: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a ``snapshot`` struct with ``columns`` from the player's latest snapshot at or before kickoff."""
    player_states = snapshots.select(*PLAYER_KEY, *SNAPSHOT_ORDER, *columns)
    return as_of_join(
        facts, player_states, PLAYER_KEY, "kickoff_time", SNAPSHOT_ORDER, "snapshot"
    )


def with_match_team_id(facts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Set ``team_id`` to the team the player represented in the fixture, or null if unknown."""
    teams = fixtures.selectExpr("season", "id AS fixture", "team_h", "team_a")
    team_id = expr("CASE was_home WHEN true THEN team_h WHEN false THEN team_a END")
    return (
        facts.join(teams, ["fixture", "season"], "left")
        .withColumn("team_id", team_id)
        .drop("team_h", "team_a")
    )


def outcomes_by_chance(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute appearance rate and mean points by season and the chance of playing published before kickoff."""
    published_chance = col("snapshot.chance_of_playing_next_round")
    chance_bucket = when(col("snapshot").isNull(), "no_snapshot").otherwise(
        coalesce(floor(published_chance).cast("string"), lit("unset"))
    )
    num_appearances = count_if(col("minutes") > APPEARANCE_MINUTES)
    return (
        with_kickoff_snapshot(facts, snapshots, ["chance_of_playing_next_round"])
        .groupBy("season", chance_bucket.alias("chance"))
        .agg(
            count("*").alias("num_facts"),
            num_appearances.alias("appearances"),
            (num_appearances / count("*")).alias("appearance_rate"),
            avg("total_points").alias("mean_points"),
        )
    )


def gameweek_calendar(fixtures: DataFrame) -> DataFrame:
    """Return each gameweek's first kickoff as ``starts`` and the previous one's as ``opens`` (null if none)."""
    start_times = (
        fixtures.filter("event IS NOT NULL AND kickoff_time IS NOT NULL")
        .groupBy("season", col("event").alias("gameweek"))
        .agg(F.min("kickoff_time").alias("starts"))
    )
    return start_times.withColumn(
        "opens",
        lag("starts").over(Window.partitionBy("season").orderBy("starts", "gameweek")),
    )


def with_upcoming_gameweek(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the next ``gameweek`` as of each snapshot's fetch time, dropping snapshots outside the calendar."""
    weeks = collect_list(struct("gameweek", "opens", "starts")).alias("weeks")
    upcoming_sql = "filter(weeks, week -> fetched_at < week.starts AND (week.opens IS NULL OR fetched_at >= week.opens))"
    joined = with_season_summary(snapshots, calendar, weeks)
    return joined.withColumn(
        "gameweek", explode(expr(f"{upcoming_sql}.gameweek"))
    ).drop("weeks")
