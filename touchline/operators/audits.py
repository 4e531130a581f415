"""Data quality audits that account for the rows dropped or excluded during cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
)

from touchline.operators.dedup import keep_first_ingested, keep_latest
from touchline.operators.facts import TEAM_KEY, filter_known_players, filter_played
from touchline.operators.player_form import MATCH_ORDER
from touchline.schemas import (
    FACT_ID,
    FACT_KEY,
    FIRST_GAMEWEEK,
    LAST_GAMEWEEK,
    PLAYER_KEY,
)


def _delivery_counts(histories: DataFrame) -> DataFrame:
    return histories.groupBy(*FACT_KEY).agg(
        count("*").alias("delivered"), count("team_h_score").alias("played")
    )


def reconcile_row_counts(
    histories: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Count the rows ingested, dropped at each step and kept as facts, per season and gameweek."""
    known_teams = teams.select(*TEAM_KEY, lit(True).alias("has_team"))
    known_players = players.select(
        *PLAYER_KEY, "team_code", lit(True).alias("has_player")
    )
    return (
        _delivery_counts(histories)
        .join(known_players, PLAYER_KEY, "left")
        .join(known_teams, TEAM_KEY, "left")
        .groupBy("season", "gameweek")
        .agg(
            expr("sum(delivered) AS delivered"),
            expr("sum(delivered - played) AS unplayed"),
            expr("sum(greatest(played - 1, 0)) AS repeated"),
            expr("count_if(played > 0 AND has_player IS NULL) AS no_player"),
            expr("count_if(played > 0 AND has_player AND has_team IS NULL) AS no_team"),
            expr("count_if(played > 0 AND has_team) AS kept"),
        )
    )


def find_gaps(histories: DataFrame, squads: DataFrame) -> DataFrame:
    """Return the ranges of missing gameweeks between each player's consecutive facts.

    Numbering all ingested gameweeks before filtering gives the unplayed count per gap without a range join.
    """
    return (
        filter_known_players(_delivery_counts(histories), squads)
        .withColumn("place", expr(f"bigint(row_number() OVER ({MATCH_ORDER}))"))
        .filter("played > 0")
        .selectExpr(
            "season",
            "player_id",
            f"lag(gameweek) OVER ({MATCH_ORDER}) + 1 AS gap_start",
            "gameweek - 1 AS gap_end",
            f"gameweek - lag(gameweek) OVER ({MATCH_ORDER}) - 1 AS gap_length",
            f"place - lag(place) OVER ({MATCH_ORDER}) - 1 AS unplayed_gameweeks",
        )
        .filter("gap_length > 0")
    )


def season_coverage(facts: DataFrame) -> DataFrame:
    """Return each season's row and player counts, gameweek range, and regular gameweeks missing from that range.

    The regular gameweeks fit in an integer bitmask, so a simple aggregate tracks which ones are present.
    """
    is_regular = f"gameweek BETWEEN {FIRST_GAMEWEEK} AND {LAST_GAMEWEEK}"
    regular_gameweeks = f"sequence({FIRST_GAMEWEEK}, {LAST_GAMEWEEK})"
    missing = f"filter({regular_gameweeks}, g -> g BETWEEN min_round AND max_round AND bit_get(seen, g) = 0)"
    return (
        facts.groupBy("season")
        .agg(
            count("*").alias("num_rows"),
            count_distinct("player_id").alias("num_players"),
            F.min("gameweek").alias("min_round"),
            F.max("gameweek").alias("max_round"),
            expr(f"bit_or(if({is_regular}, shiftleft(1L, int(gameweek)), 0)) AS seen"),
        )
        .withColumn(
            "missing_gameweeks", array_join(expr(missing).cast("array<string>"), ",")
        )
        .drop("seen")
    )


def find_fixture_mismatches(histories: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return played rows that conflict with ``fixtures``, with the first failed check. Null comparisons pass."""
    fixture_lookup = fixtures.selectExpr(
        "season",
        "id AS fixture",
        "struct(event, team_h, team_a, team_h_score, team_a_score) AS listed",
    )
    reason = """CASE
        WHEN listed IS NULL THEN 'unknown_fixture'
        WHEN gameweek != listed.event THEN 'gameweek'
        WHEN was_home AND opponent_team != listed.team_a THEN 'opponent'
        WHEN NOT was_home AND opponent_team != listed.team_h THEN 'opponent'
        WHEN team_h_score != listed.team_h_score OR team_a_score != listed.team_a_score THEN 'score'
    END AS reason"""
    return (
        filter_played(histories)
        .join(fixture_lookup, ["fixture", "season"], "left")
        .selectExpr("history_id", *FACT_ID, "fixture", reason)
        .filter("reason IS NOT NULL")
        .distinct()
    )


def find_double_gameweeks(histories: DataFrame) -> DataFrame:
    """Return the gameweeks in which a player had multiple matches, and the points lost by keeping only the first."""
    played = filter_played(histories).select(
        *FACT_KEY, "fixture", "history_id", "total_points", "minutes"
    )
    matches = keep_first_ingested(played, [*FACT_KEY, "fixture"], "history_id").fillna(
        0, ["total_points", "minutes"]
    )
    return (
        matches.groupBy(*FACT_ID)
        .agg(
            count("*").alias("num_matches"),
            min_by("fixture", "history_id").alias("kept_fixture"),
            min_by("total_points", "history_id").alias("kept_points"),
            F.sum("total_points").alias("gameweek_points"),
            F.sum("minutes").alias("gameweek_minutes"),
        )
        .filter("num_matches > 1")
        .withColumn("lost_points", col("gameweek_points") - col("kept_points"))
    )


def find_points_corrections(facts: DataFrame, histories: DataFrame) -> DataFrame:
    """Return facts whose points differ from the latest fetch of the same match, using a null-safe comparison."""
    match_key = [*PLAYER_KEY, "fixture"]
    versions = filter_played(histories).select(
        *match_key, "fetched_at", "history_id", "total_points"
    )
    latest_versions = keep_latest(
        versions, match_key, ["fetched_at", "history_id"]
    ).withColumnsRenamed(
        {
            "history_id": "corrected_history_id",
            "fetched_at": "corrected_at",
            "total_points": "corrected_points",
        }
    )
    return (
        facts.join(latest_versions, match_key)
        .filter("NOT total_points <=> corrected_points")
        .selectExpr(
            *FACT_ID,
            "fixture",
            "set",
            "history_id AS kept_history_id",
            "total_points AS kept_points",
            "corrected_history_id",
            "corrected_at",
            "corrected_points",
            "corrected_points - total_points AS points_difference",
        )
    )
