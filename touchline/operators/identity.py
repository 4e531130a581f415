"""Entity resolution for players and teams across seasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_distinct, lit, pmod

from touchline.functions.identity import effective_team_id, full_name, name_hash
from touchline.operators import team_form
from touchline.operators.seasons import lookup_by_season, previous_seasons
from touchline.schemas import PLAYER_KEY

_NAME_SALT_BUCKETS = 1024


def find_shared_name_hashes(players: DataFrame) -> DataFrame:
    """Return name hashes shared by multiple players in a season. Differing full names indicate a hash collision.

    Players are pre-aggregated by name, so a common name is hashed once and does not cause skew.
    """
    name_counts = (
        players.filter(full_name().isNotNull())
        .groupBy("season", "first_name", "second_name")
        .agg(count("*").alias("players"), F.min("player_id").alias("player_id"))
    )
    return (
        name_counts.groupBy("season", name_hash().alias("player_names_hash"))
        .agg(
            F.sum("players").alias("num_players"),
            F.min("player_id").alias("first_player_id"),
            count("*").alias("num_name_pairs"),
            count_distinct(full_name()).alias("num_full_names"),
        )
        .filter("num_players > 1")
    )


def link_to_previous_season(players: DataFrame, facts: DataFrame) -> DataFrame:
    """Link each player to the previous season by exact full name and add their points from that season.

    Matching runs once per name rather than per player, and names shared by multiple players are never linked.
    The results are joined back to the players on name and salt, which spreads common names over many tasks.
    """
    previous_season = lookup_by_season(previous_seasons(players)).alias(
        "previous_season"
    )
    salt = pmod(F.hash("player_id"), lit(_NAME_SALT_BUCKETS))
    salted_players = players.select(
        *PLAYER_KEY, previous_season, full_name().alias("name"), salt.alias("salt")
    )
    name_counts = (
        salted_players.filter("name IS NOT NULL")
        .groupBy("name", "season")
        .agg(
            count("*").alias("holders"),
            F.min("player_id").alias("player_id"),
            collect_set("salt").alias("salts"),
        )
    )
    season_points = facts.groupBy(*PLAYER_KEY).agg(
        F.sum("total_points").alias("points")
    )
    previous_names = name_counts.join(season_points, PLAYER_KEY, "left").selectExpr(
        "name",
        "season AS previous_season",
        "holders AS previous_holders",
        "struct(player_id, coalesce(points, 0) AS points) AS previous",
    )
    name_matches = (
        name_counts.select("name", "holders", "salts", previous_season)
        .join(previous_names, ["name", "previous_season"])
        .selectExpr(
            "name",
            "previous_season",
            "explode(salts) AS salt",
            "previous",
            "holders + previous_holders = 2 AS linked",
        )
    )
    return salted_players.join(
        name_matches, ["name", "previous_season", "salt"], "left"
    ).selectExpr(
        "season",
        "player_id",
        "previous_season",
        """CASE WHEN name IS NULL THEN 'unnamed' WHEN linked IS NULL THEN 'new'
                WHEN linked THEN 'linked' ELSE 'ambiguous' END AS link_status""",
        "if(linked, previous.player_id, NULL) AS previous_player_id",
        "if(linked, previous.points, NULL) AS previous_points",
    )


def priors_from_previous_season(teams: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each team's previous-season form per position. Promoted teams inherit it from the team they replaced."""
    prior_side = team_form.Side("by", "effective_team_id", "prior_points")
    previous_form = team_form.overall_form(
        team_form.weekly_totals(facts, (prior_side,))
    ).selectExpr(
        "season AS previous_season",
        "team AS effective_team_id",
        "element_type",
        "num_gameweeks",
        "form",
    )
    keyed_teams = teams.withColumns(
        {
            "previous_season": lookup_by_season(previous_seasons(teams)),
            "effective_team_id": effective_team_id(),
        }
    )
    return keyed_teams.join(
        previous_form, ["previous_season", "effective_team_id"]
    ).selectExpr(
        "season",
        "team_code",
        "element_type",
        "effective_team_id",
        "num_gameweeks",
        "form AS prior_points",
    )
