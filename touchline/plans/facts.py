"""Jobs that build and enrich the fact table, and link players and teams across seasons."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import identity
from touchline.operators.facts import get_first_played_matches, filter_known_players
from touchline.operators.ordering import build_validity_periods
from touchline.operators.schedule import (
    MATCH_ID,
    fixtures_by_team,
    player_schedule,
    season_progress,
)
from touchline.operators.snapshots import SNAPSHOT_ORDER, with_kickoff_snapshot
from touchline.plans import outputs
from touchline.plans.inputs import SOURCES, Inputs
from touchline.schemas import FACT_ID, HISTORY_TYPES, PLAYER_KEY
from touchline.sources.store import open_store


def clean_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate played matches, keeping the first record received per known player and gameweek."""
    inputs = Inputs(spark, data_dir)
    matches = filter_known_players(
        get_first_played_matches(inputs.histories()), inputs.players()
    )
    return matches.selectExpr("season", *HISTORY_TYPES, "history_id")


def player_gameweeks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Collection[str] | None = None,
) -> DataFrame:
    """Write the fact table: one match per player and gameweek, with player and team attributes and stable ids."""
    inputs = Inputs(spark, data_dir, seasons)
    return outputs.store_facts(
        open_store(spark, output_dir), inputs.facts(), inputs.seasons(*SOURCES["table"])
    )


def all_season_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Collection[str] | None = None,
) -> DataFrame:
    """Write a combined fact table for all seasons, with each row's ``origin``: typed table, JSON or CSV."""
    store = open_store(spark, output_dir)
    inputs = Inputs(spark, data_dir, seasons)
    input_seasons = sorted(set().union(*inputs.seasons_by_origin.values()))
    return store.replace_seasons(
        outputs.ALL_SEASON_FACTS, inputs.facts_of_all_origins(), input_seasons
    )


def next_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's next gameweek, defined as the earliest with an unstarted fixture."""
    return season_progress(Inputs(spark, data_dir).fixtures())


def player_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the facts with one row per player and team fixture, whether played or not."""
    inputs = Inputs(spark, data_dir)
    columns = [
        *MATCH_ID,
        "element_type",
        "team_id",
        "opponent_team",
        "was_home",
        "kickoff_time",
    ]
    result_columns = ["minutes", "total_points"]
    facts = inputs.facts([*columns, *result_columns]).selectExpr(
        "'fact' AS row_kind", *columns, *result_columns
    )
    scheduled = player_schedule(inputs.squads(), fixtures_by_team(inputs.fixtures()))
    return facts.unionByName(
        scheduled.selectExpr("'fixture' AS row_kind", *columns),
        allowMissingColumns=True,
    )


def point_in_time_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with the player's team, price, ownership and availability as of kickoff."""
    inputs = Inputs(spark, data_dir)
    attributes = [
        "team_code",
        "now_cost",
        "selected_by_percent",
        "chance_of_playing_next_round",
    ]
    return with_kickoff_snapshot(
        inputs.facts(["kickoff_time", "team_code"]), inputs.snapshots(), attributes
    ).selectExpr(
        *FACT_ID,
        "kickoff_time",
        *[f"snapshot.{name}" for name in ["snapshot_id", *attributes]],
        "snapshot.team_code != team_code AS changed_team",
    )


def player_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each player's team, price and status from their snapshots."""
    attributes = ["team_code", "now_cost", "status"]
    periods = build_validity_periods(
        Inputs(spark, data_dir).snapshots(), PLAYER_KEY, SNAPSHOT_ORDER, attributes
    )
    return periods.selectExpr(
        "season",
        "player_id",
        "version_no",
        "valid_from",
        "valid_to",
        *attributes,
        "num_readings AS num_snapshots",
    )


def link_players_across_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's previous-season id and points, matching by name because ids reset every season."""
    inputs = Inputs(spark, data_dir)
    return identity.link_to_previous_season(
        inputs.players(), inputs.facts(["total_points"])
    )


def promoted_team_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute priors per team and position from last season's form; promoted teams inherit another team's."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts(
        ["effective_team_id", "element_type", "minutes", "total_points"]
    )
    return identity.priors_from_previous_season(inputs.teams(), facts)
