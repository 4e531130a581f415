"""Jobs that round-trip tables through storage or load them incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from touchline.operators import upserts
from touchline.operators.facts import get_first_played_matches
from touchline.operators.growing_training import (
    IncrementalTrainingTable,
    with_latest_gameweek,
)
from touchline.operators.seasons import list_seasons, with_season_summary
from touchline.operators.snapshots import gameweek_calendar
from touchline.operators.training import TRAINING_INPUTS
from touchline.plans.inputs import Inputs
from touchline.schemas import FACT_ID, PLAYER_TYPES, SCORE_COLUMNS
from touchline.scratch import materialize
from touchline.sources.store import open_store
from touchline.streaming.replay import split_into_batches


def csv_table_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "players_csv",
) -> DataFrame:
    """Export the players as CSV, overwrite the export with the same data, and read it back."""
    store = open_store(spark, output_dir, file_format="csv")
    players = Inputs(spark, data_dir).players().select("season", *PLAYER_TYPES)
    for _ in range(2):
        store.write(name, players)
    return store.read(name)


def parquet_table_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = "published",
    name: str = "match_histories",
) -> DataFrame:
    """Write all raw history rows as Parquet under a base path, prefix and table name, and read them back by name."""
    store = open_store(spark, output_dir, prefix)
    histories = Inputs(spark, data_dir).histories()
    store.write(
        name,
        histories.selectExpr(
            *dict.fromkeys(["history_id", "fetched_at", *histories.columns])
        ),
    )
    return store.read(name)


def season_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every season's distinct history rows, then overwrite only the current season with its cleaned rows."""
    store = open_store(spark, output_dir)
    columns = [
        "history_id",
        *FACT_ID,
        "fixture",
        *SCORE_COLUMNS,
        "minutes",
        "total_points",
    ]
    histories = Inputs(spark, data_dir).histories().select(columns)
    seasons = list_seasons(histories)
    store.replace_seasons(
        "season_loads", histories.distinct().selectExpr("*", "1L AS load_no"), seasons
    )
    cleaned_df = get_first_played_matches(histories).selectExpr("*", "2L AS load_no")
    return store.replace_seasons("season_loads", cleaned_df, seasons[-1:])


def merge_history_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert raw history rows in batches, keeping the latest row per player and fixture.

    The first batch is reapplied at the end to simulate a retry: its stale rows must leave the table unchanged.
    """
    store = open_store(spark, output_dir)
    batch_dfs = split_into_batches(
        Inputs(spark, data_dir).histories(), "history_id", batches
    )
    for batch_df in [*batch_dfs, batch_dfs[0]]:
        upserts.merge_corrections(store, "corrected_matches", batch_df)
    return store.read("corrected_matches").selectExpr(*upserts.CORRECTED_COLUMNS)


def append_player_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each player's last snapshot before each gameweek, in two loads that overlap on the median gameweek."""
    store = open_store(spark, output_dir)
    inputs = Inputs(spark, data_dir)
    weeks = gameweek_calendar(inputs.fixtures())
    calendar = materialize(
        with_season_summary(
            weeks, weeks, percentile_approx("gameweek", 0.5).alias("middle")
        )
    )
    for condition in ("gameweek <= middle", "gameweek >= middle"):
        upserts.merge_gameweek_snapshots(
            store, "gameweek_players", inputs.snapshots(), calendar.filter(condition)
        )
    return store.read("gameweek_players")


def append_training_gameweek(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table without the latest gameweek, then append it and update the train/test split."""
    table = IncrementalTrainingTable(open_store(spark, output_dir))
    facts = materialize(Inputs(spark, data_dir).facts(TRAINING_INPUTS))
    annotated_df = with_latest_gameweek(
        facts, materialize(facts.select(upserts.GAMEWEEK_PARTITION_COLUMNS).distinct())
    )

    def filter_gameweeks(condition: str) -> DataFrame:
        return annotated_df.filter(condition).drop("newest")

    table.rebuild(filter_gameweeks("gameweek < newest"))
    table.append(
        filter_gameweeks("gameweek = newest"),
        earlier_facts=filter_gameweeks("gameweek = newest - 1"),
    )
    return table.read()
