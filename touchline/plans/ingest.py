"""Jobs that ingest raw feed payloads and the CSV archive."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.feed_health import profile_field_types, find_players_to_refetch
from touchline.plans import outputs
from touchline.plans.inputs import Inputs
from touchline.schemas import HISTORY_TYPES
from touchline.sources import archive, evolving, payloads
from touchline.sources.store import open_store
from touchline.sources.tables import union_with_label


def ingest_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Collection[str] | None = None,
) -> DataFrame:
    """Write each season's players, using the latest valid payload per player."""
    store = open_store(spark, output_dir)
    inputs = Inputs(spark, data_dir, seasons)
    return outputs.store_players(
        store, inputs.raw("player_payloads"), inputs.seasons("player_payloads")
    )


def ingest_teams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Collection[str] | None = None,
) -> DataFrame:
    """Write each season's teams, using the latest valid payload per team."""
    store = open_store(spark, output_dir)
    inputs = Inputs(spark, data_dir, seasons)
    return outputs.store_teams(
        store, inputs.raw("team_payloads"), inputs.seasons("team_payloads")
    )


def ingest_fixtures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Collection[str] | None = None,
) -> DataFrame:
    """Write the latest state of each season's fixtures and report the next gameweek."""
    store = open_store(spark, output_dir)
    inputs = Inputs(spark, data_dir, seasons)
    return outputs.store_fixtures(
        store, inputs.raw("fixture_payloads"), inputs.seasons("fixture_payloads")
    )


def ingest_player_histories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Collection[str] | None = None,
) -> DataFrame:
    """Write one played match per listed player and gameweek, from the latest summary that contains one."""
    store = open_store(spark, output_dir)
    inputs = Inputs(spark, data_dir, seasons)
    players_df = payloads.get_distinct_players(inputs.raw("player_payloads"))
    input_seasons = inputs.seasons("summary_payloads", "player_payloads")
    return outputs.store_histories(
        store, inputs.text("summary_payloads"), players_df, input_seasons
    )


def flatten_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid player summaries into one typed row per history entry, with its payload ID and array index."""
    return payloads.parse_history_entries(
        Inputs(spark, data_dir).text("summary_payloads")
    )


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads that ingestion rejects, with the reason: empty, invalid JSON or unexpected structure."""
    inputs = Inputs(spark, data_dir)
    checks = {
        "player_payloads": (inputs.raw, payloads.PLAYER_FORMAT.identifier()),
        "team_payloads": (inputs.raw, payloads.TEAM_FORMAT.identifier()),
        "fixture_payloads": (inputs.raw, payloads.FIXTURE_FORMAT.identifier()),
        "summary_payloads": (inputs.text, payloads.parse_history_array()),
    }
    return union_with_label(
        "table_name",
        {
            name: payloads.get_rejected_payloads(read(name), field)
            for name, (read, field) in checks.items()
        },
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of history entries per season to detect schema drift in the feed."""
    return profile_field_types(Inputs(spark, data_dir).text("summary_payloads"))


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed players whose summary is missing or over a day old, for an incremental refetch."""
    inputs = Inputs(spark, data_dir)
    return find_players_to_refetch(
        inputs.raw("player_payloads"), inputs.text("summary_payloads")
    )


def append_evolving_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new fetches of the player list to a single table, evolving its schema to keep all fields."""
    store = open_store(spark, output_dir)
    table_name = "player_fetches"
    evolving.append_fetches(
        store,
        table_name,
        Inputs(spark, data_dir).text("player_payloads"),
        payloads.PLAYER_FORMAT,
    )
    return evolving.flatten_payloads(store.read(table_name), payloads.PLAYER_FORMAT)


def read_archive_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the archived history files into one typed table, quarantining malformed lines with the reason."""
    lines_df = archive.split_lines(Inputs(spark, data_dir).raw("archive_lines"))
    open_store(spark, output_dir).write(
        "rejected_archive_lines", archive.get_rejected_lines(lines_df)
    )
    return archive.parse_archived_histories(lines_df)


def infer_archive_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each archived column per season from all of its values."""
    return archive.infer_column_types(
        archive.split_lines(Inputs(spark, data_dir).text("archive_lines"))
    )


def union_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the uncleaned histories of all seasons by column name, across the table, JSON and CSV sources."""
    inputs = Inputs(spark, data_dir)
    histories_by_origin = {
        "table": inputs.histories(),
        "json": payloads.parse_history_entries(inputs.text("summary_payloads")),
        "csv": archive.parse_archived_histories(
            archive.split_lines(inputs.raw("archive_lines"))
        ),
    }
    return union_with_label("origin", histories_by_origin).selectExpr(
        "origin", "season", *HISTORY_TYPES
    )
