"""Streaming sinks that update stored tables. Each function returns a writer for the caller to trigger and start.

Late data is always accepted, so there are no watermarks. Each micro-batch is applied with an idempotent,
order-independent upsert. Combined with checkpointing, this lets a stream restart at any point without
losing or duplicating data. Histories and snapshots must first be passed through
:func:`touchline.sources.tables.standardize`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, trunc
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.values import is_missing_sql, utc_date
from touchline.models.seasonal import load_models, predict_by_season
from touchline.operators import schedule, team_form, upserts
from touchline.operators.dedup import has_unique_keys
from touchline.operators.facts import build_facts, get_first_played_matches, squads
from touchline.operators.seasons import list_seasons
from touchline.operators.training import TRAINING_INPUTS
from touchline.operators.validation import GAMEWEEK_OUT_OF_RANGE
from touchline.schemas import FACT_COLUMNS, HISTORY_TYPES, MATCH_STATS, PLAYER_KEY
from touchline.sources.store import Store

# Columns the model requires; a record missing any of them counts as incomplete.
MONITORED_COLUMNS = ["opponent_team", "was_home", "minutes", *MATCH_STATS]


def _build_batch_writer(
    df: DataFrame, store: Store, name: str, process_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    writer = df.writeStream.option(
        "checkpointLocation", store.location(f"_streams/{name}")
    )
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))


def build_history_sink(
    summaries: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    """Build a sink that upserts incoming summaries, keeping one played match per player and gameweek."""
    return _build_batch_writer(
        summaries,
        store,
        name,
        lambda batch_df: upserts.merge_summaries(store, name, batch_df),
    )


def fact_table(
    histories: DataFrame, players: DataFrame, teams: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    """Build a sink that maintains the fact table, including each fact's source ``history_id``."""

    def process_batch(batch_df: DataFrame) -> None:
        _merge_histories(store, name, batch_df, players, teams, FACT_COLUMNS)

    return _build_batch_writer(histories, store, name, process_batch)


def player_form_table(
    histories: DataFrame, store: Store, name: str, window: int = 5
) -> DataStreamWriter:
    """Build a sink that maintains each player's mean stats over their last ``window`` matches."""

    def process_batch(batch_df: DataFrame) -> None:
        upserts.merge_player_form(
            store, name, get_first_played_matches(batch_df, MATCH_STATS), window
        )

    return _build_batch_writer(histories, store, name, process_batch)


def team_form_table(
    histories: DataFrame, players: DataFrame, teams: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    """Build a sink that maintains each team's mean points scored and conceded per position."""

    def process_batch(batch_df: DataFrame) -> None:
        totals = _update_team_totals(
            store, name, batch_df, players, teams, team_form.TEAM_FORM_INPUTS
        )
        store.write(
            name,
            team_form.overall_form(totals).withColumnRenamed("form", "mean_points"),
        )

    return _build_batch_writer(histories, store, name, process_batch)


def prediction_table(
    histories: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    fixtures: DataFrame,
    store: Store,
    name: str,
) -> DataStreamWriter:
    """Build a sink that maintains the next gameweek's features and predictions, using models loaded once up front.

    Any result changes team form and therefore other players' predictions, so each micro-batch rescores all players.
    Rescoring reads one gameweek of facts rather than the whole season.
    """
    upcoming_fixtures = schedule.upcoming_team_fixtures(fixtures)
    models = load_models(store, list_seasons(upcoming_fixtures))

    def process_batch(batch_df: DataFrame) -> None:
        totals = _update_team_totals(
            store, name, batch_df, players, teams, TRAINING_INPUTS
        )
        facts = store.read(f"{name}_facts")
        features = schedule.next_gameweek_features(
            upcoming_fixtures, squads(players, teams), facts, totals
        )
        store.write(name, predict_by_season(models, features), ["season"])

    return _build_batch_writer(histories, store, name, process_batch)


def build_current_player_sink(
    snapshots: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    """Build a sink that maintains each player's latest snapshot and initial price."""
    return _build_batch_writer(
        snapshots,
        store,
        name,
        lambda df: upserts.merge_current_players(store, name, df),
    )


def daily_quality_table(
    histories: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    """Build a sink that counts records and data quality failures per UTC day, partitioned by ``fetch_week``.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state. IDs are stored
    in a narrow table instead, and each micro-batch reads only the partitions for its own fetch weeks.
    """
    failure_conditions = {
        "unplayed": "team_h_score IS NULL",
        "bad_gameweek": GAMEWEEK_OUT_OF_RANGE,
        "incomplete": " OR ".join(
            is_missing_sql(column, HISTORY_TYPES[column])
            for column in MONITORED_COLUMNS
        ),
    }
    dedup_table = f"{name}_deliveries"
    partition_columns = ["season", "fetch_week"]

    def process_batch(batch_df: DataFrame) -> None:
        partition_filter = store.upsert(
            dedup_table, batch_df, partition_columns, ["history_id"], ["fetch_day"]
        )
        by_day = (
            store.read(dedup_table)
            .filter(partition_filter)
            .groupBy(*partition_columns, "fetch_day")
        )
        counts = by_day.agg(
            count("*").alias("num_rows"),
            *[count_if(col).alias(col) for col in failure_conditions],
        )
        store.replace_partitions(name, counts, partition_columns)

    quality_flags = histories.select(
        "history_id",
        "season",
        utc_date("fetched_at").alias("fetch_day"),
        trunc(utc_date("fetched_at"), "week").alias("fetch_week"),
        *[expr(condition).alias(col) for col, condition in failure_conditions.items()],
    )
    return _build_batch_writer(quality_flags, store, name, process_batch)


def _merge_histories(
    store: Store,
    name: str,
    batch_df: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    columns: Sequence[str],
) -> Column:
    """Upsert a micro-batch into the fact table and return a filter for the affected gameweek partitions.

    The batch's facts have unique keys unless a player or their team has duplicate rows.
    """
    facts = build_facts(batch_df, players, teams, [*columns, "history_id"])
    return upserts.merge_facts(
        store, name, facts, has_unique_keys(squads(players, teams), PLAYER_KEY)
    )


def _update_team_totals(
    store: Store,
    name: str,
    batch_df: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Upsert a micro-batch into the fact table and recompute weekly team totals for the affected gameweeks.

    A late row can replace a fact that was already aggregated, so totals are recomputed rather than incremented.
    """
    facts_name = f"{name}_facts"
    totals_name = f"{name}_team_totals"
    partition_filter = _merge_histories(
        store, facts_name, batch_df, players, teams, columns
    )
    totals = team_form.weekly_totals(store.read(facts_name).filter(partition_filter))
    store.replace_partitions(
        totals_name,
        totals.repartition(*upserts.GAMEWEEK_PARTITION_COLUMNS),
        upserts.GAMEWEEK_PARTITION_COLUMNS,
    )
    return store.read(totals_name)
