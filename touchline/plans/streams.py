"""Jobs that replay an input table through a streaming query, with a mid-stream restart, and return the sink table.

For a live source, pass its ``readStream`` to the corresponding function in :mod:`touchline.streaming.sinks`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from touchline.models.boosting import PREDICTION, Boosting
from touchline.models.seasonal import train_and_store
from touchline.operators import upserts
from touchline.operators.player_form import form_column
from touchline.operators.schedule import MATCH_ID
from touchline.operators.team_form import TEAM_FEATURES, TEAM_FORM_INPUTS
from touchline.operators.training import DEFAULT_WINDOW, LABEL, TRAINING_INPUTS
from touchline.plans.inputs import Inputs
from touchline.schemas import FACT_COLUMNS, FACT_KEY, HISTORY_TYPES, MATCH_STATS
from touchline.sources.store import Store, open_store
from touchline.streaming import sinks
from touchline.streaming.replay import replay


def stream_ingest_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest player summaries as they arrive, keeping each player's latest played match per gameweek."""
    store = open_store(spark, output_dir)
    name = "live_histories"
    summaries = Inputs(spark, data_dir).text("summary_payloads")
    replay(
        summaries,
        "payload_id",
        _landing_path(store, name),
        lambda stream: sinks.build_history_sink(stream, store, name),
    )
    return store.read(name).selectExpr("season", *HISTORY_TYPES, "payload_id")


def stream_player_gameweeks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the fact table as history rows arrive. The final table matches the batch result."""
    store = open_store(spark, output_dir)
    inputs = Inputs(spark, data_dir)
    static_dfs = (inputs.players(), inputs.teams())
    facts = _replay_histories(
        inputs, FACT_COLUMNS, sinks.fact_table, static_dfs, store, "live_facts"
    )
    return facts.selectExpr(*FACT_COLUMNS)


def stream_player_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each player's rolling five-match form as results arrive, including late-arriving results."""
    store = open_store(spark, output_dir)
    name = "live_player_form"
    _replay_histories(
        Inputs(spark, data_dir), MATCH_STATS, sinks.player_form_table, (), store, name
    )
    return upserts.read_current_player_form(store, name)


def stream_team_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each team's mean points scored and conceded per position as results arrive."""
    store = open_store(spark, output_dir)
    inputs = Inputs(spark, data_dir)
    static_dfs = (inputs.players(), inputs.teams())
    return _replay_histories(
        inputs,
        TEAM_FORM_INPUTS,
        sinks.team_form_table,
        static_dfs,
        store,
        "live_team_form",
    )


def stream_latest_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each player's latest state and price change since their first snapshot."""
    store = open_store(spark, output_dir)
    name = "live_players"
    snapshots = Inputs(spark, data_dir).snapshots()
    replay(
        snapshots,
        "snapshot_id",
        _landing_path(store, name),
        lambda stream: sinks.build_current_player_sink(stream, store, name),
    )
    return upserts.read_current_players(store, name)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily counts of total, unplayed, invalid-gameweek and incomplete history rows as they arrive."""
    store = open_store(spark, output_dir)
    inputs = Inputs(spark, data_dir)
    columns = ["fetched_at", *sinks.MONITORED_COLUMNS]
    return _replay_histories(
        inputs, columns, sinks.daily_quality_table, (), store, "live_quality"
    ).drop("fetch_week")


def stream_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train and save the models, then refresh the next gameweek's predictions as results arrive."""
    store = open_store(spark, output_dir)
    inputs = Inputs(spark, data_dir)
    train_and_store(store, inputs.reusable_training_table(), boosting)
    static_dfs = (inputs.players(), inputs.teams(), inputs.fixtures())
    predictions = _replay_histories(
        inputs,
        TRAINING_INPUTS,
        sinks.prediction_table,
        static_dfs,
        store,
        "live_predictions",
    )
    return predictions.select(
        *MATCH_ID, form_column(LABEL, DEFAULT_WINDOW), *TEAM_FEATURES, PREDICTION
    )


def _landing_path(store: Store, name: str) -> str:
    return store.location(f"_landing/{name}")


def _replay_histories(
    inputs: Inputs,
    columns: Sequence[str],
    build_sink: Callable[..., DataStreamWriter],
    static_dfs: Sequence[DataFrame],
    store: Store,
    name: str,
) -> DataFrame:
    """Replay all history rows, projected to the ``columns`` the sink requires, and return the sink table."""
    histories = inputs.histories()
    required_columns = {*FACT_KEY, "history_id", "team_h_score", *columns}
    df = histories.selectExpr(
        *[column for column in histories.columns if column in required_columns]
    )
    replay(
        df,
        "history_id",
        _landing_path(store, name),
        lambda stream: build_sink(stream, *static_dfs, store, name),
    )
    return store.read(name)
