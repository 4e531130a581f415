"""Jobs that build and profile model features and labels."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.models import encoding
from touchline.operators import profiling, schedule, training
from touchline.operators.player_form import with_weighted_label
from touchline.operators.snapshots import with_match_team_id, with_kickoff_snapshot
from touchline.operators.team_form import weekly_totals
from touchline.plans import outputs
from touchline.plans.inputs import SOURCES, Inputs
from touchline.schemas import CATEGORICAL_COLUMNS, FACT_ID
from touchline.scratch import materialize
from touchline.sources.store import open_store


def training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: int = training.DEFAULT_WINDOW,
    train_share: float = training.DEFAULT_TRAIN_SHARE,
    seasons: Collection[str] | None = None,
) -> DataFrame:
    """Write the training table: previous-gameweek player, team and opponent form, label and time-based split.

    Ownership and team use the player's current values, which causes minor data leakage;
    :func:`point_in_time_training_data` avoids this.
    """
    store = open_store(spark, output_dir, outputs.window_prefix(window))
    inputs = Inputs(spark, data_dir, seasons)
    input_seasons = inputs.seasons(*SOURCES["table"])
    return outputs.store_training_table(
        store, inputs.training_facts, input_seasons, window, train_share
    )


def training_data_window_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with a five-match player form window, giving a five-gameweek cold start."""
    return Inputs(spark, data_dir).training_table(window=5)


def point_in_time_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table using ownership as of kickoff and the player's team in each match."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.facts([*training.TRAINING_INPUTS, "fixture", "kickoff_time"])
    facts = with_match_team_id(facts, inputs.fixtures())
    kickoff_facts = with_kickoff_snapshot(
        facts, inputs.snapshots(), ["selected_by_percent"]
    )
    kickoff_facts = kickoff_facts.withColumn(
        "selected_by_percent", col("snapshot.selected_by_percent")
    )
    return training.build_training_table(
        kickoff_facts, totals=materialize(weekly_totals(facts))
    )


def gap_tolerant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with its latest prior form, even after a blank gameweek where the exact lag is null."""
    return training.build_gap_tolerant_features(
        Inputs(spark, data_dir).facts(training.TRAINING_INPUTS)
    )


def weighted_label(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    """Build a gameweek-weighted label from a match's points and the mean over the next ``horizon`` matches."""
    return with_weighted_label(Inputs(spark, data_dir).facts([training.LABEL]), horizon)


def upcoming_features(
    spark: SparkSession, data_dir: str, window: int = training.DEFAULT_WINDOW
) -> DataFrame:
    """Build features for every player's matches in the next gameweek."""
    inputs = Inputs(spark, data_dir)
    upcoming = schedule.upcoming_team_fixtures(inputs.fixtures())
    facts = inputs.facts(training.TRAINING_INPUTS)
    return schedule.next_gameweek_features(
        upcoming, inputs.squads(), facts, window=window
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test rows with the 16 unencoded features and the label, for use with other models."""
    df = training.filter_splits(
        Inputs(spark, data_dir).training_table(), "train", "test"
    )
    return df.select(
        *FACT_ID,
        "set",
        *CATEGORICAL_COLUMNS,
        *encoding.numeric_input_columns(),
        training.LABEL,
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each categorical feature, fitted on each season's train split."""
    facts = materialize(Inputs(spark, data_dir).facts(CATEGORICAL_COLUMNS))
    encoded = encoding.with_season_levels(
        *_get_encoding_and_train_rows(training.with_split(facts, facts))
    )
    index_exprs = [
        f"{encoding.category_index_sql(name)} AS {name}_slot"
        for name in CATEGORICAL_COLUMNS
    ]
    return encoded.selectExpr(
        *FACT_ID, "set", *index_exprs, f"{encoding.num_slots_sql()} AS num_slots"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise numeric features using the mean and standard deviation of each season's train split."""
    numeric_columns = training.numeric_features()
    df, train_df = _get_encoding_and_train_rows(
        Inputs(spark, data_dir).reusable_training_table()
    )
    encoded = encoding.with_season_scales(df, train_df, numeric_columns)
    return encoded.selectExpr(
        *FACT_ID,
        "set",
        *[f"{encoding.scaled_sql(name)} AS {name}" for name in numeric_columns],
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the one-hot and standardised numeric features for each train and test row, with its label."""
    numeric_columns = encoding.numeric_input_columns()
    df, train_df = _get_encoding_and_train_rows(
        Inputs(spark, data_dir).reusable_training_table()
    )
    encoded = encoding.with_season_scales(
        encoding.with_season_levels(df, train_df), train_df, numeric_columns
    )
    return encoded.selectExpr(
        *FACT_ID,
        "set",
        training.LABEL,
        f"{encoding.features_sql(numeric_columns)} AS features",
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's correlation with the label on the train split, per season and position."""
    train_df = training.filter_splits(Inputs(spark, data_dir).training_table(), "train")
    return profiling.label_correlations(train_df, training.numeric_features())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric features across the cold start, train and test splits to detect missing values and drift."""
    return profiling.compute_feature_drift(
        Inputs(spark, data_dir).training_table(), training.numeric_features()
    )


def _get_encoding_and_train_rows(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows to encode (train and test) and the rows to fit the encoding on (train only)."""
    return training.filter_splits(table, "train", "test"), training.filter_splits(
        table, "train"
    )
