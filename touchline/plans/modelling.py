"""Jobs that train, save, evaluate and apply the points model."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.models import baselines, diagnostics, experiments, pooled, seasonal
from touchline.models.boosting import PREDICTION, Boosting
from touchline.operators import schedule
from touchline.operators.ratings import rank_picks
from touchline.operators.seasons import list_seasons, lookup_by_season, filter_seasons
from touchline.operators.training import (
    CURRENT_POINTS,
    DEFAULT_WINDOW,
    LABEL,
    LONG_RANGE_LABELS,
    TRAINING_INPUTS,
    build_training_table,
)
from touchline.plans import outputs
from touchline.plans.inputs import SOURCES, Inputs
from touchline.schemas import FACT_ID
from touchline.scratch import materialize
from touchline.sources.store import Store, open_store
from touchline.sources.tables import union_with_label


def train_points_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
    window: int = DEFAULT_WINDOW,
    label: str = CURRENT_POINTS,
    seasons: Collection[str] | None = None,
) -> DataFrame:
    """Train and save each season's model, and return its test set predictions with their R-squared.

    ``label`` is total_points_current, total_points_next_5 or total_points_weighted.
    """
    store = open_store(spark, output_dir, outputs.window_prefix(window))
    inputs = Inputs(spark, data_dir, seasons)
    training_df = inputs.reusable_training_table(window, [label])
    result = seasonal.train_and_store(
        store, training_df, boosting, label, window, inputs.seasons(*SOURCES["table"])
    )
    metrics = lookup_by_season(
        seasonal.load_model_metrics(store),
        "struct<train_rows: bigint, test_score: double>",
    )
    predictions_df = result.tested.withColumn("figures", metrics)
    return predictions_df.select(
        *FACT_ID, LABEL, "figures.train_rows", PREDICTION, "figures.test_score"
    )


def all_season_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train and save one model on all seasons from all sources, and score the latest season's test gameweeks."""
    inputs = Inputs(spark, data_dir)
    extra_columns = ["origin", "effective_team_id"]
    facts_df = materialize(
        inputs.facts_of_all_origins([*TRAINING_INPUTS, "effective_team_id"])
    )
    training_df = build_training_table(facts_df, keep=extra_columns).withColumn(
        "team_id", col("effective_team_id")
    )
    teams_df = union_with_label("origin", inputs.teams_by_origin)
    training_df = pooled.with_effective_team_ids(
        training_df, teams_df, ["opponent_team"], ["season", "origin"]
    ).drop(*extra_columns)
    return pooled.train_and_save(
        open_store(spark, output_dir), materialize(training_df, ["season"]), boosting
    )


def score_stored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train, save and reload each season's model, and score the full training table with both copies."""
    store = open_store(spark, output_dir)
    training_df = Inputs(spark, data_dir).reusable_training_table()
    models = seasonal.train_and_store(store, training_df, boosting).models
    scored_df = seasonal.predict_by_season(models, training_df, "fitted_points")
    rescored_df = seasonal.predict_by_season(seasonal.load_models(store), scored_df)
    return rescored_df.select(*FACT_ID, "set", LABEL, "fitted_points", PREDICTION)


def predict_upcoming(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
    window: int = DEFAULT_WINDOW,
    seasons: Collection[str] | None = None,
) -> DataFrame:
    """Write each player's predicted points for the next gameweek's matches, using the season's saved model."""
    store = open_store(spark, output_dir, outputs.window_prefix(window))
    inputs = Inputs(spark, data_dir, seasons)
    upcoming_df = schedule.upcoming_team_fixtures(inputs.fixtures())
    facts_df = inputs.training_facts
    totals_df = inputs.training_totals
    features_df = schedule.next_gameweek_features(
        upcoming_df, inputs.squads(), facts_df, totals_df, window
    )
    predictions_df = _score_with_stored_models(
        store, inputs, features_df, boosting, window
    )
    return outputs.store_predictions(store, predictions_df, inputs.seasons("fixtures"))


def forecast_five_gameweeks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Predict each player's points for every match in the next five gameweeks, using their latest form."""
    inputs = Inputs(spark, data_dir)
    facts_df = inputs.training_facts
    totals_df = inputs.training_totals
    features_df = schedule.frozen_form_features(
        inputs.fixtures(), inputs.squads(), facts_df, horizon=5, totals=totals_df
    )
    forecast_df = _score_with_stored_models(
        open_store(spark, output_dir), inputs, features_df, boosting
    )
    return forecast_df.select(
        *schedule.MATCH_ID, "opponent_team", "was_home", "form_gameweek", PREDICTION
    )


def availability_adjusted_picks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Rank players within each position by next gameweek's predicted points, scaled by their chance of playing."""
    return rank_picks(
        predict_upcoming(spark, data_dir, output_dir, boosting),
        Inputs(spark, data_dir).players(),
    )


def baseline_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test errors of four naive baselines that need no training, as a benchmark for models."""
    return baselines.score_naive_predictors(
        build_training_table(Inputs(spark, data_dir).training_facts)
    )


def ridge_baseline(
    spark: SparkSession, data_dir: str, penalty: float = 1.0
) -> DataFrame:
    """Return test set predictions from a ridge regression on the model matrix, as a reproducible baseline."""
    return baselines.ridge_predictions(
        Inputs(spark, data_dir).reusable_training_table(), penalty
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, boosting: Boosting = experiments.QUICK_BOOSTING
) -> DataFrame:
    """Backtest weekly retraining: predict each test gameweek with a model trained on the preceding gameweeks."""
    return experiments.run_walk_forward(
        Inputs(spark, data_dir).reusable_training_table(), boosting
    )


def tune_points_model(
    spark: SparkSession, data_dir: str, boosting: Boosting = experiments.QUICK_BOOSTING
) -> DataFrame:
    """Tune tree depth and learning rate, validating on the later training gameweeks and holding out the test set."""
    return experiments.tune_hyperparameters(
        Inputs(spark, data_dir).reusable_training_table(), boosting=boosting
    )


def label_variant_models(
    spark: SparkSession,
    data_dir: str,
    labels: tuple[str, ...] = LONG_RANGE_LABELS,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train the points model on labels with a five-match horizon, and return test set predictions for each."""
    return experiments.predict_labels(
        Inputs(spark, data_dir).reusable_training_table(labels=labels), labels, boosting
    )


def carry_over_model(
    spark: SparkSession, data_dir: str, boosting: Boosting = experiments.QUICK_BOOSTING
) -> DataFrame:
    """Predict each season from its first gameweek onwards, using a model trained on the previous season."""
    inputs = Inputs(spark, data_dir)
    return experiments.predict_from_previous_season(
        inputs.reusable_training_table(), inputs.teams(), boosting
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Return the train and test error after each boosting iteration, to show where the model starts to overfit."""
    return diagnostics.error_by_tree_count(
        Inputs(spark, data_dir).reusable_training_table(), boosting
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train and save each season's model, and return each feature's share of the trees' total error reduction."""
    store = open_store(spark, output_dir)
    result = seasonal.train_and_store(
        store, Inputs(spark, data_dir).reusable_training_table(), boosting
    )
    return diagnostics.compute_feature_importance(store, result.models)


def _score_with_stored_models(
    store: Store,
    inputs: Inputs,
    features_df: DataFrame,
    boosting: Boosting,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Score ``features_df`` with the saved models, first training and saving a model for any season without one."""
    features_df = materialize(features_df, ["season"])
    seasons = list_seasons(features_df)
    missing_seasons = sorted(set(seasons) - seasonal.load_model_metrics(store).keys())
    if missing_seasons:
        facts_df, totals_df = (
            filter_seasons(df, missing_seasons)
            for df in (inputs.training_facts, inputs.training_totals)
        )
        training_df = build_training_table(facts_df, window, totals=totals_df)
        seasonal.train_and_store(
            store,
            materialize(training_df, ["season"]),
            boosting,
            window=window,
            seasons=missing_seasons,
        )
    return seasonal.predict_by_season(seasonal.load_models(store, seasons), features_df)
