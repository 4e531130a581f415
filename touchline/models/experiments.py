"""Experiments that fit many models: backtests, hyperparameter tuning, alternative labels and cross-season prediction.

Each expects a training table stored partitioned by season, since every fit filters it independently.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number

from touchline.models import metrics
from touchline.models.boosting import (
    PREDICTION,
    Boosting,
    PointsModel,
    prepare_training_set,
)
from touchline.models.pooled import EFFECTIVE_TEAM_COLUMNS, with_effective_team_ids
from touchline.models.seasonal import fit_models, filter_season, union_parts
from touchline.operators.seasons import (
    list_seasons,
    previous_seasons,
    with_season_summary,
)
from touchline.operators.training import LABEL, filter_splits, filter_labelled
from touchline.schemas import FACT_ID_SCHEMA
from touchline.session import run_concurrently

# A smaller default model for experiments that refit repeatedly.
QUICK_BOOSTING = Boosting(trees=20, max_depth=3)


def run_walk_forward(df: DataFrame, boosting: Boosting = QUICK_BOOSTING) -> DataFrame:
    """Predict each test gameweek with a model fitted only on that season's earlier gameweeks, excluding the cold start."""
    spark = df.sparkSession
    labelled_df = filter_labelled(filter_splits(df, "train", "test"))

    def backtest_gameweek(fold: tuple[str, int]) -> DataFrame | None:
        season, gameweek = fold
        training_set = prepare_training_set(
            filter_season(labelled_df, season).filter(col("gameweek") < gameweek)
        )
        if training_set is None:
            return None
        holdout_df = filter_season(labelled_df, season).filter(
            col("gameweek") == gameweek
        )
        predictions_df = PointsModel.fit(training_set, boosting).predict(holdout_df)
        return _with_constants(
            predictions_df,
            train_rows=training_set.num_rows,
            baseline_points=training_set.label_mean,
        )

    folds = sorted(
        map(
            tuple,
            filter_splits(labelled_df, "test")
            .select("season", "gameweek")
            .distinct()
            .collect(),
        )
    )
    schema = f"{FACT_ID_SCHEMA}, {LABEL} bigint, train_rows bigint, baseline_points double, {PREDICTION} double"
    return union_parts(
        spark, run_concurrently(spark, backtest_gameweek, folds).values(), schema
    )


def tune_hyperparameters(
    df: DataFrame,
    depths: Sequence[int] = (2, 4, 6),
    rate_percents: Sequence[int] = (10, 30),
    fit_fraction: float = 0.8,
    boosting: Boosting = QUICK_BOOSTING,
) -> DataFrame:
    """Grid-search depth and learning rate, validating on the later training gameweeks.

    Each season's best combination is flagged as ``chosen``.
    """
    spark = df.sparkSession
    train_df = filter_labelled(filter_splits(df, "train"))
    train_df = with_season_summary(
        train_df, train_df, (F.max("gameweek") * fit_fraction).alias("cut")
    )
    fit_df = train_df.filter("gameweek <= cut")
    validation_df = train_df.filter("gameweek > cut")
    training_sets = run_concurrently(
        spark,
        lambda season: prepare_training_set(filter_season(fit_df, season)),
        list_seasons(validation_df),
    )

    def validate_candidate(candidate: tuple[int, int, str]) -> DataFrame:
        depth, rate_percent, season = candidate
        model = PointsModel.fit(
            training_sets[season],
            replace(boosting, max_depth=depth, learning_rate=rate_percent / 100),
        )
        return _with_constants(
            model.predict(filter_season(validation_df, season)),
            max_depth=depth,
            rate_percent=rate_percent,
            fit_rows=model.train_rows,
            mean=model.label_mean,
        )

    # Schedule the deepest candidates first because they take the longest to fit.
    candidates = product(
        sorted(depths, reverse=True),
        rate_percents,
        filter(training_sets.get, training_sets),
    )
    schema = (
        "season string, max_depth bigint, rate_percent bigint, fit_rows bigint, "
        f"mean double, {LABEL} bigint, {PREDICTION} double"
    )
    rank_window = Window.partitionBy("season").orderBy(
        "validation_rmse", "max_depth", "rate_percent"
    )
    return (
        union_parts(
            spark,
            run_concurrently(spark, validate_candidate, candidates).values(),
            schema,
        )
        .groupBy("season", "max_depth", "rate_percent", "fit_rows")
        .agg(
            count("*").alias("validation_rows"),
            metrics.rmse(LABEL, "mean").alias("baseline_rmse"),
            metrics.rmse(LABEL, PREDICTION).alias("validation_rmse"),
        )
        .withColumn("chosen", row_number().over(rank_window) == 1)
    )


def predict_labels(
    df: DataFrame, labels: Sequence[str], boosting: Boosting = Boosting()
) -> DataFrame:
    """Fit a model per season for each column in ``labels``, and predict the test rows that have that label."""
    spark = df.sparkSession
    models_by_label = run_concurrently(
        spark, lambda label: fit_models(df, boosting, label), labels
    )
    prediction_dfs = [
        _with_constants(
            model.predict(
                filter_labelled(
                    filter_splits(filter_season(df, season), "test"), label
                ),
                "predicted_value",
            ),
            label_name=label,
            train_rows=model.train_rows,
        ).withColumnRenamed(label, "label_value")
        for label, models in models_by_label.items()
        for season, model in models.items()
    ]
    schema = f"label_name string, {FACT_ID_SCHEMA}, train_rows bigint, label_value double, predicted_value double"
    return union_parts(spark, prediction_dfs, schema)


def predict_from_previous_season(
    df: DataFrame, teams_df: DataFrame, boosting: Boosting = QUICK_BOOSTING
) -> DataFrame:
    """Predict each season with a model fitted on the previous season's train and test rows, using effective team ids."""
    spark = df.sparkSession
    remapped_df = with_effective_team_ids(df, teams_df)
    previous_by_season = previous_seasons(df)

    def predict_season(season: str) -> DataFrame | None:
        training_set = prepare_training_set(
            filter_splits(
                filter_season(remapped_df, previous_by_season[season]), "train", "test"
            )
        )
        if training_set is None:
            return None
        predictions_df = PointsModel.fit(training_set, boosting).predict(
            filter_season(remapped_df, season)
        )
        predictions_df = _with_constants(
            predictions_df,
            model_season=previous_by_season[season],
            train_rows=training_set.num_rows,
        )
        return predictions_df.withColumnsRenamed(EFFECTIVE_TEAM_COLUMNS)

    schema = (
        f"{FACT_ID_SCHEMA}, model_season string, train_rows bigint, effective_team_id bigint, "
        f"effective_opponent_id bigint, {LABEL} bigint, {PREDICTION} double"
    )
    return union_parts(
        spark,
        run_concurrently(spark, predict_season, previous_by_season).values(),
        schema,
    )


def _with_constants(df: DataFrame, **values: object) -> DataFrame:
    return df.withColumns({name: lit(value) for name, value in values.items()})
