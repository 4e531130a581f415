"""Baseline predictors for benchmarking the gradient-boosted trees."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    col,
    count,
    expr,
    first,
    lit,
    zip_with,
)

from touchline.models import encoding, metrics
from touchline.models.boosting import PREDICTION
from touchline.models.seasonal import filter_season, union_parts
from touchline.operators.player_form import form_column
from touchline.operators.seasons import with_season_summary
from touchline.operators.team_form import AGAINST, BY
from touchline.operators.training import (
    DEFAULT_WINDOW,
    LABEL,
    filter_splits,
    filter_labelled,
)
from touchline.schemas import FACT_ID_SCHEMA
from touchline.scratch import materialize
from touchline.session import run_concurrently


def score_naive_predictors(df: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Compute test metrics for the training mean and for single-feature predictors that fall back to it on null."""
    predictors = {
        "train_mean": "train_mean",
        "last_points": form_column(LABEL, window),
        "points_against": AGAINST.feature,
        "points_by": BY.feature,
    }
    stack_args = ", ".join(
        f"'{name}', coalesce({column}, train_mean)"
        for name, column in predictors.items()
    )
    feature_columns = [column for column in predictors.values() if column in df.columns]
    df = materialize(
        filter_labelled(filter_splits(df, "train", "test")).select(
            "season", "set", LABEL, *feature_columns
        )
    )
    return (
        with_season_summary(
            filter_splits(df, "test"),
            filter_splits(df, "train"),
            avg(LABEL).alias("train_mean"),
        )
        .selectExpr(
            "season",
            LABEL,
            f"stack({len(predictors)}, {stack_args}) AS (predictor, guess)",
        )
        .groupBy("season", "predictor")
        .agg(
            count("*").alias("test_rows"),
            metrics.r_squared(LABEL, "guess").alias("r2"),
            metrics.rmse(LABEL, "guess").alias("rmse"),
            metrics.mae(LABEL, "guess").alias("mae"),
        )
    )


def ridge_predictions(
    df: DataFrame, penalty: float = 1.0, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Predict each season's test rows using ridge regression with L2 regularization strength ``penalty``.

    Missing numeric values are imputed as 0 (the training mean), and the intercept is not penalised. One distributed
    pass aggregates the normal equations, which have one row per feature and are solved exactly. ``LinearRegression``
    would leave constant features unpenalised and then fall back to an approximate solver.
    """
    if penalty <= 0:
        raise ValueError(
            "The indicators of a category sum to 1, so only a positive penalty has a unique solution"
        )
    numeric_columns = encoding.numeric_input_columns(window)
    train_df = filter_splits(df, "train")
    seasons_df = filter_labelled(train_df).select("season").distinct()
    encoding_df = materialize(
        encoding.with_season_scales(
            encoding.with_season_levels(seasons_df, train_df), train_df, numeric_columns
        )
    )
    widths = dict(
        encoding_df.selectExpr(
            "season", f"1 + {encoding.num_slots_sql()} + {len(numeric_columns)}"
        ).collect()
    )
    features_df = with_season_summary(
        filter_labelled(df),
        encoding_df,
        *[first(name).alias(name) for name in ("levels", "scales")],
    )
    features_df = features_df.withColumn(
        "inputs",
        expr(f"array(1D) || {encoding.features_sql(numeric_columns, missing=0.0)}"),
    )

    def predict_season(season: str) -> DataFrame:
        weights = _fit_ridge_weights(
            filter_splits(filter_season(features_df, season), "train"),
            widths[season],
            penalty,
        )
        terms = zip_with("inputs", lit(weights), lambda value, weight: value * weight)
        prediction = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return filter_splits(filter_season(features_df, season), "test").withColumn(
            PREDICTION, prediction
        )

    predictions = run_concurrently(df.sparkSession, predict_season, widths)
    return union_parts(
        df.sparkSession,
        predictions.values(),
        f"{FACT_ID_SCHEMA}, {LABEL} bigint, {PREDICTION} double",
    )


def _fit_ridge_weights(train_df: DataFrame, width: int, penalty: float) -> list[float]:
    """Fit one weight for each of the ``width`` elements of ``inputs``. The first is the intercept's constant 1."""
    labelled_vector = array_to_vector(
        array_append("inputs", col(LABEL).cast("double"))
    ).alias("row")
    vectors_df = MLUtils.convertVectorColumnsFromML(
        encoding.with_sparse_vector(train_df.select(labelled_vector), "row", width + 1)
    )
    gramian = RowMatrix(vectors_df, numCols=width + 1).computeGramianMatrix().toArray()
    penalty_matrix = np.diag([0.0] + [penalty] * (width - 1))
    return np.linalg.solve(
        gramian[:width, :width] + penalty_matrix, gramian[:width, width]
    ).tolist()
