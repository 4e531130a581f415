"""Per-season points models: concurrent training, persistence and scoring."""

import logging
from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.models.boosting import (
    PREDICTION,
    Boosting,
    PointsModel,
    prepare_training_set,
)
from touchline.models.metrics import r_squared
from touchline.operators.seasons import list_seasons
from touchline.operators.training import (
    DEFAULT_WINDOW,
    LABEL,
    filter_splits,
    filter_labelled,
)
from touchline.schemas import FACT_ID
from touchline.scratch import materialize
from touchline.session import run_concurrently
from touchline.sources.store import Store
from touchline.sources.tables import create_literal_df

logger = logging.getLogger(__name__)

MODEL_NAME = "points_model"


def filter_season(rows: DataFrame, season: str) -> DataFrame:
    return rows.filter(col("season") == season)


def union_parts(
    spark: SparkSession, parts: Iterable[DataFrame | None], schema: str
) -> DataFrame:
    """Union the non-None ``parts``, selecting the columns of ``schema``. Return an empty DataFrame if there are none."""
    union_df = create_literal_df(spark, [], schema).limit(0)
    for part in parts:
        if part is not None:
            union_df = union_df.union(part.select(union_df.columns))
    return union_df


def fit_models(
    table: DataFrame,
    boosting: Boosting = Boosting(),
    label: str = LABEL,
    window: int = DEFAULT_WINDOW,
    seasons: Collection[str] | None = None,
) -> dict[str, PointsModel]:
    """Fit a model for each season that has labelled training rows. Fits run concurrently and each is distributed.

    Each fit filters ``table`` independently, so pass a table that is stored partitioned by season.
    """

    def fit_season(season: str) -> PointsModel | None:
        training_set = prepare_training_set(
            filter_splits(filter_season(table, season), "train"), label, window
        )
        return PointsModel.fit(training_set, boosting) if training_set else None

    models = run_concurrently(
        table.sparkSession,
        fit_season,
        list_seasons(table) if seasons is None else seasons,
    )
    return {season: model for season, model in models.items() if model}


def predict_by_season(
    models: Mapping[str, PointsModel], rows: DataFrame, name: str = PREDICTION
) -> DataFrame:
    """Score each row with its season's model. Rows from seasons without a model are dropped."""
    scored_dfs = [
        model.predict(filter_season(rows, season), name)
        for season, model in models.items()
    ]
    return union_parts(
        rows.sparkSession, scored_dfs, f"{rows.schema.toDDL()}, {name} double"
    )


def model_location(store: Store, season: str, name: str = MODEL_NAME) -> str:
    return f"{store.location(name)}/season={quote(season, safe='')}"


class TrainingResult(NamedTuple):
    """The fitted models by season, and the key, actual points and prediction of each labelled test row."""

    models: dict[str, PointsModel]
    tested: DataFrame


def train_and_store(
    store: Store,
    table: DataFrame,
    boosting: Boosting = Boosting(),
    label: str = LABEL,
    window: int = DEFAULT_WINDOW,
    seasons: Collection[str] | None = None,
    name: str = MODEL_NAME,
) -> TrainingResult:
    """Fit, evaluate and save the models for ``seasons`` (default: all in ``table``), overwriting previous versions.

    For every season that has a model, the output's report records ``label_name``, ``train_rows`` and
    ``test_score``, the R-squared on labelled test rows.
    """
    seasons = list_seasons(table) if seasons is None else seasons
    models = fit_models(table, boosting, label, window, seasons)
    scored_df = predict_by_season(
        models, filter_labelled(filter_splits(table, "test"), label)
    )
    test_predictions_df = materialize(
        scored_df.select(*dict.fromkeys([*FACT_ID, LABEL, label, PREDICTION]))
    )
    test_scores = dict(
        test_predictions_df.groupBy("season")
        .agg(r_squared(label, PREDICTION))
        .collect()
    )

    def save_model(season: str) -> None:
        models[season].save(store.spark, model_location(store, season, name))

    with store.writing_seasons(name, {}, seasons) as season_metrics:
        run_concurrently(store.spark, save_model, models)
        for season, model in models.items():
            season_metrics[season] = {
                "label_name": label,
                "train_rows": model.train_rows,
                "test_score": test_scores.get(season),
            }
    logger.info("Stored %s: %s", store.location(name), season_metrics)
    return TrainingResult(models, test_predictions_df)


def load_model_metrics(store: Store, name: str = MODEL_NAME) -> dict[str, dict]:
    """Return ``label_name``, ``train_rows`` and ``test_score`` for each season with a successfully saved model."""
    return store.report(name)["seasons"] if store.record(name) else {}


def load_models(
    store: Store, seasons: Collection[str] | None = None, name: str = MODEL_NAME
) -> dict[str, PointsModel]:
    """Load the models for ``seasons`` (default: all) from their saved files alone, skipping seasons without one."""

    def load_model(season: str) -> PointsModel:
        return PointsModel.load(store.spark, model_location(store, season, name))

    saved_seasons = [
        season
        for season in load_model_metrics(store, name)
        if seasons is None or season in seasons
    ]
    return run_concurrently(store.spark, load_model, saved_seasons)
