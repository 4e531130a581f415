"""A single points model pooled over multiple seasons, using team ids that are stable across seasons."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.functions.identity import effective_team_id
from touchline.models.boosting import (
    PREDICTION,
    Boosting,
    PointsModel,
    prepare_training_set,
)
from touchline.models.metrics import r_squared
from touchline.models.seasonal import union_parts
from touchline.operators.seasons import list_seasons
from touchline.operators.training import LABEL, filter_splits, filter_labelled
from touchline.schemas import FACT_ID, FACT_ID_SCHEMA
from touchline.scratch import materialize
from touchline.sources.store import Store

logger = logging.getLogger(__name__)

MODEL_NAME = "all_season_model"
EFFECTIVE_TEAM_COLUMNS = {
    "team_id": "effective_team_id",
    "opponent_team": "effective_opponent_id",
}

_TEST_PREDICTION_SCHEMA = (
    f"{FACT_ID_SCHEMA}, effective_team_id bigint, effective_opponent_id bigint, {LABEL} bigint, "
    f"train_rows bigint, {PREDICTION} double, test_score double"
)


def with_effective_team_ids(
    df: DataFrame,
    teams_df: DataFrame,
    columns: Sequence[str] = tuple(EFFECTIVE_TEAM_COLUMNS),
    scope_cols: Sequence[str] = ("season",),
) -> DataFrame:
    """Replace the team ids in ``columns``, which are scoped by ``scope_cols``, with effective ids.

    Unknown teams map to null. If several teams share an id, the lowest team code is used.
    """
    team_codes_df = teams_df.groupBy(*scope_cols, "team_id").agg(
        F.min("team_code").alias("team_code")
    )
    lookup_df = materialize(
        team_codes_df.select(
            *scope_cols, "team_id", effective_team_id().alias("effective")
        )
    )
    for column in columns:
        df = df.join(
            lookup_df.withColumnRenamed("team_id", column),
            [*scope_cols, column],
            "left",
        )
        df = df.withColumn(column, col("effective")).drop("effective")
    return df


def train_and_save(
    store: Store, df: DataFrame, boosting: Boosting = Boosting()
) -> DataFrame:
    """Fit and save one model on ``df``, excluding cold-start rows and the latest season's test rows.

    Returns those test rows with their predictions and R-squared. ``df`` must already use effective team ids.
    """
    is_holdout = (col("set") == "test") & col("season").isin(list_seasons(df)[-1:])
    training_set, test_predictions_df, report = (
        prepare_training_set(filter_splits(df, "train", "test").filter(~is_holdout)),
        None,
        {"train_rows": 0},
    )
    if training_set:
        model = PointsModel.fit(training_set, boosting)
        scored_df = model.predict(filter_labelled(df.filter(is_holdout))).select(
            *FACT_ID, *EFFECTIVE_TEAM_COLUMNS, LABEL, PREDICTION
        )
        test_predictions_df = materialize(
            scored_df.withColumnsRenamed(EFFECTIVE_TEAM_COLUMNS)
        )
        report = {
            "train_rows": model.train_rows,
            "test_score": test_predictions_df.agg(r_squared(LABEL, PREDICTION)).first()[
                0
            ],
        }
        test_predictions_df = test_predictions_df.withColumns(
            {name: lit(value) for name, value in report.items()}
        )

    with store.writing(MODEL_NAME, {"report": report}):
        if training_set:
            model.save(store.spark, store.location(MODEL_NAME))
    logger.info("Stored %s: %s", store.location(MODEL_NAME), report)
    return union_parts(store.spark, [test_predictions_df], _TEST_PREDICTION_SCHEMA)


def load_model(store: Store) -> PointsModel | None:
    """Load the saved model, or return None if the last training run had no rows."""
    return (
        PointsModel.load(store.spark, store.location(MODEL_NAME))
        if store.report(MODEL_NAME)["train_rows"]
        else None
    )
