"""Model diagnostics: learning curves by boosting iteration and feature importance."""

import math
from collections.abc import Mapping

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from touchline.models.boosting import Boosting, PointsModel, prepare_training_set
from touchline.models.seasonal import model_location, filter_season, union_parts
from touchline.operators.seasons import list_seasons
from touchline.operators.team_form import TEAM_FEATURES
from touchline.operators.training import LABEL, filter_splits, filter_labelled
from touchline.schemas import CATEGORICAL_COLUMNS
from touchline.scratch import new_scratch_path
from touchline.session import run_concurrently
from touchline.sources.store import Store
from touchline.sources.tables import create_literal_df


def error_by_tree_count(df: DataFrame, boosting: Boosting = Boosting()) -> DataFrame:
    """Return each season's train and test RMSE using only the first n trees, for every n."""
    spark = df.sparkSession
    test_df = filter_labelled(filter_splits(df, "test"))

    def compute_learning_curve(season: str) -> list[dict]:
        training_set = prepare_training_set(
            filter_splits(filter_season(df, season), "train")
        )
        if training_set is None:
            return []
        trees = PointsModel.fit(training_set, boosting).trees
        encoded_test_df = training_set.encoder.encode(
            filter_season(test_df, season)
        ).selectExpr("features", f"double({LABEL}) AS label")
        season_stats = {
            "season": season,
            "train_rows": training_set.num_rows,
            "test_rows": encoded_test_df.count(),
            "baseline_rmse": training_set.label_deviation,
        }
        errors = zip(
            _train_mse_per_iteration(spark, trees),
            trees.evaluateEachIteration(encoded_test_df, "squared"),
            strict=True,
        )
        return [
            season_stats
            | {
                "num_trees": num_trees,
                "train_rmse": math.sqrt(train_mse),
                "test_rmse": math.sqrt(test_mse),
            }
            for num_trees, (train_mse, test_mse) in enumerate(errors, start=1)
        ]

    records = [
        record
        for curve in run_concurrently(
            spark, compute_learning_curve, list_seasons(test_df)
        ).values()
        for record in curve
    ]
    return create_literal_df(
        spark,
        records,
        "season string, num_trees bigint, train_rows bigint, test_rows bigint, "
        "baseline_rmse double, train_rmse double, test_rmse double",
    )


def _train_mse_per_iteration(
    spark: SparkSession, trees: GBTRegressionModel
) -> list[float]:
    """Compute the training MSE after each tree from leaf statistics, without rescoring the data.

    Each leaf stores the count, sum and sum of squares of its targets. The first tree subtracts the full leaf mean
    from the labels. Later trees fit twice the residual and reduce that target by 2 * tree weight * leaf mean.
    """
    location = new_scratch_path(spark, "trees")
    trees.save(location)
    count, total, sum_squares = (col("node.impurityStats")[i] for i in range(3))
    rate = 2 * trees.getStepSize()
    explained = total * total / count
    squared_error = when(col("tree") == 0, sum_squares - explained).otherwise(
        (sum_squares - rate * (2 - rate) * explained) / 4
    )
    leaves_df = _read_tree_nodes(spark, location).filter("node.leftChild < 0")
    return [
        max(mse, 0.0)
        for _, mse in sorted(
            leaves_df.groupBy("tree").agg(F.sum(squared_error) / F.sum(count)).collect()
        )
    ]


def _read_tree_nodes(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/data").toDF("tree", "node")


def compute_feature_importance(
    store: Store, models: Mapping[str, PointsModel]
) -> DataFrame:
    """Compute each feature's share of the reduction in squared training error, from the saved trees of ``models``."""
    gain_dfs = [_split_gains(store, season, model) for season, model in models.items()]
    feature_group = (
        when(col("feature").isin(CATEGORICAL_COLUMNS), "category")
        .when(col("feature").isin(TEAM_FEATURES), "team_form")
        .otherwise("player_form")
    )
    gain_share = try_divide("gain", F.sum("gain").over(Window.partitionBy("season")))
    return (
        union_parts(store.spark, gain_dfs, "season string, feature string, gain double")
        .groupBy("season", "feature")
        .agg(F.sum("gain").alias("gain"))
        .select(
            "season",
            "feature",
            feature_group.alias("feature_group"),
            coalesce(gain_share, lit(0.0)).alias("importance"),
        )
    )


def _split_gains(store: Store, season: str, model: PointsModel) -> DataFrame:
    """Return each split's reduction in squared training error, by feature. Features with no splits get a null gain.

    MLlib's built-in importances sum raw gains, which overweights every tree after the first: those trees fit twice
    the residual and are then shrunk. A tree of weight w reduces the error by only w * (1 - w) times its gain.
    """
    weight = model.trees.getStepSize()
    nodes_df = _read_tree_nodes(store.spark, f"{model_location(store, season)}/trees")
    splits_df = nodes_df.filter("node.leftChild >= 0").selectExpr(
        "node.split.featureIndex AS slot",
        f"node.gain * node.rawCount * if(tree = 0, 1, {weight * (1 - weight)}D) AS gain",
    )
    slot_features = [
        {"season": season, "slot": slot, "feature": name}
        for slot, name in enumerate(model.encoder.slot_inputs())
    ]
    return create_literal_df(
        store.spark, slot_features, "season string, slot int, feature string"
    ).join(splits_df, "slot", "left")
