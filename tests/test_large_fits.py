"""Tests for large fits, which train on blocks of binned features and must produce the same model as MLlib."""

import gc

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql.functions import explode, expr

from tests.comparison import (
    query_duckdb,
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
)
from touchline.models import binned, diagnostics, pooled, seasonal
from touchline.models.boosting import (
    PREDICTION,
    Boosting,
    PointsModel,
    prepare_training_set,
    compute_training_stats,
)
from touchline.models.histograms import ROOT, Block
from touchline.operators.training import LABEL, numeric_features
from touchline.plans import features_sql, modelling, refresh, streams
from touchline.schemas import FACT_ID
from touchline.scratch import materialize

SMALL_BOOSTING = Boosting(trees=3, max_depth=3)
TINY_BOOSTING = Boosting(trees=2, max_depth=2, min_leaf_rows=2)
LAST_POINTS = "total_points_rolling_previous_1"


@pytest.fixture(scope="module")
def noisy(spark):
    """Synthetic data with missing values and null and unseen categories, large enough that split thresholds are sampled."""
    indexed_features = enumerate(numeric_features())
    columns = {
        "season": "'s'",
        "player_id": "id div 10",
        "gameweek": "id % 10 + 1",
        "opponent_team": "pmod(xxhash64(id, 1), 7)",
        "was_home": "hash(id, 2) > 0",
        "element_type": "nullif(pmod(xxhash64(id, 3), 4), 0)",
        "team_id": "if(id % 10 = 9, 99L, 1L)",
        **{
            name: f"double(pmod(hash(id, '{name}'), {3**n}))"
            for n, name in indexed_features
        },
        LAST_POINTS: "if(id % 7 = 0, NULL, pmod(hash(id, 4), 997) / 200)",
        "set": "if(id % 10 < 8, 'train', 'test')",
    }
    df = spark.range(20_000).selectExpr(
        *[f"{expression} AS `{name}`" for name, expression in columns.items()]
    )
    signal = f"coalesce({LAST_POINTS}, 7) + opponent_team % 3 + coalesce(element_type, 5) + int(was_home)"
    return materialize(
        df.withColumn(
            LABEL, expr(f"bigint({signal} + pmod(hash(player_id, gameweek), 3))")
        )
    )


@pytest.fixture
def make_fits_large(monkeypatch):
    """Return a function that forces all later fits onto the large-fit path and fails the test if MLlib's fit is called."""

    def force_large_fits() -> None:
        monkeypatch.setattr("touchline.models.boosting._ROWS_OF_A_LARGE_FIT", 0)
        monkeypatch.setattr(
            GBTRegressor,
            "fit",
            lambda *_: pytest.fail("A large fit went through MLlib"),
        )

    # Split thresholds depend on partitioning and row order, so use the same layout for both training paths.
    monkeypatch.setattr("touchline.models.boosting.fitting_tasks", lambda _: 3)
    monkeypatch.setattr("touchline.models.boosting.fitting_order", lambda *_: FACT_ID)
    return force_large_fits


def collect_predictions(scored_df) -> list[float]:
    return [row[-1] for row in collect_sorted_rows(scored_df, *FACT_ID, PREDICTION)]


def test_large_pooled_fit_matches_mllib_predictions(
    noisy, store, make_fits_large, monkeypatch
):
    boosting = Boosting(trees=4)
    expected = collect_predictions(pooled.train_and_save(store, noisy, boosting))
    make_fits_large()
    monkeypatch.setattr("touchline.models.binned._TREES_BETWEEN_CHECKPOINTS", 2)
    np.testing.assert_allclose(
        collect_predictions(pooled.train_and_save(store, noisy, boosting)),
        expected,
        rtol=1e-12,
    )
    assert len(expected) == 4000 and len(set(expected)) > 200


@pytest.mark.parametrize(
    "label, condition",
    [
        ("3", "true"),
        (LABEL, "player_id = 0 AND gameweek = 1"),
        (LABEL, "player_id < 19"),
    ],
    ids=["constant_label", "one_row", "too_few_rows_for_two_leaves"],
)
def test_large_fit_without_valid_splits_predicts_label_mean(
    noisy, make_fits_large, label, condition
):
    make_fits_large()
    model = PointsModel.fit(
        prepare_training_set(noisy.withColumn(LABEL, expr(label)).filter(condition)),
        SMALL_BOOSTING,
    )
    assert model.trees.totalNumNodes == SMALL_BOOSTING.trees
    np.testing.assert_allclose(
        collect_predictions(model.predict(noisy)), model.label_mean, rtol=1e-12
    )


def test_training_stats_use_object_hash_aggregate_only_for_distinct_categories(noisy):
    stats_df = compute_training_stats(noisy, numeric_features(), LABEL)
    object_aggregates = [
        line
        for line in physical_plan(stats_df).splitlines()
        if "ObjectHashAggregate" in line
    ]
    assert object_aggregates and not any("avg(" in line for line in object_aggregates)
    encoding, num_rows, *_ = stats_df.first()
    assert (encoding.levels.element_type, encoding.levels.team_id, num_rows) == (
        [1, 2, 3, None],
        [1, 99],
        20_000,
    )


def test_large_fit_matches_mllib_feature_importance_and_train_rmse(
    noisy, store, make_fits_large
):
    def compute_diagnostics() -> list[float]:
        importance = diagnostics.compute_feature_importance(
            store, seasonal.train_and_store(store, noisy, SMALL_BOOSTING).models
        )
        curve = diagnostics.error_by_tree_count(noisy, SMALL_BOOSTING)
        return [
            row[1]
            for row in collect_sorted_rows(importance, "feature", "importance")
            + collect_sorted_rows(curve, "num_trees", "train_rmse")
        ]

    expected = compute_diagnostics()
    make_fits_large()
    np.testing.assert_allclose(compute_diagnostics(), expected, rtol=1e-9)


def test_large_fit_predictions_are_unchanged_after_save_and_load(
    noisy, store, make_fits_large
):
    make_fits_large()
    scored_df = seasonal.predict_by_season(
        seasonal.train_and_store(store, noisy, SMALL_BOOSTING).models, noisy
    )
    reloaded_predictions = collect_predictions(
        seasonal.predict_by_season(seasonal.load_models(store), noisy)
    )
    assert len(
        reloaded_predictions
    ) == 20_000 and reloaded_predictions == collect_predictions(scored_df)


def test_large_fit_vectorized_scoring_matches_mllib_transform(
    noisy, make_fits_large, monkeypatch
):
    make_fits_large()
    model = PointsModel.fit(
        prepare_training_set(noisy.filter("set = 'train'")), Boosting(trees=3)
    )
    values_sql = (
        f"array({LAST_POINTS}, double('NaN'), double('Infinity'), double('-Infinity'))"
    )
    edge_cases_df = noisy.coalesce(1).withColumn(LAST_POINTS, explode(expr(values_sql)))
    edge_cases_df = edge_cases_df.withColumn(
        "opponent_team", expr("nullif(opponent_team + player_id % 3, 8)")
    )
    mllib_scored_df = model.trees.transform(model.encoder.encode(edge_cases_df)).drop(
        "features"
    )

    monkeypatch.setattr(
        GBTRegressionModel,
        "transform",
        lambda *_: pytest.fail("Rows were scored one by one"),
    )
    scored_df = model.predict(model.predict(mllib_scored_df, "first"))
    expected, first, second = np.array(
        collect_sorted_rows(scored_df, "prediction", "first", PREDICTION)
    ).T
    assert (
        scored_df.columns == [*mllib_scored_df.columns, "first", PREDICTION]
        and len(expected) == 80_000
    )
    np.testing.assert_allclose([first, second], [expected, expected], rtol=1e-12)
    assert collect_sorted_rows(model.predict(noisy.filter("player_id % 2 = 2"))) == []


def test_histogram_aggregation_excludes_imported_modules_from_gc(spark):
    def generate_blocks(_):
        block = Block(np.zeros((1, 5), np.uint8), np.full(5, 2.0), np.zeros(1))
        yield block
        yield block._replace(
            squares=np.array([sum(obj is np for obj in gc.get_objects())])
        )

    blocks = spark.sparkContext.parallelize([0], 1).mapPartitions(generate_blocks)
    histograms, tracked_module_counts = binned._aggregate_histograms(
        blocks, 1, {}, [ROOT]
    )
    assert (histograms.ravel().tolist(), tracked_module_counts.tolist()) == (
        [10, 20],
        [0],
    )


def assert_scored_by_stored_models(predictions_df, store, features_query, data_dir):
    features_df = store.spark.createDataFrame(query_duckdb(features_query, data_dir))
    expected = (
        seasonal.predict_by_season(seasonal.load_models(store), features_df)
        .select(predictions_df.columns)
        .toArrow()
    )
    assert expected.num_rows > 0
    assert_same_rows(predictions_df.toArrow(), expected)


def test_stream_predictions_with_large_fit(
    spark, awkward_league, store, make_fits_large
):
    make_fits_large()
    predictions_df = streams.stream_predictions(
        spark, awkward_league, store.base, TINY_BOOSTING
    )
    assert_scored_by_stored_models(
        predictions_df, store, features_sql.NEXT_GAMEWEEK_FEATURES, awkward_league
    )


def test_refresh_named_season_with_large_fit(
    spark, small_league, store, make_fits_large
):
    make_fits_large()
    report_df = refresh.refresh_named_season(
        spark, small_league, store.base, TINY_BOOSTING
    )
    models_df = report_df.filter("output_name = 'points_model' AND num_rows > 0")
    assert collect_sorted_rows(models_df, "run_no", "label_name") == [
        (1, "total_points_current"),
        (2, "total_points_weighted"),
    ]


def test_forecast_with_large_fit(spark, awkward_league, store, make_fits_large):
    make_fits_large()
    forecast_df = modelling.forecast_five_gameweeks(
        spark, awkward_league, store.base, TINY_BOOSTING
    )
    assert_scored_by_stored_models(
        forecast_df, store, features_sql.FIVE_GAMEWEEK_FEATURES, awkward_league
    )


def test_availability_adjusted_picks_with_large_fit(
    spark, awkward_league, store, make_fits_large
):
    make_fits_large()
    picks_df = modelling.availability_adjusted_picks(
        spark, awkward_league, store.base, TINY_BOOSTING
    )
    assert not picks_df.isEmpty()
    predictions_df = store.read("predictions")
    assert_scored_by_stored_models(
        predictions_df, store, features_sql.NEXT_GAMEWEEK_FEATURES, awkward_league
    )
