"""Tests for the points model and its experiments. Most use a few shallow trees, which exercise the same code paths."""

import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql.functions import col, explode, expr, spark_partition_id

from tests.comparison import (
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    get_data_file_mtimes,
    collect_sorted_rows,
)
from touchline.models import (
    diagnostics,
    encoding,
    experiments,
    metrics,
    pooled,
    seasonal,
)
from touchline.models.boosting import (
    PREDICTION,
    Boosting,
    PointsModel,
    fitting_tasks,
    prepare_training_set,
)
from touchline.operators.training import numeric_features
from touchline.plans import (
    all_seasons_sql,
    features_sql,
    modelling,
    modelling_sql,
    streams,
)
from touchline.plans.inputs import Inputs
from touchline.schemas import FACT_ID
from touchline.scratch import materialize
from touchline.session import run_concurrently
from touchline.sources.store import Store

SMALL_BOOSTING = Boosting(trees=3, max_depth=3, min_leaf_rows=2)
TINY_BOOSTING = Boosting(trees=2, max_depth=2, min_leaf_rows=2)
LAST_POINTS = "total_points_rolling_previous_1"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def planted(spark):
    """Ten synthetic gameweeks with a known signal: 3 times last week's points (20 if missing), plus 2 at home."""
    columns = {
        "season": "'s'",
        "player_id": "id div 10",
        "gameweek": "id % 10 + 1",
        "opponent_team": "pmod(xxhash64(id, 1), 5)",
        "was_home": "hash(id, 2) > 0",
        "element_type": "nullif(pmod(xxhash64(id, 3), 3), 0)",
        "team_id": "if(id % 10 = 9, 99L, 1L)",
        **{name: f"double(pmod(hash(id, '{name}'), 4))" for name in numeric_features()},
        LAST_POINTS: "double(nullif(pmod(hash(id, 4), 4), 0))",
        "set": "CASE WHEN id % 10 = 0 THEN 'cold_start' WHEN id % 10 < 8 THEN 'train' ELSE 'test' END",
    }
    df = spark.range(2000).selectExpr(
        *[f"{expression} AS `{name}`" for name, expression in columns.items()]
    )
    points = expr(f"bigint(coalesce(3 * {LAST_POINTS}, 20) + if(was_home, 2, 0))")
    return materialize(df.withColumn("total_points", points))


@pytest.fixture(scope="module")
def trained(spark, awkward_league, tmp_path_factory):
    """Train on `awkward_league` and return the model store and the training job's result."""
    store = Store(spark, str(tmp_path_factory.mktemp("models")))
    return store, modelling.train_points_model(
        spark, awkward_league, store.base, SMALL_BOOSTING
    )


def negate_test_labels(df):
    return df.withColumn(
        "total_points", expr("if(set = 'test', -total_points, total_points)")
    )


def score_sql_features(spark, store, features_query, data_dir):
    """Compute features in DuckDB and score them with the stored models."""
    features_df = spark.createDataFrame(query_duckdb(features_query, data_dir))
    return seasonal.predict_by_season(seasonal.load_models(store), features_df)


@pytest.mark.parametrize(
    "labels, predictions, score",
    [([1, 2, 3], [2, 3, 4], -0.5), ([2, 2], [2, 2], 1), ([2, 2], [2, 3], 0)],
)
def test_r_squared(table, labels, predictions, score):
    scored_df = table("y bigint, p bigint", list(zip(labels, predictions, strict=True)))
    assert scored_df.select(metrics.r_squared("y", "p")).first()[0] == pytest.approx(
        score
    )


def test_scaling_uses_only_train_rows(table):
    values = [("train", x, 0.1) for x in (1.0, 3.0, None)] + [
        ("test", 6.0, 2.1),
        ("cold_start", 9.0, 9.0),
    ]
    df = table("set string, x double, flat double", values).selectExpr(
        "*", "'s' AS season", "double(NULL) AS absent"
    )
    feature_cols = ["x", "flat", "absent"]
    scaled_df = encoding.with_season_scales(df, df.where("set = 'train'"), feature_cols)
    scaled_df = scaled_df.where("set != 'cold_start'").selectExpr(
        *map(encoding.scaled_sql, feature_cols)
    )
    assert collect_sorted_rows(scaled_df) == [
        (None, 0, None),
        (-1, 0, None),
        (1, 0, None),
        (4, 2, None),
    ]


def test_model_learns_known_signal_despite_nulls_and_unseen_categories(
    spark, planted, tmp_path
):
    model = PointsModel.fit(
        prepare_training_set(planted.where("set = 'train'")), SMALL_BOOSTING
    )
    model.save(spark, str(tmp_path))
    test_df = planted.where("set = 'test'")
    scored_pdf = to_pandas(
        PointsModel.load(spark, str(tmp_path)).predict(model.predict(test_df, "fitted"))
    )
    assert len(scored_pdf) == 400
    # Where last week's points are low, the first tree reaches max depth before splitting on was_home, leaving an error of 1.
    # Each subsequent tree multiplies that residual by (1 - learning rate).
    expected_errors = np.where(scored_pdf[LAST_POINTS] < 3, (1 - 0.3) ** 2, 0)
    np.testing.assert_allclose(
        (scored_pdf["fitted"] - scored_pdf["total_points"]).abs(),
        expected_errors,
        rtol=0.01,
        atol=1e-9,
    )
    np.testing.assert_array_equal(scored_pdf["fitted"], scored_pdf[PREDICTION])


def test_fit_is_independent_of_input_partitioning_and_cluster_size(
    planted, monkeypatch
):
    # Use enough rows that training spans several partitions and MLlib picks its split candidates from a sample.
    large_df = planted.withColumn(
        "player_id", explode(expr("sequence(player_id * 30, player_id * 30 + 29)"))
    )
    large_df = large_df.withColumn(
        LAST_POINTS, expr("total_points + pmod(hash(player_id, gameweek), 9973) / 997")
    )
    predictions = []
    for cores, partitioned_df in (
        (2, large_df.coalesce(1)),
        (64, large_df.repartition(5)),
    ):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        training_set = prepare_training_set(partitioned_df)
        assert (training_set.num_rows, training_set.matrix.rdd.getNumPartitions()) == (
            60_000,
            3,
        )
        predictions.append(
            collect_sorted_rows(
                PointsModel.fit(training_set, TINY_BOOSTING).predict(large_df),
                *FACT_ID,
                PREDICTION,
            )
        )
    np.testing.assert_allclose(
        *([row[-1] for row in rows] for rows in predictions), rtol=1e-12
    )


@pytest.mark.parametrize("num_rows", [5_000_001, 24_000_000, 10**10])
def test_large_fit_rows_per_task_stay_within_bounds(num_rows):
    assert 200_000 < num_rows / fitting_tasks(num_rows) < 500_000


def test_large_fit_keeps_all_rows_and_sorts_within_partitions(planted, monkeypatch):
    default_set = prepare_training_set(planted)
    monkeypatch.setattr("touchline.models.boosting._ROWS_OF_A_LARGE_FIT", 100)
    large_set = prepare_training_set(planted)
    last_points = vector_to_array("features")[
        large_set.encoder.slot_inputs().index(LAST_POINTS)
    ]
    layout_pdf = to_pandas(
        large_set.matrix.select(
            spark_partition_id().alias("task"), last_points.alias("points")
        )
    )
    assert (
        len(layout_pdf) == 2000
        and layout_pdf.groupby("task")["points"].is_monotonic_increasing.all()
    )
    default_rows, large_rows = (
        collect_sorted_rows(
            PointsModel.fit(t, TINY_BOOSTING).predict(planted), *FACT_ID, PREDICTION
        )
        for t in (default_set, large_set)
    )
    np.testing.assert_allclose(
        [row[-1] for row in default_rows], [row[-1] for row in large_rows], rtol=1e-12
    )


@pytest.mark.parametrize(
    "num_rows, at_once", [(2000, 4), (7_000_000, 2), (50_000_000, 1)]
)
def test_fit_concurrency_is_limited_by_row_count(
    spark, planted, monkeypatch, num_rows, at_once
):
    active_fits, concurrency_levels = [], []

    def fake_fit(regressor, _):
        active_fits.append(regressor)
        concurrency_levels.append(len(active_fits))
        time.sleep(1)
        active_fits.remove(regressor)

    monkeypatch.setattr(GBTRegressor, "fit", fake_fit)
    training_set = replace(prepare_training_set(planted), num_rows=num_rows)
    run_concurrently(spark, lambda _: PointsModel.fit(training_set), range(4))
    assert (len(concurrency_levels), max(concurrency_levels)) == (4, at_once)


def test_paired_indicators_match_one_hot_predictions_with_fewer_columns(planted):
    points = "opponent_team * opponent_team % 7 + coalesce(element_type, 5) + pmod(hash(player_id, gameweek), 97) / 97"
    df = planted.withColumn("total_points", expr(points))
    train_df = df.where("set = 'train'")
    paired_set = prepare_training_set(train_df)
    encoder = replace(paired_set.encoder, paired=False)
    one_hot_set = replace(
        paired_set,
        encoder=encoder,
        matrix=encoder.encode(train_df).withColumnRenamed("total_points", "label"),
    )
    assert [
        training_set.matrix.first()["features"].size
        for training_set in (paired_set, one_hot_set)
    ] == [8 + 12, 11 + 12]

    paired_model, one_hot_model = (
        PointsModel.fit(training_set, Boosting(trees=4, max_depth=2))
        for training_set in (paired_set, one_hot_set)
    )
    scored_pdf = to_pandas(one_hot_model.predict(paired_model.predict(df, "paired")))
    np.testing.assert_allclose(scored_pdf["paired"], scored_pdf[PREDICTION], rtol=1e-12)


@pytest.mark.parametrize("min_leaf_rows, leaves", [(5, 2), (51, 1)])
def test_min_leaf_rows_is_enforced_on_small_datasets(planted, min_leaf_rows, leaves):
    small_df = planted.where("player_id < 10")
    model = PointsModel.fit(
        prepare_training_set(small_df),
        Boosting(trees=1, max_depth=1, min_leaf_rows=min_leaf_rows),
    )
    assert len(set(collect_sorted_rows(model.predict(small_df), PREDICTION))) == leaves


def test_model_is_stored_for_requested_label_and_seasons(spark, awkward_league, store):
    label = "total_points_weighted"
    scored_df = modelling.train_points_model(
        spark,
        awkward_league,
        store.base,
        TINY_BOOSTING,
        label=label,
        seasons=["s 21:22"],
    )
    expected_sql = f"""SELECT season, player_id, gameweek, train_rows FROM ({modelling_sql.LONG_RANGE_TEST_ROWS})
                   WHERE label_name = '{label}' AND season = 's 21:22'"""
    assert_matches_sql(
        scored_df.select(*FACT_ID, "train_rows"), expected_sql, awkward_league
    )
    assert {
        season: model.label for season, model in seasonal.load_models(store).items()
    } == {"s 21:22": label}
    with pytest.raises(ValueError, match="Unknown label minutes"):
        modelling.train_points_model(spark, awkward_league, label="minutes")


def test_pooled_model_does_not_train_on_held_out_rows(
    spark, awkward_league, planted, store
):
    scored_df = modelling.all_season_model(
        spark, awkward_league, store.base, TINY_BOOSTING
    )
    assert_matches_sql(
        scored_df.drop(PREDICTION, "test_score"),
        all_seasons_sql.HELD_OUT_ROWS,
        awkward_league,
    )
    score = scored_df.agg(metrics.r_squared("total_points", PREDICTION)).first()[0]
    assert (
        scored_df.first()["test_score"]
        == store.report(pooled.MODEL_NAME)["test_score"]
        == pytest.approx(score)
    )

    original_df, perturbed_df = (
        pooled.train_and_save(store, df, TINY_BOOSTING)
        for df in (planted, negate_test_labels(planted))
    )
    reloaded_df = pooled.load_model(store).predict(planted.where("set = 'test'"))
    assert (
        len(
            {
                tuple(collect_sorted_rows(result, *FACT_ID, PREDICTION))
                for result in (original_df, perturbed_df, reloaded_df)
            }
        )
        == 1
    )
    assert (
        pooled.train_and_save(store, planted.limit(0)).isEmpty()
        and pooled.load_model(store) is None
    )


def test_feature_importance_equals_share_of_training_error_reduction(planted, store):
    stump_params = Boosting(trees=2, max_depth=1)
    df = planted.withColumn(
        "total_points",
        expr(f"bigint(if({LAST_POINTS} IS NULL, 9, 0) + if(was_home, 2, 0))"),
    )
    curve = to_pandas(diagnostics.error_by_tree_count(df, stump_params)).sort_values(
        "num_trees"
    )
    mse_reductions = -np.diff(
        [curve["baseline_rmse"].iloc[0] ** 2, *curve["train_rmse"] ** 2]
    )
    importance = diagnostics.compute_feature_importance(
        store, seasonal.train_and_store(store, df, stump_params).models
    )
    importance_by_feature = dict(
        collect_sorted_rows(importance, "feature", "importance")
    )

    assert len(importance_by_feature) == 16
    assert [
        importance_by_feature.pop(LAST_POINTS),
        importance_by_feature.pop("was_home"),
    ] == pytest.approx(mse_reductions / mse_reductions.sum())
    assert set(importance_by_feature.values()) == {0}
    assert curve["train_rmse"].iloc[1] / curve["train_rmse"].iloc[0] == pytest.approx(
        1 - 0.3, abs=0.01
    )


def test_error_curve_ends_at_full_model_rmse(planted):
    boosting = Boosting(trees=5, max_depth=1)
    curve = to_pandas(diagnostics.error_by_tree_count(planted, boosting)).sort_values(
        "num_trees"
    )
    scored_df = seasonal.predict_by_season(
        seasonal.fit_models(planted, boosting), planted
    )
    rmse_by_split = dict(
        collect_sorted_rows(
            scored_df.groupBy("set").agg(metrics.rmse("total_points", PREDICTION))
        )
    )
    assert curve[["num_trees", "train_rows", "test_rows"]].values.tolist() == [
        [n, 1400, 400] for n in range(1, 6)
    ]
    assert curve["train_rmse"].is_monotonic_decreasing
    assert curve[["train_rmse", "test_rmse"]].iloc[-1].tolist() == pytest.approx(
        [rmse_by_split["train"], rmse_by_split["test"]]
    )


def test_error_curve_has_exact_train_rmse_without_scoring_train_rows(
    planted, monkeypatch
):
    boosting = Boosting(trees=4, max_depth=4)
    training_set = prepare_training_set(planted.where("set = 'train'"))
    evaluate = GBTRegressionModel.evaluateEachIteration
    scored_row_counts = []
    expected = evaluate(
        PointsModel.fit(training_set, boosting).trees, training_set.matrix, "squared"
    )

    def evaluate_spy(trees, dataset, loss):
        scored_row_counts.append(dataset.count())
        return evaluate(trees, dataset, loss)

    monkeypatch.setattr(GBTRegressionModel, "evaluateEachIteration", evaluate_spy)
    curve = to_pandas(diagnostics.error_by_tree_count(planted, boosting)).sort_values(
        "num_trees"
    )
    np.testing.assert_allclose(curve["train_rmse"] ** 2, list(expected), rtol=1e-9)
    assert scored_row_counts == [400]


def test_backtest_trains_only_on_earlier_gameweeks(planted):
    original_df, perturbed_df = (
        experiments.run_walk_forward(df, TINY_BOOSTING)
        for df in (planted, negate_test_labels(planted))
    )
    assert collect_sorted_rows(
        original_df.groupBy("gameweek", "train_rows").count()
    ) == [(9, 1400, 200), (10, 1600, 200)]
    gameweek_9, gameweek_10 = (
        [
            collect_sorted_rows(df.where(col("gameweek") == g), PREDICTION)
            for df in (original_df, perturbed_df)
        ]
        for g in (9, 10)
    )
    assert gameweek_9[0] == gameweek_9[1] and gameweek_10[0] != gameweek_10[1]
    errors = original_df.agg(
        *[
            metrics.rmse("total_points", prediction_col)
            for prediction_col in (PREDICTION, "baseline_points")
        ]
    ).first()
    assert errors[0] < errors[1]


def test_tuning_selects_best_candidate_without_using_test_rows(planted):
    def tune(df):
        return experiments.tune_hyperparameters(
            df, depths=[1, 3], rate_percents=[30], boosting=TINY_BOOSTING
        )

    tuning_df = tune(planted)
    candidates = collect_sorted_rows(
        tuning_df, "max_depth", "fit_rows", "validation_rows", "chosen"
    )
    assert candidates == [(1, 1000, 400, False), (3, 1000, 400, True)]
    assert tuning_df.where("validation_rmse >= baseline_rmse").isEmpty()
    assert_same_rows(tuning_df.toArrow(), tune(negate_test_labels(planted)).toArrow())


def test_training_reports_r_squared_of_returned_rows(trained, awkward_league):
    store, result = trained
    assert_matches_sql(
        result.drop(PREDICTION, "test_score"), modelling_sql.TEST_ROWS, awkward_league
    )
    for season, scored_pdf in to_pandas(result).groupby("season"):
        mse = ((scored_pdf["total_points"] - scored_pdf[PREDICTION]) ** 2).mean()
        variance = scored_pdf["total_points"].var(ddof=0)
        expected_score = pytest.approx(
            1 - mse / variance if variance else float(mse == 0)
        )
        assert scored_pdf["test_score"].unique().tolist() == [expected_score]
        assert (
            seasonal.load_model_metrics(store)[season]["test_score"] == expected_score
        )


def test_stored_model_predictions_match_fitted_model_predictions(spark, awkward_league):
    scored_df = modelling.score_stored_model(
        spark, awkward_league, boosting=TINY_BOOSTING
    )
    assert_matches_sql(
        scored_df.drop("fitted_points", PREDICTION),
        modelling_sql.SCORED_ROWS,
        awkward_league,
    )
    scored_pdf = to_pandas(scored_df)
    assert np.isfinite(scored_pdf[PREDICTION]).all() and scored_pdf[PREDICTION].equals(
        scored_pdf["fitted_points"]
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (modelling.predict_upcoming, features_sql.NEXT_GAMEWEEK_FEATURES),
        (modelling.forecast_five_gameweeks, features_sql.FIVE_GAMEWEEK_FEATURES),
    ],
    ids=["next_gameweek", "five_gameweeks"],
)
def test_predictions_use_stored_model_and_expected_features(
    spark, trained, awkward_league, job, statement
):
    store, _ = trained
    model_mtimes = get_data_file_mtimes(store.location(seasonal.MODEL_NAME))
    actual = job(spark, awkward_league, store.base, TINY_BOOSTING).toArrow()
    expected_df = score_sql_features(spark, store, statement, awkward_league)
    assert actual.num_rows > 0
    assert_same_rows(actual, expected_df.select(actual.column_names).toArrow())
    assert get_data_file_mtimes(store.location(seasonal.MODEL_NAME)) == model_mtimes


def test_streaming_predictions_match_batch_scoring(spark, awkward_league, store):
    actual = streams.stream_predictions(
        spark, awkward_league, store.base, SMALL_BOOSTING
    ).toArrow()
    expected_df = score_sql_features(
        spark, store, features_sql.NEXT_GAMEWEEK_FEATURES, awkward_league
    )
    assert actual.num_rows > 0
    assert_same_rows(actual, expected_df.select(actual.column_names).toArrow())


def test_picks_are_ranked_by_points_times_availability(spark, trained, awkward_league):
    store, _ = trained
    picks_df = modelling.availability_adjusted_picks(
        spark, awkward_league, store.base, TINY_BOOSTING
    )
    assert_matches_sql(
        picks_df.drop(PREDICTION, "expected_points", "place"),
        modelling_sql.PICKED_PLAYERS,
        awkward_league,
    )

    totals = (
        to_pandas(store.read("predictions"))
        .groupby(["season", "player_id"])[PREDICTION]
        .sum()
    )
    ranked_pdf = to_pandas(picks_df).sort_values(
        ["expected_points", "player_id"], ascending=[False, True]
    )
    ranked_pdf = ranked_pdf.set_index(["season", "player_id"])
    np.testing.assert_allclose(ranked_pdf[PREDICTION], totals[ranked_pdf.index])
    np.testing.assert_array_equal(
        ranked_pdf["expected_points"],
        ranked_pdf[PREDICTION] * ranked_pdf["availability"],
    )
    np.testing.assert_array_equal(
        ranked_pdf["place"],
        ranked_pdf.groupby(["season", "element_type"]).cumcount() + 1,
    )


def test_backtest_and_tuning_use_expected_rows_per_season(spark, awkward_league):
    stump_params = Boosting(trees=1, max_depth=1, min_leaf_rows=1)
    backtest_df = modelling.walk_forward_backtest(spark, awkward_league, stump_params)
    assert_matches_sql(
        backtest_df.drop(PREDICTION), modelling_sql.BACKTESTED_ROWS, awkward_league
    )
    tuning_df = modelling.tune_points_model(spark, awkward_league, stump_params)
    assert_matches_sql(
        tuning_df.drop("validation_rmse", "chosen"),
        modelling_sql.TUNING_CANDIDATES,
        awkward_league,
    )
    assert collect_sorted_rows(
        tuning_df.where("chosen AND season = '2020/21'"), "max_depth", "rate_percent"
    ) == [(2, 10)]


def test_long_range_label_horizons_do_not_leak_test_data(spark, awkward_league):
    predictions_df = modelling.label_variant_models(
        spark, awkward_league, boosting=TINY_BOOSTING
    )
    assert_matches_sql(
        predictions_df.drop("predicted_value"),
        modelling_sql.LONG_RANGE_TEST_ROWS,
        awkward_league,
    )


def test_carry_over_model_is_trained_on_previous_season(spark, awkward_league):
    predictions_df = modelling.carry_over_model(spark, awkward_league, TINY_BOOSTING)
    assert_matches_sql(
        predictions_df.drop(PREDICTION),
        modelling_sql.CROSS_SEASON_TEST_ROWS,
        awkward_league,
    )
    assert set(
        collect_sorted_rows(
            predictions_df.where("model_season = '2020/21'"), PREDICTION
        )
    ) == {(2,)}


@pytest.mark.parametrize("tables", ["small_league", "awkward_league"])
def test_ridge_matches_closed_form_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    matrix = (
        query_duckdb(features_sql.MODEL_MATRIX, data_dir)
        .to_pandas()
        .dropna(subset="total_points")
    )
    expected = []
    for _, season_pdf in matrix.sort_values(FACT_ID).groupby("season"):
        x = np.column_stack(
            [np.ones(len(season_pdf)), np.nan_to_num(np.stack(season_pdf["features"]))]
        )
        train_mask = (season_pdf["set"] == "train").to_numpy()
        if train_mask.any():
            penalty = np.diag([0] + [1] * (x.shape[1] - 1))
            weights = np.linalg.solve(
                x[train_mask].T @ x[train_mask] + penalty,
                x[train_mask].T @ season_pdf["total_points"][train_mask],
            )
            expected += list(x[~train_mask] @ weights)
    predictions_pdf = to_pandas(modelling.ridge_baseline(spark, data_dir)).sort_values(
        FACT_ID
    )
    np.testing.assert_allclose(predictions_pdf[PREDICTION], expected, rtol=0, atol=1e-9)


def test_default_model_beats_mean_baseline_on_held_out_gameweeks(spark, league):
    df = Inputs(spark, league).reusable_training_table()
    models = seasonal.fit_models(df)
    scored_df = seasonal.predict_by_season(
        models, df.where("set = 'test' AND total_points IS NOT NULL")
    )
    scores = dict(
        collect_sorted_rows(
            scored_df.groupBy("season").agg(
                metrics.r_squared("total_points", PREDICTION)
            )
        )
    )
    assert [model.trees.getNumTrees for model in models.values()] == [100, 100]
    assert min(scores.values()) > 0.15
