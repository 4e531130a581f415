from pathlib import Path
from threading import Barrier

import pytest

from tests.awkward_league import EdgeCaseLeague, write_tables
from tests.comparison import (
    query_duckdb,
    assert_matches_sql,
    get_data_file_mtimes,
    physical_plan,
    collect_sorted_rows,
)
from touchline.__main__ import build_parser, discover_jobs, main
from touchline.models import seasonal
from touchline.models.boosting import Boosting
from touchline.plans import (
    facts,
    facts_sql,
    features,
    features_sql,
    form,
    ingest,
    ingest_sql,
    outputs,
    refresh_sql,
)
from touchline.plans.refresh import (
    OUTPUT_NAMES,
    Refresh,
    refresh_named_season,
    season_refresh,
)
from touchline.session import run_concurrently
from touchline.sources.store import IncompleteOutputError, Store

TINY_BOOSTING = Boosting(trees=2, max_depth=2, min_leaf_rows=2)

REFERENCE_SQL_BY_TABLE = {
    outputs.PLAYERS: ingest_sql.LATEST_PLAYERS,
    outputs.TEAMS: ingest_sql.LATEST_TEAMS,
    outputs.FIXTURES: ingest_sql.LATEST_FIXTURES,
    outputs.HISTORIES: ingest_sql.LISTED_PLAYERS_HISTORIES,
    outputs.FACTS: refresh_sql.LANDED_FACTS,
    outputs.TRAINING: refresh_sql.LANDED_TRAINING_TABLE,
}
ROW_COUNT_REFERENCE_SQL = REFERENCE_SQL_BY_TABLE | {
    outputs.PLAYER_STATS: refresh_sql.LANDED_FACTS,
    "points_model": refresh_sql.LABELLED_TRAIN_ROWS,
    outputs.PREDICTIONS: refresh_sql.PREDICTED_MATCHES,
}


def test_a_refresh_that_stops_is_resumed_and_a_new_one_replaces_it(
    spark, awkward_league, store, monkeypatch
):
    def refresh(resume):
        return season_refresh(spark, awkward_league, store.base, resume, TINY_BOOSTING)

    def files_of(*names):
        return {
            path: time
            for name in names
            for path, time in get_data_file_mtimes(store.location(name)).items()
        }

    save_rows = Store._save_rows

    def die_halfway_through_the_facts(self, name, table, *rest):
        save_rows(
            self,
            name,
            table.filter("was_home") if name == outputs.FACTS else table,
            *rest,
        )
        if name == outputs.FACTS:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Store, "_save_rows", die_halfway_through_the_facts)
        refresh(resume=False)
    with pytest.raises(IncompleteOutputError):
        store.read(outputs.FACTS)
    finished = files_of(outputs.PLAYERS, outputs.TEAMS, outputs.HISTORIES)
    half_written = files_of(outputs.FACTS)

    with pytest.raises(ValueError, match="had other settings"):
        season_refresh(spark, "elsewhere", store.base, resume=True)
    report = refresh(resume=True)
    everything = files_of(*OUTPUT_NAMES)
    assert finished.items() <= everything.items()
    assert half_written and half_written.keys().isdisjoint(everything)
    for name, statement in REFERENCE_SQL_BY_TABLE.items():
        assert_matches_sql(store.read(name), statement, awkward_league)
    counts = collect_sorted_rows(report, "output_name", "season", "num_rows")
    assert len(counts) == 9 * 4
    for name, statement in ROW_COUNT_REFERENCE_SQL.items():
        seasons = query_duckdb(f"SELECT season FROM ({statement})", awkward_league)[
            "season"
        ].to_pylist()
        assert all(
            count == seasons.count(season)
            for output, season, count in counts
            if output == name
        ), name
    assert set(
        collect_sorted_rows(report.filter("test_score <= 1"), "output_name")
    ) == {("points_model",)}

    assert collect_sorted_rows(refresh(resume=True)) == collect_sorted_rows(report)
    assert files_of(*OUTPUT_NAMES) == everything

    assert (
        collect_sorted_rows(refresh(resume=False), "output_name", "season", "num_rows")
        == counts
    )
    assert files_of(*OUTPUT_NAMES).keys().isdisjoint(everything)


def test_refreshing_a_named_season_leaves_the_others_untouched(
    spark, small_league, store, monkeypatch
):
    files_after_run = []
    build_everything = Refresh.build_everything

    def build_and_list_files(refresh):
        build_everything(refresh)
        files_after_run.append(get_data_file_mtimes(store.base))

    monkeypatch.setattr(Refresh, "build_everything", build_and_list_files)
    report = refresh_named_season(spark, small_league, store.base, TINY_BOOSTING)

    first, second = files_after_run
    assert dict(first.items() & second.items()) == {
        path: at for path, at in second.items() if "season_20_21" in path
    }
    assert collect_sorted_rows(report.groupBy("season", "run_no").count()) == [
        ("season_20_21", 1, 9),
        ("season_21_22", 2, 9),
    ]
    fitted = [
        query_duckdb(
            f"SELECT * FROM ({statement}) WHERE season = '{season}'", small_league
        ).num_rows
        for season, statement in (
            ("season_20_21", refresh_sql.LABELLED_TRAIN_ROWS),
            ("season_21_22", refresh_sql.LONG_RANGE_TRAIN_ROWS),
        )
    ]
    assert collect_sorted_rows(
        report.filter("label_name IS NOT NULL"),
        "run_no",
        "output_name",
        "label_name",
        "num_rows",
    ) == [
        (1, "points_model", "total_points_current", fitted[0]),
        (2, "points_model", "total_points_weighted", fitted[1]),
    ]
    assert_matches_sql(
        store.read(outputs.TRAINING), refresh_sql.LANDED_TRAINING_TABLE, small_league
    )


def test_a_refresh_fits_on_labels_computed_once_while_it_stores_the_rest(
    spark, small_league, store, monkeypatch
):
    fit_models = seasonal.fit_models
    store_player_stats = outputs.store_player_stats
    both_running, plans = Barrier(2, timeout=120), []

    def fit(table, *settings):
        plans.append(physical_plan(table))
        both_running.wait()
        return fit_models(table, *settings)

    def store_form(*arguments, **options):
        both_running.wait()
        return store_player_stats(*arguments, **options)

    monkeypatch.setattr(seasonal, "fit_models", fit)
    monkeypatch.setattr(outputs, "store_player_stats", store_form)
    settings = {
        "boosting": TINY_BOOSTING,
        "label": "total_points_weighted",
        "seasons": ["season_21_22"],
    }
    report = season_refresh(spark, small_league, store.base, **settings)
    assert len(plans) == 1 and "Window" not in plans[0]
    assert collect_sorted_rows(report.filter("num_rows > 0"), "output_name") == [
        (name,) for name in sorted(OUTPUT_NAMES)
    ]


def test_a_rerun_empties_a_season_that_no_longer_has_rows(
    spark, awkward_league, store, tmp_path
):
    tables = EdgeCaseLeague(seed=1).tables
    for row in (
        row
        for rows_of_table in tables.values()
        for row in rows_of_table
        if row["season"] == "s_22"
    ):
        row |= {"body": "<html>busy</html>", "team_h_score": None}
    without_the_last_season = write_tables(tmp_path, tables)

    def rerun(job):
        before = collect_sorted_rows(job(spark, awkward_league, store.base))
        after = collect_sorted_rows(job(spark, without_the_last_season, store.base))
        assert len(after) < len(before) and after == [
            row for row in before if row[0] != "s_22"
        ], job.__name__

    ingesting = [
        ingest.ingest_players,
        ingest.ingest_teams,
        ingest.ingest_fixtures,
        ingest.ingest_player_histories,
    ]
    run_concurrently(
        spark,
        rerun,
        [*ingesting, facts.player_gameweeks, form.player_stats, features.training_data],
    )


def test_a_refresh_can_use_another_window_and_hand_over_csv(spark, small_league, store):
    options = [
        "--window",
        "3",
        "--train-share",
        "0.6",
        "--file-format",
        "csv",
        "--trees",
        "1",
        "--max-depth",
        "1",
    ]
    main(["season_refresh", "--input", small_league, "--output", store.base, *options])

    windowed = Store(spark, store.base, "window_3")
    assert {
        Path(path).suffix
        for path in get_data_file_mtimes(windowed.location(outputs.FACTS))
    } == {".csv"}
    expected = features_sql.training_table(
        refresh_sql.LANDED_FACTS, window=3, train_share=0.6
    )
    assert_matches_sql(windowed.read(outputs.TRAINING), expected, small_league)
    predicted = windowed.read(outputs.PREDICTIONS).select(
        "season", "player_id", "fixture"
    )
    assert_matches_sql(predicted, refresh_sql.PREDICTED_MATCHES, small_league)


def test_the_command_line_runs_a_job(spark, small_league, store, tmp_path):
    main(["next_gameweek", "--input", small_league, "--save", str(tmp_path / "next")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "next")),
        facts_sql.SEASON_PROGRESS,
        small_league,
    )

    main(["ingest_fixtures", "--input", small_league, "--output", store.base])
    assert store.report(outputs.FIXTURES)["seasons"] == {
        "season_20_21": {"num_rows": 380, "next_gameweek": None},
        "season_21_22": {"num_rows": 380, "next_gameweek": 24},
    }


def test_job_parameters_become_options():
    arguments = build_parser().parse_args(
        ["training_data", "--input", "in", "--output", "out", "--window", "3"]
    )
    assert (arguments.window, arguments.train_share, arguments.output_dir) == (
        3,
        0.8,
        "out",
    )
    named = build_parser().parse_args(
        ["season_refresh", "--input", "in", "--output", "out", "--seasons", "a", "b"]
    )
    assert (arguments.seasons, named.seasons, named.label) == (
        None,
        ["a", "b"],
        "total_points_current",
    )
    assert "open_store" not in discover_jobs() and "season_refresh" in discover_jobs()
