"""Tests for the physical plan properties that jobs rely on to scale to large tables."""

import re
from functools import partial

import pytest

from tests.comparison import UNSCALABLE_OPERATORS, physical_plan, watching_writes
from touchline.models.boosting import Boosting
from touchline.operators.facts import filter_valid_entries
from touchline.plans import features, form, modelling, quality
from touchline.plans.inputs import Inputs
from touchline.sources import archive, payloads


@pytest.fixture
def inputs(spark, small_league):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    session.conf.set("spark.sql.debug.maxToStringFields", 1000)
    return Inputs(session, small_league)


def history_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "match_histories" in line
    ]


def test_facts_scan_prunes_columns_and_pushes_down_played_filter(inputs):
    (scan,) = history_scans(physical_plan(inputs.facts(["minutes"])))
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert set(columns) == {
        "season",
        "element",
        "round",
        "history_id",
        "team_h_score",
        "minutes",
    }
    assert "IsNotNull(team_h_score)" in scan.partition("PushedFilters: ")[2]


@pytest.mark.parametrize(
    "columns, step", [(["minutes"], "partial_min_by"), (None, "1, Partial")]
)
def test_duplicates_are_dropped_before_first_shuffle(inputs, columns, step):
    lines = physical_plan(inputs.facts(columns)).splitlines()
    first_shuffle = max(
        index for index, line in enumerate(lines) if "Exchange hashpartitioning" in line
    )
    assert step in lines[first_shuffle + 1]


@pytest.mark.parametrize("players_join", ["broadcast", "merge"])
def test_training_table_shuffles_facts_twice_regardless_of_join_strategy(
    inputs, monkeypatch, players_join
):
    players_df = inputs.players().hint(players_join)
    monkeypatch.setattr(inputs, "players", lambda: players_df)
    plan = physical_plan(inputs.training_table())
    (scan,) = history_scans(plan)
    plan_above_scan = plan[: plan.index(scan)]
    assert (
        plan_above_scan.count("Exchange hashpartitioning(player_id")
        == plan_above_scan.count("Exchange")
        == 2
    )
    assert plan_above_scan.count("Window [") == 1
    assert not UNSCALABLE_OPERATORS.search(plan)


def test_broadcast_is_forced_only_for_per_season_summaries(inputs):
    inputs.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    join_keys = re.findall(
        r"BroadcastHashJoin \[(.*?)\]", physical_plan(inputs.training_table())
    )
    assert [re.sub(r"#\d+", "", key) for key in join_keys] == ["season"]


def test_upcoming_player_form_reads_one_gameweek(inputs):
    (scan,) = history_scans(
        physical_plan(features.upcoming_features(inputs.spark, inputs.folder))
    )
    assert "EqualTo(round,29)" in scan


def test_leaderboard_applies_window_group_limit_before_shuffle(inputs):
    assert "row_number(), 10, Partial" in physical_plan(
        form.form_leaderboard(inputs.spark, inputs.folder)
    )


@pytest.mark.parametrize(
    "job",
    [
        quality.table_profile,
        modelling.baseline_r2,
        partial(modelling.forecast_five_gameweeks, boosting=Boosting(1, 1)),
    ],
    ids=["profile", "baselines", "forecast"],
)
def test_job_that_reuses_facts_scans_histories_once(inputs, job):
    plans = []
    with watching_writes(plans.append):
        plans.append(physical_plan(job(inputs.spark, inputs.folder)))
    assert len(history_scans("\n".join(plans))) == 1


def capture_write_plans(job, inputs) -> list[str]:
    plans = []
    with watching_writes(plans.append):
        job(inputs.spark, inputs.folder, boosting=Boosting(1, 1))
    return plans


def test_forecast_aggregates_team_totals_once_and_finds_latest_form_without_row_number(
    inputs,
):
    plans = capture_write_plans(modelling.forecast_five_gameweeks, inputs)
    assert sum("partial_avg(points" in plan for plan in plans) == 1
    assert not any("row_number()" in plan for plan in plans)


def test_picks_aggregate_team_totals_once_for_training_and_prediction(inputs):
    plans = capture_write_plans(modelling.availability_adjusted_picks, inputs)
    assert sum("partial_avg(points" in plan for plan in plans) == 1


def test_season_filter_is_pushed_down_to_scan(inputs):
    (scan,) = history_scans(
        physical_plan(
            Inputs(inputs.spark, inputs.folder, ["season_23_24"]).facts(["minutes"])
        )
    )
    assert "EqualTo(season,season_23_24)" in scan


def test_selected_season_in_single_file_is_parsed_on_all_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    payloads_df = spark.range(0, 2000 * cores, 1, cores)
    payloads_df = payloads_df.selectExpr(
        "id AS payload_id", "string(id div 2000) AS season", "'{}' AS body"
    )
    payloads_df.write.parquet(str(tmp_path / "summary_payloads.parquet"))
    partitions = (
        Inputs(spark, str(tmp_path), ["0"])
        .text("summary_payloads")
        .rdd.glom()
        .collect()
    )
    assert sorted(
        row.payload_id for partition in partitions for row in partition
    ) == list(range(2000))
    assert max(map(len, partitions)) < 2 * 2000 / cores


def test_json_payload_is_parsed_once(inputs):
    plan = physical_plan(
        payloads.get_latest_records(
            inputs.raw("player_payloads"), payloads.PLAYER_FORMAT
        )
    )
    assert plan.count("from_json(") == 1


def test_filtering_does_not_reparse_archive_lines(inputs):
    histories_df = archive.parse_archived_histories(
        archive.split_lines(inputs.raw("archive_lines"))
    )
    unfiltered_parse_count, filtered_parse_count = (
        physical_plan(df).count("transform(")
        for df in (histories_df, filter_valid_entries(histories_df))
    )
    assert filtered_parse_count == unfiltered_parse_count > 0
