"""Test that incremental loads and streams produce the same table regardless of batching, order, duplicates or failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from tests.comparison import (
    assert_matches_sql,
    get_data_file_mtimes,
    collect_sorted_rows,
    watching_writes,
)
from touchline.operators import upserts
from touchline.operators.facts import get_first_played_matches
from touchline.operators.growing_training import IncrementalTrainingTable
from touchline.operators.training import TRAINING_INPUTS
from touchline.plans import storage_sql, streams_sql
from touchline.plans.inputs import Inputs
from touchline.scratch import materialize
from touchline.sources.store import Store
from touchline.streaming import sinks
from touchline.streaming.replay import split_into_batches, replay, run_until_caught_up


@pytest.fixture
def inputs(spark, awkward_league):
    return Inputs(spark, awkward_league)


def filter_last_season(query):
    return f"SELECT * FROM ({query}) WHERE season = 's_22'"


@pytest.mark.parametrize("numbers", [[], [5, 5], [-(2**63), -1, 0, 0, 2**63 - 1]])
def test_batches_contain_every_row_exactly_once(table, numbers):
    batches = split_into_batches(
        table("number bigint", [(n,) for n in numbers]), "number", 3
    )
    assert [n for batch in batches for (n,) in collect_sorted_rows(batch)] == numbers


def test_corrections_do_not_depend_on_batch_order(inputs, store):
    for batch in reversed(split_into_batches(inputs.histories(), "history_id", 2)):
        upserts.merge_corrections(store, "t", batch)
    assert_matches_sql(
        store.read("t").drop("fixture_block"),
        storage_sql.CORRECTED_MATCHES,
        inputs.folder,
    )


def test_player_form_handles_rows_in_reverse_order(inputs, store):
    reversed_histories = inputs.histories().withColumn("arrival", -col("history_id"))
    replay(
        reversed_histories,
        "arrival",
        store.location("in"),
        lambda stream: sinks.player_form_table(stream, store, "t"),
        batches=4,
    )
    assert len(list(Path(store.location("_streams/t/commits")).glob("[0-9]*"))) == 4
    assert_matches_sql(
        upserts.read_current_player_form(store, "t"),
        streams_sql.CURRENT_PLAYER_FORM,
        inputs.folder,
    )


def test_single_player_batch_rewrites_only_affected_bucket(inputs, store):
    merges = {
        "form": (
            get_first_played_matches(inputs.histories()),
            lambda batch: upserts.merge_player_form(store, "form", batch, 5),
        ),
        "latest": (
            inputs.snapshots(),
            lambda batch: upserts.merge_current_players(store, "latest", batch),
        ),
    }
    is_late = expr(
        "player_id = 7 AND season = 's_22' AND pmod(hash(fetched_at), 2) = 0"
    )
    for name, (updates, merge) in merges.items():
        merge(updates.filter(~is_late))
        mtimes_before = get_data_file_mtimes(store.location(name))
        merge(updates.filter(is_late))
        changed_partitions = {
            Path(path).parts[-3:-1]
            for path, _ in mtimes_before.items()
            ^ get_data_file_mtimes(store.location(name)).items()
        }
        assert changed_partitions == {("season=s_22", "player_bucket=7")}
    assert_matches_sql(
        upserts.read_current_player_form(store, "form"),
        streams_sql.CURRENT_PLAYER_FORM,
        inputs.folder,
    )
    assert_matches_sql(
        upserts.read_current_players(store, "latest"),
        streams_sql.CURRENT_PLAYERS,
        inputs.folder,
    )


def test_duplicates_across_batches_are_counted_once(inputs, store):
    duplicated = (
        inputs.histories()
        .filter("season = 's_22'")
        .selectExpr("*", "explode(array(1, 2)) AS arrival")
    )
    replay(
        duplicated,
        "arrival",
        store.location("in"),
        lambda stream: sinks.daily_quality_table(stream, store, "t"),
        batches=2,
    )
    assert_matches_sql(
        store.read("t").drop("fetch_week"),
        filter_last_season(streams_sql.DAILY_QUALITY),
        inputs.folder,
    )


@pytest.mark.parametrize("listed_twice", [None, "players", "teams"])
def test_fact_batch_is_reranked_only_when_dimension_has_duplicates(
    inputs, store, listed_twice
):
    dimensions = {"players": inputs.players(), "teams": inputs.teams()}
    players, teams = (
        df.union(df) if name == listed_twice else df for name, df in dimensions.items()
    )
    histories = inputs.histories().filter("season = 's_22'")
    plans = []

    def build_sink(stream):
        return sinks.team_form_table(stream, players, teams, store, "t")

    with watching_writes(plans.append):
        replay(histories, "history_id", store.location("in"), build_sink, batches=1)
    assert any("row_number()" in plan for plan in plans) == bool(listed_twice)
    assert_matches_sql(
        store.read("t"),
        filter_last_season(streams_sql.CURRENT_TEAM_FORM),
        inputs.folder,
    )


def test_team_form_recovers_from_mid_batch_failure(spark, inputs, store, monkeypatch):
    histories = inputs.histories().filter("season = 's_22'")
    landing_dir = store.location("in")
    older_batch, newer_batch = split_into_batches(histories, "history_id", 2)

    def run_stream():
        stream = spark.readStream.schema(histories.schema).parquet(landing_dir)
        run_until_caught_up(
            sinks.team_form_table(stream, inputs.players(), inputs.teams(), store, "t")
        )

    def simulate_crash(*_):
        raise OSError("power cut")

    newer_batch.write.parquet(landing_dir)
    run_stream()
    older_batch.write.parquet(landing_dir, "append")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(sinks.team_form, "weekly_totals", simulate_crash)
        run_stream()
    run_stream()
    assert_matches_sql(
        Store(spark, store.base).read("t"),
        filter_last_season(streams_sql.CURRENT_TEAM_FORM),
        inputs.folder,
    )


def test_training_table_appends_gameweeks_without_rewriting_old_partitions(
    inputs, store
):
    facts = materialize(inputs.facts(TRAINING_INPUTS).filter("season = 's_22'"))
    table = IncrementalTrainingTable(store)
    table.rebuild(facts.filter("gameweek <= 9"))
    mtimes_before = get_data_file_mtimes(
        store.location(f"{table.name}/season=s_22/gameweek=7")
    )
    for gameweek in (10, 11, 11):
        table.append(
            facts.filter(col("gameweek") == gameweek),
            facts.filter(col("gameweek") == gameweek - 1),
        )
    assert_matches_sql(
        table.read(),
        filter_last_season(storage_sql.EXTENDED_TRAINING_TABLE),
        inputs.folder,
    )
    assert (
        mtimes_before
        and mtimes_before.items()
        <= get_data_file_mtimes(store.location(table.name)).items()
    )
