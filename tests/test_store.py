from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, raise_error, udf

from tests.comparison import get_data_file_mtimes, collect_sorted_rows, watching_writes
from touchline.operators.dedup import keep_latest
from touchline.scratch import get_scratch_dir
from touchline.sources import files
from touchline.sources.store import IncompleteOutputError, Store, open_store

SCORES_SCHEMA = "season string, player_id bigint, points bigint"


def highest_points(scores):
    return keep_latest(scores, ["player_id", "season"], ["points"])


def test_location_joins_base_prefix_and_name(spark):
    assert (
        Store(spark, "s3a://lake/", "/raw/fantasy/").location("teams")
        == "s3a://lake/raw/fantasy/teams"
    )
    with pytest.raises(ValueError, match="needs a base"):
        Store(spark, "")


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_round_trip_preserves_types_and_values(table, store, file_format):
    texts = [
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        " a ",
        "#a",
        "Zoë",
        "null",
        "x" * 100_000,
        None,
    ]
    timestamp = datetime(2021, 10, 31, 1, 30, 0, 123456, UTC)
    records = [
        (2**62 + index, text, 0.1 + 0.2, timestamp, True)
        for index, text in enumerate(texts)
    ] + [(None,) * 5]
    expected_df = table(
        "id bigint, text string, share double, at timestamp, flag boolean", records
    )
    for df in (expected_df.limit(1), expected_df):
        replace(store, file_format=file_format).write("t", df)
    assert store.read("t").dtypes == expected_df.dtypes
    assert collect_sorted_rows(store.read("t")) == collect_sorted_rows(expected_df)


def test_write_skips_none_and_rejects_non_dataframe(store):
    store.write("t", None)
    with pytest.raises(TypeError, match="not list"):
        store.write("t", [1, 2])
    assert not Path(store.base).exists()


def test_write_does_not_overwrite_unmanaged_files(table, store):
    unmanaged_file = Path(store.location("t")) / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("mine")
    with pytest.raises(FileExistsError):
        store.write("t", table(SCORES_SCHEMA, []))
    assert unmanaged_file.read_text() == "mine"


def test_replace_seasons_leaves_other_partitions_unchanged(table, store):
    metrics = {"best": F.max("points")}
    store.replace_seasons(
        "t",
        table(SCORES_SCHEMA, [("01", 1, 1), ("02", 1, 2), ("02", 2, 2)]),
        metrics=metrics,
    )
    mtimes_before = get_data_file_mtimes(store.location("t/season=01"))
    stored_df = store.replace_seasons(
        "t", table(SCORES_SCHEMA, [("02", 3, 9)]), metrics=metrics
    )
    assert collect_sorted_rows(stored_df) == [("01", 1, 1), ("02", 3, 9)]
    assert (
        mtimes_before
        and get_data_file_mtimes(store.location("t/season=01")) == mtimes_before
    )
    assert store.report("t") == {
        "num_columns": 2,
        "column_types": {"player_id": "bigint", "points": "bigint"},
        "seasons": {"01": {"num_rows": 1, "best": 1}, "02": {"num_rows": 1, "best": 9}},
    }


@pytest.mark.parametrize("condition", ["season = 'c'", "points > 99", "false"])
def test_replace_seasons_clears_requested_season_with_no_rows(table, store, condition):
    scores = table(SCORES_SCHEMA, [("a", 1, 1), ("20/21", 1, 2), ("c", 1, 3)])
    store.replace_seasons("t", scores)
    replacement_df = highest_points(scores).filter(condition)
    stored_df = store.replace_seasons(
        "t", replacement_df, seasons=["20/21", "c", "never stored"]
    )
    assert collect_sorted_rows(stored_df) == [
        ("a", 1, 1),
        *collect_sorted_rows(replacement_df),
    ]


def test_replace_seasons_rejects_mismatched_file_format(table, store):
    store.replace_seasons("t", table(SCORES_SCHEMA, [("a", 1, 1)]))
    with pytest.raises(ValueError, match="has format parquet, not csv"):
        replace(store, file_format="csv").replace_seasons(
            "t", table(SCORES_SCHEMA, [("b", 1, 1)])
        )
    assert collect_sorted_rows(store.read("t")) == [("a", 1, 1)]


def test_failed_write_leaves_output_marked_incomplete(table, store):
    scores = table(SCORES_SCHEMA, [("a", 1, 1)]).repartition(2)
    with pytest.raises(Exception, match="disk full"):
        store.replace_seasons(
            "t",
            scores.withColumn("points", raise_error(lit("disk full")).cast("bigint")),
        )
    with pytest.raises(IncompleteOutputError):
        store.read("t")
    with pytest.raises(IncompleteOutputError):
        store.merge("t", scores, ["season"], ["player_id"], highest_points)
    assert collect_sorted_rows(store.replace_seasons("t", scores)) == [("a", 1, 1)]


def test_partially_written_season_stays_incomplete_until_rewritten(
    table, store, monkeypatch
):
    scores = table(
        SCORES_SCHEMA, [("a", 1, 1), *(("b", player_id, 1) for player_id in range(10))]
    )
    store.replace_seasons("t", scores)
    original_save_rows = Store._save_rows

    def fail_after_five_rows(self, name, df, *args):
        original_save_rows(self, name, df.filter("player_id < 5"), *args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Store, "_save_rows", fail_after_five_rows)
        store.replace_seasons("t", scores, ["b"])
    assert collect_sorted_rows(store.read("t", ["a"])) == [("a", 1, 1)]

    assert collect_sorted_rows(store.replace_seasons("t", scores, ["a"])) == [
        ("a", 1, 1)
    ]
    assert store.report("t")["seasons"] == {"a": {"num_rows": 1}}
    assert store.finished_in_this_run("t", ["a"]) and not store.finished_in_this_run(
        "t", ["a", "b"]
    )
    for seasons in (None, ["b"]):
        with pytest.raises(IncompleteOutputError, match="for b"):
            store.read("t", seasons)

    store.replace_seasons("t", scores, ["b"])
    assert collect_sorted_rows(store.read("t")) == collect_sorted_rows(scores)


def test_report_scans_only_newly_written_partitions(table, store):
    store.replace_seasons("t", table(SCORES_SCHEMA, [("a", 1, 1)]))
    for path in get_data_file_mtimes(store.location("t")):
        Path(path).write_text("deliberately no Parquet")
    store.replace_seasons("t", table(SCORES_SCHEMA, [("b", 1, 1), ("b", 2, 1)]))
    assert store.report("t")["seasons"] == {"a": {"num_rows": 1}, "b": {"num_rows": 2}}


def test_upsert_appends_new_keys_and_evaluates_batch_once(spark, table, store):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_calls(points):
        udf_calls.add(1)
        return points

    def upsert(batch):
        scores = table(SCORES_SCHEMA, batch).withColumn(
            "points", count_calls.asNondeterministic()("points")
        )
        store.upsert("t", scores, ["season"], ["player_id"], [desc("points")])

    upsert([("a", 1, 5), ("a", None, 5), ("b", None, 5)])
    mtimes_before = get_data_file_mtimes(store.location("t/season=a"))
    upsert([("a", 2, 1), ("a", None, 4), ("b", None, 6), (None, 1, 1)])
    assert collect_sorted_rows(store.read("t")) == [
        (None, 1, 1),
        ("a", None, 5),
        ("a", 1, 5),
        ("a", 2, 1),
        ("b", None, 6),
    ]
    assert (
        mtimes_before.items()
        < get_data_file_mtimes(store.location("t/season=a")).items()
    )
    assert udf_calls.value == 3 + 4


def test_merge_rewrites_only_affected_partitions(table, store):
    store.merge(
        "t",
        table(SCORES_SCHEMA, [("a", 1, 1), ("b", 1, 5), ("b", 2, 1)]),
        ["season"],
        ["player_id"],
        highest_points,
    )
    mtimes_before = get_data_file_mtimes(store.location("t/season=a"))
    for batch in ([("b", 1, 4), ("b", 2, 2), ("c", 1, 1)], [], [("b", 2, 2)]):
        store.merge(
            "t", table(SCORES_SCHEMA, batch), ["season"], ["player_id"], highest_points
        )
        assert collect_sorted_rows(store.read("t")) == [
            ("a", 1, 1),
            ("b", 1, 5),
            ("b", 2, 2),
            ("c", 1, 1),
        ]
    assert (
        mtimes_before
        and get_data_file_mtimes(store.location("t/season=a")) == mtimes_before
    )


def test_upsert_rewrites_only_partitions_with_updated_rows(table, store):
    def upsert(batch):
        return store.upsert(
            "t",
            table(SCORES_SCHEMA, batch),
            ["season"],
            ["player_id"],
            [desc("points")],
        )

    upsert([("a", 1, 5), ("a", 2, 5), ("b", 1, 5), ("b", 2, 5), ("c", 1, 5)])
    mtimes_before = get_data_file_mtimes(store.location("t/season=a"))
    batch = [("a", 1, 5), ("a", 2, 4), ("b", 1, 6), ("b", 1, 6), ("b", 2, 4)]
    partition_filter = upsert(batch)
    assert collect_sorted_rows(store.read("t").filter(partition_filter)) == [
        ("a", 1, 5),
        ("a", 2, 5),
        ("b", 1, 6),
        ("b", 2, 5),
    ]
    assert (
        mtimes_before
        and get_data_file_mtimes(store.location("t/season=a")) == mtimes_before
    )

    all_mtimes = get_data_file_mtimes(store.base)
    upsert(batch)
    assert get_data_file_mtimes(store.base) == all_mtimes


def test_large_upsert_ranks_keys_in_one_shuffle(spark, table, store):
    def upsert(scores):
        store.upsert("t", scores, ["season"], ["player_id"], [desc("points")])

    upsert(
        table(SCORES_SCHEMA, [("a", -1, 3), ("a", None, 1), ("a", 1, 1), ("a", 2, 9)])
    )
    plans = []
    with watching_writes(plans.append):
        upsert(
            spark.range(200_001).selectExpr(
                "'a' AS season", "nullif(id, 0) AS player_id", "5L AS points"
            )
        )
    (ranking_plan,) = [plan for plan in plans if "lag(" in plan]
    assert "Join" not in ranking_plan
    assert collect_sorted_rows(store.read("t").filter("points != 5")) == [
        ("a", -1, 3),
        ("a", 2, 9),
    ]
    assert store.read("t").count() == 200_002


def test_initial_upsert_writes_without_caching(table, store):
    scores = table(SCORES_SCHEMA, [("a", 1, 1), ("a", 1, 2), (None, 1, 3)])
    plans = []
    with watching_writes(plans.append):
        partition_filter = store.upsert(
            "t", scores, ["season"], ["player_id"], [desc("points")]
        )
    assert len(plans) == 1 and "InMemory" not in plans[0]
    assert collect_sorted_rows(store.read("t").filter(partition_filter)) == [
        (None, 1, 3),
        ("a", 1, 2),
    ]


def test_merge_recovers_from_failed_partition_swap_without_data_loss(
    table, store, monkeypatch
):
    store.merge(
        "t",
        table(SCORES_SCHEMA, [("a", 1, 1)]),
        ["season"],
        ["player_id"],
        highest_points,
    )

    def fail_after_deleting_old_files(*_):
        for path in get_data_file_mtimes(store.location("t")):
            Path(path).unlink()
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Store, "_save_rows", fail_after_deleting_old_files)
        store.merge(
            "t",
            table(SCORES_SCHEMA, [("a", 2, 2)]),
            ["season"],
            ["player_id"],
            highest_points,
        )
    assert not store.has("t")
    store.merge(
        "t",
        table(SCORES_SCHEMA, [("a", 3, 3)]),
        ["season"],
        ["player_id"],
        highest_points,
    )
    assert collect_sorted_rows(store.read("t")) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 3, 3),
    ]


def test_read_json_recovers_from_partial_write(spark, tmp_path):
    json_path = tmp_path / "record.json"
    files.write_json(spark, str(json_path), {"rows": 1})
    (tmp_path / ".record.json.crc").unlink()
    json_path.write_text('{"ro')
    assert files.read_json(spark, str(json_path)) == {"rows": 1}


def test_scratch_stores_use_unique_paths_under_checkpoint_dir(spark):
    first_store = open_store(spark, None)
    second_store = open_store(spark, None)
    assert first_store.base != second_store.base
    assert first_store.base.startswith(spark.sparkContext.getCheckpointDir())


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)
