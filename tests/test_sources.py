"""Tests for JSON and CSV sources. All payloads and lines, including malformed ones, are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import expr

from tests.comparison import query_duckdb, get_data_file_mtimes, collect_sorted_rows
from touchline.operators.feed_health import profile_field_types
from touchline.plans import ingest
from touchline.sources import archive, evolving, payloads
from touchline.sources.tables import read_csv_export


@pytest.fixture
def landed(table):
    """Return a factory that builds a payload DataFrame from response bodies fetched on the same ``day``."""

    def build_payloads(bodies, day=1):
        fetched_at = datetime(2021, 1, day, tzinfo=UTC)
        records = [
            (100 * day + index, "s", fetched_at, body)
            for index, body in enumerate(bodies)
        ]
        return table(
            "payload_id bigint, season string, fetched_at timestamp, body string",
            records,
        )

    return build_payloads


def test_selects_latest_valid_record_without_merging_older_fields(landed):
    old_df = landed(['{"id": 1, "now_cost": 50, "news": "hurt"}'])
    new_df = landed(
        [
            '{"selected_by_percent": "n/a", "id": 1, "now_cost": 51, "web_name": " \\u00e9"}',
            '{"id": 1',
        ],
        2,
    )
    latest_df = payloads.get_latest_records(
        old_df.union(new_df), payloads.PLAYER_FORMAT
    )
    assert collect_sorted_rows(
        latest_df, "now_cost", "news", "selected_by_percent", "player_name"
    ) == [(51, None, None, " é")]


def test_malformed_field_or_entry_does_not_affect_others(landed):
    history = [
        {"influence": "39.6", "minutes": {"a": 1}},
        5,
        {"influence": 1.5, "minutes": "90", "Round": 2},
        None,
    ]
    entries_df = payloads.parse_history_entries(
        landed([json.dumps({"history": history}), '{"history": []}'])
    )
    assert collect_sorted_rows(
        entries_df, "source_pos", "influence", "minutes", "gameweek"
    ) == [
        (0, 39.6, None, None),
        (1, None, None, None),
        (2, 1.5, 90, None),
        (3, None, None, None),
    ]


def test_truncated_body_yields_no_entries(landed):
    body = json.dumps(
        {
            "history": [{"element": 1, "threat": "2.0"}, {"element": 2}],
            "history_past": [{"a": "]}"}],
        }
    )
    truncated_df = landed([body[:length] for length in range(1, len(body))])
    assert payloads.parse_history_entries(truncated_df).isEmpty()
    reasons = collect_sorted_rows(
        payloads.get_rejected_payloads(truncated_df, payloads.parse_history_array()),
        "reason",
    )
    assert reasons == [("not_json",)] * (len(body) - 1)


def test_rejects_json_injection_that_closes_wrapper(landed):
    record = '{"id":1,"history":[{"element":1}]}'
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        f'],"values":[{record}',
        ",null]}",
        ',{}],"x":[1',
        ",{}",
        "]}",
    ]
    injected_df = landed([record + suffix for suffix in suffixes])
    assert payloads.parse_records(injected_df, payloads.PLAYER_FORMAT).isEmpty()
    assert payloads.parse_history_entries(injected_df).isEmpty()
    assert (
        collect_sorted_rows(
            payloads.get_rejected_payloads(
                injected_df, payloads.PLAYER_FORMAT.identifier()
            ),
            "reason",
        )
        == [("not_json",)] * 7
    )


def test_parses_only_object_entries_and_counts_duplicate_keys_once(landed):
    string_entries = [
        json.dumps('{"element": 9}'),
        json.dumps(' {"element": 9}'),
        r'"{\"element\": 9}"',
    ]
    object_entries = [
        r'{"element": "1", "element": 2, "n\"b": {"a": 1, "a": 2}}',
        r'{"element": "x\\", "n\"b": null}',
        "{}",
    ]
    summaries_df = landed(
        [f'{{"history": [{", ".join(string_entries + object_entries)}]}}']
    )
    entries = collect_sorted_rows(
        payloads.parse_history_entries(summaries_df), "source_pos", "player_id"
    )
    assert entries == list(enumerate([None, None, None, 2, None, None]))
    assert collect_sorted_rows(profile_field_types(summaries_df)) == [
        ("s", "element", 2, 1, 0, 1, 1, 0),
        ("s", 'n"b', 2, 1, 1, 0, 0, 1),
    ]


def test_archive_lines_are_parsed_with_per_file_header_or_rejected(table):
    lines_by_file = {
        1: [
            ",player_id,team_h_score",
            "0,7,2.0",
            "1,8,2.5",
            "2,?,",
            "",
            "3,9,1.0,extra",
        ],
        2: [",team_h_score,player_id", "0,1.0,5"],
    }
    records = [
        (file_id, line_no, "s", line)
        for file_id in lines_by_file
        for line_no, line in enumerate(lines_by_file[file_id])
    ]
    lines_df = table(
        "file_id bigint, line_no bigint, season string, line string",
        [*records, (3, 1, "s", "0,1,1")],
    )
    split_df = archive.split_lines(lines_df)
    parsed_rows = collect_sorted_rows(
        archive.parse_archived_histories(split_df),
        "file_id",
        "line_no",
        "player_id",
        "team_h_score",
        "minutes",
    )
    assert parsed_rows == [
        (1, 1, 7, 2, None),
        (1, 3, None, None, None),
        (2, 1, 5, 1, None),
    ]
    assert collect_sorted_rows(
        archive.get_rejected_lines(split_df), "file_id", "line_no", "reason"
    ) == [
        (1, 2, "fractional_score"),
        (1, 4, "field_count"),
        (1, 5, "field_count"),
        (3, 1, "no_header"),
    ]


def test_every_archived_line_is_returned_or_stored_as_rejected(
    spark, awkward_league, store
):
    valid_rows = collect_sorted_rows(
        ingest.read_archive_csv(spark, awkward_league, store.base), "file_id", "line_no"
    )
    rejected_rows = collect_sorted_rows(
        store.read("rejected_archive_lines"), "file_id", "line_no"
    )
    lines_df = spark.read.parquet(f"{awkward_league}/archive_lines.parquet").filter(
        "line_no > 0"
    )
    assert sorted(valid_rows + rejected_rows) == collect_sorted_rows(
        lines_df, "file_id", "line_no"
    )


def test_read_csv_export_infers_types_and_drops_index_column(spark, tmp_path):
    (tmp_path / "facts.csv").write_text(
        ',id,score,was_home,name\n0,7,2.0,True,"a, ""b"""\n1,8,,False,c\n'
    )
    export_df = read_csv_export(spark, str(tmp_path / "facts.csv"))
    assert export_df.columns == ["id", "score", "was_home", "name"]
    assert collect_sorted_rows(export_df) == [
        (7, 2.0, True, 'a, "b"'),
        (8, None, False, "c"),
    ]


def append_fetch(store, name, landed, day, record):
    evolving.append_fetches(
        store, name, landed([json.dumps(record), "<html>"], day), payloads.PLAYER_FORMAT
    )


def test_schema_evolution_widens_types_losslessly_in_any_order(landed, store):
    records_by_day = {
        1: {
            "id": 1,
            "cost": 5,
            "number": None,
            "fit": True,
            "rank": 7,
            "big": 2**53 + 1,
        },
        2: {
            "id": 1,
            "cost": 6,
            "ID": "x",
            "season": {"a": [1]},
            "rank": 1.5,
            "big": 0.5,
            "huge": 2**70,
        },
        3: {"id": 1, "cost": 6.5, "number": 2**53 + 1, "fit": "yes", "rank": "top"},
    }
    for name, days in (("forwards", (1, 2, 3, 3)), ("backwards", (3, 2, 1))):
        for day in days:
            mtimes_before = get_data_file_mtimes(store.location(name))
            append_fetch(store, name, landed, day, records_by_day[day])
            assert (
                mtimes_before.items()
                <= get_data_file_mtimes(store.location(name)).items()
            )

    forward_df, backward_df = (
        evolving.flatten_payloads(store.read(name), payloads.PLAYER_FORMAT)
        for name in ("forwards", "backwards")
    )
    assert forward_df.dtypes == backward_df.dtypes and collect_sorted_rows(
        forward_df
    ) == collect_sorted_rows(backward_df)
    non_string_types = {
        name: dtype
        for name, dtype in forward_df.drop(
            *payloads.ENVELOPE_COLUMNS, "fetch_day"
        ).dtypes
        if dtype != "string"
    }
    assert non_string_types == {
        "player_id": "bigint",
        "cost": "double",
        "number": "bigint",
    }
    assert collect_sorted_rows(
        forward_df, "cost", "number", "fit", "ID", "season_", "rank", "big", "huge"
    ) == [
        (5.0, None, "true", None, None, "7", "9007199254740993", None),
        (6.0, None, None, "x", '{"a":[1]}', "1.5", "0.5", str(2**70)),
        (6.5, 2**53 + 1, "yes", None, None, "top", None, None),
    ]


def test_fields_beyond_column_limit_are_preserved_in_other_fields(landed, store):
    extra_fields = {f"extra_{index}": str(index) for index in range(1001)}
    append_fetch(store, "list", landed, 1, {"id": 1} | extra_fields)
    append_fetch(store, "list", landed, 2, {"id": 2})
    wide_row, narrow_row = (
        evolving.flatten_payloads(
            store.read("list"), payloads.PLAYER_FORMAT, columns=20
        )
        .orderBy("player_id")
        .collect()
    )
    flattened_fields = {
        name: value for name, value in wide_row.asDict().items() if name in extra_fields
    }
    assert (
        len(flattened_fields) == 19
        and flattened_fields | json.loads(wide_row.other_fields) == extra_fields
    )
    assert (narrow_row.player_id, narrow_row.other_fields) == (2, None)


def test_append_job_count_does_not_grow_with_fetch_days(spark, landed, store):
    def count_append_jobs(num_days):
        shifted_fetched_at = expr(
            f"fetched_at + make_dt_interval(int(payload_id % {num_days}))"
        )
        fetches_df = landed(['{"id": 1}'] * 12).withColumn(
            "fetched_at", shifted_fetched_at
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"{num_days} days")
        evolving.append_fetches(
            store, f"list_{num_days}", fetches_df, payloads.PLAYER_FORMAT
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert (
            store.read(f"list_{num_days}").select("fetch_day").distinct().count()
            == num_days
        )
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{num_days} days")
        )

    assert 0 < count_append_jobs(12) <= count_append_jobs(2)


def test_evolving_player_table_preserves_all_fields_of_valid_payloads(
    spark, small_league
):
    rows_by_payload_id = {
        row["payload_id"]: row
        for row in ingest.append_evolving_players(spark, small_league).collect()
    }
    valid_payloads_sql = "SELECT payload_id, body FROM player_payloads WHERE (try_cast(body AS JSON) ->> 'id') IS NOT NULL"
    valid_payloads = query_duckdb(valid_payloads_sql, small_league).to_pylist()
    assert len(rows_by_payload_id) == len(valid_payloads)
    for payload in valid_payloads:
        for field, expected in json.loads(payload["body"]).items():
            actual = rows_by_payload_id[payload["payload_id"]][
                payloads.PLAYER_FORMAT.renames.get(field, field)
            ]
            assert (
                json.loads(actual)
                if isinstance(actual, str) and not isinstance(expected, str)
                else actual
            ) == expected
