"""Test jobs against hand-calculated results for a small synthetic league.

In season b, Ann (1) plays five gameweeks for team 1 and scores 2, 4, 6, 8 and 10 points, the 6 in only 15 minutes.
Bo (2) plays gameweeks 1 and 4 for team 2. Gameweek 1 is therefore the cold-start set, 2 to 4 the training set and 5
the test set. In season a, Ann's player ID is 9. Season c comes from the CSV archive and season d from raw JSON
payloads. Gameweek g kicks off on day 7 * g.
"""

import json
import math
from datetime import UTC, datetime, timedelta

import pytest

from tests.awkward_league import TABLE_TYPES, write_tables
from tests.comparison import collect_sorted_rows
from touchline.plans import facts, features, form, ingest, quality, storage, streams
from touchline.schemas import FACT_ID

LAST_POINTS = "total_points_rolling_previous_1"
TEAM_FORM_COLUMNS = [
    "total_points_against_team_element",
    "total_points_by_team_element",
]


def day(offset):
    return datetime(2022, 8, 1, tzinfo=UTC) + timedelta(days=offset)


def make_records(table_name, columns, rows):
    """Build records for an input table, filling unspecified columns with a default for their type."""
    type_defaults = {
        "bigint": 1,
        "double": 1.0,
        "string": "x",
        "boolean": True,
        "timestamp": day(1),
    }
    column_defaults = {
        name: type_defaults[dtype] for name, dtype in TABLE_TYPES[table_name].items()
    }
    return [
        column_defaults | dict(zip(columns.split(), row, strict=True)) for row in rows
    ]


def approx_rows(expected):
    return [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    matches = [
        ("b", 1, 1, 1, 2, True, 2, 90),
        ("b", 1, 2, 2, 2, False, 4, 90),
        ("b", 1, 3, 3, 2, True, 6, 15),
        ("b", 1, 4, 4, 2, False, 8, 90),
        (
            "b",
            1,
            5,
            5,
            10,
            True,
            10,
            90,
        ),  # history_id 5: opponent does not match the fixture
        ("b", 2, 1, 1, 1, False, 1, 90),  # history_id 6: threat is NaN
        ("b", 2, 2, 2, 1, True, 0, 0),  # history_id 7: unplayed match
        ("b", 2, 4, 4, 1, True, 3, 90),
        (
            "b",
            2,
            4,
            99,
            1,
            True,
            5,
            30,
        ),  # history_id 9: second match of a double gameweek
        ("b", 1, 2, 2, 2, False, 7, 90),  # history_id 10: corrects history_id 2
        ("b", 3, 1, 1, 2, True, 0, 90),  # history_id 11: unknown team
        ("b", 8, 1, 1, 2, True, 0, 90),  # history_id 12: unknown player
        ("a", 9, 1, 1, 6, True, 2, 90),
        ("a", 9, 39, 2, 6, True, 6, 90),
    ]
    history_columns = (
        "season element round fixture opponent_team was_home total_points minutes"
    )
    histories = make_records("match_histories", history_columns, matches)
    for history_id, row in enumerate(histories, 1):
        row |= {
            "history_id": history_id,
            "fetched_at": day(history_id),
            "kickoff_time": day(7 * row["round"]),
            "value": 50,
        }
    histories[5]["threat"], histories[6]["team_h_score"] = math.nan, None

    player_columns = "season id first_name second_name element_type team_code"
    payload_columns = "season payload_id fetched_at body"
    teams_by_gameweek = {
        1: (1, 2),
        2: (2, 1),
        3: (1, 2),
        4: (2, 1),
        5: (1, 2),
        6: (1, 10),
        7: (2, 1),
    }
    header = ",player_id,gameweek,team_h_score,was_home,minutes"
    lines = [header, "0,1,1,2.0,True,90", "1,1,1,1.0,False,?", "2,1,2,,True,0", "3,1"]
    summaries = [
        [{"element": 1, "round": 1, "team_h_score": 0, "minutes": "45"}],
        [{"element": 2, "round": 1}],
        None,
    ]
    bodies = [json.dumps({"history": history}) for history in summaries]
    table_specs = {
        "teams": (
            "season id code",
            [("a", 5, 90), ("b", 1, 91), ("b", 2, 7), ("b", 10, 8)],
        ),
        "players": (
            player_columns,
            [
                ("a", 9, "Ann", "Lee", 1, 90),
                ("b", 1, "Ann", "Lee", 1, 91),
                ("b", 2, "Bo", "Ek", 1, 7),
            ]
            + [("b", 3, None, "Cy", 1, 999), ("b", 4, "ann", "Lee", 2, 7)],
        ),
        "fixtures": (
            "season id event kickoff_time started team_h team_a",
            [
                ("b", week, week, day(7 * week), week <= 5, *teams_by_gameweek[week])
                for week in teams_by_gameweek
            ],
        ),
        "player_snapshots": (
            "season snapshot_id fetched_at now_cost selected_by_percent chance_of_playing_next_round",
            [("b", 1, day(6), None, 1.0, 75.5), ("b", 2, day(14), 50, 2.0, None)]
            + [("b", 3, day(30), 53, 3.0, 100.0), ("b", 4, day(29), 52, 9.0, 0.0)],
        ),
        "archive_lines": (
            "season line_no line",
            [("c", *line) for line in enumerate(lines)],
        ),
        "archive_players": (player_columns, [("c", 1, "Ed", "Ox", 1, 17)]),
        "archive_teams": ("season id code", [("c", 3, 17)]),
        "team_payloads": (payload_columns, [("d", 1, day(1), '{"id": 4, "code": 54}')]),
        "player_payloads": (
            payload_columns,
            [
                ("d", n, day(1), json.dumps({"id": n, "team_code": 54}))
                for n in (1, 2, 3)
            ],
        ),
        "summary_payloads": (
            payload_columns,
            [("d", n, day(n), body) for n, body in enumerate(bodies, 1)],
        ),
    }
    tables = {name: make_records(name, *spec) for name, spec in table_specs.items()} | {
        "match_histories": histories
    }
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)
    return lambda job: job(spark, data_dir)


def test_schema_validation(run):
    outcomes_df = run(quality.validate_schema)
    assert collect_sorted_rows(
        outcomes_df.groupBy("table_name", "outcome").count()
    ) == [
        ("c", "missing", 39),
        ("c", "ok", 3),
        ("c", "wrong_type", 2),
        ("match_histories", "missing", 13),
        ("match_histories", "ok", 31),
        ("player_gameweeks", "ok", 44),
    ]
    assert collect_sorted_rows(
        outcomes_df.filter("outcome = 'wrong_type'"),
        "column_name",
        "expected_type",
        "actual_type",
    ) == [
        ("minutes", "bigint", "string"),
        ("team_h_score", "bigint", "double"),
    ]


def test_row_validation_and_quarantine(run):
    violation_counts = collect_sorted_rows(
        run(quality.validate_rows),
        "season",
        "column_name",
        "rule_name",
        "num_rows",
        "violations",
    )
    assert len(violation_counts) == 2 * 41
    assert [row for row in violation_counts if row[-1]] == [
        ("a", "gameweek", "range", 2, 1),
        ("b", "threat", "not_null", 7, 1),
    ]
    verdicts = collect_sorted_rows(
        run(quality.quarantine_facts), "verdict", "failed_columns", *FACT_ID
    )
    assert verdicts[:2] == [
        ("quarantined", "gameweek", "a", 9, 39),
        ("quarantined", "threat", "b", 2, 1),
    ]
    assert [row[:2] for row in verdicts[2:]] == [("valid", None)] * 7


def test_table_profile(run):
    threat_profile_df = run(quality.table_profile).filter(
        "season = 'b' AND startswith(column_name, 'threat')"
    )
    assert collect_sorted_rows(
        threat_profile_df,
        "table_name",
        "data_type",
        "num_rows",
        "num_columns",
        "num_missing",
    ) == [
        ("player_gameweeks", "double", 7, 48, 1),
        ("player_stats", "double", 7, 12, 1),
        ("training_data", "double", 7, 20, 3),
    ]


def test_one_hot_indices(run):
    assert collect_sorted_rows(run(features.one_hot_categories)) == [
        ("a", 9, 39, "test", None, None, None, None, 0),
        ("b", 1, 2, "train", 1, 2, 4, 5, 7),
        ("b", 1, 3, "train", 1, 3, 4, 5, 7),
        ("b", 1, 4, "train", 1, 2, 4, 5, 7),
        ("b", 1, 5, "test", None, 3, 4, 5, 7),
        ("b", 2, 4, "train", 0, 3, 4, 6, 7),
    ]


def test_feature_vector(run):
    # Training rows have previous points of 2, 4 and 6 and team form of 2 and 3. The test row has 8 and (2 + 4 + 8) / 3.
    ((vector,),) = collect_sorted_rows(
        run(features.assemble_features).filter("gameweek = 5"), "features"
    )
    assert vector[:7] == [0, 0, 0, 1, 1, 1, 0]
    assert vector[7:] == pytest.approx(
        [*[0] * 7, 4 / math.sqrt(8 / 3), 0, 0, None, (14 / 3 - 2.5) / 0.5]
    )


def test_correlation_and_drift(run):
    correlations = collect_sorted_rows(
        run(features.feature_label_correlation), "feature", "num_pairs", "correlation"
    )
    for expected in approx_rows(
        [
            (LAST_POINTS, 3, 1),
            ("bps_rolling_previous_1", 3, None),
            (TEAM_FORM_COLUMNS[0], 2, 1),
        ]
    ):
        assert expected in correlations
    drift_df = run(features.feature_drift).filter(
        f"season = 'b' AND feature = '{LAST_POINTS}'"
    )
    assert collect_sorted_rows(
        drift_df, "set", "num_rows", "num_missing", "mean_value", "std_value", "shift"
    ) == approx_rows(
        [
            ("cold_start", 2, 2, None, None, None),
            ("test", 1, 0, 8, 0, math.sqrt(6)),
            ("train", 4, 1, 4, math.sqrt(8 / 3), 0),
        ]
    )


def test_histories_and_facts_include_all_three_sources(run):
    history_rows = collect_sorted_rows(
        run(ingest.union_histories),
        "origin",
        *FACT_ID,
        "team_h_score",
        "was_home",
        "minutes",
    )
    assert len(history_rows) == 3 + 2 + 14
    assert history_rows[:5] == [
        ("csv", "c", 1, 1, 1, False, None),
        ("csv", "c", 1, 1, 2, True, 90),
        ("csv", "c", 1, 2, None, True, 0),
        ("json", "d", 1, 1, 0, None, 45),
        ("json", "d", 2, 1, None, None, None),
    ]
    fact_rows = collect_sorted_rows(
        run(facts.all_season_facts),
        "origin",
        *FACT_ID,
        "minutes",
        "team_id",
        "effective_team_id",
        "threat",
    )
    assert len(fact_rows) == 1 + 1 + 9
    assert fact_rows[:2] == [
        ("csv", "c", 1, 1, 90, 3, 49, None),
        ("json", "d", 1, 1, 45, 4, 102, None),
    ]


def test_archive_type_inference(run):
    assert collect_sorted_rows(
        run(ingest.infer_archive_types),
        "column_name",
        "inferred_type",
        "num_values",
        "num_empty",
    ) == [
        ("gameweek", "bigint", 3, 0),
        ("minutes", "string", 3, 0),
        ("player_id", "bigint", 3, 0),
        ("team_h_score", "double", 3, 1),
        ("was_home", "boolean", 3, 0),
    ]


def test_summary_exactly_one_day_old_is_not_stale(run):
    assert collect_sorted_rows(run(ingest.refetch_list)) == [
        ("d", 1, "stale", day(1)),
        ("d", 3, "missing", None),
    ]


def test_links_players_and_teams_across_seasons(run):
    assert collect_sorted_rows(run(facts.link_players_across_seasons)) == [
        ("a", 9, None, "new", None, None),
        ("b", 1, "a", "linked", 9, 8),
        ("b", 2, "a", "new", None, None),
        ("b", 3, "a", "unnamed", None, None),
        ("b", 4, "a", "new", None, None),
    ]
    assert collect_sorted_rows(run(facts.promoted_team_priors)) == [
        ("b", 91, 1, 90, 2, 4.0)
    ]


def test_audits_report_all_anomalous_rows(run):
    assert collect_sorted_rows(run(quality.player_gameweek_gaps)) == [
        ("a", 9, 2, 38, 37, 0),
        ("b", 2, 2, 3, 2, 1),
    ]
    assert collect_sorted_rows(
        run(quality.dropped_rows_audit).filter("delivered > 1")
    ) == [
        ("b", 1, 4, 0, 0, 1, 1, 2),
        ("b", 2, 3, 1, 1, 0, 0, 1),
        ("b", 4, 3, 0, 1, 0, 0, 2),
    ]
    assert collect_sorted_rows(
        run(quality.history_fixture_mismatches), "history_id", "reason"
    ) == [
        (5, "opponent"),
        *[(history_id, "unknown_fixture") for history_id in (9, 13, 14)],
    ]
    assert collect_sorted_rows(run(quality.double_gameweek_totals)) == [
        ("b", 2, 4, 2, 4, 3, 8, 120, 5)
    ]
    assert collect_sorted_rows(run(quality.corrected_fact_differences)) == [
        ("b", 1, 2, 2, "train", 2, 4, 10, day(10), 7, 3)
    ]


def test_season_totals_and_leaderboard(run):
    totals_df = run(form.cumulative_player_stats).filter("gameweek IN (3, 4)")
    columns = [
        "num_matches",
        "appearances",
        "total_points_cumulative",
        "minutes_cumulative",
        "points_per_match",
    ]
    assert collect_sorted_rows(totals_df, "player_id", *columns) == [
        (1, 3, 2, 12, 195, 4),
        (1, 4, 3, 20, 285, 5),
        (2, 2, 2, 4, 180, 2),
    ]
    assert collect_sorted_rows(run(form.form_leaderboard)) == [
        ("b", 5, 1, 1, 1, "x", 1, 30, 50, 6.0)
    ]


def test_fixture_outlook(run):
    assert collect_sorted_rows(
        run(form.fixture_outlook),
        "player_id",
        "num_fixtures",
        "num_home",
        "outlook_points",
    ) == approx_rows(
        [(1, 2, 1, 10 + (2 + 4 + 8) / 3), (2, 1, 1, (1 + 3) / 2), (4, 1, 1, None)]
    )


def test_adjusted_ratings_converge_to_fixed_point(run):
    # Only Bo faces team 1, twice, averaging 8/3 below the mean of 14/3. Both effects solve e = 2 (-8/3 - e) / (2 + 5).
    ratings_df = run(form.opponent_adjusted_ratings).filter(
        "season = 'b' AND appearances = 2"
    )
    assert collect_sorted_rows(
        ratings_df, "kind", "entity_id", "rating"
    ) == approx_rows([("opponent", 1, 110 / 27), ("player", 2, 110 / 27)])


def test_gap_tolerant_and_point_in_time_features(run):
    gap_tolerant_df = run(features.gap_tolerant_features).filter("gameweek = 4")
    assert collect_sorted_rows(
        gap_tolerant_df, "player_id", "form_gameweek", LAST_POINTS, *TEAM_FORM_COLUMNS
    ) == [(1, 3, 6, 3, 3), (2, 1, 1, 1, 1)]
    point_in_time_df = run(features.point_in_time_training_data).filter(
        "gameweek IN (2, 3, 5, 39)"
    )
    assert collect_sorted_rows(
        point_in_time_df,
        "gameweek",
        "team_id",
        "selected_by_percent_rolling_previous_1",
    ) == [
        (2, 1, 1.0),
        (3, 1, 2.0),
        (5, 1, 2.0),
        (39, None, None),
    ]


def test_kickoff_gameweek_and_latest_snapshots(run):
    outcomes_df = (
        run(quality.availability_outcomes).filter("season = 'b'").drop("season")
    )
    assert collect_sorted_rows(outcomes_df) == [
        ("100", 1, 1, 1, 10),
        ("75", 1, 1, 1, 2),
        ("no_snapshot", 2, 2, 1, 2),
        ("unset", 3, 2, 2 / 3, 6),
    ]
    assert collect_sorted_rows(
        run(storage.append_player_snapshots), "gameweek", "snapshot_id"
    ) == [(1, 1), (3, 2), (5, 3)]
    latest_df = run(streams.stream_latest_players)
    assert collect_sorted_rows(
        latest_df, "snapshot_id", "now_cost", "first_cost", "cost_change"
    ) == [(3, 53, 50, 3)]
