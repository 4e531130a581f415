import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.comparison import collect_sorted_rows
from touchline.operators import audits, validation
from touchline.operators.dedup import keep_first_ingested
from touchline.operators.facts import (
    join_player_and_team,
    build_facts,
    get_first_played_matches,
)
from touchline.operators.identity import find_shared_name_hashes
from touchline.operators.schedule import fixtures_by_team, season_progress
from touchline.plans.inputs import Inputs

HISTORY_SCHEMA = "season string, player_id bigint, gameweek bigint, history_id bigint, team_h_score bigint, points bigint"


def test_dedup_keeps_first_played_record_intact(table):
    histories = table(
        HISTORY_SCHEMA,
        [
            ("s", 1, 1, 3, 0, 9),
            ("s", 1, 1, 1, None, 0),
            ("s", 1, 1, 2, 1, 7),
            ("s", 1, 1, 2, 1, 7),
            ("s", 1, 2, 4, 1, None),
            ("s", 1, 2, 5, 1, 6),
            ("t", 1, 1, 6, 1, 5),
        ],
    )
    actual = collect_sorted_rows(
        get_first_played_matches(histories), "season", "gameweek", "points"
    )
    assert actual == [("s", 1, 7), ("s", 2, None), ("t", 1, 5)]


@pytest.mark.parametrize(
    "payload", ["id * 2", "string(id * 2)"], ids=["hashed", "sorted"]
)
def test_keep_first_ingested_does_not_depend_on_partitioning(spark, payload):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 5) AS key", "id", f"{payload} AS payload"
    )
    shuffled = df.repartition(7).sortWithinPartitions(F.hash("id"))
    deduplicated = keep_first_ingested(shuffled, ["key"], "id").withColumn(
        "payload", col("payload").cast("bigint")
    )
    assert collect_sorted_rows(deduplicated) == [
        (0, 0, 0),
        (1, 1, 2),
        (2, 2, 4),
        (3, 8, 16),
        (4, 4, 8),
    ]


def test_matches_without_player_or_team_are_dropped(table):
    matches = table(
        "season string, player_id bigint, team_h_score double",
        [("s", n, 2.0) for n in (1, 2, 3, 4)],
    )
    players = table(
        "season string, player_id bigint, team_code bigint",
        [("s", 1, 5), ("s", 2, 6), ("s", 3, None), ("t", 4, 5)],
    )
    teams = table(
        "season string, team_code bigint, team_id bigint", [("s", 5, 11), ("t", 6, 12)]
    )
    facts = join_player_and_team(
        matches, players, teams, ["player_id", "team_id", "team_h_score"]
    )
    assert collect_sorted_rows(facts) == [(1, 11, 2)]
    assert dict(facts.dtypes)["team_h_score"] == "bigint"


@pytest.mark.parametrize(
    "source, column",
    [("histories", "bps"), ("players", "second_name"), ("teams", "team_name")],
)
def test_missing_input_column_raises_schema_error(spark, small_league, source, column):
    inputs = Inputs(spark, small_league)
    sources = {
        "histories": inputs.histories(),
        "players": inputs.players(),
        "teams": inputs.teams(),
    }
    with pytest.raises(
        validation.SchemaError, match=f"{source} lacks required columns: {column}"
    ):
        build_facts(**sources | {source: sources[source].drop(column)})


def test_declared_types_are_not_coerced(spark, small_league):
    facts = Inputs(spark, small_league).facts()
    validation.require_types(facts.withColumn("extra", lit(1)), "facts")
    with pytest.raises(validation.SchemaError, match="minutes is int, not bigint"):
        validation.require_types(
            facts.withColumn("minutes", col("minutes").cast("int")), "facts"
        )


def test_next_gameweek_requires_scheduled_fixture_marked_not_started(table):
    ineligible_states = [(3, True), (4, None), (None, False)]
    fixtures = [("over", *state) for state in ineligible_states] + [
        ("on", *state) for state in [*ineligible_states, (5, False)]
    ]
    progress = season_progress(
        table("season string, event bigint, started boolean", fixtures)
    )
    assert collect_sorted_rows(progress) == [("on", 4, 2, 5), ("over", 3, 1, None)]


def test_fixture_is_counted_once_per_team(table):
    fixtures = table(
        "season string, id bigint, event bigint, kickoff_time timestamp, team_h bigint, team_a bigint",
        [("s", 1, 1, None, 3, 4), ("s", 2, 1, None, 5, 5)],
    )
    team_fixtures = collect_sorted_rows(
        fixtures_by_team(fixtures), "team_id", "opponent_team", "was_home"
    )
    assert team_fixtures == [(3, 4, True), (4, 3, False), (5, 5, True)]


def test_coverage_lists_only_regular_gameweeks(table):
    gameweeks = {"early": [-1, 3, 4, 12], "late": [36, 65, 101], "whole": [2, 3]}
    facts = table(
        "season string, player_id bigint, gameweek bigint",
        [(s, 1, g) for s in gameweeks for g in gameweeks[s]],
    )
    missing = dict(
        collect_sorted_rows(
            audits.season_coverage(facts), "season", "missing_gameweeks"
        )
    )
    assert missing == {"early": "1,2,5,6,7,8,9,10,11", "late": "37,38", "whole": ""}


def test_distinguishes_hash_collisions_from_duplicate_names(table):
    # Fictitious names; the last two were found by searching for a hash collision.
    names = [
        ("ab", "c"),
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        ("a", None),
        ("p", "17027"),
        ("p", "17996"),
    ]
    players = table(
        "season string, player_id bigint, first_name string, second_name string",
        [("s", player_id, *name) for player_id, name in enumerate(names)],
    )
    shared_hashes = collect_sorted_rows(
        find_shared_name_hashes(players),
        "first_player_id",
        "num_players",
        "num_name_pairs",
        "num_full_names",
    )
    assert shared_hashes == [(0, 3, 2, 1), (5, 2, 2, 2)]
