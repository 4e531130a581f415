import pytest
from pyspark.sql.functions import expr, lit

from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from touchline.operators import team_form
from touchline.operators.player_form import rolling_means
from touchline.operators.training import (
    TRAINING_INPUTS,
    build_training_table,
    assign_split,
)
from touchline.plans import features, features_sql
from touchline.plans.inputs import Inputs
from touchline.schemas import MATCH_STATS, STANDARD_STATS

# Points by gameweek for two players, with gaps for blank gameweeks, and their expected five-match rolling means.
POINTS = {
    283: {1: 12, 2: 2, 3: 8, 4: 3, 5: 10, 6: 3, 9: 5, 10: 2},
    427: {1: 2, 2: 8, 3: 6, 4: 10, 5: 5, 6: 9, 8: 10, 9: 6, 10: 7},
}
FIVE_MATCH_MEANS = {283: [7.0, 5.2, 5.8, 4.6], 427: [6.2, 7.6, 8.0, 8.0, 7.4]}


@pytest.fixture
def matches(table):
    """Return a factory that builds facts for one team and position from (player, gameweek, minutes, points) tuples."""

    def make_facts(records):
        facts = table(
            "player_id bigint, gameweek bigint, minutes bigint, total_points bigint",
            records,
        )
        constants = {
            "season": "s",
            "team_id": 1,
            "opponent_team": 2,
            "element_type": 3,
            "was_home": True,
        }
        constants |= {stat: 1.0 for stat in STANDARD_STATS if stat != "total_points"}
        return facts.withColumns(
            {name: lit(value) for name, value in constants.items()}
        )

    return make_facts


@pytest.mark.parametrize("forward", [False, True])
def test_five_match_means_span_blank_gameweeks(matches, forward):
    facts = matches(
        [
            (player, week, 90, points)
            for player in POINTS
            for week, points in POINTS[player].items()
        ]
    )
    means = [
        row[-1]
        for row in collect_sorted_rows(
            rolling_means(facts, 5, ["total_points"], forward)
        )
    ]
    null_padding = [None] * 4
    expected = [
        mean
        for player_means in FIVE_MATCH_MEANS.values()
        for mean in (
            player_means + null_padding if forward else null_padding + player_means
        )
    ]
    assert means == expected


def test_rolling_mean_is_null_when_window_contains_null(matches):
    facts = matches(
        [(1, week, 90, points) for week, points in enumerate([1, None, 3, 5])]
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(rolling_means(facts, 2, ["total_points"]))
    ] == [None, None, None, 4]


def test_rejects_zero_window_size(matches):
    with pytest.raises(ValueError, match="at least one match"):
        rolling_means(matches([]), 0)


def test_team_form_weights_gameweeks_equally_and_excludes_short_appearances(matches):
    facts = matches(
        [
            (1, 1, 90, 2),
            (2, 1, 16, 4),
            (3, 1, 15, 50),
            (4, 1, None, 50),
            (1, 2, 90, 9),
            (1, 3, 90, None),
        ]
    )
    form = team_form.running_form(team_form.weekly_totals(facts, (team_form.BY,)))
    assert collect_sorted_rows(form, "gameweek", "form") == [(1, 3), (2, 6), (3, 6)]


def test_form_features_lag_by_exactly_one_gameweek(matches):
    facts = matches(
        [(1, 1, 90, 2), (1, 2, 5, 1), (1, 3, 90, 6), (1, 4, 90, 0), (1, 6, 90, 3)]
    )
    columns = ["gameweek", "total_points_rolling_previous_1", *team_form.TEAM_FEATURES]
    assert collect_sorted_rows(build_training_table(facts), *columns) == [
        (1, None, None, None),
        (2, 2, 2, 2),
        (3, 1, None, None),
        (4, 6, 4, 4),
        (6, None, None, None),
    ]


@pytest.mark.parametrize(
    "last, window, share, sizes",
    [
        (38, 1, 0.8, {"cold_start": 1, "train": 29, "test": 8}),
        (10, 1, 0.8, {"cold_start": 1, "train": 7, "test": 2}),
        (5, 5, 0.8, {"cold_start": 5}),
        (90, 1, 0.7, {"cold_start": 1, "train": 61, "test": 28}),
    ],
)
def test_split_by_time(spark, last, window, share, sizes):
    weeks = spark.range(1, last + 1).toDF("gameweek")
    assert (
        dict(
            collect_sorted_rows(
                weeks.groupBy(assign_split(lit(last), window, share)).count()
            )
        )
        == sizes
    )


def test_features_do_not_leak_current_or_future_results(spark, small_league):
    facts = Inputs(spark, small_league).facts(TRAINING_INPUTS)
    result_columns = [*MATCH_STATS, "minutes"]
    perturbed = facts.withColumns(
        {name: expr(f"if(gameweek >= 10, 77, {name})") for name in result_columns}
    )
    before, after = (
        build_training_table(df).filter("gameweek <= 10").drop("total_points")
        for df in (facts, perturbed)
    )
    assert_same_rows(before.toArrow(), after.toArrow())


def test_window_and_train_share_are_configurable(spark, awkward_league):
    training_table = features.training_data(
        spark, awkward_league, window=3, train_share=0.5
    )
    assert_matches_sql(
        training_table,
        features_sql.training_table(window=3, train_share=0.5),
        awkward_league,
    )
