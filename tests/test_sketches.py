"""Check that approximate jobs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import query_duckdb, collect_sorted_rows
from touchline.operators.profiling import QUANTILES, estimate_active_players
from touchline.plans import quality, quality_sql
from touchline.plans.inputs_sql import FACTS
from touchline.schemas import STANDARD_STATS


@pytest.fixture(params=["league", "awkward_league"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values_by_group = {}
    for fact in query_duckdb(
        f"FROM ({FACTS}) WHERE minutes > 15 AND element_type IS NOT NULL", data_dir
    ).to_pylist():
        for stat in STANDARD_STATS:
            if fact[stat] is not None:
                values_by_group.setdefault(
                    (fact["season"], fact["element_type"], stat), []
                ).append(fact[stat])

    estimates = {
        tuple(row[:3]): row
        for row in quality.approx_stat_quantiles(spark, data_dir).collect()
    }
    assert estimates.keys() == values_by_group.keys()
    for key, estimate in estimates.items():
        values = sorted(values_by_group[key])
        assert estimate["num_values"] == len(values)
        for name, probability in QUANTILES.items():
            min_rank = bisect_left(values, estimate[name]) + 1
            max_rank = bisect_right(values, estimate[name])
            tolerance = 0.001 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * len(values)
                <= max_rank + tolerance
            )


def test_active_player_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_rows = sorted(
        tuple(row.values())
        for row in query_duckdb(quality_sql.EXACT_ACTIVE_PLAYERS, data_dir).to_pylist()
    )
    for estimated_row, exact_row in zip(
        collect_sorted_rows(quality.approx_active_players(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_active_player_estimates_stay_accurate_at_high_cardinality(spark):
    histories_df = spark.range(600_000).selectExpr(
        "'s' AS season",
        "id div 100000 AS gameweek",
        "id div 2 AS player_id",
        "90 AS minutes",
        "0 AS team_h_score",
    )
    assert collect_sorted_rows(estimate_active_players(histories_df))[-1][
        3:
    ] == pytest.approx((50_000, 250_000, 300_000), rel=0.05)
