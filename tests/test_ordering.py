"""Compare the skew-handling operators against brute-force results, with and without hot key splitting."""

import random
from datetime import UTC, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import desc

from tests.comparison import collect_sorted_rows
from touchline.operators.ordering import (
    as_of_join,
    rank_within,
    slice_hot_keys,
    build_validity_periods,
)

READINGS_SCHEMA = "key bigint, at timestamp, number bigint, state bigint"
HOT_KEY_THRESHOLDS = pytest.mark.parametrize(
    "max_rows", [0, 100, 10**6], ids=["all_hot", "some_hot", "none_hot"]
)


def instant(hour: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """Skewed readings: key 0 changes often, key 1 rarely, key 2 never; key 3 has one timestamp; the rest have few rows."""
    rng = random.Random(5)
    rows = [
        (0, instant(rng.randint(-300, 300)), rng.choice([1, 2, None]))
        for _ in range(600)
    ]
    rows += [
        (1, instant(hour), None if hour % 170 > 120 else hour // 400)
        for hour in rng.sample(range(900), 500)
    ]
    rows += [(2, instant(hour), None) for hour in range(150)]
    rows += [(3, instant(7), state) for state in range(150)]
    rows += [
        (rng.randint(4, 30), instant(rng.randint(0, 9)), rng.randint(1, 2))
        for _ in range(150)
    ]
    rng.shuffle(rows)
    numbered_rows = [
        (key, ts, number, state) for number, (key, ts, state) in enumerate(rows)
    ]
    return numbered_rows + numbered_rows[:100]


@HOT_KEY_THRESHOLDS
def test_as_of_join(table, readings, max_rows):
    probes = [
        (key, ts)
        for key in range(33)
        for ts in [None, *map(instant, [-400, 0, 7, 7, 120, 5000])]
        if key != 2
    ]

    def get_latest_reading_number(key, ts):
        candidates = [
            reading[1:3]
            for reading in readings
            if reading[0] == key and ts and reading[1] <= ts
        ]
        return max(candidates)[1] if candidates else None

    probes_df = table("key bigint, asked timestamp", probes)
    joined_df = as_of_join(
        probes_df,
        table(READINGS_SCHEMA, readings),
        ["key"],
        "asked",
        ["at", "number"],
        "seen",
        max_rows,
    )
    actual = collect_sorted_rows(joined_df, "key", "asked", "seen.number")
    assert actual == [
        (*probe, get_latest_reading_number(*probe))
        for probe in collect_sorted_rows(probes_df)
    ]


@HOT_KEY_THRESHOLDS
def test_validity_periods(table, readings, max_rows):
    expected = []
    for key, key_readings in groupby(sorted(readings), lambda reading: reading[0]):
        state_by_time = {ts: state for _, ts, _, state in key_readings}
        runs = [
            (state, list(times))
            for state, times in groupby(state_by_time, state_by_time.get)
        ]
        end_times = [times[0] for _, times in runs[1:]] + [None]
        expected += [
            (key, n + 1, times[0], end_times[n], state, len(times))
            for n, (state, times) in enumerate(runs)
        ]
    assert (
        collect_sorted_rows(
            build_validity_periods(
                table(READINGS_SCHEMA, readings),
                ["key"],
                ["at", "number"],
                ["state"],
                max_rows,
            )
        )
        == expected
    )


def test_hot_key_is_sliced_evenly_despite_outlier_timestamp(spark):
    hot_key_df = spark.range(300_001).selectExpr(
        "7 AS key", "timestamp_millis(if(id = 0, 0, 1700000000000 + id)) AS at"
    )
    sizes = [
        size
        for _, size in collect_sorted_rows(
            slice_hot_keys(hot_key_df, ["key"], "at", 10_000).groupBy("_slice").count()
        )
    ]
    assert sum(sizes) == 300_001 and max(sizes) < 25_000


def test_rank_within_assigns_consecutive_ranks_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scores_df = session.range(2000).selectExpr(
        "least(id % 10, 2) AS key", "id % 7 AS score", "id"
    )
    ranked_rows = collect_sorted_rows(
        rank_within(scores_df, ["key"], [desc("score"), "id"], "place"),
        "key",
        "place",
        "score",
        "id",
    )
    for _, group in groupby(ranked_rows, lambda row: row[0]):
        _, ranks, scores, ids = zip(*group, strict=True)
        sort_keys = [
            (-score, row_id) for score, row_id in zip(scores, ids, strict=True)
        ]
        assert list(ranks) == list(range(1, len(ranks) + 1))
        assert sort_keys == sorted(sort_keys)
    assert len(ranked_rows) == 2000
