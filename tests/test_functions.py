import hashlib
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tests.comparison import collect_sorted_rows
from touchline.functions.identity import effective_team_id, name_hash
from touchline.functions.labels import label_weight
from touchline.functions.values import parse_sql, utc_date, to_bigint_strict

KICKOFF = datetime(2021, 2, 24, 19, tzinfo=UTC)


def test_name_hash_takes_modulo_of_full_digest(table):
    names = [("ab", "c"), ("a", "bc"), ("Zoë", "Ødegård"), ("", ""), (" x", "X" * 5000)]
    hashed = table("first_name string, second_name string", names).withColumn(
        "hash", name_hash()
    )
    for first_name, second_name, actual in collect_sorted_rows(hashed):
        assert (
            actual
            == int.from_bytes(
                hashlib.sha256(f"{first_name}{second_name}".encode()).digest()
            )
            % 100_000_000
        )
    assert collect_sorted_rows(hashed.filter("first_name = 'ab'"), "hash") == [
        (17089965,)
    ]


def test_name_hash_is_null_when_either_name_is_null(table):
    partial_names = table(
        "first_name string, second_name string", [(None, "x"), ("x", None)]
    )
    assert collect_sorted_rows(partial_names.select(name_hash())) == [(None,), (None,)]


def test_effective_team_id_maps_teams_to_successor_codes(table):
    codes = table("team_code bigint", [(91,), (54,), (17,), (14,), (None,)])
    assert dict(collect_sorted_rows(codes.withColumn("id", effective_team_id()))) == {
        91: 90,
        54: 102,
        17: 49,
        14: 14,
        None: None,
    }
    assert (
        dict(
            collect_sorted_rows(
                codes.withColumn("id", effective_team_id(successors={14: 91, 91: 3}))
            )
        )[14]
        == 91
    )


def test_label_weights(spark):
    weights = [
        w
        for _, w in collect_sorted_rows(
            spark.range(1, 39).withColumn("weight", label_weight(col("id")))
        )
    ]
    ramp = [0.25, 0.4375, 0.625, 0.8125, 1]
    assert weights == pytest.approx(
        [1 / 2, 2 / 3, 5 / 6, 1, *ramp, *[0.25] * 12, *ramp, *[0.25] * 12]
    )


@pytest.mark.parametrize(
    "data_type, readings",
    [
        (
            "bigint",
            {
                "2": 2,
                "-20.00": -20,
                "9007199254740993": 2**53 + 1,
                "2.5": None,
                "9" * 20: None,
            },
        ),
        (
            "double",
            {"39.6": 39.6, "1e2": 100.0, "NaN": None, "-Infinity": None, "2f": None},
        ),
        ("boolean", {"true": True, "False": False, "1": None, "yes": None}),
        (
            "timestamp",
            {
                "2021-02-24T19:00:00Z": KICKOFF,
                "2021-02-24T20:00:00+01:00": KICKOFF,
                "2021-02-24T19:00:00": KICKOFF,
                "2021-02-24T19:00:00.000007Z": KICKOFF.replace(microsecond=7),
                "2021-02-24": KICKOFF.replace(hour=0),
                "2021-02-30T19:00:00Z": None,
                "2021": None,
            },
        ),
    ],
)
def test_parses_strings_to_typed_values(table, data_type, readings):
    readings = readings | dict.fromkeys(["", "n/a", "?", None])
    texts = table("text string", [(text,) for text in readings])
    assert (
        dict(
            collect_sorted_rows(
                texts.selectExpr("text", f"{parse_sql('text', data_type)} AS value")
            )
        )
        == readings
    )


def test_to_bigint_strict_never_rounds(table):
    scores = table("score double", [(2.0,), (float("nan"),), (None,)])
    assert collect_sorted_rows(scores.select(to_bigint_strict("score"))) == [
        (None,),
        (None,),
        (2,),
    ]
    with pytest.raises(SparkRuntimeException, match="score is not a whole number: 2.5"):
        table("score double", [(2.5,)]).select(to_bigint_strict("score")).collect()


def test_utc_date_ignores_session_time_zone(table):
    timestamps = [
        datetime(2024, 1, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    dates = table("at timestamp", [(timestamp,) for timestamp in timestamps]).select(
        utc_date("at")
    )
    assert collect_sorted_rows(dates) == [(date(1969, 12, 31),), (date(2024, 1, 1),)]
