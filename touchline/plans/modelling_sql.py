"""DuckDB SQL for the results of :mod:`touchline.plans.modelling`, excluding columns that depend on a fitted model."""

from touchline.plans.features_sql import (
    NEXT_GAMEWEEK_FEATURES,
    TRAINING_TABLE,
    WEIGHTED_LABELS,
)
from touchline.plans.inputs_sql import PLAYERS, effective_code

_LABELLED = f"SELECT * FROM ({TRAINING_TABLE}) WHERE total_points IS NOT NULL"

NAIVE_PREDICTOR_SCORES = f"""
WITH labelled AS ({_LABELLED}),
means AS (
    SELECT season, avg(total_points) FILTER ("set" = 'train') AS train_mean,
           avg(total_points) FILTER ("set" = 'test') AS test_mean
    FROM labelled GROUP BY season),
guesses AS (
    SELECT season, total_points AS y, test_mean,
           unnest(['train_mean', 'last_points', 'points_against', 'points_by']) AS predictor,
           unnest([train_mean, coalesce(total_points_rolling_previous_1, train_mean),
                   coalesce(total_points_against_team_element, train_mean),
                   coalesce(total_points_by_team_element, train_mean)]) AS p
    FROM labelled JOIN means USING (season) WHERE "set" = 'test' AND train_mean IS NOT NULL)
SELECT season, predictor, count(*) AS test_rows,
       if(count(DISTINCT y) > 1, 1 - sum((y - p) ^ 2) / sum((y - test_mean) ^ 2), bool_and(y = p)::DOUBLE) AS r2,
       sqrt(avg((y - p) ^ 2)) AS rmse, avg(abs(y - p)) AS mae
FROM guesses GROUP BY season, predictor"""

TEST_ROWS = f"""
SELECT season, player_id, gameweek, total_points,
       count(*) FILTER ("set" = 'train') OVER (PARTITION BY season) AS train_rows
FROM ({_LABELLED}) QUALIFY "set" = 'test' AND train_rows > 0"""

SCORED_ROWS = f"""
SELECT season, player_id, gameweek, "set", total_points FROM ({TRAINING_TABLE})
WHERE season IN (SELECT season FROM ({_LABELLED}) WHERE "set" = 'train')"""

BACKTESTED_ROWS = f"""
SELECT season, player_id, gameweek, total_points, count(*) OVER earlier AS train_rows,
       avg(total_points) OVER earlier AS baseline_points
FROM ({_LABELLED}) WHERE gameweek > 1
WINDOW earlier AS (PARTITION BY season ORDER BY gameweek RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY "set" = 'test' AND train_rows > 0"""

TUNING_CANDIDATES = f"""
WITH sliced AS (
    SELECT season, total_points AS y, gameweek <= 0.8::DOUBLE * max(gameweek) OVER (PARTITION BY season) AS fitted
    FROM ({_LABELLED}) WHERE "set" = 'train'),
seasons AS (
    SELECT season, count(*) FILTER (fitted) AS fit_rows, count(*) FILTER (NOT fitted) AS validation_rows,
           sqrt(avg((y - mean) ^ 2) FILTER (NOT fitted)) AS baseline_rmse
    FROM (SELECT *, avg(y) FILTER (fitted) OVER (PARTITION BY season) AS mean FROM sliced) GROUP BY season)
SELECT *, unnest([10, 30])::BIGINT AS rate_percent
FROM (SELECT *, unnest([2, 4, 6])::BIGINT AS max_depth FROM seasons WHERE fit_rows > 0 AND validation_rows > 0)"""

LONG_RANGE_TEST_ROWS = f"""
WITH reach AS (
    SELECT *, count(*) FILTER ("set" = 'train') OVER (
        PARTITION BY season, player_id ORDER BY gameweek ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) = 5 AS fitted
    FROM ({TRAINING_TABLE})),
labels AS (
    SELECT *, unnest(['total_points_next_5', 'total_points_weighted']) AS label_name,
           unnest([total_points_rolling_next_5, weighted_label]) AS label_value
    FROM reach JOIN ({WEIGHTED_LABELS}) USING (season, player_id, gameweek))
SELECT label_name, season, player_id, gameweek, label_value,
       count(*) FILTER (fitted) OVER (PARTITION BY season, label_name) AS train_rows
FROM labels WHERE label_value IS NOT NULL QUALIFY "set" = 'test' AND train_rows > 0"""

_EFFECTIVE_ID = f"SELECT {effective_code('min(code)')} FROM teams c WHERE c.season = t.season AND c.id ="

CROSS_SEASON_TEST_ROWS = f"""
SELECT season, player_id, gameweek, model_season, train_rows, total_points,
       ({_EFFECTIVE_ID} t.team_id) AS effective_team_id, ({_EFFECTIVE_ID} t.opponent_team) AS effective_opponent_id
FROM ({TRAINING_TABLE}) t JOIN (
    SELECT season AS model_season, lead(season) OVER (ORDER BY season) AS season,
           count(total_points) FILTER ("set" <> 'cold_start') AS train_rows
    FROM ({TRAINING_TABLE}) GROUP BY model_season) USING (season)
WHERE train_rows > 0"""

PICKED_PLAYERS = f"""
SELECT season, player_id, element_type, count(*) AS num_fixtures,
       coalesce(chance_of_playing_next_round / 100, 1) AS availability
FROM ({NEXT_GAMEWEEK_FEATURES}) JOIN ({PLAYERS}) USING (season, player_id, element_type)
WHERE season IN (SELECT season FROM ({SCORED_ROWS})) GROUP BY ALL"""
