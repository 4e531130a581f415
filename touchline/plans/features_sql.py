"""DuckDB reference queries for the jobs in :mod:`touchline.plans.features`."""

from touchline.plans.inputs_sql import (
    FACTS,
    KICKOFF_SNAPSHOTS,
    NEXT_GAMEWEEKS,
    PLAYER_SCHEDULE,
    expand_template,
    lagged_features,
    with_facts_cte,
    rolling_means,
    weekly_means,
)
from touchline.schemas import CATEGORICAL_COLUMNS, STANDARD_STATS

PLAYER_FEATURES = [f"{stat}_rolling_previous_1" for stat in STANDARD_STATS]
TEAM_FEATURES = ["total_points_against_team_element", "total_points_by_team_element"]
FEATURES = [*PLAYER_FEATURES, *TEAM_FEATURES]


def training_table(
    facts_sql: str = FACTS, window: int = 1, train_share: float = 0.8
) -> str:
    base_sql = f"""
    SELECT season, opponent_team, was_home, element_type, team_id, player_id, gameweek, total_points,
           CASE WHEN gameweek <= {window} THEN 'cold_start'
                WHEN gameweek <= {train_share}::DOUBLE * max(gameweek) OVER (PARTITION BY season) THEN 'train'
                ELSE 'test' END AS "set"
    FROM facts"""
    return with_facts_cte(lagged_features(base_sql, window), facts_sql)


def _mean_of_earlier_weeks(team_column: str, cutoff_column: str) -> str:
    return f"""(
    SELECT avg(mean_points) FROM ({weekly_means(team_column)}) w
    WHERE w.season = r.season AND w.team = r.{team_column} AND w.element_type = r.element_type AND w.gameweek < r.{cutoff_column})"""


def _latest_form(base_sql: str, cutoff_column: str) -> str:
    return with_facts_cte(
        f"""
    SELECT r.*, p.gameweek AS form_gameweek, {expand_template("p.@", PLAYER_FEATURES)},
           {_mean_of_earlier_weeks("opponent_team", cutoff_column)} AS total_points_against_team_element,
           {_mean_of_earlier_weeks("team_id", cutoff_column)} AS total_points_by_team_element
    FROM ({base_sql}) r ASOF LEFT JOIN ({rolling_means(1)}) p
      ON p.season = r.season AND p.player_id = r.player_id AND r.{cutoff_column} > p.gameweek"""
    )


TRAINING_TABLE = training_table()
FIVE_MATCH_TRAINING_TABLE = training_table(window=5)
TRAIN_AND_TEST_ROWS = (
    f"""SELECT * FROM ({TRAINING_TABLE}) WHERE "set" <> 'cold_start'"""
)

TRAINING_TABLE_AS_OF_KICKOFF = training_table(f"""
SELECT f.* REPLACE (s.selected_by_percent AS selected_by_percent,
                    CASE WHEN f.was_home THEN x.team_h WHEN NOT f.was_home THEN x.team_a END AS team_id)
FROM ({FACTS}) f LEFT JOIN ({KICKOFF_SNAPSHOTS}) s USING (season, player_id, gameweek)
LEFT JOIN fixtures x ON x.season = f.season AND x.id = f.fixture""")

LATEST_EARLIER_FORM = f"""
SELECT season, player_id, gameweek, form_gameweek, {expand_template("@", FEATURES)}
FROM ({_latest_form("SELECT * FROM facts", "gameweek")})"""

_UNSTARTED_MATCHES = f"""
SELECT * EXCLUDE (kickoff_time, started) FROM ({PLAYER_SCHEDULE}) JOIN ({NEXT_GAMEWEEKS}) USING (season)
WHERE started = false"""

NEXT_GAMEWEEK_FEATURES = with_facts_cte(
    lagged_features(
        f"SELECT * EXCLUDE (next_gameweek) FROM ({_UNSTARTED_MATCHES}) WHERE gameweek = next_gameweek"
    )
)

FIVE_GAMEWEEK_FEATURES = f"""
SELECT * EXCLUDE (next_gameweek)
FROM ({_latest_form(f"{_UNSTARTED_MATCHES} AND gameweek <= next_gameweek + 4", "next_gameweek")})"""

WEIGHTED_LABELS = with_facts_cte(f"""
SELECT season, player_id, gameweek, total_points,
       CASE WHEN gameweek <= 4 THEN 0.5 + (gameweek - 1) / 6
            WHEN gameweek <= 9 THEN 0.25 + (gameweek - 5) * 3 / 16
            WHEN gameweek BETWEEN 22 AND 26 THEN 0.25 + (gameweek - 22) * 3 / 16 ELSE 0.25 END AS weight,
       total_points_rolling_next_5,
       round(total_points * weight + total_points_rolling_next_5 * (1 - weight), 6) AS weighted_label
FROM facts JOIN ({rolling_means(5, "next", ["total_points"])}) USING (season, player_id, gameweek)
WHERE gameweek BETWEEN 1 AND 38""")

_LEVELS = """SELECT season, '@' AS name, @::BIGINT AS level FROM training WHERE "set" = 'train'"""

_SLOTS = f"""
SELECT *, row_number() OVER (
    PARTITION BY season ORDER BY list_position({CATEGORICAL_COLUMNS}, name), level NULLS LAST) - 1 AS slot
FROM ({expand_template(_LEVELS, CATEGORICAL_COLUMNS, " UNION ")})"""

_SLOT_LOOKUP = """(
SELECT slot FROM slots s WHERE s.season = t.season AND name = '@' AND level IS NOT DISTINCT FROM t.@::BIGINT
) AS @_slot"""

CATEGORY_SLOTS = f"""
WITH training AS ({TRAINING_TABLE}), slots AS ({_SLOTS})
SELECT season, player_id, gameweek, "set", {expand_template(_SLOT_LOOKUP, CATEGORICAL_COLUMNS)},
       (SELECT count(*) FROM slots s WHERE s.season = t.season) AS num_slots
FROM training t WHERE "set" <> 'cold_start'"""

SCALED_FEATURES = f"""
WITH training AS ({TRAINING_TABLE}),
scales AS (
    SELECT season, {expand_template("avg(@) AS @_mean, if(count(DISTINCT @) > 1, stddev_pop(@), 1) AS @_deviation", FEATURES)}
    FROM training WHERE "set" = 'train' GROUP BY season)
SELECT season, player_id, gameweek, "set", {expand_template("(@ - @_mean) / @_deviation AS @", FEATURES)}
FROM training LEFT JOIN scales USING (season) WHERE "set" <> 'cold_start'"""

MODEL_MATRIX = f"""
SELECT season, player_id, gameweek, c."set", t.total_points,
       list_transform(range(num_slots), lambda i: list_contains([{expand_template("@_slot", CATEGORICAL_COLUMNS)}], i)::DOUBLE)
       || [{expand_template("s.@", [*sorted(PLAYER_FEATURES), *TEAM_FEATURES])}] AS features
FROM ({CATEGORY_SLOTS}) c JOIN ({SCALED_FEATURES}) s USING (season, player_id, gameweek)
JOIN ({TRAINING_TABLE}) t USING (season, player_id, gameweek)"""

_FEATURE_VALUES = f"""
SELECT season, element_type, "set", total_points AS y,
       unnest({FEATURES}) AS feature, unnest([{expand_template("@", FEATURES)}]) AS x
FROM ({TRAINING_TABLE})"""

LABEL_CORRELATIONS = f"""
SELECT season, element_type, feature, count(x + y) AS num_pairs,
       if(count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1,
          corr(x, y), NULL) AS correlation
FROM ({_FEATURE_VALUES}) WHERE "set" = 'train' AND element_type IS NOT NULL GROUP BY ALL"""

FEATURE_DRIFT = f"""
WITH summary AS (
    SELECT season, "set", feature, count(*) AS num_rows, count(*) - count(x) AS num_missing,
           avg(x) AS mean_value, stddev_pop(x) AS std_value, count(DISTINCT x) > 1 AS varies
    FROM ({_FEATURE_VALUES}) GROUP BY ALL)
SELECT s.* EXCLUDE (varies), (s.mean_value - t.mean_value) / t.std_value AS shift
FROM summary s LEFT JOIN summary t
  ON t.season = s.season AND t.feature = s.feature AND t."set" = 'train' AND t.varies"""
