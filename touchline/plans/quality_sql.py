"""DuckDB SQL for the results of :mod:`touchline.plans.quality`."""

from touchline.plans.facts_sql import FACT_TABLE
from touchline.plans.features_sql import TRAINING_TABLE
from touchline.plans.form_sql import LAST_MATCH_FORM
from touchline.plans.ingest_sql import ARCHIVE_TYPES
from touchline.plans.inputs_sql import (
    RAW_HISTORIES,
    FACTS,
    FIRST_MATCHES,
    KICKOFF_SNAPSHOTS,
    NAME_HASH,
    with_facts_cte,
)


def _column_types(query: str) -> str:
    return f"""
    SELECT column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE {query})"""


def _profile(table_name: str, query: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, *, count(*) OVER (PARTITION BY season) AS num_columns
    FROM (UNPIVOT (SELECT season, count(*) AS num_rows, count(*) - count(COLUMNS(* EXCLUDE (season)))
                   FROM ({query}) GROUP BY season)
          ON COLUMNS(* EXCLUDE (season, num_rows)) INTO NAME column_name VALUE num_missing)
    JOIN ({_column_types(query)}) USING (column_name)"""


_UNDECLARED_COLUMNS = (
    "season, second_name, kickoff_time, player_names_hash, effective_team_id"
)
_NULLABLE_COLUMNS = "team_h_score, team_a_score, chance_of_playing_this_round, chance_of_playing_next_round"

SCHEMA_CHECK_RESULTS = f"""
WITH actual AS (
    SELECT 'player_gameweeks' AS table_name, * FROM ({_column_types(FACT_TABLE)})
    UNION ALL SELECT 'match_histories', * FROM ({_column_types("match_histories")})
    UNION ALL SELECT season, column_name, inferred_type FROM ({ARCHIVE_TYPES})),
declared AS ({_column_types(f"SELECT * EXCLUDE ({_UNDECLARED_COLUMNS}) FROM ({FACT_TABLE})")}),
expected AS (SELECT *, unnest((SELECT list(DISTINCT table_name) FROM actual)) AS table_name FROM declared)
SELECT table_name, column_name, e.data_type AS expected_type, a.data_type AS actual_type,
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN actual_type = expected_type THEN 'ok'
            ELSE 'wrong_type' END AS outcome
FROM expected e LEFT JOIN actual a USING (table_name, column_name)"""

_RULE_CHECKS = f"""
SELECT id.*, column_name, 'not_null' AS rule_name, broken
FROM (UNPIVOT (SELECT struct_pack(season, player_id, gameweek) AS id,
                      COLUMNS(* EXCLUDE ({_UNDECLARED_COLUMNS}, {_NULLABLE_COLUMNS})) IS NULL
               FROM ({FACT_TABLE}))
      ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE broken)
UNION ALL SELECT season, player_id, gameweek, 'gameweek', 'range', gameweek < 1 OR gameweek > 38 FROM ({FACT_TABLE})"""

RULE_VIOLATIONS = f"""
SELECT season, column_name, rule_name, count(*) AS num_rows, count(*) FILTER (broken) AS violations
FROM ({_RULE_CHECKS}) GROUP BY ALL"""

FACT_VALIDATION_RESULTS = f"""
SELECT season, player_id, gameweek, if(bool_or(broken), 'quarantined', 'valid') AS verdict,
       string_agg(column_name, ',' ORDER BY column_name) FILTER (broken) AS failed_columns
FROM ({_RULE_CHECKS}) GROUP BY ALL"""

TABLE_PROFILES = " UNION ALL ".join(
    [
        _profile("player_gameweeks", FACT_TABLE),
        _profile("player_stats", LAST_MATCH_FORM),
        _profile("training_data", TRAINING_TABLE),
    ]
)

SEASON_COVERAGE = f"""
SELECT * EXCLUDE (seen),
       coalesce(array_to_string(
           list_filter(range(greatest(min_round, 1), least(max_round, 38) + 1), lambda g: NOT list_contains(seen, g)),
           ','), '') AS missing_gameweeks
FROM (SELECT season, count(*) AS num_rows, count(DISTINCT player_id) AS num_players, min(gameweek) AS min_round,
             max(gameweek) AS max_round, list(DISTINCT gameweek) AS seen
      FROM ({FACTS}) GROUP BY season)"""

GAMEWEEK_GAPS = with_facts_cte("""
SELECT *, gap_end - gap_start + 1 AS gap_length,
       (SELECT count(DISTINCT round) FROM match_histories h
        WHERE h.season = g.season AND h.element = g.player_id AND h.round BETWEEN gap_start AND gap_end
       ) AS unplayed_gameweeks
FROM (SELECT season, player_id, gameweek + 1 AS gap_start,
             lead(gameweek) OVER (PARTITION BY season, player_id ORDER BY gameweek) - 1 AS gap_end
      FROM facts) g
WHERE gap_start <= gap_end""")

ROW_COUNT_RECONCILIATION = """
WITH classed AS (
    SELECT h.season, h.round AS gameweek,
           CASE WHEN h.team_h_score IS NULL THEN 'unplayed'
                WHEN row_number() OVER (PARTITION BY h.season, element, round, team_h_score IS NULL) > 1 THEN 'repeated'
                WHEN p.id IS NULL THEN 'no_player' WHEN t.id IS NULL THEN 'no_team' ELSE 'kept' END AS class
    FROM match_histories h LEFT JOIN players p ON p.season = h.season AND p.id = h.element
    LEFT JOIN teams t ON t.season = p.season AND t.code = p.team_code)
SELECT season, gameweek, count(*) AS delivered, count(*) FILTER (class = 'unplayed') AS unplayed,
       count(*) FILTER (class = 'repeated') AS repeated, count(*) FILTER (class = 'no_player') AS no_player,
       count(*) FILTER (class = 'no_team') AS no_team, count(*) FILTER (class = 'kept') AS kept
FROM classed GROUP BY season, gameweek"""

FIXTURE_MISMATCHES = """
SELECT DISTINCT history_id, h.season, element AS player_id, round AS gameweek, fixture,
       CASE WHEN x.id IS NULL THEN 'unknown_fixture'
            WHEN round <> event THEN 'gameweek'
            WHEN opponent_team <> CASE WHEN was_home THEN team_a WHEN NOT was_home THEN team_h END THEN 'opponent'
            WHEN h.team_h_score <> x.team_h_score OR h.team_a_score <> x.team_a_score THEN 'score' END AS reason
FROM match_histories h LEFT JOIN fixtures x ON x.season = h.season AND x.id = h.fixture
WHERE h.team_h_score IS NOT NULL AND reason IS NOT NULL"""

DOUBLE_GAMEWEEKS = f"""
SELECT season, player_id, gameweek, count(*) AS num_matches, first(fixture ORDER BY history_id) AS kept_fixture,
       first(coalesce(total_points, 0) ORDER BY history_id) AS kept_points,
       coalesce(sum(total_points), 0)::BIGINT AS gameweek_points, coalesce(sum(minutes), 0)::BIGINT AS gameweek_minutes,
       gameweek_points - kept_points AS lost_points
FROM (SELECT * FROM ({RAW_HISTORIES}) WHERE team_h_score IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY season, player_id, gameweek, fixture ORDER BY history_id) = 1)
GROUP BY season, player_id, gameweek HAVING count(*) > 1"""

SHARED_NAME_HASHES = f"""
SELECT season, player_names_hash, count(*) AS num_players, min(id) AS first_player_id,
       count(DISTINCT (first_name, second_name)) AS num_name_pairs,
       count(DISTINCT first_name || second_name) AS num_full_names
FROM (SELECT *, {NAME_HASH} AS player_names_hash FROM players) WHERE player_names_hash IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

OUTCOMES_BY_CHANCE = f"""
SELECT season,
       CASE WHEN s.snapshot_id IS NULL THEN 'no_snapshot' WHEN s.chance_of_playing_next_round IS NULL THEN 'unset'
            ELSE floor(s.chance_of_playing_next_round)::BIGINT::VARCHAR END AS chance,
       count(*) AS num_facts, count(*) FILTER (minutes > 15) AS appearances, appearances / num_facts AS appearance_rate,
       avg(total_points) AS mean_points
FROM ({FACTS}) f LEFT JOIN ({KICKOFF_SNAPSHOTS}) s USING (season, player_id, gameweek) GROUP BY season, chance"""

# The exact counts that approx_active_players estimates.
EXACT_ACTIVE_PLAYERS = """
WITH appeared AS (SELECT season, round, element FROM match_histories WHERE team_h_score IS NOT NULL AND minutes > 15)
SELECT season, gameweek, num_rows, count(DISTINCT element) FILTER (round = gameweek) AS players_week,
       count(DISTINCT element) FILTER (round BETWEEN gameweek - 4 AND gameweek) AS players_last_5,
       count(DISTINCT element) FILTER (round <= gameweek) AS players_to_date
FROM (SELECT season, round AS gameweek, count(*) AS num_rows FROM appeared GROUP BY ALL) JOIN appeared USING (season)
GROUP BY ALL"""

CORRECTED_POINTS = f"""
SELECT season, player_id, t.gameweek, fixture, "set", k.history_id AS kept_history_id, k.total_points AS kept_points,
       d.history_id AS corrected_history_id, d.fetched_at AS corrected_at, d.total_points AS corrected_points,
       d.total_points - k.total_points AS points_difference
FROM ({TRAINING_TABLE}) t JOIN ({FIRST_MATCHES}) k USING (season, player_id, gameweek)
JOIN ({RAW_HISTORIES} WHERE team_h_score IS NOT NULL) d USING (season, player_id, fixture)
QUALIFY row_number() OVER (PARTITION BY k.history_id ORDER BY d.fetched_at DESC, d.history_id DESC) = 1
    AND kept_points IS DISTINCT FROM corrected_points"""
