"""DuckDB reference queries for jobs that combine all seasons across source formats."""

from touchline.plans.facts_sql import FACT_TABLE
from touchline.plans.features_sql import training_table
from touchline.plans.ingest_sql import ARCHIVED_HISTORIES, LATEST_TEAMS
from touchline.plans.inputs_sql import (
    NAME_HASH,
    expand_template,
    effective_code,
    typed_players,
)
from touchline.plans.refresh_sql import LANDED_FACTS
from touchline.schemas import FACT_COLUMNS

_ARCHIVED_FACTS = f"""
SELECT *, id AS team_id, name AS team_name, short_name AS team_name_short, {NAME_HASH} AS player_names_hash,
       {effective_code("team_code")} AS effective_team_id
FROM (SELECT * FROM ({ARCHIVED_HISTORIES}) WHERE gameweek IS NOT NULL AND team_h_score IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY season, player_id, gameweek ORDER BY file_id, line_no) = 1)
JOIN ({typed_players("archive_players")}) USING (season, player_id)
JOIN (SELECT *, code AS team_code FROM archive_teams) USING (season, team_code)"""

ALL_SEASON_FACTS = f"""
SELECT * FROM (
    SELECT 'table' AS origin, {expand_template("@", FACT_COLUMNS)} FROM ({FACT_TABLE})
    UNION ALL SELECT 'json', {expand_template("@", FACT_COLUMNS)} FROM ({LANDED_FACTS})
    UNION ALL SELECT 'csv', {expand_template("@", FACT_COLUMNS)} FROM ({_ARCHIVED_FACTS}))
QUALIFY origin = max(origin) OVER (PARTITION BY season, player_id, gameweek)"""

HELD_OUT_ROWS = f"""
WITH everything AS MATERIALIZED ({ALL_SEASON_FACTS}),
clubs AS (
    SELECT 'table' AS origin, season, id, code FROM teams
    UNION ALL SELECT 'json', season, team_id, team_code FROM ({LATEST_TEAMS})
    UNION ALL SELECT 'csv', season, id, code FROM archive_teams),
labelled AS (
    SELECT e.*, "set" = 'test' AND season = (SELECT max(season) FROM everything) AS held_out
    FROM ({training_table("SELECT * FROM everything")}) JOIN everything e USING (season, player_id, gameweek)
    WHERE e.total_points IS NOT NULL AND "set" <> 'cold_start')
SELECT season, player_id, gameweek, effective_team_id, total_points,
       (SELECT {effective_code("min(code)")} FROM clubs c
        WHERE c.origin = r.origin AND c.season = r.season AND c.id = r.opponent_team) AS effective_opponent_id,
       (SELECT count(*) FROM labelled WHERE NOT held_out) AS train_rows
FROM labelled r WHERE held_out AND train_rows > 0"""
