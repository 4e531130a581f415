"""DuckDB SQL for the results of :mod:`touchline.plans.storage`."""

from touchline.plans.features_sql import TRAINING_TABLE, training_table
from touchline.plans.inputs_sql import (
    RAW_HISTORIES,
    FACTS,
    FIRST_MATCHES,
    PLAYERS,
    SNAPSHOTS,
    expand_template,
)

_TEXT_COLUMNS = ["player_name", "first_name", "second_name", "status", "news"]

PLAYERS_CSV_ROUND_TRIP = f"""SELECT * REPLACE ({expand_template("nullif(@, '') AS @", _TEXT_COLUMNS)}) FROM ({PLAYERS})"""

PUBLISHED_HISTORIES = RAW_HISTORIES

_LOAD_COLUMNS = "history_id, season, player_id, gameweek, fixture, team_h_score, team_a_score, minutes, total_points"

SEASON_LOADS = f"""
SELECT DISTINCT {_LOAD_COLUMNS}, 1::BIGINT AS load_no FROM ({RAW_HISTORIES})
WHERE season < (SELECT max(season) FROM match_histories)
UNION ALL SELECT {_LOAD_COLUMNS}, 2 FROM ({FIRST_MATCHES}) WHERE season = (SELECT max(season) FROM match_histories)"""

CORRECTED_MATCHES = f"""
SELECT * FROM ({RAW_HISTORIES}) WHERE team_h_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, player_id, fixture ORDER BY fetched_at DESC, history_id DESC) = 1"""

SNAPSHOTS_PER_GAMEWEEK = f"""
WITH starts AS (SELECT season, event, min(kickoff_time) AS start FROM fixtures WHERE event IS NOT NULL GROUP BY ALL)
SELECT * FROM (
    SELECT *, (SELECT first(event ORDER BY start, event) FROM starts g
               WHERE g.season = s.season AND g.start > s.fetched_at) AS gameweek
    FROM ({SNAPSHOTS}) s)
WHERE gameweek IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, player_id, gameweek ORDER BY fetched_at DESC, snapshot_id DESC) = 1"""

_PREVIOUS_TRAINING_TABLE = training_table(
    f"SELECT * FROM ({FACTS}) QUALIFY gameweek < max(gameweek) OVER (PARTITION BY season)"
)

EXTENDED_TRAINING_TABLE = f"""
SELECT t.*,
       CASE WHEN b."set" IS NULL THEN 'added' WHEN b."set" = t."set" THEN 'kept' ELSE 'relabelled' END AS change_kind
FROM ({TRAINING_TABLE}) t LEFT JOIN ({_PREVIOUS_TRAINING_TABLE}) b USING (season, player_id, gameweek)"""
