"""DuckDB SQL for tables that :mod:`touchline.plans.refresh` builds from the landed JSON."""

from touchline.plans.features_sql import training_table
from touchline.plans.ingest_sql import (
    LATEST_FIXTURES,
    LATEST_PLAYERS,
    LATEST_TEAMS,
    LISTED_PLAYERS_HISTORIES,
)
from touchline.plans.inputs_sql import NAME_HASH, effective_code

LANDED_FACTS = f"""
SELECT * EXCLUDE (fixture, status, news, strength), {NAME_HASH} AS player_names_hash,
       {effective_code("team_code")} AS effective_team_id
FROM ({LISTED_PLAYERS_HISTORIES}) JOIN ({LATEST_PLAYERS}) USING (season, player_id)
JOIN ({LATEST_TEAMS}) USING (season, team_code)"""

LANDED_TRAINING_TABLE = training_table(LANDED_FACTS)

LABELLED_TRAIN_ROWS = f"""SELECT * FROM ({LANDED_TRAINING_TABLE}) WHERE "set" = 'train' AND total_points IS NOT NULL"""

LONG_RANGE_TRAIN_ROWS = f"""
SELECT * FROM ({LANDED_TRAINING_TABLE})
QUALIFY gameweek <= 38 AND count(total_points) FILTER ("set" = 'train') OVER (
    PARTITION BY season, player_id ORDER BY gameweek ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) = 5"""

PREDICTED_MATCHES = f"""
SELECT season, player_id, id AS fixture
FROM ({LATEST_PLAYERS}) JOIN ({LATEST_TEAMS}) USING (season, team_code)
JOIN (SELECT * FROM ({LATEST_FIXTURES}) WHERE NOT started
      QUALIFY event = min(event) OVER (PARTITION BY season)) USING (season)
WHERE team_id IN (team_h, team_a) AND season IN (SELECT season FROM ({LABELLED_TRAIN_ROWS}))"""
