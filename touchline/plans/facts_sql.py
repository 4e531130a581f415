"""DuckDB reference queries for :mod:`touchline.plans.facts`."""

from touchline.plans.inputs_sql import (
    FACTS,
    FIRST_MATCHES,
    KICKOFF_SNAPSHOTS,
    PLAYER_SCHEDULE,
    PLAYERS,
    effective_code,
)

CLEAN_HISTORIES = f"""
SELECT * EXCLUDE (fetched_at) FROM ({FIRST_MATCHES}) SEMI JOIN ({PLAYERS}) USING (season, player_id)"""

FACT_TABLE = f"SELECT * EXCLUDE (fixture) FROM ({FACTS})"

SEASON_PROGRESS = """
SELECT season, count(*) AS num_fixtures, count(*) FILTER (started = false) AS num_unstarted,
       min(event) FILTER (started = false) AS next_gameweek
FROM fixtures GROUP BY season"""

FACTS_AND_FIXTURES = f"""
SELECT 'fact' AS row_kind, season, player_id, fixture, gameweek, element_type, team_id, opponent_team, was_home,
       kickoff_time, minutes, total_points
FROM ({FACTS})
UNION ALL BY NAME SELECT 'fixture' AS row_kind, * EXCLUDE (started) FROM ({PLAYER_SCHEDULE})"""

FACTS_AS_OF_KICKOFF = f"""
SELECT season, player_id, gameweek, f.kickoff_time, s.snapshot_id, s.team_code, s.now_cost, s.selected_by_percent,
       s.chance_of_playing_next_round, s.team_code <> f.team_code AS changed_team
FROM ({FACTS}) f LEFT JOIN ({KICKOFF_SNAPSHOTS}) s USING (season, player_id, gameweek)"""

ATTRIBUTE_PERIODS = """
WITH kept AS (
    SELECT * FROM player_snapshots
    QUALIFY row_number() OVER (PARTITION BY season, player_id, fetched_at ORDER BY snapshot_id DESC) = 1),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY season, player_id ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY season, player_id, team_code, now_cost, status ORDER BY fetched_at)
              AS island
    FROM kept),
runs AS (
    SELECT season, player_id, team_code, now_cost, status, min(fetched_at) AS valid_from, count(*) AS num_snapshots
    FROM islands GROUP BY season, player_id, team_code, now_cost, status, island)
SELECT *, row_number() OVER player AS version_no, lead(valid_from) OVER player AS valid_to
FROM runs WINDOW player AS (PARTITION BY season, player_id ORDER BY valid_from)"""

PLAYER_LINKS = f"""
WITH named AS (
    SELECT season, id, first_name || second_name AS name,
           (SELECT max(season) FROM players e WHERE e.season < p.season) AS previous_season
    FROM players p),
counted AS (
    SELECT *, (SELECT count(*) FROM named o WHERE o.season = n.season AND o.name = n.name) AS holders,
           (SELECT list(id) FROM named o WHERE o.season = n.previous_season AND o.name = n.name) AS earlier
    FROM named n),
linked AS (
    SELECT season, id AS player_id, previous_season,
           CASE WHEN name IS NULL THEN 'unnamed' WHEN earlier IS NULL THEN 'new'
                WHEN holders > 1 OR len(earlier) > 1 THEN 'ambiguous' ELSE 'linked' END AS link_status,
           if(link_status = 'linked', earlier[1], NULL) AS previous_player_id
    FROM counted)
SELECT j.*, if(link_status = 'linked', coalesce(sum(f.total_points), 0), NULL)::BIGINT AS previous_points
FROM linked j LEFT JOIN ({FACTS}) f ON f.season = j.previous_season AND f.player_id = j.previous_player_id
GROUP BY j.season, j.player_id, previous_season, link_status, previous_player_id"""

TEAM_PRIORS = f"""
WITH clubs AS (
    SELECT season, code AS team_code, {effective_code("code")} AS effective_team_id,
           (SELECT max(season) FROM teams e WHERE e.season < t.season) AS previous_season
    FROM teams t),
weeks AS (
    SELECT c.season, c.team_code, f.element_type, c.effective_team_id, f.gameweek, avg(f.total_points) AS points
    FROM clubs c JOIN ({FACTS}) f ON f.season = c.previous_season AND f.effective_team_id = c.effective_team_id
    WHERE f.minutes > 15 AND f.element_type IS NOT NULL AND f.total_points IS NOT NULL GROUP BY ALL)
SELECT season, team_code, element_type, effective_team_id, count(*) AS num_gameweeks, avg(points) AS prior_points
FROM weeks GROUP BY ALL"""
