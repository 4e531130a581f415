"""DuckDB reference queries for the jobs in :mod:`touchline.plans.form`."""

from touchline.plans.inputs_sql import (
    FACTS,
    NEXT_GAMEWEEKS,
    PLAYER_SCHEDULE,
    SQUADS,
    expand_template,
    with_facts_cte,
    rolling_means,
    running_means,
    weekly_means,
)

LAST_MATCH_FORM = with_facts_cte(rolling_means(1))
LAST_FIVE_MEANS = with_facts_cte(rolling_means(5))
NEXT_FIVE_MEANS = with_facts_cte(rolling_means(5, "next"))

_COUNT_STATS = ["total_points", "minutes", "goals_scored", "assists", "bps"]

SEASON_TO_DATE = with_facts_cte(
    f"""
SELECT season, player_id, f.gameweek, count(*) AS num_matches, count(*) FILTER (e.minutes > 15) AS appearances,
       {expand_template("coalesce(sum(e.@), 0)::BIGINT AS @_cumulative", _COUNT_STATS)},
       coalesce(sum(e.expected_goal_involvements), 0) AS expected_goal_involvements_cumulative,
       avg(e.total_points) AS points_per_match
FROM facts f JOIN facts e USING (season, player_id) WHERE e.gameweek <= f.gameweek GROUP BY ALL"""
)

WEEKLY_TEAM_MEANS = with_facts_cte(f"""
SELECT 'by' AS side, * FROM ({weekly_means("team_id")})
UNION ALL SELECT 'against', * FROM ({weekly_means("opponent_team")})""")

RUNNING_POINTS_AGAINST = with_facts_cte(f"""
SELECT season, team AS opponent_team, element_type, gameweek, form AS total_points_against_team_element
FROM ({running_means("opponent_team")})""")

RUNNING_POINTS_BY = with_facts_cte(f"""
SELECT season, team AS team_id, element_type, gameweek, form AS total_points_by_team_element
FROM ({running_means("team_id")})""")

LAGGED_PLAYER_FORM = (
    f"SELECT * REPLACE (gameweek + 1 AS gameweek) FROM ({LAST_MATCH_FORM})"
)
LAGGED_POINTS_AGAINST = (
    f"SELECT * REPLACE (gameweek + 1 AS gameweek) FROM ({RUNNING_POINTS_AGAINST})"
)
LAGGED_POINTS_BY = (
    f"SELECT * REPLACE (gameweek + 1 AS gameweek) FROM ({RUNNING_POINTS_BY})"
)

TOP_PLAYERS_BY_FORM = with_facts_cte(f"""
SELECT season, gameweek, element_type, player_id, player_name, team_id, points_last_5, value,
       if(value > 0, points_last_5 / (value / 10), NULL) AS points_per_price,
       row_number() OVER (PARTITION BY season, gameweek, element_type ORDER BY points_last_5 DESC, player_id) AS place
FROM (SELECT *, round(5 * total_points_rolling_previous_5)::BIGINT AS points_last_5
      FROM facts JOIN ({rolling_means(5, stats=["total_points"])}) USING (season, player_id, gameweek))
WHERE points_last_5 IS NOT NULL AND element_type IS NOT NULL QUALIFY place <= 10""")

FIXTURE_OUTLOOK = with_facts_cte(f"""
WITH rates AS (
    SELECT season, team, element_type, avg(mean_points) AS rate FROM ({weekly_means("opponent_team")}) GROUP BY ALL)
SELECT p.season, p.player_id, p.team_id, p.element_type, count(s.fixture) AS num_fixtures,
       count(*) FILTER (s.was_home) AS num_home, sum(r.rate) AS outlook_points
FROM ({SQUADS}) p JOIN ({NEXT_GAMEWEEKS}) n ON n.season = p.season
LEFT JOIN ({PLAYER_SCHEDULE}) s ON s.season = p.season AND s.player_id = p.player_id AND s.started = false
      AND s.gameweek BETWEEN n.next_gameweek AND n.next_gameweek + 4
LEFT JOIN rates r ON r.season = p.season AND r.team = s.opponent_team AND r.element_type = p.element_type
GROUP BY ALL""")


def _iteration_ctes(iteration: int) -> str:
    return f"""
    players_{iteration} AS MATERIALIZED (
        SELECT season, player_id, m, count(*) AS n, sum(total_points - m - effect) / (count(*) + 5) AS effect
        FROM rated JOIN opponents_{iteration - 1} USING (season, opponent_team, m) GROUP BY season, player_id, m),
    opponents_{iteration} AS MATERIALIZED (
        SELECT season, opponent_team, m, count(*) AS n, sum(total_points - m - effect) / (count(*) + 5) AS effect
        FROM rated JOIN players_{iteration} USING (season, player_id, m) GROUP BY season, opponent_team, m)"""


ADJUSTED_RATINGS = f"""
WITH rated AS MATERIALIZED (
    SELECT season, player_id, opponent_team, total_points, avg(total_points) OVER (PARTITION BY season) AS m
    FROM ({FACTS}) WHERE minutes > 15 AND total_points IS NOT NULL AND opponent_team IS NOT NULL),
opponents_0 AS (SELECT DISTINCT season, opponent_team, m, 0 AS effect FROM rated),
{", ".join(_iteration_ctes(iteration) for iteration in range(1, 11))}
SELECT season, 'player' AS kind, player_id AS entity_id, n AS appearances, m + effect AS rating FROM players_10
UNION ALL SELECT season, 'opponent', opponent_team, n, m + effect FROM opponents_10"""
