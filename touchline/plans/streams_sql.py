"""DuckDB SQL for the final tables of :mod:`touchline.plans.streams`."""

from touchline.plans import facts_sql, ingest_sql
from touchline.plans.inputs_sql import (
    RAW_HISTORIES,
    FACTS,
    FIRST_MATCHES,
    SNAPSHOTS,
    expand_template,
    with_facts_cte,
    rolling_means,
    weekly_means,
)
from touchline.schemas import MATCH_STATS

CURRENT_HISTORIES = ingest_sql.LATEST_ENTRIES

CURRENT_FACTS = facts_sql.FACT_TABLE

CURRENT_PLAYER_FORM = with_facts_cte(
    f"""
    SELECT * EXCLUDE (gameweek), gameweek AS last_gameweek, count(*) OVER player AS num_matches
    FROM ({rolling_means(5, stats=MATCH_STATS)})
    WINDOW player AS (PARTITION BY season, player_id) QUALIFY gameweek = max(gameweek) OVER player""",
    facts=FIRST_MATCHES,
)

CURRENT_TEAM_FORM = with_facts_cte(
    f"""
    SELECT season, side, team, element_type, sum(appearances)::BIGINT AS appearances, count(*) AS num_gameweeks,
           max(gameweek) AS last_gameweek, avg(mean_points) AS mean_points
    FROM (SELECT 'by' AS side, * FROM ({weekly_means("team_id")})
          UNION ALL SELECT 'against', * FROM ({weekly_means("opponent_team")}))
    GROUP BY ALL""",
    facts=f"SELECT * FROM ({FACTS}) WHERE total_points IS NOT NULL",
)

CURRENT_PLAYERS = f"""
SELECT *, now_cost - first_cost AS cost_change
FROM (SELECT * FROM ({SNAPSHOTS})
      QUALIFY row_number() OVER (PARTITION BY season, player_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1)
LEFT JOIN (SELECT season, player_id, first(now_cost ORDER BY fetched_at, snapshot_id) AS first_cost
           FROM player_snapshots WHERE now_cost IS NOT NULL GROUP BY ALL) USING (season, player_id)"""

_IS_INCOMPLETE = expand_template(
    "@ IS NULL", ["opponent_team", "was_home", "minutes", *MATCH_STATS], " OR "
)

DAILY_QUALITY = f"""
SELECT season, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, count(*) AS num_rows,
       count(*) FILTER (team_h_score IS NULL) AS unplayed,
       count(*) FILTER (gameweek < 1 OR gameweek > 38) AS bad_gameweek, count(*) FILTER ({_IS_INCOMPLETE}) AS incomplete
FROM (SELECT DISTINCT * FROM ({RAW_HISTORIES})) GROUP BY ALL"""
