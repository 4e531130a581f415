"""DuckDB SQL for the tables that many jobs derive from the inputs.

The statements in the ``*_sql`` modules favour plainness over speed, and on purpose take other routes
than the jobs do: self-joins for windows, correlated subqueries for as-of joins.
"""

from collections.abc import Iterable

from touchline.schemas import FACT_MATCH_COLUMNS, HISTORY_TYPES, STANDARD_STATS

FEED_FIELDS = {
    name: {"player_id": "element", "gameweek": "round"}.get(name, name)
    for name in HISTORY_TYPES
}


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """``template`` once per name, with the name in place of every ``@``."""
    return separator.join(template.replace("@", name) for name in names)


def number(column: str) -> str:
    """A double with NaN as null. DuckDB would fold ``isnan`` away, trusting Parquet statistics that omit NaN."""
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


def effective_code(column: str) -> str:
    return f"CASE {column} WHEN 91 THEN 90 WHEN 54 THEN 102 WHEN 17 THEN 49 ELSE {column} END"


NAME_HASH = """list_reduce(
    list_transform(range(64), lambda i: ('0x' || substr(sha256(first_name || second_name), i + 1, 1))::BIGINT),
    lambda total, digit: (total * 16 + digit) % 100000000)"""

_PLAYER_DOUBLES = expand_template(
    f"{number('@')} AS @",
    [
        "selected_by_percent",
        "chance_of_playing_this_round",
        "chance_of_playing_next_round",
    ],
)
_HISTORY_COLUMNS = ", ".join(
    f"{number(name) if kind == 'double' else FEED_FIELDS[name]} AS {name}"
    for name, kind in HISTORY_TYPES.items()
)


def typed_players(table: str) -> str:
    return f"""
    SELECT id AS player_id, web_name AS player_name, * EXCLUDE (id, web_name) REPLACE ({_PLAYER_DOUBLES})
    FROM {table}"""


PLAYERS = typed_players("players")

SNAPSHOTS = f"SELECT * REPLACE ({_PLAYER_DOUBLES}) FROM player_snapshots"

RAW_HISTORIES = (
    f"SELECT history_id, fetched_at, season, {_HISTORY_COLUMNS} FROM match_histories"
)

FIRST_MATCHES = f"""
SELECT * FROM ({RAW_HISTORIES}) WHERE team_h_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, player_id, gameweek ORDER BY history_id) = 1"""

SQUADS = f"""
SELECT p.*, t.id AS team_id, t.name AS team_name, t.short_name AS team_name_short
FROM ({PLAYERS}) p JOIN teams t ON t.season = p.season AND t.code = p.team_code"""

FACTS = f"""
SELECT season, chance_of_playing_next_round, chance_of_playing_this_round, element_type, first_name, second_name,
       player_id, now_cost, selected_by_percent, team_code, player_name, {expand_template("@", FACT_MATCH_COLUMNS)},
       team_id, team_name, team_name_short, {NAME_HASH} AS player_names_hash,
       {effective_code("team_code")} AS effective_team_id, fixture
FROM ({FIRST_MATCHES}) JOIN ({SQUADS}) USING (season, player_id)"""

KICKOFF_SNAPSHOTS = f"""
SELECT s.*, f.gameweek
FROM ({FACTS}) f JOIN ({SNAPSHOTS}) s
  ON s.season = f.season AND s.player_id = f.player_id AND s.fetched_at <= f.kickoff_time
QUALIFY row_number() OVER (
    PARTITION BY f.season, f.player_id, f.gameweek ORDER BY s.fetched_at DESC, s.snapshot_id DESC) = 1"""

NEXT_GAMEWEEKS = """
SELECT season, min(event) AS next_gameweek FROM fixtures WHERE started = false AND event IS NOT NULL GROUP BY season"""

PLAYER_SCHEDULE = f"""
SELECT p.season, p.player_id, x.id AS fixture, x.event AS gameweek, p.element_type, p.team_id,
       if(x.team_h = p.team_id, x.team_a, x.team_h) AS opponent_team, x.team_h = p.team_id AS was_home,
       x.kickoff_time, x.started
FROM ({SQUADS}) p JOIN fixtures x ON x.season = p.season AND p.team_id IN (x.team_h, x.team_a)"""


def weekly_means(team: str) -> str:
    """Mean points per club, position and gameweek in the table ``facts``."""
    return f"""
    SELECT season, {team} AS team, element_type, gameweek, count(*) AS appearances, avg(total_points) AS mean_points
    FROM facts WHERE minutes > 15 AND {team} IS NOT NULL AND element_type IS NOT NULL GROUP BY ALL"""


def running_means(team: str) -> str:
    return f"""
    SELECT w.season, w.team, w.element_type, w.gameweek, avg(e.mean_points) AS form
    FROM ({weekly_means(team)}) w JOIN ({weekly_means(team)}) e USING (season, team, element_type)
    WHERE e.gameweek <= w.gameweek GROUP BY ALL"""


def rolling_means(
    window: int,
    direction: str = "previous",
    stats: Iterable[str] = tuple(STANDARD_STATS),
) -> str:
    """Means over full windows of each player's rows in the table ``facts``."""
    distance = "f.n - o.n" if direction == "previous" else "o.n - f.n"
    means = expand_template(
        f"if(count(o.@) = {window}, avg(o.@), NULL) AS @_rolling_{direction}_{window}",
        stats,
    )
    return f"""
    WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY season, player_id ORDER BY gameweek) AS n FROM facts)
    SELECT f.season, f.player_id, f.gameweek, {means}
    FROM numbered f JOIN numbered o USING (season, player_id)
    WHERE {distance} BETWEEN 0 AND {window - 1} GROUP BY ALL"""


def lagged_features(rows: str, window: int = 1) -> str:
    """``rows`` with the twelve features that the table ``facts`` gave exactly one gameweek earlier."""
    return f"""
    SELECT r.*, p.* EXCLUDE (season, player_id, gameweek),
           a.form AS total_points_against_team_element, b.form AS total_points_by_team_element
    FROM ({rows}) r
    LEFT JOIN ({rolling_means(window)}) p
      ON p.season = r.season AND p.player_id = r.player_id AND p.gameweek = r.gameweek - 1
    LEFT JOIN ({running_means("opponent_team")}) a
      ON a.season = r.season AND a.team = r.opponent_team AND a.element_type = r.element_type
     AND a.gameweek = r.gameweek - 1
    LEFT JOIN ({running_means("team_id")}) b
      ON b.season = r.season AND b.team = r.team_id AND b.element_type = r.element_type
     AND b.gameweek = r.gameweek - 1"""


def with_facts_cte(statement: str, facts: str = FACTS) -> str:
    """``statement`` with the table ``facts`` defined."""
    return f"WITH facts AS ({facts}) SELECT * FROM ({statement})"
