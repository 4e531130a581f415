"""Column definitions, keys and game constants. Types are Spark SQL type names."""

FIRST_GAMEWEEK = 1
LAST_GAMEWEEK = 38

# A match counts as an appearance when the player played more than this many minutes.
APPEARANCE_MINUTES = 15

# Put the id first in each key: Spark sorts on a prefix of the first column, and season names share a common prefix.
PLAYER_KEY = ["player_id", "season"]
FACT_KEY = [*PLAYER_KEY, "gameweek"]

# The fact key in output column order.
FACT_ID = ["season", "player_id", "gameweek"]
FACT_ID_SCHEMA = "season string, player_id bigint, gameweek bigint"

# Mappings from feed field names to the column names used in every table.
PLAYER_RENAMES = {"id": "player_id", "web_name": "player_name"}
TEAM_RENAMES = {
    "id": "team_id",
    "code": "team_code",
    "name": "team_name",
    "short_name": "team_name_short",
}
HISTORY_RENAMES = {"element": "player_id", "round": "gameweek"}

PLAYER_TYPES = {
    "player_id": "bigint",
    "player_name": "string",
    "first_name": "string",
    "second_name": "string",
    "element_type": "bigint",
    "team_code": "bigint",
    "now_cost": "bigint",
    "selected_by_percent": "double",
    "chance_of_playing_this_round": "double",
    "chance_of_playing_next_round": "double",
    "status": "string",
    "news": "string",
}

TEAM_TYPES = {
    "team_code": "bigint",
    "team_id": "bigint",
    "team_name": "string",
    "team_name_short": "string",
    "strength": "bigint",
}

FIXTURE_TYPES = {
    "id": "bigint",
    "event": "bigint",
    "kickoff_time": "timestamp",
    "started": "boolean",
    "finished": "boolean",
    "team_h": "bigint",
    "team_a": "bigint",
    "team_h_score": "bigint",
    "team_a_score": "bigint",
    "team_h_difficulty": "bigint",
    "team_a_difficulty": "bigint",
}

HISTORY_TYPES = {
    "player_id": "bigint",
    "fixture": "bigint",
    "opponent_team": "bigint",
    "total_points": "bigint",
    "was_home": "boolean",
    "kickoff_time": "timestamp",
    "team_h_score": "bigint",
    "team_a_score": "bigint",
    "gameweek": "bigint",
    "minutes": "bigint",
    "goals_scored": "bigint",
    "assists": "bigint",
    "clean_sheets": "bigint",
    "goals_conceded": "bigint",
    "own_goals": "bigint",
    "penalties_saved": "bigint",
    "penalties_missed": "bigint",
    "yellow_cards": "bigint",
    "red_cards": "bigint",
    "saves": "bigint",
    "bonus": "bigint",
    "bps": "bigint",
    "influence": "double",
    "creativity": "double",
    "threat": "double",
    "ict_index": "double",
    "expected_goals": "double",
    "expected_assists": "double",
    "expected_goal_involvements": "double",
    "expected_goals_conceded": "double",
    "value": "bigint",
    "transfers_balance": "bigint",
    "selected": "bigint",
    "transfers_in": "bigint",
    "transfers_out": "bigint",
}

SCORE_COLUMNS = ["team_h_score", "team_a_score"]

SNAPSHOT_STATE_COLUMNS = [
    "element_type",
    "team_code",
    "now_cost",
    "selected_by_percent",
    "chance_of_playing_this_round",
    "chance_of_playing_next_round",
    "status",
]

# The columns each input contributes to the fact table, in fact table column order.
FACT_PLAYER_COLUMNS = [
    "chance_of_playing_next_round",
    "chance_of_playing_this_round",
    "element_type",
    "first_name",
    "second_name",
    "player_id",
    "now_cost",
    "selected_by_percent",
    "team_code",
    "player_name",
]
FACT_MATCH_COLUMNS = [
    name for name in HISTORY_TYPES if name not in ("player_id", "fixture")
]
FACT_TEAM_COLUMNS = ["team_id", "team_name", "team_name_short"]
FACT_DERIVED_COLUMNS = ["player_names_hash", "effective_team_id"]
FACT_COLUMNS = [
    "season",
    *FACT_PLAYER_COLUMNS,
    *FACT_MATCH_COLUMNS,
    *FACT_TEAM_COLUMNS,
    *FACT_DERIVED_COLUMNS,
]

# The columns required by fact table validation, and the subset that is nullable.
DECLARED_FACT_TYPES = {
    name: data_type
    for name, data_type in (HISTORY_TYPES | PLAYER_TYPES | TEAM_TYPES).items()
    if name in FACT_COLUMNS and name not in ("second_name", "kickoff_time")
}
NULLABLE_FACT_COLUMNS = [
    *SCORE_COLUMNS,
    "chance_of_playing_next_round",
    "chance_of_playing_this_round",
]

# The stats whose rolling means make up a player's form. All except ownership are per-match stats.
MATCH_STATS = [
    "total_points",
    "bps",
    "influence",
    "creativity",
    "threat",
    "expected_goal_involvements",
    "expected_goals_conceded",
    "value",
    "transfers_balance",
]
STANDARD_STATS = ["selected_by_percent", *MATCH_STATS]

# Attributes known before kickoff, which the model uses as categorical features.
CATEGORICAL_COLUMNS = ["opponent_team", "was_home", "element_type", "team_id"]
