"""Build the fact table from ingested history rows, with one played match per player and gameweek."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc

from touchline import schemas
from touchline.functions.identity import effective_team_id, name_hash
from touchline.functions.values import FLOATING_TYPES, to_bigint_strict
from touchline.operators.dedup import keep_first, keep_first_ingested
from touchline.operators.validation import require_columns
from touchline.schemas import FACT_ID, FACT_KEY, PLAYER_KEY

TEAM_KEY = ["team_code", "season"]


def filter_played(histories: DataFrame) -> DataFrame:
    """Return rows with a non-null home score. The away score is not checked."""
    return histories.filter("team_h_score IS NOT NULL")


def get_first_played_matches(
    histories: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the first played row ingested per player and gameweek, selecting ``columns`` (all by default).

    Unplayed rows are filtered out first. Second matches and corrections are dropped rather than summed.
    """
    columns = (
        histories.columns
        if columns is None
        else list(dict.fromkeys([*FACT_KEY, "history_id", *columns]))
    )
    require_columns(
        histories, [*FACT_KEY, "history_id", "team_h_score", *columns], "histories"
    )
    return keep_first_ingested(
        filter_played(histories).selectExpr(*columns), FACT_KEY, "history_id"
    )


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Return player summary entries for played matches with a non-null ``player_id`` and ``gameweek``."""
    return filter_played(entries).filter(
        "player_id IS NOT NULL AND gameweek IS NOT NULL"
    )


def latest_summary_order() -> list[Column]:
    return [desc("fetched_at"), desc("payload_id"), asc("source_pos")]


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the first entry for each player and gameweek from the latest summary that contains one."""
    return keep_first(entries, FACT_KEY, latest_summary_order())


def filter_known_players(df: DataFrame, players: DataFrame) -> DataFrame:
    """Return rows whose player exists in ``players`` for the same season."""
    return df.join(players, PLAYER_KEY, "left_semi")


def squads(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return players whose current team exists in ``teams``, with its ``team_id``."""
    return players.join(teams.select(*TEAM_KEY, "team_id"), TEAM_KEY)


def join_player_and_team(
    matches: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    columns: Sequence[str] = tuple(schemas.FACT_COLUMNS),
) -> DataFrame:
    """Join matches (one per player and gameweek) to players and teams, and select the fact table ``columns``.

    Matches without a known player and team are dropped. ``players`` holds each player's latest state,
    so their current team, price and ownership are applied to all their past matches.
    """
    derived_cols = {
        "player_names_hash": (name_hash, ["first_name", "second_name"]),
        "effective_team_id": (effective_team_id, ["team_code"]),
    }
    player_cols = [
        name
        for name in columns
        if name in schemas.FACT_PLAYER_COLUMNS or name in derived_cols
    ]
    team_cols = [name for name in columns if name in schemas.FACT_TEAM_COLUMNS]
    match_cols = [name for name in columns if name not in player_cols + team_cols]

    for name, (build_expr, input_cols) in derived_cols.items():
        if name in columns:
            require_columns(players, input_cols, "players")
            players = players.withColumn(name, build_expr())
    return (
        _with_integer_scores(_project(matches, [*PLAYER_KEY, *match_cols], "histories"))
        .join(
            _project(players, [*PLAYER_KEY, "team_code", *player_cols], "players"),
            PLAYER_KEY,
        )
        .join(_project(teams, [*TEAM_KEY, *team_cols], "teams"), TEAM_KEY)
        .selectExpr(*columns)
    )


def build_facts(
    histories: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build the fact table from history rows. If ``columns`` is given, return only those and the key.

    Rows are deduplicated before any join, so frequently polled players do not cause join skew.
    """
    columns = (
        schemas.FACT_COLUMNS
        if columns is None
        else list(dict.fromkeys([*FACT_ID, *columns]))
    )
    matches = get_first_played_matches(
        histories, [name for name in columns if name in schemas.HISTORY_TYPES]
    )
    return join_player_and_team(matches, players, teams, columns)


def _project(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    require_columns(df, columns, table_name)
    return df.selectExpr(*dict.fromkeys(columns))


def _with_integer_scores(matches: DataFrame) -> DataFrame:
    """Cast scores to bigint. Upstream type inference yields doubles because unplayed matches have no score."""
    float_cols = [
        name
        for name, dtype in matches.dtypes
        if name in schemas.SCORE_COLUMNS and dtype in FLOATING_TYPES
    ]
    return (
        matches.withColumns({name: to_bigint_strict(name) for name in float_cols})
        if float_cols
        else matches
    )
