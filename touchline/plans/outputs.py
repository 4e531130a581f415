"""Build and write the per-season output tables and define their report metrics.

These functions are shared by the standalone jobs and the full refresh. ``seasons`` lists the season partitions
to overwrite, even if the new data is empty. Each function returns all completed seasons of the stored table.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.facts import (
    get_latest_entries,
    filter_known_players,
    filter_valid_entries,
)
from touchline.operators.player_form import rolling_means
from touchline.operators.schedule import first_unstarted_gameweek
from touchline.operators.training import (
    DEFAULT_TRAIN_SHARE,
    DEFAULT_WINDOW,
    build_training_table,
)
from touchline.schemas import HISTORY_TYPES
from touchline.sources import payloads
from touchline.sources.store import Store

PLAYERS = "players"
TEAMS = "teams"
FIXTURES = "fixtures"
HISTORIES = "player_histories"
FACTS = "player_gameweeks"
ALL_SEASON_FACTS = "all_season_facts"
PLAYER_STATS = "player_stats"
TRAINING = "training_data"
PREDICTIONS = "predictions"

PREDICTION_COLUMNS = [
    "season",
    "player_id",
    "fixture",
    "gameweek",
    "team_id",
    "opponent_team",
    "was_home",
    "predicted_points",
]


def window_prefix(window: int) -> str:
    """Return the output path prefix. Non-default windows get their own, as feature names include the window size."""
    return "" if window == DEFAULT_WINDOW else f"window_{window}"


def store_players(
    store: Store, player_payloads: DataFrame, seasons: Collection[str]
) -> DataFrame:
    return store.replace_seasons(
        PLAYERS,
        payloads.get_latest_records(player_payloads, payloads.PLAYER_FORMAT),
        seasons,
    )


def store_teams(
    store: Store, team_payloads: DataFrame, seasons: Collection[str]
) -> DataFrame:
    return store.replace_seasons(
        TEAMS, payloads.get_latest_records(team_payloads, payloads.TEAM_FORMAT), seasons
    )


def store_fixtures(
    store: Store, fixture_payloads: DataFrame, seasons: Collection[str]
) -> DataFrame:
    fixtures = payloads.get_latest_records(fixture_payloads, payloads.FIXTURE_FORMAT)
    return store.replace_seasons(
        FIXTURES, fixtures, seasons, {"next_gameweek": first_unstarted_gameweek()}
    )


def store_histories(
    store: Store, summaries: DataFrame, players: DataFrame, seasons: Collection[str]
) -> DataFrame:
    matches = filter_known_players(
        get_latest_entries(
            filter_valid_entries(payloads.parse_history_entries(summaries))
        ),
        players,
    )
    gameweek_bounds = {"min_round": F.min("gameweek"), "max_round": F.max("gameweek")}
    return store.replace_seasons(
        HISTORIES,
        matches.selectExpr("season", *HISTORY_TYPES),
        seasons,
        gameweek_bounds,
    )


def store_facts(store: Store, facts: DataFrame, seasons: Collection[str]) -> DataFrame:
    return store.replace_seasons(FACTS, facts, seasons)


def store_player_stats(
    store: Store,
    facts: DataFrame,
    seasons: Collection[str],
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    return store.replace_seasons(PLAYER_STATS, rolling_means(facts, window), seasons)


def store_training_table(
    store: Store,
    facts: DataFrame,
    seasons: Collection[str],
    window: int = DEFAULT_WINDOW,
    train_share: float = DEFAULT_TRAIN_SHARE,
) -> DataFrame:
    training_df = build_training_table(facts, window, train_share)
    return store.replace_seasons(TRAINING, training_df, seasons)


def store_predictions(
    store: Store, predictions: DataFrame, seasons: Collection[str]
) -> DataFrame:
    return store.replace_seasons(
        PREDICTIONS, predictions.select(PREDICTION_COLUMNS), seasons
    )
