"""Jobs that compute player and team form metrics."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import player_form, ratings, team_form
from touchline.operators.schedule import rate_upcoming_fixtures
from touchline.operators.training import DEFAULT_WINDOW
from touchline.plans import outputs
from touchline.plans.inputs import SOURCES, Inputs
from touchline.schemas import STANDARD_STATS
from touchline.sources.store import open_store


def player_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: int = DEFAULT_WINDOW,
    seasons: Collection[str] | None = None,
) -> DataFrame:
    """Write each player's form after every match: rolling means of the standard stats over ``window`` matches."""
    store = open_store(spark, output_dir, outputs.window_prefix(window))
    inputs = Inputs(spark, data_dir, seasons)
    return outputs.store_player_stats(
        store, inputs.facts(STANDARD_STATS), inputs.seasons(*SOURCES["table"]), window
    )


def rolling_previous(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    """Average each standard stat over a player's last ``window`` matches, including the current match."""
    return player_form.rolling_means(
        Inputs(spark, data_dir).facts(STANDARD_STATS), window
    )


def rolling_next(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    """Average each standard stat over a player's next ``window`` matches, including the current match."""
    return player_form.rolling_means(
        Inputs(spark, data_dir).facts(STANDARD_STATS), window, forward=True
    )


def cumulative_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's season-to-date totals and points per match after every gameweek."""
    return player_form.season_to_date(
        Inputs(spark, data_dir).facts(player_form.CUMULATIVE_STATS)
    )


def weekly_team_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean points scored by and against each team, per position and gameweek."""
    totals_df = team_form.weekly_totals(
        Inputs(spark, data_dir).facts(team_form.TEAM_FORM_INPUTS)
    )
    return team_form.weekly_means(totals_df).drop("scored")


def expanding_points_against(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expanding mean of points conceded per team and position, weighting gameweeks equally."""
    return _running_form(Inputs(spark, data_dir), team_form.AGAINST)


def expanding_points_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expanding mean of points scored per team and position, weighting gameweeks equally."""
    return _running_form(Inputs(spark, data_dir), team_form.BY)


def player_stats_lagged(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return player form lagged by one gameweek, for joining to played or upcoming matches."""
    return player_form.shift_to_next_gameweek(rolling_previous(spark, data_dir, window))


def points_against_lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expanding mean of points conceded per team and position, lagged by one gameweek."""
    return player_form.shift_to_next_gameweek(expanding_points_against(spark, data_dir))


def points_by_lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expanding mean of points scored per team and position, lagged by one gameweek."""
    return player_form.shift_to_next_gameweek(expanding_points_by(spark, data_dir))


def form_leaderboard(
    spark: SparkSession, data_dir: str, window: int = 5, places: int = 10
) -> DataFrame:
    """Return the top players by form for each position and gameweek, with their points per unit of price."""
    facts_df = Inputs(spark, data_dir).facts(
        ["element_type", "player_name", "team_id", "total_points", "value"]
    )
    return ratings.top_players_by_form(facts_df, window, places)


def fixture_outlook(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    """Rate each player's next ``horizon`` gameweeks by the points opponents have conceded to their position."""
    inputs = Inputs(spark, data_dir)
    return rate_upcoming_fixtures(
        inputs.fixtures(),
        inputs.squads(),
        inputs.facts(team_form.TEAM_FORM_INPUTS),
        horizon,
    )


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate player and opponent ratings jointly to adjust for strength of schedule."""
    return ratings.adjust_for_opponents(
        Inputs(spark, data_dir).facts(["opponent_team", "minutes", "total_points"])
    )


def _running_form(inputs: Inputs, side: team_form.Side) -> DataFrame:
    totals_df = team_form.weekly_totals(
        inputs.facts(team_form.TEAM_FORM_INPUTS), (side,)
    )
    return team_form.select_side(team_form.running_form(totals_df), side)
