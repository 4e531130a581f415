"""Upcoming fixture schedules and the form features for those matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from touchline.operators import team_form
from touchline.operators.dedup import keep_last_gameweek
from touchline.operators.player_form import shift_to_next_gameweek, rolling_means
from touchline.operators.seasons import with_season_summary
from touchline.operators.training import DEFAULT_WINDOW, numeric_features
from touchline.schemas import CATEGORICAL_COLUMNS, FACT_KEY, PLAYER_KEY
from touchline.scratch import materialize

TEAM_ID_KEY = ["team_id", "season"]
MATCH_ID = ["season", "player_id", "fixture", "gameweek"]


def first_unstarted_gameweek() -> Column:
    """Return an aggregate expression for the next gameweek; null once every scheduled fixture has started."""
    return F.min(when(~col("started"), col("event")))


def season_progress(fixtures: DataFrame) -> DataFrame:
    """Return the total and unstarted fixture counts and the next gameweek for each season."""
    return fixtures.groupBy("season").agg(
        count("*").alias("num_fixtures"),
        count_if(~col("started")).alias("num_unstarted"),
        first_unstarted_gameweek().alias("next_gameweek"),
    )


def filter_by_next_gameweek(
    df: DataFrame, fixtures: DataFrame, condition: str
) -> DataFrame:
    """Filter ``df`` by a SQL ``condition`` that may reference the season's ``next_gameweek``."""
    joined = with_season_summary(
        df, fixtures, first_unstarted_gameweek().alias("next_gameweek")
    )
    return joined.filter(condition).drop("next_gameweek")


def fixtures_by_team(fixtures: DataFrame) -> DataFrame:
    """Unpivot fixtures to one row per fixture and team, so that players can be matched with an equi-join."""
    return fixtures.selectExpr(
        "season",
        "id AS fixture",
        "event AS gameweek",
        "kickoff_time",
        "stack(2, team_h, team_a, true, team_a, team_h, false) AS (team_id, opponent_team, was_home)",
    ).filter("was_home OR NOT team_id <=> opponent_team")


def upcoming_team_fixtures(fixtures: DataFrame, horizon: int = 1) -> DataFrame:
    """Return each team's unstarted fixtures in the next ``horizon`` gameweeks."""
    in_horizon = f"NOT started AND event - next_gameweek < {horizon:d}"
    return materialize(
        fixtures_by_team(filter_by_next_gameweek(fixtures, fixtures, in_horizon))
    )


def player_schedule(squads: DataFrame, schedule: DataFrame) -> DataFrame:
    """Join each player to their team's fixtures in ``schedule``."""
    return squads.select(*PLAYER_KEY, "team_id", "element_type").join(
        schedule, TEAM_ID_KEY
    )


def next_gameweek_features(
    schedule: DataFrame,
    squads: DataFrame,
    facts: DataFrame,
    totals: DataFrame | None = None,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Build features for the matches in ``schedule``, using the same one-gameweek lag as the training table.

    With a window of one match, player form reads only one gameweek of ``facts`` per season. Team form
    reads every gameweek unless precomputed weekly ``totals`` are provided.
    """
    totals = materialize(team_form.weekly_totals(facts)) if totals is None else totals
    form_gameweeks = [
        row["gameweek"] - 1 for row in schedule.select("gameweek").distinct().collect()
    ]
    form = shift_to_next_gameweek(
        rolling_means(facts, window).filter(col("gameweek").isin(form_gameweeks))
    )
    df = player_schedule(squads, schedule).join(form, FACT_KEY, "left")
    df = team_form.with_team_form(
        df, shift_to_next_gameweek(team_form.running_form(totals))
    )
    return df.selectExpr(*MATCH_ID, *CATEGORICAL_COLUMNS, *numeric_features(window))


def frozen_form_features(
    fixtures: DataFrame,
    squads: DataFrame,
    facts: DataFrame,
    horizon: int,
    window: int = DEFAULT_WINDOW,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build features for the next ``horizon`` gameweeks, using the latest form before the first of them.

    Team form uses the weekly ``totals``, which are computed from ``facts`` if not provided.
    """
    totals = team_form.weekly_totals(facts) if totals is None else totals
    past_facts, totals = (
        filter_by_next_gameweek(df, fixtures, "gameweek < next_gameweek")
        for df in (facts, totals)
    )
    form = keep_last_gameweek(rolling_means(past_facts, window), PLAYER_KEY)
    df = player_schedule(squads, upcoming_team_fixtures(fixtures, horizon))
    df = df.join(
        form.withColumnRenamed("gameweek", "form_gameweek"), PLAYER_KEY, "left"
    )
    df = team_form.with_team_form(df, materialize(team_form.overall_form(totals)))
    return df.selectExpr(
        *MATCH_ID, *CATEGORICAL_COLUMNS, "form_gameweek", *numeric_features(window)
    )


def rate_upcoming_fixtures(
    fixtures: DataFrame, squads: DataFrame, facts: DataFrame, horizon: int
) -> DataFrame:
    """Sum the mean points conceded to each player's position by opponents in the next ``horizon`` gameweeks.

    Aggregates once per team and position to avoid joining individual players to fixtures.
    """
    against = team_form.AGAINST
    schedule = upcoming_team_fixtures(fixtures, horizon)
    conceded = team_form.select_side(
        team_form.overall_form(team_form.weekly_totals(facts, (against,))), against
    )
    outlook = (
        schedule.join(conceded, ["season", "opponent_team"])
        .groupBy(*TEAM_ID_KEY, "element_type")
        .agg(F.sum(against.feature).alias("outlook_points"))
    )
    fixture_counts = schedule.groupBy(*TEAM_ID_KEY).agg(
        count("*").alias("num_fixtures"), count_if("was_home").alias("num_home")
    )
    return (
        filter_by_next_gameweek(squads, fixtures, "next_gameweek IS NOT NULL")
        .join(fixture_counts, TEAM_ID_KEY, "left")
        .join(materialize(outlook), [*TEAM_ID_KEY, "element_type"], "left")
        .select(
            "season",
            "player_id",
            "team_id",
            "element_type",
            "num_fixtures",
            "num_home",
            "outlook_points",
        )
        .fillna(0, ["num_fixtures", "num_home"])
    )
