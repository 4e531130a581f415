"""Player ratings and rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    row_number,
    struct,
)

from touchline.operators.ordering import rank_within
from touchline.operators.player_form import window_sum_sql
from touchline.operators.seasons import lookup_by_season
from touchline.operators.team_form import appearances
from touchline.schemas import PLAYER_KEY
from touchline.scratch import materialize


def top_players_by_form(
    facts: DataFrame, window: int = 5, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` players by points in their last ``window`` matches, per gameweek and position.

    Spark applies the rank limit within each task before the shuffle, so only the top candidates are shuffled.
    """
    points_col = f"points_last_{window}"
    rank_window = Window.partitionBy("gameweek", "element_type", "season").orderBy(
        desc(points_col), "player_id"
    )
    return (
        facts.withColumn(points_col, expr(window_sum_sql("total_points", window)))
        .dropna(subset=[points_col, "element_type"])
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .selectExpr(
            "season",
            "gameweek",
            "element_type",
            "bigint(place) AS place",
            "player_id",
            "player_name",
            "team_id",
            points_col,
            "value",
            f"if(value > 0, {points_col} / (value / 10), NULL) AS points_per_price",
        )
    )


def rank_picks(predictions: DataFrame, players: DataFrame) -> DataFrame:
    """Rank players within each position by total predicted gameweek points, weighted by chance of playing."""
    totals = predictions.groupBy(*PLAYER_KEY).agg(
        count("*").alias("num_fixtures"),
        F.sum("predicted_points").alias("predicted_points"),
    )
    availability = coalesce(col("chance_of_playing_next_round") / 100, lit(1.0))
    # Adding 0.0 normalises the -0.0 produced by a negative prediction for an unavailable player.
    expected_points = col("predicted_points") * availability + 0.0
    picks = totals.join(players.filter("element_type IS NOT NULL"), PLAYER_KEY).select(
        "season",
        "player_id",
        "element_type",
        "num_fixtures",
        availability.alias("availability"),
        "predicted_points",
        expected_points.alias("expected_points"),
    )
    return rank_within(
        picks,
        ["element_type", "season"],
        [desc("expected_points"), "player_id"],
        "place",
    )


def adjust_for_opponents(
    facts: DataFrame, num_iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Model points as the season mean plus player and opponent effects, fitted by alternating least squares.

    Each effect is a mean residual, shrunk towards zero as if by ``shrinkage`` extra average matches. Facts are
    aggregated once into a row per player listing their matches, at most one per gameweek. Each iteration
    scans those rows and shuffles only per-opponent sums. Player effects are never stored or joined: they are
    derived from the opponent effects (one value per team), the only state passed between iterations.
    """
    if num_iterations < 1:
        raise ValueError("At least one sweep is needed")
    valid_appearances = appearances(facts).dropna(
        subset=["total_points", "opponent_team"]
    )
    players = materialize(
        valid_appearances.groupBy(*PLAYER_KEY).agg(
            F.sum("total_points").alias("points"),
            count("*").alias("appearances"),
            collect_list(struct("opponent_team", "total_points")).alias("matches"),
        )
    )
    season_means = (
        players.groupBy("season").agg(F.sum("points") / F.sum("appearances")).collect()
    )
    players = players.withColumn("mean", lookup_by_season(dict(season_means), "double"))

    opponent_effect_sum = lit(0.0)
    for _ in range(num_iterations - 1):
        opponent_effect_sum = _sum_opponent_effects(
            _opponent_effects(
                _player_effects(players, opponent_effect_sum, shrinkage), shrinkage
            )
        )
    player_effects = _player_effects(players, opponent_effect_sum, shrinkage)
    return _effects_to_ratings(player_effects, "player", "player_id").unionByName(
        _effects_to_ratings(
            _opponent_effects(player_effects, shrinkage), "opponent", "opponent_team"
        )
    )


def _player_effects(
    players: DataFrame, opponent_effect_sum: Column, shrinkage: float
) -> DataFrame:
    residual_sum = expr("points - appearances * mean") - opponent_effect_sum
    return players.withColumn("effect", residual_sum / (col("appearances") + shrinkage))


def _opponent_effects(player_effects: DataFrame, shrinkage: float) -> DataFrame:
    effect = expr("sum(total_points - mean - effect)") / (count("*") + shrinkage)
    return (
        player_effects.selectExpr("season", "mean", "effect", "inline(matches)")
        .groupBy("opponent_team", "season", "mean")
        .agg(count("*").alias("appearances"), effect.alias("effect"))
    )


def _sum_opponent_effects(opponent_effects: DataFrame) -> Column:
    """Return an expression that sums the opponent effects over a player's ``matches``."""
    effects_by_season: dict[str, dict[int, float]] = {}
    for season, team, effect in opponent_effects.select(
        "season", "opponent_team", "effect"
    ).collect():
        effects_by_season.setdefault(season, {})[team] = effect
    effects = lookup_by_season(effects_by_season, "map<string, double>")
    return aggregate(
        "matches.opponent_team",
        lit(0.0),
        lambda acc, team: acc + effects[team.cast("string")],
    )


def _effects_to_ratings(effects: DataFrame, entity_type: str, id_col: str) -> DataFrame:
    return effects.selectExpr(
        "season",
        f"'{entity_type}' AS kind",
        f"{id_col} AS entity_id",
        "appearances",
        "mean + effect AS rating",
    )
