"""Label weights that balance a gameweek's points against those of subsequent matches."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

BASE_WEIGHT = 0.25

# (first gameweek, last gameweek, initial weight) for each range over which the weight ramps up to 1.
# Each range ends when squads are rebuilt, since later matches no longer affect the current selection.
WEIGHT_RAMPS = [(1, 4, 0.5), (5, 9, 0.25), (22, 26, 0.25)]


def label_weight(gameweek: Column) -> Column:
    """Return the fraction of the weighted label contributed by the gameweek's own points."""
    ramps = [
        when(
            gameweek.between(first, last),
            start_weight + (1 - start_weight) * (gameweek - first) / (last - first),
        )
        for first, last, start_weight in WEIGHT_RAMPS
    ]
    return coalesce(*ramps, lit(BASE_WEIGHT))
