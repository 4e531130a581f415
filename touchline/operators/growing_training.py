"""A persisted training table updated incrementally by gameweek, without recomputing earlier features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from touchline.operators.seasons import with_season_summary
from touchline.operators.team_form import weekly_totals
from touchline.operators.training import (
    DEFAULT_TRAIN_SHARE,
    DEFAULT_WINDOW,
    build_training_table,
    filter_splits,
    assign_split,
)
from touchline.operators.upserts import GAMEWEEK_PARTITION_COLUMNS
from touchline.scratch import materialize
from touchline.sources.store import Store


def with_latest_gameweek(df: DataFrame, source: DataFrame) -> DataFrame:
    """Add ``newest``, the highest gameweek of the row's season in ``source``."""
    return with_season_summary(df, source, F.max("gameweek").alias("newest"))


@dataclass(frozen=True)
class IncrementalTrainingTable:
    """A training table partitioned by gameweek. Weekly team totals are stored so appends need not recompute them.

    The ``newest`` column holds the season's latest gameweek at the time the row was last updated.
    """

    store: Store
    name: str = "weekly_training_data"
    window: int = DEFAULT_WINDOW
    train_share: float = DEFAULT_TRAIN_SHARE

    @property
    def _totals_name(self) -> str:
        return f"{self.name}_team_totals"

    def rebuild(self, facts: DataFrame) -> None:
        """Overwrite the table with a full rebuild from ``facts``."""
        self.store.write(self._totals_name, weekly_totals(facts), ["season"])
        df = self._build(facts, self.store.read(self._totals_name))
        self.store.write(
            self.name,
            df.hint("rebalance", *GAMEWEEK_PARTITION_COLUMNS),
            GAMEWEEK_PARTITION_COLUMNS,
        )

    def append(self, new_facts: DataFrame, earlier_facts: DataFrame) -> None:
        """Append each season's latest gameweek and relabel test gameweeks as train as the split cutoff advances.

        ``earlier_facts`` is used to compute player form, so it only needs to cover one lookback window.
        """
        self.store.recover(self.name)
        self.store.recover(self._totals_name)
        new_totals = materialize(weekly_totals(new_facts))
        unchanged_totals = self.store.read(self._totals_name).join(
            new_totals, GAMEWEEK_PARTITION_COLUMNS, "left_anti"
        )
        self.store.swap_partitions(
            self._totals_name, new_totals.unionByName(unchanged_totals)
        )
        totals = self.store.read(self._totals_name)

        new_rows = self._build(earlier_facts.unionByName(new_facts), totals).join(
            new_totals, GAMEWEEK_PARTITION_COLUMNS, "left_semi"
        )
        relabelled_rows = (
            with_latest_gameweek(
                filter_splits(self.store.read(self.name), "test").drop("newest"), totals
            )
            .withColumn(
                "set", assign_split(col("newest"), self.window, self.train_share)
            )
            .filter("set != 'test'")
        )
        self.store.swap_partitions(self.name, relabelled_rows.unionByName(new_rows))

    def read(self) -> DataFrame:
        """Read the table and add ``change_kind``: whether the last append added, relabelled or kept each row."""
        df = self.store.read(self.name).withColumnRenamed("newest", "changed_at")
        change_kind = (
            when(col("gameweek") == col("newest"), "added")
            .when(col("changed_at") == col("newest"), "relabelled")
            .otherwise("kept")
        )
        df = with_latest_gameweek(df, self.store.read(self._totals_name))
        return df.withColumn("change_kind", change_kind).drop("changed_at", "newest")

    def _build(self, facts: DataFrame, totals: DataFrame) -> DataFrame:
        return with_latest_gameweek(
            build_training_table(facts, self.window, self.train_share, totals), totals
        )
