"""Readers for the input tables, each stored as a Parquet file or directory under a common folder."""

import json
import math
from collections.abc import Collection, Iterable, Mapping
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from touchline.functions.values import nan_to_null_sql
from touchline.operators.seasons import list_seasons, filter_seasons
from touchline.schemas import HISTORY_RENAMES, PLAYER_RENAMES, TEAM_RENAMES
from touchline.sources.files import get_total_bytes

ROW_GROUP_BYTES = 128 << 20
_STORED_BYTES_PER_PARSE_TASK = 32 << 20


def standardize(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename source columns to the library's standard names and replace NaN with null."""
    return df.selectExpr(
        *[
            f"{nan_to_null_sql(name, dtype)} AS `{renames.get(name, name)}`"
            for name, dtype in df.dtypes
        ]
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, from a literal so that reading it needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>"))
    )


def union_with_label(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames by column name, recording each row's source label in ``label_column``."""
    labeled_dfs = [
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


class InputTables:
    """Reader for ``<folder>/<name>.parquet`` that caches each table's file listing.

    Players, teams, histories and snapshots are standardized. If ``seasons`` is given, every scan is filtered to them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, seasons: Collection[str] | None = None
    ) -> None:
        if isinstance(seasons, str):
            raise TypeError("seasons is a list of names, not one name")
        self.spark, self.folder = spark, folder
        self.named_seasons = None if seasons is None else sorted(set(seasons))
        self._open = cache(lambda path: spark.read.parquet(path))

    def raw(self, name: str) -> DataFrame:
        return filter_seasons(
            self._open(f"{self.folder}/{name}.parquet"), self.named_seasons
        )

    def seasons(self, *names: str) -> list[str]:
        """Return the requested seasons, defaulting to every season found in any of the given tables."""
        if self.named_seasons is not None:
            return self.named_seasons
        return list_seasons(
            reduce(DataFrame.union, [self.raw(name).select("season") for name in names])
        )

    def players(self) -> DataFrame:
        return standardize(self.raw("players"), PLAYER_RENAMES)

    def teams(self) -> DataFrame:
        return standardize(self.raw("teams"), TEAM_RENAMES)

    def fixtures(self) -> DataFrame:
        return self.raw("fixtures")

    def histories(self) -> DataFrame:
        return standardize(self.raw("match_histories"), HISTORY_RENAMES)

    def snapshots(self) -> DataFrame:
        return standardize(self.raw("player_snapshots"), {})

    def text(self, name: str) -> DataFrame:
        """Read a table of unparsed text, repartitioning it if the scan would leave most cores idle.

        Text compresses well, so a single row group can be expensive to parse. Large tables have enough row
        groups to skip the shuffle, unless filtered by season: rows are ingested chronologically, so a season spans
        few row groups. That case hash-partitions on the ID columns, as round-robin would sort the text first.
        """
        df = self.raw(name)
        path = f"{self.folder}/{name}.parquet"
        num_cores = self.spark.sparkContext.defaultParallelism
        if self.named_seasons is not None:
            tasks_per_core = math.ceil(
                get_total_bytes(self.spark, path)
                / (num_cores * _STORED_BYTES_PER_PARSE_TASK)
            )
            return df.repartition(
                num_cores * tasks_per_core,
                *[col for col, dtype in df.dtypes if dtype != "string"],
            )
        has_few_files = 2 * len(df.inputFiles()) < num_cores
        if (
            has_few_files
            and 2 * get_total_bytes(self.spark, path) < num_cores * ROW_GROUP_BYTES
        ):
            return df.repartition(num_cores)
        return df


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV exported by another tool, inferring the schema from all rows and dropping the row index.

    An unnamed first column is treated as the index. All files at ``path`` must share one schema;
    use :mod:`touchline.sources.archive` for files that don't.
    """
    df = spark.read.csv(path, header=True, inferSchema=True, escape='"', multiLine=True)
    return standardize(df.drop("_c0"), {})
