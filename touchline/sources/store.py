"""Storage for named outputs under a base path, on any file system that Spark can write to.

A table is a plain Parquet or CSV directory, ``<base>/<prefix>/<name>``. Each output has a small metadata record,
``_records/<name>.json``, with its schema, its report and whether its last write completed. For outputs written
per season, it also lists the incomplete seasons. A store only overwrites outputs that it has metadata for,
and assumes a single writer per output at a time.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, collect_set, count, lag, lit, struct, to_json
from pyspark.sql.types import StructType

from touchline.operators.dedup import keep_first
from touchline.operators.seasons import list_seasons, filter_seasons
from touchline.scratch import cached, materialize, new_scratch_path
from touchline.sources import files

logger = logging.getLogger(__name__)

# With these options strings round-trip through CSV, except that empty strings are read as null. Multiline
# CSV files are not splittable, so the number of records per file is capped.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "quoteAll": True,
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "maxRecordsPerFile": 1_000_000,
    },
}

_SMALL_BATCH_MAX_ROWS = 200_000


class IncompleteOutputError(RuntimeError):
    """Raised when a requested output was never written or its last write did not complete."""


@dataclass(frozen=True)
class Store:
    """Writes named outputs in ``file_format`` with run metadata, and reads outputs in any supported format."""

    spark: SparkSession
    base: str
    prefix: str = ""
    file_format: str = "parquet"
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    run_no: int | None = None

    def __post_init__(self) -> None:
        if not self.base:
            raise ValueError("A store needs a base location")
        if self.file_format not in _FORMAT_OPTIONS:
            raise ValueError(f"Unknown table format: {self.file_format}")

    def location(self, name: str) -> str:
        return "/".join(
            [self.base.rstrip("/"), *filter(None, [self.prefix.strip("/"), name])]
        )

    def record(self, name: str) -> dict:
        """Return an output's metadata, or an empty dict if no write was ever started."""
        return files.read_json(self.spark, self.location(f"_records/{name}.json")) or {}

    @contextmanager
    def writing(self, name: str, metadata: dict) -> Iterator[None]:
        """Mark an output as incomplete on entry, and commit ``metadata`` once the block succeeds."""
        if not self._has_record(name) and files.list_names(
            self.spark, self.location(name)
        ):
            raise FileExistsError(
                f"{self.location(name)} holds files that this store did not write"
            )
        self._save_record(name, metadata, complete=False)
        yield
        self._save_record(name, metadata, complete=not metadata.get("unfinished"))

    @contextmanager
    def writing_seasons(
        self, name: str, metadata: Mapping, seasons: Collection[str]
    ) -> Iterator[dict]:
        """Mark an output's ``seasons`` as incomplete until the block succeeds. Other seasons are unaffected.

        Yields the report's per-season metrics, to which the caller adds entries for the seasons it writes.
        """

        def exclude_target_seasons(by_season: Mapping) -> dict:
            return {
                season: value
                for season, value in by_season.items()
                if season not in seasons
            }

        previous = self.record(name) and self.complete_record(name, seasons=())
        season_metrics = exclude_target_seasons(
            previous.get("report", {}).get("seasons", {})
        )
        incomplete_seasons = set(previous.get("unfinished", ()))
        metadata = {
            **metadata,
            "report": {**metadata.get("report", {}), "seasons": season_metrics},
            "runs": exclude_target_seasons(previous.get("runs", {})),
            "unfinished": sorted(incomplete_seasons.union(seasons)),
        }
        with self.writing(name, metadata):
            yield season_metrics
            metadata["runs"] |= dict.fromkeys(
                seasons, {"run_id": self.run_id, "run_no": self.run_no}
            )
            metadata["unfinished"] = sorted(incomplete_seasons.difference(seasons))

    def complete_record(
        self, name: str, seasons: Collection[str] | None = None
    ) -> dict:
        """Return an output's metadata, raising unless the whole output or the given ``seasons`` are complete."""
        metadata = self.record(name)
        incomplete = metadata.get("unfinished")
        if metadata.get("complete") or (
            None not in (seasons, incomplete) and set(seasons).isdisjoint(incomplete)
        ):
            return metadata
        detail = f" for {', '.join(incomplete)}" if incomplete else ""
        raise IncompleteOutputError(
            f"No finished output at {self.location(name)}{detail}"
        )

    def has(self, name: str) -> bool:
        return bool(self.record(name).get("complete"))

    def finished_in_this_run(self, name: str, seasons: Collection[str]) -> bool:
        runs = self.record(name).get("runs")
        return runs is not None and all(
            season in runs and runs[season]["run_id"] == self.run_id
            for season in seasons
        )

    def read(self, name: str, seasons: Collection[str] | None = None) -> DataFrame:
        """Read a complete table, or the given complete ``seasons``, with its original types and column order."""
        return filter_seasons(
            self._scan(name, self.complete_record(name, seasons)), seasons
        )

    def report(self, name: str) -> dict:
        """Return the metrics recorded when an output was written. Incomplete seasons have no metrics."""
        return self.complete_record(name, seasons=()).get("report", {})

    def write(
        self, name: str, table: DataFrame | None, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite an entire table. Does nothing if ``table`` is None."""
        if table is None:
            return
        metadata = self._describe(table, partition_by)
        with self.writing(name, metadata):
            self._save_rows(name, table, metadata, "static")

    def replace_partitions(
        self, name: str, table: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``table``, using dynamic partition overwrite."""
        metadata = self._describe_part(name, table, partition_by)
        with self.writing(name, metadata):
            self._save_rows(name, table, metadata, "dynamic")

    def replace_seasons(
        self,
        name: str,
        table: DataFrame,
        seasons: Collection[str] | None = None,
        metrics: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Overwrite ``seasons`` from ``table``, truncating those with no rows, and return all complete seasons.

        ``seasons`` defaults to the seasons in ``table``, which costs an extra scan. The report contains the
        column count, the column types and, for each non-empty season, the row count and ``metrics``. Files
        of other seasons are neither written nor read.
        """
        seasons = list_seasons(table) if seasons is None else seasons
        types = {column: dtype for column, dtype in table.dtypes if column != "season"}
        metadata = self._describe_part(name, table, ["season"])
        metadata["report"] = {"num_columns": len(types), "column_types": types}
        dirs = {
            unquote(child): child
            for child in files.list_names(self.spark, self.location(name))
        }
        dirs_to_replace = {
            season: dirs[f"season={season}"]
            for season in seasons
            if f"season={season}" in dirs
        }
        df = filter_seasons(table, seasons)
        observation = Observation()
        df = (
            df.observe(observation, collect_set("season").alias("seasons"))
            if dirs_to_replace
            else df
        )

        with self.writing_seasons(name, metadata, seasons) as season_metrics:
            self._save_rows(name, df, metadata, "dynamic")
            for season, partition_dir in dirs_to_replace.items():
                if season not in observation.get.get("seasons", []):
                    empty_df = table.drop("season").limit(0)
                    self._save_rows(
                        f"{name}/{partition_dir}",
                        empty_df,
                        self._describe(empty_df, []),
                        "static",
                    )
            stored_df = self._scan(name, metadata)
            season_metrics |= _collect_season_metrics(
                filter_seasons(stored_df, seasons), metrics or {}
            )
        logger.info("Stored %s: %s", self.location(name), season_metrics)
        return (
            stored_df if self.has(name) else filter_seasons(stored_df, season_metrics)
        )

    def upsert(
        self,
        name: str,
        batch_df: DataFrame,
        partition_by: Sequence[str],
        keys: Sequence[str],
        order_by: Sequence[str | Column],
        is_deduplicated: bool = False,
    ) -> Column:
        """Upsert a batch, keeping the first stored or new row per key by ``order_by``. Keys must not span partitions.

        The batch is computed once, and only its keys are ranked. A partition is rewritten only if one of its rows
        is superseded; otherwise new rows are appended, and a replayed or stale batch writes nothing. An interrupted
        upsert may be partially applied, and retrying it applies the rest. Returns a filter matching every partition
        in the batch. Set ``is_deduplicated`` to skip sorting a batch that already has one row per key.
        """
        self.recover(name)
        keys = list(dict.fromkeys([*keys, *partition_by]))
        batch_df = batch_df if is_deduplicated else keep_first(batch_df, keys, order_by)
        if self._awaits_first_batch(name):
            self._write_first_batch(name, batch_df, partition_by)
            return _build_partition_filter(self.read(name), partition_by)

        with cached(batch_df) as incoming_df:
            partition_filter = _build_partition_filter(incoming_df, partition_by)
            stored_df = self.read(name).filter(partition_filter)
            conflicts_df = materialize(
                _find_key_conflicts(stored_df, incoming_df, keys, order_by)
            )
            updated_keys_df = conflicts_df.filter("_new")
            stale_keys_df = conflicts_df.filter("NOT _new")
            upserts_df = _null_safe_filter_join(
                incoming_df, stale_keys_df, keys, "left_anti"
            ).select(stored_df.columns)
            partitions_to_rewrite = _list_partitions(updated_keys_df, partition_by)
            rewrite_filter = _build_partition_key(partition_by).isin(
                partitions_to_rewrite
            )
            if partitions_to_rewrite:
                unchanged_df = _null_safe_filter_join(
                    stored_df.filter(rewrite_filter), updated_keys_df, keys, "left_anti"
                )
                self.swap_partitions(
                    name, unchanged_df.union(upserts_df.filter(rewrite_filter))
                )
            if not (append_df := upserts_df.filter(~rewrite_filter)).isEmpty():
                self._save_rows(
                    name,
                    append_df.hint("rebalance", *partition_by),
                    self.record(name),
                    None,
                )
        return partition_filter

    def merge(
        self,
        name: str,
        batch_df: DataFrame,
        partition_by: Sequence[str],
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``batch_df`` with the stored rows that match its keys, and rewrite the affected partitions.

        ``resolve`` reduces the union of stored and new rows to the rows to keep. The merge is idempotent if
        ``resolve`` ignores duplicates. Columns missing from either side are filled with nulls.
        """
        self.recover(name)
        keys = list(dict.fromkeys([*keys, *partition_by]))
        if self._awaits_first_batch(name):
            self._write_first_batch(name, resolve(batch_df), partition_by)
            return
        with cached(batch_df) as incoming_df:
            stored_df = self.read(name).filter(
                _build_partition_filter(incoming_df, partition_by)
            )
            batch_keys_df = incoming_df.select(*keys).distinct()
            combined_df = _null_safe_filter_join(
                stored_df, batch_keys_df, keys, "left_semi"
            ).unionByName(incoming_df, allowMissingColumns=True)
            self.swap_partitions(
                name,
                _null_safe_filter_join(
                    stored_df, batch_keys_df, keys, "left_anti"
                ).unionByName(resolve(combined_df)),
            )

    def swap_partitions(self, name: str, table: DataFrame) -> None:
        """Overwrite partitions with rows derived from those same partitions.

        The rows could not be recomputed after an interrupted overwrite, so they are staged first and
        :meth:`recover` can resume from the staged copy.
        """
        metadata = self._describe_part(
            name, table, self.complete_record(name)["partition_by"]
        )
        staged_df = table.hint("rebalance", *metadata["partition_by"])
        staged_df.write.parquet(self.location(f"_staging/{name}"), "overwrite")
        self._publish_staged(name, metadata | {"staged": True})

    def recover(self, name: str) -> None:
        """Complete an interrupted :meth:`swap_partitions`, if there is one."""
        metadata = self.record(name)
        if metadata.get("staged") and not metadata["complete"]:
            self._publish_staged(name, metadata)

    def _awaits_first_batch(self, name: str) -> bool:
        """Return whether a table still needs its initial load. Any other incomplete write must be repaired instead."""
        metadata = self.record(name)
        return not metadata or (
            metadata.get("first_batch", False) and not metadata["complete"]
        )

    def _write_first_batch(
        self, name: str, table: DataFrame, partition_by: Sequence[str]
    ) -> None:
        metadata = self._describe(table, partition_by) | {"first_batch": True}
        with self.writing(name, metadata):
            self._save_rows(
                name, table.hint("rebalance", *partition_by), metadata, "static"
            )

    def _publish_staged(self, name: str, metadata: dict) -> None:
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        with self.writing(name, metadata):
            self._save_rows(
                name,
                reader.parquet(self.location(f"_staging/{name}")),
                metadata,
                "dynamic",
            )

    def _describe(self, table: DataFrame, partition_by: Sequence[str]) -> dict:
        if not isinstance(table, DataFrame):
            raise TypeError(
                f"Only a DataFrame can be stored as a table, not {type(table).__name__}"
            )
        return {
            "format": self.file_format,
            "partition_by": list(partition_by),
            "schema": table.schema.jsonValue(),
        }

    def _describe_part(
        self, name: str, table: DataFrame, partition_by: Sequence[str]
    ) -> dict:
        """Build metadata for a partial overwrite, validating that format and partitioning match the stored table."""
        metadata = self._describe(table, partition_by)
        previous = self.record(name)
        for key in ("format", "partition_by"):
            if previous and previous[key] != metadata[key]:
                raise ValueError(
                    f"{self.location(name)} has {key} {previous[key]}, not {metadata[key]}"
                )
        return metadata | (
            {"unfinished": previous["unfinished"]} if previous.get("unfinished") else {}
        )

    def _has_record(self, name: str) -> bool:
        return files.exists(self.spark, self.location(f"_records/{name}.json"))

    def _save_record(self, name: str, metadata: Mapping, *, complete: bool) -> None:
        content = {**metadata, "run_id": self.run_id, "complete": complete}
        files.write_json(self.spark, self.location(f"_records/{name}.json"), content)

    def _save_rows(
        self, name: str, table: DataFrame, metadata: Mapping, overwrite_mode: str | None
    ) -> None:
        """Overwrite the whole directory ("static") or the partitions in ``table`` ("dynamic"), or append (None)."""
        writer = table.write.format(metadata["format"]).options(
            **_FORMAT_OPTIONS[metadata["format"]]
        )
        if overwrite_mode:
            writer = writer.option("partitionOverwriteMode", overwrite_mode)
        save_mode = "overwrite" if overwrite_mode else "append"
        writer.mode(save_mode).partitionBy(*metadata["partition_by"]).save(
            self.location(name)
        )

    def _scan(self, name: str, metadata: Mapping) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        reader = self.spark.read.format(metadata["format"]).options(
            **_FORMAT_OPTIONS[metadata["format"]]
        )
        return (
            reader.schema(schema)
            .load(self.location(name))
            .selectExpr(*[f"`{n}`" for n in schema.names])
        )


def open_store(
    spark: SparkSession,
    output_dir: str | None,
    prefix: str = "",
    file_format: str = "parquet",
) -> Store:
    """Open the store at ``output_dir``, or a new store in the shared scratch directory if it is None."""
    return Store(
        spark,
        new_scratch_path(spark, "store") if output_dir is None else output_dir,
        prefix,
        file_format,
    )


def _collect_season_metrics(
    table: DataFrame, metrics: Mapping[str, Column]
) -> dict[str, dict]:
    aggregations = {"num_rows": count("*"), **metrics}
    metrics_df = table.groupBy("season").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return {
        row["season"]: {name: row[name] for name in aggregations}
        for row in metrics_df.collect()
    }


def _null_safe_filter_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe semi or anti join, preserving column order."""
    right_df = right_df.select(*[col(key).alias(f"_other_{key}") for key in keys])
    return left_df.join(
        right_df, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )


def _find_key_conflicts(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Return the keys present in both inputs, with ``_new`` true if the incoming row sorts strictly first.

    For a small batch, a semi join pre-filters the stored rows. For a large batch it would only add a redundant shuffle.
    """
    candidates_df = (
        _null_safe_filter_join(stored_df, incoming_df, keys, "left_semi")
        if incoming_df.count() <= _SMALL_BATCH_MAX_ROWS
        else stored_df
    )
    combined_df = candidates_df.withColumn("_new", lit(False)).unionByName(
        incoming_df.withColumn("_new", lit(True))
    )
    first_row_is_new = lag("_new").over(
        Window.partitionBy(*keys).orderBy(*order_by, "_new")
    )
    return combined_df.select(*keys, first_row_is_new.alias("_new")).filter(
        "_new IS NOT NULL"
    )


def _build_partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a filter matching the partitions in ``df``, using literals to enable partition pruning.

    It holds one value per partition directory, no more than Spark already holds to list the table.
    """
    return _build_partition_key(partition_by).isin(_list_partitions(df, partition_by))


def _list_partitions(df: DataFrame, partition_by: Sequence[str]) -> list[str]:
    return [
        row[0]
        for row in df.select(*partition_by)
        .distinct()
        .select(_build_partition_key(partition_by))
        .collect()
    ]


def _build_partition_key(partition_by: Sequence[str]) -> Column:
    """Serialize a row's partition values into a single JSON string."""
    return to_json(struct(*partition_by))
