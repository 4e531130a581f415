"""Skew-tolerant ordered operations on groups that may be too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    size,
    spark_partition_id,
    struct,
    when,
)

from touchline.operators.dedup import keep_latest
from touchline.scratch import materialize

# Keys with more rows than this threshold are split across tasks.
HOT_KEY_ROWS = 10_000


def find_hot_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys with more than ``max_rows`` rows, along with their ``count``."""
    return materialize(df.groupBy(*keys).count().filter(col("count") > max_rows))


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], time_col: str, max_rows: int
) -> DataFrame:
    """Add ``_slice``, which increases with ``time_col`` within a hot key and is 0 for all other keys.

    Hot keys are range-partitioned into slices of similar row count, regardless of their time distribution. The
    slice count scales with the square root of the row count, so neither slice size nor slice count grows linearly.
    """
    hot_keys = find_hot_keys(df, keys, max_rows)
    num_hot_rows = hot_keys.agg(F.sum("count")).first()[0]
    if not num_hot_rows:
        return df.withColumn("_slice", lit(0))
    num_slices = math.isqrt(16 * num_hot_rows // max(max_rows, 16)) + 1
    partitioned = df.join(hot_keys, keys, "left_semi").repartitionByRange(
        num_slices, *keys, time_col
    )
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    return (
        df.join(hot_keys, keys, "left_anti")
        .withColumn("_slice", lit(0))
        .unionByName(sliced)
    )


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key. ``order_by`` must have no ties and keys must not be null.

    Range partitioning splits the ordered rows into even slices. Each slice is numbered independently and
    offset by the row count of the preceding slices.
    """
    sliced = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_keys = [*keys, "_slice"]
    rows_before = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - col("count")
    offsets = materialize(
        sliced.groupBy(*slice_keys)
        .count()
        .select(*slice_keys, rows_before.alias("_before"))
    )
    rank = col("_before") + row_number().over(
        Window.partitionBy(*slice_keys).orderBy(*order_by)
    )
    return sliced.join(offsets, slice_keys).select(*df.columns, rank.alias(output_col))


def as_of_join(
    probes: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    state_order_by: Sequence[str],
    output_col: str,
    max_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join each probe row to its key's latest state at or before ``probe_time_col``, as the struct ``output_col``.

    ``state_order_by`` is the state time column followed by any tie-breakers. The struct is null if no state
    matches or the probe time is null. Both sides are unioned, sorted per key and forward-filled, which avoids
    a range join. Each key must have few probes but may have any number of states.
    """
    time_col, *tie_breakers = state_order_by
    states = _prune_hot_key_states(
        probes, states, keys, probe_time_col, state_order_by, max_rows
    )
    state = struct(*[column for column in states.columns if column not in keys])
    timeline = probes.withColumn("_time", col(probe_time_col)).unionByName(
        states.filter(col(time_col).isNotNull()).select(
            *keys, col(time_col).alias("_time"), state.alias("_state")
        ),
        allowMissingColumns=True,
    )
    is_probe = col("_state").isNull()
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(
            asc_nulls_first("_time"),
            is_probe,
            *[col("_state")[column] for column in tie_breakers],
        )
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        output_col, last("_state", ignorenulls=True).over(cumulative_window)
    )
    return forward_filled.filter(is_probe).select(*probes.columns, output_col)


def _prune_hot_key_states(
    probes: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    state_order_by: Sequence[str],
    max_rows: int,
) -> DataFrame:
    """For hot keys, keep only the latest state between consecutive probes, since earlier ones can never match."""
    time_col = state_order_by[0]
    hot_keys = find_hot_keys(states, keys, max_rows)
    if hot_keys.isEmpty():
        return states
    probe_times = (
        probes.join(hot_keys, keys, "left_semi")
        .groupBy(*keys)
        .agg(collect_set(probe_time_col).alias("_times"))
    )
    interval_index = size(
        F.filter("_times", lambda probe_time: probe_time < col(time_col))
    )
    bucketed_states = states.join(materialize(probe_times), keys).select(
        *states.columns, interval_index.alias("_gap")
    )
    latest_states = keep_latest(bucketed_states, [*keys, "_gap"], state_order_by).drop(
        "_gap"
    )
    return states.join(hot_keys, keys, "left_anti").unionByName(latest_states)


def build_validity_periods(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
    max_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Collapse consecutive readings with equal ``state_cols`` (null-safe) into SCD Type 2 validity periods.

    ``order_by`` is the time column followed by tie-breakers; only the last reading per timestamp is used.
    Returns the keys, ``version_no``, ``valid_from``, the exclusive ``valid_to``, the state columns and
    ``num_readings``. Runs are detected within each slice from :func:`slice_hot_keys`, then merged across
    slices using a single summary row per slice.
    """
    time_col = order_by[0]
    slice_keys = [*keys, "_slice"]
    latest = keep_latest(
        df.select(*keys, *order_by, *state_cols), [*keys, time_col], order_by
    )
    states = materialize(
        latest.select(
            *keys, col(time_col).alias("valid_from"), struct(*state_cols).alias("state")
        )
    )
    readings = slice_hot_keys(states, keys, "valid_from", max_rows)
    runs = materialize(_runs_per_slice(readings, slice_keys))
    next_start = coalesce(
        _apply_slice_offset(col("next_start")), col("start_after_slice")
    )
    return (
        runs.join(_slice_boundaries(runs, keys), slice_keys)
        .filter("run_no > carried_over")
        .select(
            *keys,
            expr("versions_before + run_no - carried_over").alias("version_no"),
            col("start.valid_from"),
            next_start["valid_from"].alias("valid_to"),
            "state.*",
            (
                coalesce(next_start["row_no"], "end_row_no")
                - expr("rows_before + start.row_no")
            ).alias("num_readings"),
        )
    )


def _runs_per_slice(readings: DataFrame, slice_keys: Sequence[str]) -> DataFrame:
    """Return one row per run of equal states within a slice, with its start and the start of the next run."""
    time_window = Window.partitionBy(*slice_keys).orderBy("valid_from")
    flagged = readings.select(
        *slice_keys,
        "state",
        struct(
            "valid_from", row_number().over(time_window).cast("bigint").alias("row_no")
        ).alias("start"),
        count("*")
        .over(
            time_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("size"),
        lag("state").over(time_window).eqNullSafe(col("state")).alias("unchanged"),
        "valid_from",
    )
    return flagged.filter("NOT unchanged").select(
        *slice_keys,
        "state",
        "start",
        "size",
        row_number().over(time_window).alias("run_no"),
        lead("start").over(time_window).alias("next_start"),
    )


def _slice_boundaries(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each slice's offsets, whether it continues the previous slice's run, and the next run start after it."""
    slice_keys = [*keys, "_slice"]
    is_first_run = col("run_no") == 1
    is_last_run = col("next_start").isNull()
    boundary_runs = runs.filter(is_first_run | is_last_run).groupBy(*slice_keys)
    slices = boundary_runs.agg(
        F.max("size").alias("size"),
        F.max("run_no").alias("num_runs"),
        F.max(when(is_first_run, struct("state", "start", "next_start"))).alias(
            "opening"
        ),
        F.max(when(is_last_run, col("state"))).alias("closing_state"),
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        lag("closing_state").over(slice_window).eqNullSafe(col("opening.state"))
    )
    slices = slices.withColumns(
        {
            "carried_over": is_continuation.cast("int"),
            "rows_before": F.sum("size").over(slice_window) - col("size"),
        }
    )
    num_versions = col("num_runs") - col("carried_over")
    first_new_start = _apply_slice_offset(
        expr("if(carried_over = 1, opening.next_start, opening.start)")
    )
    return slices.select(
        *slice_keys,
        "carried_over",
        "rows_before",
        (F.sum(num_versions).over(slice_window) - num_versions).alias(
            "versions_before"
        ),
        last(first_new_start, ignorenulls=True)
        .over(following_window)
        .alias("start_after_slice"),
        (F.sum("size").over(Window.partitionBy(*keys)) + 1).alias("end_row_no"),
    )


def _apply_slice_offset(start: Column) -> Column:
    """Convert the row number in ``start`` from slice-relative to key-relative."""
    row_no = (start["row_no"] + col("rows_before")).alias("row_no")
    return when(
        start.isNotNull(), struct(start["valid_from"].alias("valid_from"), row_no)
    )
