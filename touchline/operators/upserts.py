"""Idempotent upserts of incoming batches into stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, when

from touchline.operators.dedup import descending_order
from touchline.operators.facts import (
    latest_summary_order,
    filter_played,
    filter_valid_entries,
)
from touchline.operators.player_form import form_column
from touchline.operators.snapshots import SNAPSHOT_ORDER, with_upcoming_gameweek
from touchline.schemas import (
    FACT_KEY,
    HISTORY_TYPES,
    MATCH_STATS,
    PLAYER_KEY,
    SNAPSHOT_STATE_COLUMNS,
)
from touchline.sources.payloads import parse_history_entries
from touchline.sources.store import Store

# Batches mostly affect the latest gameweeks, so upsert targets are partitioned by gameweek.
GAMEWEEK_PARTITION_COLUMNS = ["season", "gameweek"]

# Tables with one row per player are partitioned by player bucket, so a batch rewrites only the affected buckets.
PLAYER_BUCKETS = 16
PLAYER_BUCKET_PARTITION_COLUMNS = ["season", "player_bucket"]
_PLAYER_BUCKET = f"pmod(player_id, {PLAYER_BUCKETS}) AS player_bucket"

CORRECTED_COLUMNS = ["season", *HISTORY_TYPES, "history_id", "fetched_at"]

_FIXTURES_PER_BLOCK = 20
_FIXTURE_BLOCKS = 20


def merge_corrections(store: Store, table_name: str, histories: DataFrame) -> None:
    """Upsert the latest played record per player and fixture, applying corrections and ignoring stale rows.

    A correction can move a match to another gameweek, so the table is partitioned by blocks of fixture ids.
    """
    block_sql = (
        f"pmod(fixture div {_FIXTURES_PER_BLOCK}, {_FIXTURE_BLOCKS}) AS fixture_block"
    )
    updates = filter_played(histories).selectExpr(*CORRECTED_COLUMNS, block_sql)
    order_by = descending_order(["fetched_at", "history_id"])
    store.upsert(
        table_name,
        updates,
        ["season", "fixture_block"],
        [*PLAYER_KEY, "fixture"],
        order_by,
    )


def merge_summaries(store: Store, table_name: str, summaries: DataFrame) -> None:
    """Upsert one match per player and gameweek from the latest summary that contains it."""
    store.upsert(
        table_name,
        filter_valid_entries(parse_history_entries(summaries)),
        GAMEWEEK_PARTITION_COLUMNS,
        FACT_KEY,
        latest_summary_order(),
    )


def merge_facts(
    store: Store, table_name: str, facts: DataFrame, one_per_key: bool = False
) -> Column:
    """Upsert facts, keeping the lowest ``history_id`` per key even if it arrives late.

    Returns a predicate matching the affected gameweeks.
    """
    return store.upsert(
        table_name,
        facts,
        GAMEWEEK_PARTITION_COLUMNS,
        FACT_KEY,
        ["history_id"],
        one_per_key,
    )


def merge_gameweek_snapshots(
    store: Store, table_name: str, snapshots: DataFrame, calendar: DataFrame
) -> None:
    """Upsert each player's latest snapshot before each gameweek in ``calendar``."""
    updates = with_upcoming_gameweek(snapshots, calendar)
    updates = updates.select(
        "season",
        "player_id",
        "gameweek",
        "snapshot_id",
        "fetched_at",
        *SNAPSHOT_STATE_COLUMNS,
    )
    store.upsert(
        table_name,
        updates,
        GAMEWEEK_PARTITION_COLUMNS,
        FACT_KEY,
        descending_order(SNAPSHOT_ORDER),
    )


def merge_current_players(store: Store, table_name: str, snapshots: DataFrame) -> None:
    """Upsert each player's latest snapshot, tracking their earliest non-null price in ``first_priced``."""
    sort_key = struct(*SNAPSHOT_ORDER)
    priced_snapshot = when(
        col("now_cost").isNotNull(), struct(*SNAPSHOT_ORDER, "now_cost")
    ).alias("first_priced")

    def aggregate_snapshots(df: DataFrame) -> DataFrame:
        latest = max_by(
            struct("snapshot_id", "fetched_at", *SNAPSHOT_STATE_COLUMNS), sort_key
        ).alias("last")
        per_player = df.groupBy(*PLAYER_KEY).agg(
            latest, F.min("first_priced").alias("first_priced")
        )
        return per_player.selectExpr(
            "season", "player_id", "last.*", "first_priced", _PLAYER_BUCKET
        )

    updates = aggregate_snapshots(
        snapshots.select(
            *PLAYER_KEY, *SNAPSHOT_ORDER, *SNAPSHOT_STATE_COLUMNS, priced_snapshot
        )
    )
    store.merge(
        table_name,
        updates,
        PLAYER_BUCKET_PARTITION_COLUMNS,
        PLAYER_KEY,
        aggregate_snapshots,
    )


def read_current_players(store: Store, table_name: str) -> DataFrame:
    """Read the table maintained by :func:`merge_current_players` and add each player's price change."""
    first_cost = col("first_priced.now_cost")
    cost_columns = {
        "first_cost": first_cost,
        "cost_change": col("now_cost") - first_cost,
    }
    return (
        store.read(table_name)
        .withColumns(cost_columns)
        .drop("first_priced", "player_bucket")
    )


def merge_player_form(
    store: Store, table_name: str, matches: DataFrame, window: int
) -> None:
    """Incrementally update each player's current form from one match per player and gameweek.

    Each row also stores the player's ``gameweeks`` and ``recent`` matches. This state is enough to handle
    late-arriving rows, because a match evicted from the window can never re-enter it.
    """
    match_sql = f"struct(-gameweek AS age, history_id, {', '.join(MATCH_STATS)})"
    dedup_sql = "filter(recent, (m, i) -> i = 0 OR m.age != get(recent, i - 1).age)"
    mean_exprs = [
        f"if(size(recent) = {window}, aggregate(recent.{stat}, 0D, (total, x) -> total + x) / {window}, NULL) "
        f"AS {form_column(stat, window)}"
        for stat in MATCH_STATS
    ]

    def aggregate_form(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*PLAYER_KEY)
            .agg(
                expr("array_distinct(flatten(collect_list(gameweeks))) AS gameweeks"),
                expr("sort_array(flatten(collect_list(recent))) AS recent"),
            )
            .withColumn("recent", expr(f"slice({dedup_sql}, 1, {window})"))
            .selectExpr(
                "season",
                "player_id",
                "bigint(size(gameweeks)) AS num_matches",
                "array_max(gameweeks) AS last_gameweek",
                *mean_exprs,
                "gameweeks",
                "recent",
                _PLAYER_BUCKET,
            )
        )

    updates = matches.selectExpr(
        *PLAYER_KEY,
        "array(gameweek) AS gameweeks",
        f"array({match_sql}) AS recent",
        _PLAYER_BUCKET,
    )
    store.merge(
        table_name, updates, PLAYER_BUCKET_PARTITION_COLUMNS, PLAYER_KEY, aggregate_form
    )


def read_current_player_form(store: Store, table_name: str) -> DataFrame:
    return store.read(table_name).drop("gameweeks", "recent", "player_bucket")
