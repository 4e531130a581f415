"""Size-balanced sharding that keeps groups of rows together, using Karmarkar-Karp differencing.

Spark aggregates any number of groups into a bounded number of buckets (the ``parcel`` column). Each heavy group
gets its own bucket, and the rest are hashed into buckets of increasing size. Differencing then assigns buckets to
shards. It handles the largest first, leaving the small ones to even out the remaining imbalance.
"""

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from touchline.sources.tables import create_literal_df

PARCELS_PER_SHARD = 256
SLICES_PER_SHARD = 1024


def largest_differencing(sizes: Sequence[int], num_parts: int) -> list[int]:
    """Split items into balanced parts and return each item's part index, where part 0 is the largest.

    Each item starts as its own partial solution. The two solutions with the greatest difference between their
    largest and smallest parts are merged, pairing largest with smallest, until one remains. Ties are broken by
    input position. Empty parts are not stored.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, position, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        merged = first[: num_parts - len(second)] + second[: num_parts - len(first)]
        for (size, items), (other_size, other_items) in zip(
            first[num_parts - len(second) :], reversed(second)
        ):
            longer, shorter = (
                (items, other_items)
                if len(items) >= len(other_items)
                else (other_items, items)
            )
            longer.extend(shorter)
            merged.append((size + other_size, longer))
        merged.sort(key=lambda part: -part[0])
        min_size = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_size - merged[0][0], position, merged))

    part_by_item = {
        item: part
        for *_, solution in heap
        for part, (_, items) in enumerate(solution)
        for item in items
    }
    return [part_by_item[item] for item in range(len(sizes))]


def _hash_bucket(num_buckets: int) -> Column:
    """Return the bucket for a non-heavy group. Bucket ``p`` receives a share proportional to ``2p + 1``."""
    return floor(sqrt(pmod("group", lit(num_buckets * num_buckets))))


def _assign_buckets_to_shards(
    rows: DataFrame, num_shards: int, num_buckets: int
) -> DataFrame:
    """Assign a ``shard`` to each heavy group and hash bucket. There are at most ``num_buckets`` of each."""
    total_size = rows.agg(F.sum("size")).first()[0] or 0
    is_heavy = col("size") > total_size // num_buckets
    buckets = sorted(
        rows.groupBy("group")
        .agg(F.sum("size").alias("size"))
        .groupBy(
            is_heavy.alias("heavy"),
            when(is_heavy, col("group"))
            .otherwise(_hash_bucket(num_buckets))
            .alias("parcel"),
        )
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    assignments = zip(
        buckets, largest_differencing([bucket.size for bucket in buckets], num_shards)
    )
    records = (
        {"heavy": bucket.heavy, "parcel": bucket.parcel, "shard": shard}
        for bucket, shard in assignments
    )
    return create_literal_df(
        rows.sparkSession, records, "heavy boolean, parcel long, shard int"
    )


def assign_shards(
    rows: DataFrame, num_shards: int, group: Column, size: Column, key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows with the same ``group`` share a shard, and shards are balanced by total ``size``. A group larger than the
    average shard gets its own, and the other groups share the rest. Slots are ordered pseudorandomly by ``key``
    and numbered per slice, so no task processes a whole shard or group. The result depends only on the input rows.
    The input is scanned several times, so pass a materialized table.

    Null groups form one group, and null or negative sizes count as 0. Duplicate rows and null keys each get a slot.
    All columns are preserved, but an existing ``shard`` or ``slot`` is overwritten. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    num_buckets = PARCELS_PER_SHARD * num_shards
    data_columns = rows.drop("shard", "slot").columns
    sized_rows = rows.select(
        struct(*(rows[f"`{name}`"] for name in data_columns)).alias("row"),
        col(key).alias("key"),
        xxhash64(group).alias("group"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    bucket_shards = _assign_buckets_to_shards(sized_rows, num_shards, num_buckets)
    heavy_group_shards = bucket_shards.filter("heavy").selectExpr(
        "parcel AS group", "shard AS own_shard"
    )
    sharded_rows = (
        sized_rows.withColumn("parcel", _hash_bucket(num_buckets))
        .join(broadcast(heavy_group_shards), "group", "left")
        .join(broadcast(bucket_shards.filter("NOT heavy")), "parcel", "left")
        .withColumn("shard", coalesce("own_shard", "shard"))
        .withColumn("slice", pmod(xxhash64("key", "group"), lit(SLICES_PER_SHARD)))
    )

    slice_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - col("count")
    first_slots = (
        sharded_rows.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", slice_offset.alias("first_slot"))
    )
    index_in_slice = (
        row_number().over(
            Window.partitionBy("shard", "slice").orderBy("key", "group", "size")
        )
        - 1
    )
    return sharded_rows.join(broadcast(first_slots), ["shard", "slice"]).select(
        "row.*", "shard", (col("first_slot") + index_in_slice).alias("slot")
    )


def write_shards(sharded_rows: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order yields slot order."""
    sorted_rows = sharded_rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)
