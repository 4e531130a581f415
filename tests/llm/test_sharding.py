import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, collect_list, sort_array

from tests.comparison import collect_sorted_rows
from touchline.llm import sharding
from touchline.llm.sharding import assign_shards, largest_differencing, write_shards

ITEMS_SCHEMA = "doc_id bigint, group string, size bigint"


def partition_sums(sizes, num_parts):
    sums = Counter()
    for size, part in zip(sizes, largest_differencing(sizes, num_parts), strict=True):
        sums[part] += size
    return [sums[part] for part in range(num_parts)]


def reference_largest_differencing(sizes, num_parts):
    partitions = [
        (index, [size] + [0] * (num_parts - 1)) for index, size in enumerate(sizes)
    ]
    while len(partitions) > 1:
        (index, first), (_, second), *partitions = sorted(
            partitions, key=lambda p: (p[1][-1] - p[1][0], p[0])
        )
        partitions.append(
            (index, sorted(map(sum, zip(first, reversed(second))), reverse=True))
        )
    return partitions[0][1]


def assign_item_shards(items, num_shards):
    return assign_shards(items, num_shards, col("group"), col("size"))


def test_differencing_outperforms_longest_first_on_textbook_case():
    assert partition_sums([8, 7, 6, 5, 4], 2) == [16, 14]
    assert largest_differencing([], 3) == []


@pytest.mark.parametrize("parts", [1, 2, 3, 7])
def test_differencing_matches_reference_implementation(parts):
    rng = random.Random(parts)
    for count in range(1, 60):
        sizes = [rng.choice([0, 5, 5, rng.randint(1, 1000)]) for _ in range(count)]
        assert partition_sums(sizes, parts) == reference_largest_differencing(
            sizes, parts
        )


@pytest.mark.parametrize(
    "copies", [500, 3000], ids=["most_of_a_shard", "more_than_a_shard"]
)
def test_shards_are_balanced_without_splitting_skewed_groups(
    table, uncoalesced, monkeypatch, copies
):
    monkeypatch.setattr(sharding, "PARCELS_PER_SHARD", 32)
    rng = random.Random(1)
    records = [(n, f"text {n // 2}", rng.randint(1, 199)) for n in range(4000)]
    records += [(-n, "copied", 100) for n in range(1, copies + 1)]
    sharded = assign_item_shards(table(ITEMS_SCHEMA, records), 6).toPandas()

    assert sorted(sharded["doc_id"]) == sorted(record[0] for record in records)
    assert sharded.groupby("group")["shard"].nunique().max() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded.groupby("shard")["slot"]
    )
    shard_sizes = [
        size for size in sharded.groupby("shard")["size"].sum() if size != 100 * copies
    ]
    assert len(shard_sizes) == (6 if copies == 500 else 5) and max(
        shard_sizes
    ) < 1.002 * min(shard_sizes)


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(table, tmp_path):
    records = [
        (None, None, None),
        (None, None, None),
        (1, None, -5),
        (2, "", 9),
        (2, "", 9),
        (3, "x" * 10**6, 18),
    ]
    items = table(ITEMS_SCHEMA, records).selectExpr(
        "*", "'old' AS shard", "7 AS row", "8 AS `a.key`"
    )
    sharded = assign_item_shards(items, 4)
    assert sharded.columns == [
        "doc_id",
        "group",
        "size",
        "row",
        "a.key",
        "shard",
        "slot",
    ]
    assert collect_sorted_rows(sharded.drop("shard", "slot")) == collect_sorted_rows(
        items.drop("shard")
    )
    assert collect_sorted_rows(
        sharded.groupBy("shard").agg(sort_array(collect_list("slot"))).drop("shard")
    ) == [
        ([0],),
        ([0, 1],),
        ([0, 1, 2],),
    ]
    assert collect_sorted_rows(
        assign_item_shards(items.repartition(5), 4)
    ) == collect_sorted_rows(sharded)

    write_shards(sharded, f"{tmp_path}/shards")
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_empty_input_returns_no_rows(table):
    assert assign_item_shards(table(ITEMS_SCHEMA, []), 3).isEmpty()
