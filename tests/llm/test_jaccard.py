import random
import re
import string
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    generate_text,
    generate_words,
)
from touchline.llm import crowds, jaccard, shingles
from touchline.llm.components import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text, width):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_similar_pairs(shingle_sets, percent):
    pairs = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    return {
        (a, b)
        for a, b, overlap, total_size in pairs
        if a != b and 100 * overlap >= percent * (total_size - overlap)
    }


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randint(0, 2)] = generate_words(
            rng.getrandbits(30), rng.randint(0, 2)
        )
    return edited


@pytest.fixture(scope="module")
def families():
    """Generate near-duplicate clusters with similarities around the thresholds and a passage many documents share."""
    rng, texts = random.Random(7), []
    for seed in range(25):
        cluster = [
            generate_words(seed, rng.choice([2, 8, 30, 80, 200]))
            + generate_words(99, rng.choice([0, 0, 40]))
        ]
        for _ in range(rng.choice([1, 5, 40])):
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 3))
            )
        texts += map(" ".join, cluster)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        generate_text(50, 60_000),
        generate_text(50, 55_000),
    ]
    records = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    return [
        *records,
        *records[:9],
        (None, texts[0]),
        (None, None),
        (records[0][0], texts[100]),
    ]


@pytest.mark.parametrize("width", [1, 4])
def test_hashed_shingles_match_reference_shingles(width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A b\tc",
        "c b a",
        "a b c d",
        "a b c d a b c d e",
        "ab c d",
        "a a a a a a",
    ]
    hashes, offsets = shingles.compute_shingle_sets(
        pa.array(["skipped text", *texts])[1:], width
    )
    hashed_sets = [set(hashes[start:end].tolist()) for start, end in pairwise(offsets)]
    reference_sets = [reference_shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, reference_sets))
    assert [len(x & y) for x, y in combinations(hashed_sets, 2)] == [
        len(x & y) for x, y in combinations(reference_sets, 2)
    ]


@pytest.mark.parametrize(
    "width, percent, short_list", [(4, 85, 4), (5, 80, 1000), (2, 70, 0)]
)
def test_groups_and_pairs_match_brute_force(
    table, families, monkeypatch, width, percent, short_list
):
    monkeypatch.setattr(jaccard, "SHORT_LIST", short_list)
    monkeypatch.setattr(crowds, "DOCUMENTS_PER_BLOCK", 5)
    monkeypatch.setattr(shingles, "HOT_SHINGLES", 150)
    documents = (
        table(DOCUMENTS_SCHEMA, families)
        .selectExpr("*", "1 AS shingle", "'mine' AS component_id")
        .repartition(3)
    )
    join = jaccard.JaccardJoin(documents, width, percent)

    shingle_sets = [
        (doc_id, frozenset(reference_shingles(text, width)))
        for doc_id, text in families
    ]
    valid_sets = sorted(
        (
            (doc_id, shingle_set)
            for doc_id, shingle_set in shingle_sets
            if shingle_set and doc_id is not None
        ),
        key=lambda row: row[0],
    )
    component_ids = reference_components(reference_similar_pairs(valid_sets, percent))
    expected = [
        (doc_id, len(shingle_set), component_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in shingle_sets
    ]
    assert collect_sorted_rows(join.groups()) == collect_sorted_rows(
        table("doc_id bigint, n bigint, first bigint", expected)
    )

    class_ids = {shingle_set: doc_id for doc_id, shingle_set in reversed(valid_sets)}
    assert collect_sorted_rows(join.classes()) == sorted(
        (doc_id, class_ids[shingle_set]) for doc_id, shingle_set in valid_sets
    )
    representatives = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in valid_sets
        if class_ids[shingle_set] == doc_id
    ]
    assert collect_sorted_rows(join.pairs()) == sorted(
        reference_similar_pairs(representatives, percent)
    )


def test_similarity_threshold_is_inclusive(table):
    records = [
        (1, generate_text(1, 23)),
        (2, generate_text(1, 20)),
        (3, generate_text(2, 24)),
        (4, generate_text(2, 20)),
    ]
    assert collect_sorted_rows(
        jaccard.JaccardJoin(table(DOCUMENTS_SCHEMA, records), 4, 85).groups()
    ) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 21, 3),
        (4, 17, 4),
    ]


def test_prefix_extension_stops_before_frequent_shingle(table):
    frequencies = {1: [2.0] * 200, 2: [2.0] * 43 + [1e4] * 157, 3: [2.0] + [1e4] * 159}
    records = [
        (doc_id, 200, list(range(len(freqs))), freqs)
        for doc_id, freqs in frequencies.items()
    ]
    schema = "doc_id bigint, n_shingles bigint, shingles array<bigint>, frequencies array<float>"
    assert collect_sorted_rows(
        jaccard.with_prefix(table(schema, records), 80), "doc_id", "matches", "prefix"
    ) == [
        (1, 8, 48),
        (2, 3, 43),
        (3, 1, 1),
    ]


def test_large_cluster_scales_linearly_without_bucket_skew(table, monkeypatch):
    rng = random.Random(1)
    base_words = generate_words(1, 150)
    candidate_counts = []
    near_duplicates = [
        " ".join(apply_random_edits(rng, base_words, i % 3)) for i in range(1500)
    ]
    documents = table(
        DOCUMENTS_SCHEMA, list(enumerate(near_duplicates + ["all the same"] * 50_000))
    )
    original_verify = jaccard._verified_links

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified_links", count_and_verify)
    groups = jaccard.JaccardJoin(documents).groups()
    assert collect_sorted_rows(groups.groupBy("component_id").count()) == [
        (0, 1500),
        (1500, 50_000),
    ]
    assert sum(candidate_counts) < 50 * len(near_duplicates)
    bucketed = shingles.ShingledCorpus(documents, 5)._scatter()
    bucket_sizes = [
        size
        for _, size in collect_sorted_rows(
            bucketed.groupBy("bucket").agg(F.sum(F.size("shingle")))
        )
    ]
    assert max(bucket_sizes) < 1.3 * min(bucket_sizes)


def test_deduplication_keeps_one_document_per_cluster(table):
    text = generate_text(1, 100)
    expected_rows = [
        (None, text),
        (1, text),
        (4, None),
        (5, ""),
        (6, ""),
        (7, generate_text(2, 100)),
    ]
    duplicate_rows = [(1, text), (2, text.upper()), (3, text + " more")]
    documents = table(DOCUMENTS_SCHEMA, expected_rows + duplicate_rows).selectExpr(
        "1 AS count", "*", "2 AS component_id"
    )
    deduplicated = jaccard.deduplicate_by_similarity(documents)
    assert (
        deduplicated.columns == documents.columns
        and collect_sorted_rows(deduplicated, "doc_id", "text") == expected_rows
    )


def test_deduplication_handles_empty_input(table):
    assert jaccard.deduplicate_by_similarity(table(DOCUMENTS_SCHEMA, [])).isEmpty()


def test_connected_components_on_long_chains_and_stars(table):
    nodes = random.Random(2).sample(range(100), 100)
    edges = [
        *pairwise(nodes),
        *pairwise(range(200, 240)),
        *((399, leaf) for leaf in range(300, 350)),
    ]
    components = connected_components(
        table("a bigint, b bigint", [*edges, *edges[:5], (500, 500), (501, None)])
    )
    assert dict(collect_sorted_rows(components)) == {
        node: root for node, root in reference_components(edges).items() if node != root
    }
