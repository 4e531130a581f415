import random
import re
from collections import Counter
from itertools import accumulate
from math import comb

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm.prose import EDGE_CASE_TEXTS, generate_text, generate_words
from touchline.llm import quality

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"
SYMBOL_RULE = {"symbols": quality.RULES["symbols"]}


def reference_quality_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_counts_match_brute_force(table):
    rng = random.Random(3)
    fragments = [
        "a",
        "a",
        "ab",
        "b",
        "A",
        "#>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=length)) for length in range(0, 900, 6)),
    ]
    texts += [
        " ".join(
            generate_words(1, 5)
            + generate_words(2, filler_length)
            + generate_words(1, 5)
        )
        for filler_length in (39, 40)
    ]
    texts += [
        "a " * 5,
        "a " * 6,
        generate_text(5, 9),
        generate_text(5, 10),
        generate_text(4, 100_000) + " " + generate_text(4, 7),
        "la " * 100_000,
    ]
    documents = table(
        DOCUMENTS_SCHEMA, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    metrics = quality.compute_quality_metrics(
        documents.selectExpr("*", "'mine' AS n_words", "1 AS stratum")
    )
    assert collect_sorted_rows(
        metrics, "doc_id", *quality.COUNT_COLUMNS[:5], "base_failed"
    ) == [
        (doc_id, *reference_quality_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Exchange|Python|Arrow", physical_plan(metrics))


def test_allowed_rejections_match_exact_binomial(table):
    def reference_allowed_rejections(num_trials):
        total_outcomes = 20**num_trials
        outcome_counts = (
            comb(num_trials, k) * 19 ** (num_trials - k)
            for k in range(num_trials // 19 + 1)
        )
        return (
            sum(100 * tail <= total_outcomes for tail in accumulate(outcome_counts)) - 1
        )

    sample_sizes = [0, 1, 89, 90, 500, 20_000]
    trials = table("n bigint", [(n,) for n in sample_sizes])
    actual = collect_sorted_rows(
        trials.select("n", quality.allowed_rejections(col("n"), 0.05, lit(0.01)))
    )
    assert actual == [(n, reference_allowed_rejections(n)) for n in sample_sizes]
    assert actual[2:4] == [(89, -1), (90, 0)]


def test_true_risk_is_bounded_in_every_stratum(spark):
    # Good documents have a symbol ratio uniform on 0.001-0.5. Bad ones overlap that range, which favors overly strict cutoffs.
    metrics = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "nullif(id div 2 % 20, 0) AS stratum",
        "1 + pmod(xxhash64(id), 500) AS draw",
        "if(id % 2 = 1, draw, 300 + draw div 2) AS n_symbols",
        "1000L AS word_chars",
        "false AS base_failed",
    )
    labels = spark.range(60_000).selectExpr("id AS doc_id", "id % 2 AS quality")
    cutoffs = quality.calibrate_cutoffs(metrics, labels, risk=0.1, rules=SYMBOL_RULE)
    risks = [
        (500 - cutoff) / 500 for (cutoff,) in collect_sorted_rows(cutoffs, "cutoff")
    ]
    assert len(risks) == 20 and 0.05 < min(risks) and max(risks) <= 0.1

    false_rejections = quality.apply_quality_rules(
        metrics, cutoffs, SYMBOL_RULE
    ).filter("NOT kept AND doc_id % 2 = 1")
    assert collect_sorted_rows(
        false_rejections.groupBy("stratum").count()
    ) == collect_sorted_rows(cutoffs, "stratum", "good_rejected")


def test_calibrated_rules_apply_only_to_strata_with_enough_labels(table):
    def generate_bad_text(seed):
        return [" | ".join(generate_words(seed, 30)), generate_text(seed, 30).upper()][
            seed % 2
        ]

    good = [(n, generate_text(n, 30) + " & Co" * (n % 2), "en") for n in range(600)]
    bad = [(n, generate_bad_text(n), "en") for n in range(600, 660)]
    uncalibrated = [
        (700, generate_bad_text(0), "xx"),
        (701, generate_text(0, 30), "xx"),
        (702, generate_bad_text(0), None),
    ]
    edge_cases = [
        (None, generate_text(1, 30), "en"),
        (800, generate_text(2, 30), "en"),
        (800, generate_text(2, 30), "en"),
    ]
    rejected = [
        (None, generate_bad_text(1), "en"),
        (800, generate_bad_text(2), "en"),
        (801, None, "en"),
        (802, "", None),
        (700, generate_bad_text(0), "en"),
    ]
    documents = table(
        DOCUMENTS_SCHEMA, good + bad + uncalibrated + edge_cases + rejected
    ).selectExpr("*", "1 AS kept", "2 AS text_hash")
    labels = (
        [(n, 1) for n in range(400)]
        + [(n, 0) for n in range(600, 630)]
        + [(701, 1), (1, 0), (2, None), (None, 0)]
    )

    filtered = quality.filter_by_quality(documents, table(LABELS_SCHEMA, labels))
    assert filtered.columns == documents.columns
    assert collect_sorted_rows(
        filtered, "doc_id", "text", "lang"
    ) == collect_sorted_rows(table(DOCUMENTS_SCHEMA, good + uncalibrated + edge_cases))


@pytest.mark.parametrize(
    "records",
    [[], [(1, "# " + generate_text(1, 9), "en"), (2, "short", "en")]],
    ids=["no_rows", "rows"],
)
def test_only_base_rule_applies_without_labels(table, records):
    verdicts = quality.assess_quality(
        table(DOCUMENTS_SCHEMA, records), table(LABELS_SCHEMA, [])
    )
    assert (
        collect_sorted_rows(verdicts, "doc_id", "kept")
        == [(1, True), (2, False)][: len(records)]
    )
