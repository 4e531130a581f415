"""Test the corpus pipeline on a synthetic corpus containing a fictitious email address."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import collect_sorted_rows
from tests.llm.prose import generate_text, generate_words
from touchline.llm.feistel import FeistelPermutation
from touchline.llm.jobs import get_pseudonym_secret
from touchline.llm.pseudonyms import rewrite

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text(-1000, 20)


def make_document_rows(texts):
    return [
        (doc_id, text, "en", "crawl", text and len(text) or None)
        for doc_id, text in texts
    ]


@pytest.fixture
def folder(table, tmp_path):
    labels = [(doc_id, 1) for doc_id in range(400)] + [(500, 0)]
    table("doc_id bigint, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table("item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, table, folder, word_bpe):
    clean = {doc_id: generate_text(doc_id, 40) for doc_id in range(450)} | {
        450: f"{generate_text(450, 30_000)} ann@example.org"
    }
    # Document 501 fails the quality filter, so its near-duplicate 502 must be retained.
    low_quality = {
        500: " | ".join(generate_words(500, 40)),
        501: generate_text(501, 60) + " " + "#" * 900,
        503: None,
        504: "",
    }
    clean[502] = generate_text(501, 60)
    dropped = {
        600: clean[1],
        601: clean[2] + " more",
        602: f"{generate_text(602, 40)} {BENCHMARK_ITEM}",
    }
    records = make_document_rows(
        [*(clean | low_quality | dropped).items(), (3, clean[3])]
    )
    table(DOCUMENTS_SCHEMA, records).write.parquet(f"{folder}/documents.parquet")

    ids_by_doc = {}
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run_pipeline(spark, folder), "doc_id", "start", "ids"
    ):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    clean[450] = rewrite(clean[450], FeistelPermutation(get_pseudonym_secret(spark)))[0]
    tokenizer = Tokenizer.from_file(word_bpe)
    assert "ann@example.org" not in clean[450]
    assert ids_by_doc == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for n, text in clean.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, table, folder, name, stage
):
    records = [
        (None,) * 5,
        *make_document_rows(
            [(1, None), (2, ""), (3, generate_text(3, 20)), (3, generate_text(3, 20))]
        ),
    ]
    colliding_columns = [
        f"0 AS {column}"
        for column in "kept stratum text_hash component_id count spans ids".split()
    ]
    docs = table(DOCUMENTS_SCHEMA, records).selectExpr("*", *colliding_columns)
    result = stage(spark, docs, folder)
    expected_ids = {"quality_rules": [3, 3], "near_copies": [None, 1, 2, 3]}.get(
        name, [None, 1, 2, 3, 3]
    )
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")
    ] == expected_ids
    assert name == "packing" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), folder).isEmpty()
