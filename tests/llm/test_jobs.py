"""Test the text jobs on the sample tables, using DuckDB or the tokenizer as the reference."""

import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_matches_sql, collect_sorted_rows
from touchline.llm import chat, jobs, jobs_sql


def column(data_dir, table_name, key_col, value_col):
    columns = (
        pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(key_col).to_pydict()
    )
    return dict(zip(columns[key_col], columns[value_col]))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(small_league):
    return column(small_league, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "job, statement, unstated",
    [
        (
            jobs.url_verdicts,
            jobs_sql.URL_PARTS_AND_RULES,
            ["verdict", "template", "purity"],
        ),
        (jobs.quality_verdicts, jobs_sql.BASE_QUALITY_COUNTS, ["kept"]),
        (jobs.near_copy_groups, jobs_sql.NEAR_DUPLICATE_GROUPS, []),
        (
            jobs.shard_layout,
            jobs_sql.DOCUMENT_SIZES,
            ["text_crc32", "law", "shard", "slot", "grown_shard"],
        ),
    ],
    ids=["urls", "quality", "near_copies", "shards"],
)
def test_job_matches_sql(spark, league, job, statement, unstated):
    assert_matches_sql(job(spark, league).drop(*unstated), statement, league)


def test_packed_pieces_match_tokenizer_ids(spark, small_league, texts, word_bpe):
    tokenizer = Tokenizer.from_file(word_bpe)
    ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    pieces = collect_sorted_rows(
        jobs.packing_layout(spark, small_league),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    assert sum(piece[2] for piece in pieces) == sum(map(len, ids.values()))
    assert all(
        crc == checksum(ids[doc_id][start : start + length])
        for doc_id, start, length, crc in pieces
    )


def test_token_files_match_tokenizer_ids(spark, small_league, texts, byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for text in texts.values()
    ]
    expected = zip(
        texts, [0, *accumulate(map(len, ids))], map(len, ids), map(checksum, ids)
    )
    assert collect_sorted_rows(jobs.token_corpus(spark, small_league)) == list(expected)


def test_benchmark_leaks_include_all_verbatim_matches(spark, small_league, texts):
    items = column(small_league, "benchmark", "item_id", "text")
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    detected = collect_sorted_rows(
        jobs.benchmark_leaks(spark, small_league).selectExpr(
            "doc_id", "explode(item_ids)"
        )
    )
    assert verbatim and verbatim <= set(detected) and len(detected) <= len(verbatim) + 1


def test_pii_is_replaced_and_other_texts_are_unchanged(spark, small_league, texts):
    pii_pattern = re.compile(r"\S+@[\w.]+|\(\d+\) \d+-\d+|(?:\d+\.){3}\d+|[0-9a-f]{40}")
    for doc_id, text, n_replaced in collect_sorted_rows(
        jobs.pseudonymized_documents(spark, small_league).drop("spans")
    ):
        assert not any(value in text for value in pii_pattern.findall(texts[doc_id]))
        assert (text == texts[doc_id]) == (n_replaced == 0) and len(text) == len(
            texts[doc_id]
        )


def test_extracted_page_text_matches_article_content(spark, league):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    pages = column(league, "pages", "page_id", "html")
    assert collect_sorted_rows(jobs.page_texts(spark, league), "page_id", "text") == [
        (page_id, extract_article(page)) for page_id, page in pages.items()
    ]


def test_chat_windows_cover_all_turns(spark, small_league):
    windows = collect_sorted_rows(
        jobs.chat_windows(spark, small_league),
        "conv_id",
        "segment",
        "number",
        "n_repeated",
        "text",
    )
    turns = collect_sorted_rows(
        spark.read.parquet(f"{small_league}/conversations.parquet"),
        "conv_id",
        "turn",
        "role",
        "text",
    )
    new_turns = [
        turn
        for *_, n_repeated, text in windows
        for turn in chat.parse_turns(text)[n_repeated:]
    ]
    assert new_turns == [turn[2:] for turn in turns]
