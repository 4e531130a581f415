"""Text processing jobs that apply each operator to a full input table with its production settings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, size, xxhash64

from touchline.llm import (
    chat,
    decontamination,
    html_text,
    jaccard,
    packing,
    pseudonyms,
    quality,
    sharding,
    token_files,
    urls,
)
from touchline.llm.tokens import get_tokenizer_path
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.tables import InputTables

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 0
CHAT_TOKENIZER = "byte_bpe_50k.json"
ROW_OVERHEAD_BYTES = 8
SECRET_SETTING = "spark.touchline.pseudonyms.secret"


def get_pseudonym_secret(spark: SparkSession) -> bytes:
    """Read the secret from the session config, falling back to a public default for reproducible trial runs."""
    if secret := spark.conf.get(SECRET_SETTING, None):
        return secret.encode()
    logging.getLogger(__name__).warning(
        "%s is not set, so anybody can reverse these pseudonyms", SECRET_SETTING
    )
    return b"for trial runs only"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to the content of pages with the same path template."""
    pages = InputTables(spark, data_dir).raw("pages")
    return urls.classify_urls(pages, urls.label_by_content(col("html")), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing exact or near matches of benchmark items, and list the matched items."""
    inputs = InputTables(spark, data_dir)
    leaks = decontamination.find_leaks(
        inputs.text("documents"), inputs.raw("benchmark")
    )
    return decontamination.flag_documents(inputs.raw("documents"), leaks)


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into 4096-token sequences and return each piece with its token ids and their checksum."""
    pieces = packing.pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "ids",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 4096-token sequences."""
    return packed_pieces(InputTables(spark, data_dir).raw("documents")).drop("ids")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and return the text with its replacement spans."""
    documents = InputTables(spark, data_dir).text("documents").select("doc_id", "text")
    pseudonymized = pseudonyms.pseudonymize(documents, get_pseudonym_secret(spark))
    return pseudonymized.select(
        "doc_id", "text", size("spans").cast("long").alias("n_replaced"), "spans"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = InputTables(spark, data_dir).text("pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn(
        "n_chars", length("text").cast("long")
    )


def training_windows(turns: DataFrame) -> DataFrame:
    """Format the conversations in ``turns`` as 2048-token windows with loss masks."""
    return chat.format_conversations(turns, get_tokenizer_path(CHAT_TOKENIZER))


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations for training."""
    return training_windows(InputTables(spark, data_dir).raw("conversations"))


def quality_verdicts(
    spark: SparkSession, data_dir: str, risk: float = 0.05
) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using thresholds calibrated per language on labels."""
    inputs = InputTables(spark, data_dir)
    return quality.assess_quality(
        inputs.text("documents"), inputs.raw("labels"), risk=risk
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def token_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's position and checksum."""
    output_path = (
        f"{output_dir}/tokens" if output_dir else new_scratch_path(spark, "tokens")
    )
    documents = InputTables(spark, data_dir).text("documents")
    token_files.write_token_files(
        documents, output_path, get_tokenizer_path(FILE_TOKENIZER), FILE_END_ID
    )
    stored_tokens = token_files.read_token_files(spark, output_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_copy_groups(
    spark: SparkSession, data_dir: str, width: int = 4, percent: int = 85
) -> DataFrame:
    """Assign each document to a group of exact and near duplicates by Jaccard similarity of word shingles."""
    return jaccard.JaccardJoin(
        InputTables(spark, data_dir).text("documents"), width, percent
    ).groups()


def shard_layout(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards by byte size."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_sizes = (
        InputTables(spark, data_dir)
        .raw("documents")
        .select(
            "doc_id",
            (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            xxhash64(text_bytes).alias("text_hash"),
        )
    )
    assignments = sharding.assign_shards(
        materialize(doc_sizes), shards, col("text_hash"), col("size")
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
