"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Stage output is
materialized as Parquet, so losing an executor recomputes at most the current stage. Every stage except the last
preserves its input columns. The first stage filters out null and empty texts, but every stage accepts them, along
with duplicate rows and empty input, and handles them as documented by its underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from touchline.llm import decontamination, jaccard, jobs, pseudonyms, quality
from touchline.scratch import materialize
from touchline.sources.tables import InputTables


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using quality rules calibrated per language on the ``labels`` table."""
    return quality.filter_by_quality(docs, InputTables(spark, sf_dir).raw("labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.deduplicate_by_similarity(docs, width=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    leaks = decontamination.find_leaks(
        docs, InputTables(spark, sf_dir).raw("benchmark")
    )
    return decontamination.keep_uncontaminated(docs, leaks)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal data in the text and recompute ``n_chars``."""
    pseudonymized = pseudonyms.pseudonymize(
        docs, jobs.get_pseudonym_secret(spark), spans=None
    )
    return pseudonymized.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4096-token sequences, returning one row per piece with its token IDs."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = InputTables(spark, sf_dir).text("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
