"""Replay a stored table through a streaming job in ingestion order, for backfills or testing."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from touchline.sources import files


def split_into_batches(
    df: DataFrame, sequence_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` non-overlapping ranges covering all values of ``sequence_column``."""
    min_seq, max_seq = df.agg(F.min(sequence_column), F.max(sequence_column)).first()
    if min_seq is None:
        return [df] * num_batches
    bounds = [
        min_seq + (max_seq + 1 - min_seq) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        df.filter(col(sequence_column).between(start, end - 1))
        for start, end in pairwise(bounds)
    ]


def replay(
    df: DataFrame,
    sequence_column: str,
    input_dir: str,
    sink: Callable[[DataFrame], DataStreamWriter],
    batches: int = 3,
) -> None:
    """Write ``df`` to ``input_dir`` in the given number of batches and stream it into ``sink``.

    The stream stops before the last batch is written and then resumes from its checkpoint, simulating a
    scheduled job.
    """
    spark = df.sparkSession
    *initial_dfs, last_df = split_into_batches(df, sequence_column, batches)
    file_count = 0
    for batch_dfs in filter(None, (initial_dfs, [last_df])):
        for batch_df in batch_dfs:
            batch_df.write.parquet(input_dir, "append")
        prev_count = file_count
        file_count = sum(
            f.endswith(".parquet") for f in files.list_names(spark, input_dir)
        )
        files_per_batch = math.ceil((file_count - prev_count) / len(batch_dfs))
        stream_df = (
            spark.readStream.schema(df.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(input_dir)
        )
        run_until_caught_up(sink(stream_df))


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process all available input, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
