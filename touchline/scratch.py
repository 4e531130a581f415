"""Helpers for persisting intermediate results so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_DIR_LOCK = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SCRATCH_DIR_LOCK:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                current_dir is None
                or urlparse(configured_dir).path.strip("./") not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to the scratch directory as Parquet and read them back.

    This truncates lineage and gives the optimizer accurate size statistics. An aggregate that is joined back
    to a large table is then broadcast if it is under ``spark.sql.autoBroadcastJoinThreshold``, and uses
    an adaptive shuffle join otherwise.
    """
    spark = rows.sparkSession
    location = new_scratch_path(spark, "rows")
    rows.write.partitionBy(*partition_by).parquet(location, compression=compression)
    return spark.read.schema(rows.schema).parquet(location).select(rows.columns)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the scratch directory, truncating lineage and preserving partitioning."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Cached blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
