"""I/O for small metadata files on any Spark-supported file system, using the Hadoop FileSystem API."""

import json

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI, so that clients without Spark's defaults resolve the same location."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, location)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def write_bytes(spark: SparkSession, location: str, data: bytes) -> None:
    file_system, path = _resolve(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(data)
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, content: dict) -> None:
    """Overwrite a JSON file, writing a backup copy first so that the write can be interrupted safely.

    Write-then-rename is not an option because renames are not atomic on object stores.
    """
    data = json.dumps(content, indent=1).encode()
    for target in (f"{location}.spare", location):
        write_bytes(spark, target, data)


def read_json(spark: SparkSession, location: str) -> dict | None:
    """Read a file written by :func:`write_json`, falling back to its backup. Return None if neither is complete."""
    for candidate in (location, f"{location}.spare"):
        file_system, path = _resolve(spark, candidate)
        if not file_system.exists(path):
            continue
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            continue
        finally:
            stream.close()
    return None
