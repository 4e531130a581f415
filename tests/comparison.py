"""Comparing a job's result with DuckDB's answer to the same question."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|EvalPython|InPandas"
)


def query_duckdb(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` with every table of ``data_dir`` as a view."""
    connection = duckdb.connect()
    try:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))
    finally:
        connection.close()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), query_duckdb(statement, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """The same columns, types and bag of rows; doubles may differ in their last digits."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    exact = [
        name for name, kind in _column_types(actual).items() if "double" not in kind
    ]
    inexact = [name for name, kind in _column_types(actual).items() if kind == "double"]
    order = [(name, "ascending") for name in exact + inexact]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left, right = left.flatten(), right.flatten()
        if name in exact:
            assert left.equals(
                right.cast(left.type)
            ), f"{name}: {_first_difference(left, right)}"
        else:
            assert left.is_null().equals(
                right.is_null()
            ), f"{name} is null in other rows"
            values = [side.to_numpy(zero_copy_only=False) for side in (left, right)]
            np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-9, err_msg=name)


def _first_difference(left: pa.Array, right: pa.Array) -> tuple:
    return next(
        pair
        for pair in zip(left.to_pylist(), right.to_pylist(), strict=True)
        if pair[0] != pair[1]
    )


def _column_types(table: pa.Table) -> dict[str, str]:
    def describe(kind: pa.DataType) -> str:
        if pa.types.is_list(kind):
            return f"list of {kind.value_type}"
        return "instant" if pa.types.is_timestamp(kind) and kind.tz else str(kind)

    return {field.name: describe(field.type) for field in table.schema}


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """The result's ``columns``, or all of them, as tuples in ascending order with nulls first."""
    records = (result.select(*columns) if columns else result).toArrow().to_pylist()
    return sorted(
        (tuple(record.values()) for record in records),
        key=lambda row: [(v is not None, v) for v in row],
    )


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(inspect: Callable[[str], object]) -> Iterator[None]:
    """Show the plan of every table that is written, in any thread, to ``inspect``."""

    def watched(write: Callable) -> Callable:
        def write_after_inspection(writer: DataFrameWriter, *arguments, **options):
            inspect(physical_plan(writer._df))
            return write(writer, *arguments, **options)

        return write_after_inspection

    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, method, watched(getattr(DataFrameWriter, method))
            )
        yield


def get_data_file_mtimes(location: str) -> dict[str, int]:
    """The data files under a folder with their modification times, to tell whether any was rewritten."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(location).rglob("part-*")
    }
