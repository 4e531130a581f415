"""Parsing of archived history CSV exports, loaded as one row per line.

Each file has its own header (``line_no`` 0) and column order, and every line starts with an unnamed
row index. Fields are never quoted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    expr,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from touchline.functions.values import parse_sql
from touchline.schemas import HISTORY_TYPES, SCORE_COLUMNS
from touchline.scratch import materialize

LINE_ID_COLUMNS = ["file_id", "line_no", "season"]

_COLUMNS_BY_TYPE = {
    data_type: [name for name in HISTORY_TYPES if HISTORY_TYPES[name] == data_type]
    for data_type in HISTORY_TYPES.values()
}


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Split data lines into ``fields`` and join each file's ``header`` and history column ``positions``."""
    header = concat(array(lit("")), F.slice("fields", 2, size("fields")))
    positions = [
        transform(
            lit(names), lambda name: array_position("header", name).cast("int") - 1
        ).alias(group)
        for group, names in (_COLUMNS_BY_TYPE | {"scores": SCORE_COLUMNS}).items()
    ]
    split_df = lines_df.withColumn("fields", split("line", ","))
    headers_df = split_df.filter("line_no = 0").select(
        "file_id", header.alias("header")
    )
    layouts_df = materialize(headers_df.withColumn("positions", struct(*positions)))
    return split_df.filter("line_no != 0").join(layouts_df, "file_id", "left")


def _build_values_sql(group: str, data_type: str) -> str:
    """Build SQL to parse a column group in one loop. Per-column parsing generates a method too large to JIT-compile."""
    return f"transform(positions.`{group}`, position -> {parse_sql('get(fields, position)', data_type)})"


def _with_rejection_reason(split_df: DataFrame) -> DataFrame:
    reason = (
        when(col("header").isNull(), "no_header")
        .when(size("fields") != size("header"), "field_count")
        .when(
            expr(
                f"exists({_build_values_sql('scores', 'double')}, score -> score % 1 != 0)"
            ),
            "fractional_score",
        )
    )
    return split_df.withColumn("reason", reason)


def parse_archived_histories(split_df: DataFrame) -> DataFrame:
    """Parse valid lines from :func:`split_lines` into typed history rows. Columns missing from a file are null.

    The ``inline`` generator blocks predicate pushdown, which would re-parse a line for every filtered column.
    """
    groups_sql = ", ".join(
        f"{_build_values_sql(dtype, dtype)} AS {dtype}s" for dtype in _COLUMNS_BY_TYPE
    )
    columns = [
        f"{dtype}s[{_COLUMNS_BY_TYPE[dtype].index(name)}] AS `{name}`"
        for name, dtype in HISTORY_TYPES.items()
    ]
    return (
        _with_rejection_reason(split_df)
        .filter("reason IS NULL")
        .selectExpr(*LINE_ID_COLUMNS, f"inline(array(struct({groups_sql})))")
        .selectExpr(*LINE_ID_COLUMNS, *columns)
    )


def get_rejected_lines(split_df: DataFrame) -> DataFrame:
    """Return the raw lines that :func:`parse_archived_histories` rejects, with the rejection reason."""
    return (
        _with_rejection_reason(split_df)
        .filter("reason IS NOT NULL")
        .select(*LINE_ID_COLUMNS, "reason", "line")
    )


def infer_column_types(split_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column and season from all well-formed lines.

    Integers and booleans are treated as non-nullable, so an empty field widens them to double and string respectively.
    """
    value_kind = (
        when(col("fields") == "", "empty")
        .when(col("fields").rlike(r"\A-?[0-9]+\z"), "integer")
        .when(col("fields").rlike(r"\A-?[0-9]+\.[0-9]+\z"), "decimal")
        .when(col("fields").isin("True", "False"), "flag")
        .otherwise("text")
    )
    counts_df = (
        split_df.filter("size(fields) = size(header)")
        .selectExpr(
            "season", "inline(slice(arrays_zip(header, fields), 2, size(fields)))"
        )
        .groupBy("season", col("header").alias("column_name"), value_kind.alias("form"))
        .count()
    )
    inferred_type = (
        when(expr("every(form = 'integer')"), "bigint")
        .when(expr("every(form IN ('integer', 'decimal', 'empty'))"), "double")
        .when(expr("every(form = 'flag')"), "boolean")
        .otherwise("string")
    )
    return counts_df.groupBy("season", "column_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum("count").alias("num_values"),
        expr("sum(if(form = 'empty', count, 0))").alias("num_empty"),
    )
