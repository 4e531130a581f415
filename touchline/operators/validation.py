"""Schema validation and data quality checks for fact tables."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, when

from touchline.functions.values import is_missing_sql
from touchline.schemas import (
    DECLARED_FACT_TYPES,
    FIRST_GAMEWEEK,
    LAST_GAMEWEEK,
    NULLABLE_FACT_COLUMNS,
)

GAMEWEEK_OUT_OF_RANGE = f"gameweek NOT BETWEEN {FIRST_GAMEWEEK} AND {LAST_GAMEWEEK}"


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


class Rule(NamedTuple):
    column: str
    name: str
    broken_sql: str


FACT_RULES = (
    *(
        Rule(name, "not_null", is_missing_sql(name, data_type))
        for name, data_type in DECLARED_FACT_TYPES.items()
        if name not in NULLABLE_FACT_COLUMNS
    ),
    Rule("gameweek", "range", GAMEWEEK_OUT_OF_RANGE),
)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def require_types(
    df: DataFrame, table_name: str, expected: Mapping[str, str] = DECLARED_FACT_TYPES
) -> None:
    """Raise ``SchemaError`` on missing columns or type mismatches. Nothing is cast; extra columns are allowed."""
    require_columns(df, expected, table_name)
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in expected.items()
        if actual[name] != dtype
    ]
    if mismatches:
        raise SchemaError(f"In {table_name}, {'; '.join(mismatches)}")


def compare_schemas(
    actual: DataFrame, expected: Mapping[str, str] = DECLARED_FACT_TYPES
) -> DataFrame:
    """Compare each table in ``actual`` (table_name, column_name, actual_type) with the ``expected`` schema."""
    expected_map_sql = (
        f"map({', '.join(f'{name!r}, {dtype!r}' for name, dtype in expected.items())})"
    )
    entry_sql = f"if(map_contains_key({expected_map_sql}, column_name), struct(column_name, actual_type), NULL)"
    comparison = (
        actual.groupBy("table_name")
        .agg(expr(f"map_from_entries(collect_list({entry_sql})) AS types"))
        .selectExpr(
            "table_name",
            "types",
            f"explode({expected_map_sql}) AS (column_name, expected_type)",
        )
        .selectExpr(
            "table_name",
            "column_name",
            "expected_type",
            "types[column_name] AS actual_type",
        )
    )
    outcome = (
        when(col("actual_type").isNull(), "missing")
        .when(col("actual_type") != col("expected_type"), "wrong_type")
        .otherwise("ok")
    )
    return comparison.withColumn("outcome", outcome)


def count_violations(facts: DataFrame, rules: Iterable[Rule] = FACT_RULES) -> DataFrame:
    """Count violations per season and rule in a single pass."""
    count_exprs = [
        f"struct('{rule.column}' AS column_name, '{rule.name}' AS rule_name, "
        f"count(*) AS num_rows, count_if({rule.broken_sql}) AS violations)"
        for rule in rules
    ]
    per_season = facts.groupBy("season").agg(
        expr(f"array({', '.join(count_exprs)}) AS rules")
    )
    return per_season.select("season", inline("rules"))


def with_validation_status(
    facts: DataFrame, rules: Iterable[Rule] = FACT_RULES
) -> DataFrame:
    """Add ``verdict`` (valid or quarantined) and ``failed_columns`` (sorted, comma-separated; null if valid)."""
    conditions: dict[str, list[str]] = {}
    for rule in rules:
        conditions.setdefault(rule.column, []).append(rule.broken_sql)
    check_exprs = [
        f"if({' OR '.join(predicates)}, '{column}', NULL)"
        for column, predicates in sorted(conditions.items())
    ]
    failed_columns_sql = f"nullif(concat_ws(',', {', '.join(check_exprs)}), '')"
    verdict_sql = "if(failed_columns IS NULL, 'valid', 'quarantined')"
    return facts.withColumn("failed_columns", expr(failed_columns_sql)).withColumn(
        "verdict", expr(verdict_sql)
    )
