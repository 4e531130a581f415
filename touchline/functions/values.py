"""Helpers for parsing strings into typed values and detecting missing values.

The ``*_sql`` helpers return SQL strings. They are applied to dozens of columns at once, where a single
``selectExpr`` is much faster to build than the equivalent tree of Column objects.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    nanvl,
    pmod,
    raise_error,
    rint,
    unix_micros,
    when,
)

FLOATING_TYPES = ("double", "float")

_MICROSECONDS_PER_DAY = 86_400_000_000
_DATE = r"\d{4}-\d\d-\d\d"
_DATE_AND_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(\.\d+)?"


def parse_sql(expr: str, data_type: str) -> str:
    """Return SQL that parses the string expression ``expr`` as ``data_type``, yielding null for invalid input.

    ``2.0`` parses as the integer 2, but ``2.5`` is not a valid integer. NaN and infinities are rejected. Timestamps
    must be ISO 8601 and default to UTC when no offset is given, regardless of the session time zone.
    """
    match data_type:
        case "string":
            return expr
        case "bigint":
            integer_text = rf"if(contains({expr}, '.'), regexp_replace({expr}, r'\.0*$', ''), {expr})"
            return f"try_cast({integer_text} AS bigint)"
        case "double":
            number = f"try_cast({expr} AS double)"
            # Java would parse a trailing letter, as in "2f", as a type suffix.
            return f"if(abs({number}) < double('Infinity') AND substr({expr}, -1) <= '9', {number}, NULL)"
        case "boolean":
            return f"CASE WHEN {expr} IN ('true', 'True') THEN true WHEN {expr} IN ('false', 'False') THEN false END"
        case "timestamp":
            return rf"""try_cast(CASE
                WHEN {expr} RLIKE r'^{_DATE_AND_TIME}(Z|[+-]\d\d(:?\d\d)?)$' THEN {expr}
                WHEN {expr} RLIKE r'^{_DATE_AND_TIME}$' THEN {expr} || 'Z'
                WHEN {expr} RLIKE r'^{_DATE}$' THEN {expr} || 'T00:00:00Z'
            END AS timestamp)"""
    raise ValueError(f"Cannot read text as {data_type}")


def is_missing_sql(name: str, data_type: str) -> str:
    """Return a SQL predicate that checks a column for null or NaN. Empty strings are not considered missing."""
    return (
        f"(`{name}` IS NULL OR isnan(`{name}`))"
        if data_type in FLOATING_TYPES
        else f"`{name}` IS NULL"
    )


def nan_to_null_sql(name: str, data_type: str) -> str:
    """Return SQL that replaces NaN with null. Spark would otherwise count NaN and rank it above every number."""
    return f"nanvl(`{name}`, NULL)" if data_type in FLOATING_TYPES else f"`{name}`"


def to_bigint_strict(name: str) -> Column:
    """Cast a floating-point column to bigint. NaN becomes null; fractional values raise instead of being rounded."""
    number = nanvl(name, lit(None))
    error_message = concat(
        lit(f"{name} is not a whole number: "), number.cast("string")
    )
    return when(number != rint(number), raise_error(error_message)).otherwise(
        number.cast("bigint")
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp_col)
    midnight = micros - pmod(micros, lit(_MICROSECONDS_PER_DAY))
    return date_from_unix_date((midnight / _MICROSECONDS_PER_DAY).cast("int"))
