"""Parsing of the feed's JSON responses into typed rows.

A payload table holds ``payload_id``, ``season``, ``fetched_at`` and the response ``body``. The feed
quotes most decimals, and one malformed field must not invalidate the rest of the record, so the declared
schemas read most fields as strings, which are cast afterwards.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    when,
    zip_with,
)

from touchline import schemas
from touchline.functions.json_text import STRING_MARKER, mark_strings
from touchline.functions.values import parse_sql
from touchline.operators.dedup import keep_latest

ENVELOPE_COLUMNS = ["payload_id", "season", "fetched_at"]
FETCH_ORDER = ["fetched_at", "payload_id"]

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}
# Randomized so that it cannot collide with a field name in a payload.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def _parse_strict_json(schema: str, is_sentinel: Callable[[Column], Column]) -> Column:
    """Return an array starting with the parsed ``body``; null unless it is one complete JSON value matching ``schema``.

    By default ``from_json`` returns partial results for a truncated body and ignores content after the first
    value. To detect this, the body is wrapped in a two-element array that must end with a sentinel. A body that
    is truncated, has trailing content, or closes the array itself displaces the sentinel.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), "body", lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    wrapper = from_json(
        wrapped_json, f"{_SENTINEL} array<{schema}>, fault string", _JSON_OPTIONS
    )

    def is_valid(parsed: Column) -> Column:
        return (
            parsed["fault"].isNull()
            & (size(parsed[_SENTINEL]) == 2)
            & is_sentinel(get(parsed[_SENTINEL], 1))
        )

    return get(F.filter(array(wrapper), is_valid), 0)[_SENTINEL]


def parse_body(fields_ddl: str) -> Column:
    """Parse ``body`` as a struct of ``fields_ddl``; null for invalid or truncated JSON or a schema mismatch."""
    return get(
        _parse_strict_json(
            f"struct<{fields_ddl}, {_SENTINEL}: boolean>", lambda last: last[_SENTINEL]
        ),
        0,
    )


def with_parsed(payloads_df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Select the envelope columns and ``parsed`` aliased as ``name``, dropping rows where it is null.

    The ``explode`` generator blocks predicate pushdown, which would parse every body twice.
    """
    return payloads_df.select(
        *ENVELOPE_COLUMNS, explode(array(parsed)).alias(name)
    ).filter(col(name).isNotNull())


@dataclass(frozen=True)
class RecordFormat:
    """The schema of a JSON record type: its column types, field-to-column renames and integer key column."""

    types: Mapping[str, str]
    renames: Mapping[str, str]
    key: str | None = None

    def only(self, columns: Sequence[str]) -> "RecordFormat":
        return replace(self, types={name: self.types[name] for name in columns})

    def field(self, column: str) -> str:
        return next(
            (field for field, name in self.renames.items() if name == column), column
        )

    def fields(self, strict_columns: Collection[str]) -> str:
        """Build the DDL field list for parsing. ``strict_columns`` must match their types; the rest read as strings."""
        types = {
            self.field(name): dtype if name in strict_columns else "string"
            for name, dtype in self.types.items()
        }
        return ", ".join(f"`{field}`: {dtype}" for field, dtype in types.items())

    def columns_sql(
        self, struct_name: str, passthrough_columns: Collection[str]
    ) -> list[str]:
        """Build SQL to select each column of ``struct_name``, parsing all but ``passthrough_columns`` from strings."""
        fields = {name: f"{struct_name}.`{self.field(name)}`" for name in self.types}
        return [
            f"{field if name in passthrough_columns else parse_sql(field, self.types[name])} AS `{name}`"
            for name, field in fields.items()
        ]

    def identifier(self) -> Column:
        """Extract the record key from ``body``; null if the body is invalid."""
        return parse_body(self.only([self.key]).fields([self.key]))[
            self.field(self.key)
        ]


PLAYER_FORMAT = RecordFormat(schemas.PLAYER_TYPES, schemas.PLAYER_RENAMES, "player_id")
TEAM_FORMAT = RecordFormat(schemas.TEAM_TYPES, schemas.TEAM_RENAMES, "team_code")
FIXTURE_FORMAT = RecordFormat(schemas.FIXTURE_TYPES, {}, "id")
HISTORY_ENTRY_FORMAT = RecordFormat(schemas.HISTORY_TYPES, schemas.HISTORY_RENAMES)


def parse_records(payloads_df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Parse each valid payload into a typed row, keeping its envelope columns."""
    parsed_df = with_parsed(
        payloads_df, "record", parse_body(record_format.fields([record_format.key]))
    )
    return parsed_df.selectExpr(
        *ENVELOPE_COLUMNS, *record_format.columns_sql("record", [record_format.key])
    ).filter(col(record_format.key).isNotNull())


def get_latest_records(
    payloads_df: DataFrame, record_format: RecordFormat
) -> DataFrame:
    """Return the latest valid record per key and season. Nulls are not filled from older records."""
    latest_df = keep_latest(
        parse_records(payloads_df, record_format),
        [record_format.key, "season"],
        FETCH_ORDER,
    )
    return latest_df.select("season", *record_format.types)


def get_distinct_players(player_payloads_df: DataFrame) -> DataFrame:
    """Return the distinct (player_id, season) pairs found in valid payloads."""
    return (
        with_parsed(player_payloads_df, "player_id", PLAYER_FORMAT.identifier())
        .select(schemas.PLAYER_KEY)
        .distinct()
    )


def parse_history_array() -> Column:
    """Parse a summary's ``history`` as an array of strings; null if the body is invalid."""
    return parse_body("history: array<string>")["history"]


def parse_history_objects() -> Column:
    """Like :func:`parse_history_array`, but non-object entries, including string-encoded objects, become null."""
    marked = from_json(
        mark_strings(col("body")), f"{STRING_MARKER}history array<string>"
    )[f"{STRING_MARKER}history"]
    return zip_with(
        parse_history_array(),
        marked,
        lambda entry, marked_entry: when(marked_entry.startswith("{"), entry),
    )


def parse_history_entries(
    summaries_df: DataFrame, columns: Sequence[str] = tuple(schemas.HISTORY_TYPES)
) -> DataFrame:
    """Explode history entries into typed rows, with the envelope columns and the array index as ``source_pos``.

    Nearly all arrays contain only objects with unquoted integers and booleans, and are parsed in a single pass.
    The rest fall back to being re-parsed entry by entry, with fields read as strings.
    """
    entry_format = HISTORY_ENTRY_FORMAT.only(columns)
    strict_columns = {
        name
        for name, data_type in entry_format.types.items()
        if data_type in ("bigint", "boolean")
    }
    schema = f"array<struct<{entry_format.fields(strict_columns)}>>"
    raw_entries_sql = f"transform(texts, text -> from_json(text, 'struct<{entry_format.fields([])}>'))"
    fallback_sql = f"transform({raw_entries_sql}, entry -> struct({', '.join(entry_format.columns_sql('entry', set(columns) - strict_columns))}))"
    return (
        summaries_df.withColumn("entries", parse_body(f"history: {schema}")["history"])
        .withColumn("texts", when(col("entries").isNull(), parse_history_objects()))
        .selectExpr(
            *ENVELOPE_COLUMNS,
            f"posexplode(coalesce(entries, cast({fallback_sql} AS {schema}))) AS (place, entry)",
        )
        .selectExpr(
            "payload_id",
            "bigint(place) AS source_pos",
            "fetched_at",
            "season",
            *entry_format.columns_sql("entry", strict_columns),
        )
    )


def get_rejected_payloads(payloads_df: DataFrame, required_value: Column) -> DataFrame:
    """Return payloads where ``required_value`` is null, with the rejection reason: empty, not_json or wrong_shape."""
    reason = (
        when(col("body").isNull() | col("body").rlike(r"\A[ \t\r\n]*\z"), "empty")
        .when(
            _parse_strict_json(
                "string", lambda last: last.contains(_SENTINEL)
            ).isNull(),
            "not_json",
        )
        .otherwise("wrong_shape")
    )
    return payloads_df.filter(required_value.isNull()).select(
        *ENVELOPE_COLUMNS, reason.alias("reason")
    )
