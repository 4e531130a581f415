"""Schema evolution for feed payloads: the table keeps every field and widens as fields are added or change type.

The stored schema is fixed: each payload's field values and their kinds go into two maps, ``texts`` and ``kinds``.
Typed columns are derived on read, so a fetch never rewrites earlier data and values do not depend on
ingestion order.
"""

import re
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    desc,
    inline,
    lit,
    map_entries,
    map_filter,
    map_values,
    nullif,
    to_json,
    when,
)

from touchline.functions.json_text import infer_field_types, extract_field_values
from touchline.functions.values import utc_date
from touchline.sources.payloads import ENVELOPE_COLUMNS, RecordFormat
from touchline.sources.store import Store

FETCH_PARTITION_COLUMNS = ["season", "fetch_day"]
OTHER_FIELDS = "other_fields"

# A double represents every integer exactly up to this magnitude.
_MAX_EXACT_DOUBLE_INT = 2**53
# The value kinds each type can represent losslessly, narrowest type first. String is the fallback for all kinds.
_VALUE_KINDS_BY_TYPE = {
    "boolean": {"boolean"},
    "bigint": {"integer", "wide integer"},
    "double": {"integer", "decimal"},
}


def append_fetches(
    store: Store, name: str, payloads_df: DataFrame, record_format: RecordFormat
) -> None:
    """Append new valid payloads, partitioned by season and UTC date to group a fetch with its retries."""
    body = col("body")
    valid_df = payloads_df.filter(record_format.identifier().isNotNull()).select(
        *ENVELOPE_COLUMNS,
        utc_date("fetched_at").alias("fetch_day"),
        extract_field_values(body).alias("texts"),
        infer_field_types(body).alias("kinds"),
    )
    store.upsert(
        name, valid_df, FETCH_PARTITION_COLUMNS, ["payload_id"], ["fetched_at"]
    )


def infer_narrowest_type(value_kinds: Collection[str]) -> str:
    """Return the narrowest type that fits all ``value_kinds``. An all-null column defaults to string."""
    kinds = set(value_kinds) - {"null"}
    return next(
        (
            dtype
            for dtype, supported in _VALUE_KINDS_BY_TYPE.items()
            if kinds and kinds <= supported
        ),
        "string",
    )


def field_types(stored_df: DataFrame, max_fields: int) -> dict[str, str]:
    """Infer the types of the ``max_fields`` most frequent fields in a single pass over all their values."""
    zipped_fields = arrays_zip(
        map_entries("kinds").alias("field"), map_values("texts").alias("text")
    )
    fields_df = stored_df.select(inline(zipped_fields))
    int_value = col("text").try_cast("bigint")
    value_kind = (
        when(col("field.value") != "integer", col("field.value"))
        .when(
            int_value.between(-_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT), "integer"
        )
        .when(int_value.isNotNull(), "wide integer")
        .otherwise("text")
    )
    stats_df = fields_df.groupBy("field.key").agg(
        count("*").alias("uses"), collect_set(value_kind).alias("kinds")
    )
    return {
        row.key: infer_narrowest_type(row.kinds)
        for row in stats_df.orderBy(desc("uses"), "key").take(max_fields)
    }


def flatten_payloads(
    stored_df: DataFrame, record_format: RecordFormat, columns: int = 500
) -> DataFrame:
    """Flatten stored payloads into one typed column per field.

    If there are more than ``columns`` fields, the least frequent go into ``other_fields`` as a JSON object of strings.
    """
    types = field_types(stored_df, columns)
    column_names = _resolve_column_names(types, record_format.renames)
    values = [
        col("texts")[field].cast(types[field]).alias(name)
        for field, name in column_names.items()
    ]
    overflow = map_filter("texts", lambda field, _: ~field.isin(list(types)))
    return stored_df.select(
        *ENVELOPE_COLUMNS,
        "fetch_day",
        *values,
        nullif(to_json(overflow), lit("{}")).alias(OTHER_FIELDS),
    )


def _resolve_column_names(
    fields: Iterable[str], renames: Mapping[str, str]
) -> dict[str, str]:
    """Map fields to unique column names. Unlike JSON, Spark is case-insensitive, so colliding names get a suffix."""
    column_names = {}
    used_names = {*ENVELOPE_COLUMNS, *FETCH_PARTITION_COLUMNS, OTHER_FIELDS}
    for field in sorted(
        fields, key=lambda field: (field not in renames, field != field.lower(), field)
    ):
        name = re.sub(r"\W", "_", renames.get(field, field)) or "_"
        while name.lower() in used_names:
            name += "_"
        column_names[field] = name
        used_names.add(name.lower())
    return column_names
