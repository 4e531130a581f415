"""DuckDB reference queries for the jobs in :mod:`touchline.plans.ingest`."""

from collections.abc import Mapping

from touchline import schemas
from touchline.plans.inputs_sql import (
    RAW_HISTORIES,
    FEED_FIELDS,
    expand_template,
    number,
)

HISTORY_COLUMNS = expand_template("@", schemas.HISTORY_TYPES)

_JSON_BODY = "try_cast(body AS JSON)"
_JSON_INTEGER_TYPES = "('BIGINT', 'UBIGINT')"


def _cast_sql(expr: str, data_type: str) -> str:
    return {
        "string": expr,
        "bigint": rf"try_cast(nullif(regexp_extract({expr}, '^(-?[0-9]+)(\.0*)?$', 1), '') AS BIGINT)",
        "double": number(f"try_cast({expr} AS DOUBLE)"),
        "boolean": f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END",
        "timestamp": f"try_cast({expr} AS TIMESTAMPTZ)",
    }[data_type]


def _parse_json_sql(table: str) -> str:
    return f"SELECT *, {_JSON_BODY} AS doc FROM {table}"


def _json_columns(
    json_column: str, column_types: Mapping[str, str], source_fields: Mapping[str, str]
) -> str:
    field_exprs = {
        name: f"({json_column} ->> '$.{source_fields.get(name, name)}')"
        for name in column_types
    }
    return ", ".join(
        f"{_cast_sql(expr, column_types[name])} AS {name}"
        for name, expr in field_exprs.items()
    )


def _latest_records(
    table: str, key: str, column_types: Mapping[str, str], renames: Mapping[str, str]
) -> str:
    return f"""
    SELECT season, {_json_columns("doc", column_types, {name: field for field, name in renames.items()})}
    FROM ({_parse_json_sql(table)}) WHERE json_type(doc, '$.{key}') IN {_JSON_INTEGER_TYPES}
    QUALIFY row_number() OVER (PARTITION BY season, doc ->> '$.{key}' ORDER BY fetched_at DESC, payload_id DESC) = 1"""


def _invalid_payloads_sql(table: str, required_field: str, allowed_types: str) -> str:
    return rf"""
    SELECT '{table}' AS table_name, payload_id, season, fetched_at,
           CASE WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
                WHEN NOT json_valid(body) THEN 'not_json' ELSE 'wrong_shape' END AS reason
    FROM ({_parse_json_sql(table)}) WHERE coalesce(json_type(doc, '$.{required_field}'), '') NOT IN {allowed_types}"""


LATEST_PLAYERS = _latest_records(
    "player_payloads", "id", schemas.PLAYER_TYPES, schemas.PLAYER_RENAMES
)
LATEST_TEAMS = _latest_records(
    "team_payloads", "code", schemas.TEAM_TYPES, schemas.TEAM_RENAMES
)
LATEST_FIXTURES = _latest_records("fixture_payloads", "id", schemas.FIXTURE_TYPES, {})

_ENTRIES = f"""
SELECT payload_id, season, fetched_at, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS source_pos
FROM (SELECT *, json_extract(doc, '$.history[*]') AS entries FROM ({_parse_json_sql("summary_payloads")}))"""

HISTORY_ENTRIES = f"""
SELECT payload_id, source_pos, fetched_at, season, {_json_columns("entry", schemas.HISTORY_TYPES, FEED_FIELDS)}
FROM ({_ENTRIES})"""

LATEST_ENTRIES = f"""
SELECT season, {HISTORY_COLUMNS}, payload_id FROM ({HISTORY_ENTRIES})
WHERE player_id IS NOT NULL AND gameweek IS NOT NULL AND team_h_score IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY season, player_id, gameweek ORDER BY fetched_at DESC, payload_id DESC, source_pos) = 1"""

LISTED_PLAYERS_HISTORIES = f"""
SELECT * EXCLUDE (payload_id) FROM ({LATEST_ENTRIES}) SEMI JOIN ({LATEST_PLAYERS}) USING (season, player_id)"""

INVALID_PAYLOADS = " UNION ALL ".join(
    [
        _invalid_payloads_sql("player_payloads", "id", _JSON_INTEGER_TYPES),
        _invalid_payloads_sql("team_payloads", "code", _JSON_INTEGER_TYPES),
        _invalid_payloads_sql("fixture_payloads", "id", _JSON_INTEGER_TYPES),
        _invalid_payloads_sql("summary_payloads", "history", "('ARRAY')"),
    ]
)

FIELD_TYPE_PROFILE = f"""
WITH entries AS (SELECT season, entry FROM ({_ENTRIES}) WHERE json_type(entry) = 'OBJECT'),
fields AS (
    SELECT season, unnest(json_keys(entry)) AS field_name, unnest(json_type(entry, '$.*')) AS form FROM entries)
SELECT season, field_name, count(*) AS num_present,
       (SELECT count(*) FROM entries e WHERE e.season = f.season) - count(*) AS num_absent,
       count(*) FILTER (form = 'NULL') AS num_null, count(*) FILTER (form = 'VARCHAR') AS num_text,
       count(*) FILTER (form IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS num_number,
       count(*) FILTER (form IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS num_other
FROM fields f GROUP BY season, field_name"""

PLAYERS_TO_REFETCH = f"""
SELECT season, player_id, if(last_fetched_at IS NULL, 'missing', 'stale') AS reason, last_fetched_at
FROM ({LATEST_PLAYERS}) p
LEFT JOIN (SELECT season, player_id, max(fetched_at) AS last_fetched_at FROM ({HISTORY_ENTRIES}) GROUP BY ALL)
USING (season, player_id)
WHERE last_fetched_at IS NULL
   OR last_fetched_at + INTERVAL 24 HOURS
      < (SELECT max(fetched_at) FROM summary_payloads s WHERE s.season = p.season)"""

_WELL_FORMED_LINES = """
SELECT l.file_id, l.line_no, l.season, string_split(l.line, ',')[2:] AS fields, string_split(h.line, ',')[2:] AS names
FROM archive_lines l JOIN archive_lines h ON h.file_id = l.file_id AND h.line_no = 0
WHERE l.line_no <> 0 AND len(fields) = len(names)"""

_IS_WHOLE_NUMBER = (
    "coalesce(try_cast(t.@ AS DOUBLE) = floor(try_cast(t.@ AS DOUBLE)), true)"
)

ARCHIVED_HISTORIES = f"""
SELECT file_id, line_no, season,
       {", ".join(f"{_cast_sql(f't.{name}', dtype)} AS {name}" for name, dtype in schemas.HISTORY_TYPES.items())}
FROM (SELECT *, {expand_template("fields[list_position(names, '@')] AS @", schemas.HISTORY_TYPES)} FROM ({_WELL_FORMED_LINES})) t
WHERE {expand_template(_IS_WHOLE_NUMBER, schemas.SCORE_COLUMNS, " AND ")}"""

ARCHIVE_TYPES = rf"""
SELECT season, column_name,
       CASE WHEN bool_and(regexp_full_match(field, '-?[0-9]+')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '(-?[0-9]+(\.[0-9]+)?)?')) THEN 'double'
            WHEN bool_and(field IN ('True', 'False')) THEN 'boolean' ELSE 'string' END AS inferred_type,
       count(*) AS num_values, count(*) FILTER (field = '') AS num_empty
FROM (SELECT season, unnest(names) AS column_name, unnest(fields) AS field FROM ({_WELL_FORMED_LINES}))
GROUP BY season, column_name"""

ALL_HISTORIES = f"""
SELECT 'table' AS origin, season, {HISTORY_COLUMNS} FROM ({RAW_HISTORIES})
UNION ALL SELECT 'json', season, {HISTORY_COLUMNS} FROM ({HISTORY_ENTRIES})
UNION ALL SELECT 'csv', season, {HISTORY_COLUMNS} FROM ({ARCHIVED_HISTORIES})"""
