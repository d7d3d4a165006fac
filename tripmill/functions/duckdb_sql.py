"""DuckDB equivalents of the column expressions, used to build the jobs' reference queries.

Every job package has a ``duckdb_sql`` module that defines its expected results in plain SQL. Only
the tests run it, to validate each job against an independently computed result.
"""

from __future__ import annotations

from collections.abc import Mapping

TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"


def integer(text: str) -> str:
    is_valid = f"regexp_full_match(trim({text}, ' '), '-?[0-9]{{1,18}}([.]0)?')"
    return (
        f"CASE WHEN {is_valid} THEN TRY_CAST(split_part({text}, '.', 1) AS BIGINT) END"
    )


def number(text: str) -> str:
    is_valid = f"regexp_full_match(trim({text}, ' '), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)')"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({text} AS DOUBLE) END"


def time(text: str) -> str:
    parsed = f"try_strptime(trim({text}, ' '), {TIME_FORMAT})"
    return f"CASE WHEN strftime({parsed}, {TIME_FORMAT}) = trim({text}, ' ') THEN {parsed} END"


def cast_text(text: str, data_type: str) -> str:
    return {"bigint": integer, "double": number, "timestamp_ntz": time, "string": str}[
        data_type
    ](text)


def cast_amount(value: str) -> str:
    return f"TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL(18, 3))"


def month(timestamp: str) -> str:
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def format_plain_number(value: str) -> str:
    return f"regexp_replace(CAST({value} + 0 AS VARCHAR), '[.]0$', '')"


def json_field(record: str, name: str, field_type: str) -> str:
    """Return SQL that extracts a JSON field as integer, number, text, time or millis; null on a type mismatch."""
    json_type = f"json_type({record}, '$.{name}')"
    text = f"json_extract_string({record}, '$.{name}')"
    int_value = f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) END"
    return {
        "integer": int_value,
        "number": f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) END",
        "text": f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END",
        "time": time(text),
        "millis": f"epoch_ms(CASE WHEN {int_value} BETWEEN 0 AND 253402300799999 THEN {int_value} END)",
    }[field_type]


def json_well_formed(record: str, field_types: Mapping[str, str]) -> str:
    fields_valid = " AND ".join(
        f"(coalesce(json_type({record}, '$.{name}'), 'NULL') = 'NULL' OR {json_field(record, name, field_type)} IS NOT NULL)"
        for name, field_type in field_types.items()
    )
    return f"coalesce(json_type({record}) = 'OBJECT' AND {fields_valid}, false)"
