"""DuckDB SQL fragments that the loads use to read the CSV archive."""

from __future__ import annotations

from tripmill.functions.duckdb_sql import cast_text
from tripmill.services import Service

_LATIN_1 = """array_to_string(
    list_transform(regexp_extract_all(hex(raw_line), '..'), lambda code: chr(CAST('0x' || code AS INTEGER))), ''
)"""

SPLIT_LINES_CTE = f"""split_lines AS (
    SELECT file_name, service, file_month, string_split(lower(header_line), ',') AS names,
        string_split(coalesce({_LATIN_1}, ''), ',') AS fields
    FROM csv_files JOIN csv_lines USING (file_name)
)"""


def field(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def validated_lines_sql(service: Service) -> str:
    """Build a subquery of the service's ``split_lines``, flagging valid lines (``well_formed``) and files (``intact``)."""
    all_fields_castable = " AND ".join(
        f"({field(name)} IS NULL OR {cast_text(field(name), data_type)} IS NOT NULL)"
        for name, data_type in service.columns.items()
    )
    return f"""(
        SELECT *, bool_and(well_formed) OVER (PARTITION BY file_name) AS intact
        FROM (
            SELECT *, coalesce(len(fields) = len(names) AND {all_fields_castable}, false) AS well_formed
            FROM split_lines WHERE service = '{service.name}'
        )
    )"""
