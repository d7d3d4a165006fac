"""Schema inference and contract validation for CSV files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.expressions import any_of
from tripmill.functions.text import TYPE_PATTERNS, is_castable
from tripmill.operators.sizing import broadcast_if_small
from tripmill.services import SERVICES
from tripmill.sources.csv_archive import CsvArchive
from tripmill.sources.csv_rows import (
    column_positions,
    header_fields,
    malformed_lines,
    scan_csv_fields,
)
from tripmill.sources.tables import create_local_dataframe

INTEGER, FRACTION, TIME, OTHER = 1, 2, 4, 8


def infer_schemas(archive: CsvArchive) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, and count the column's values.

    Scans every line instead of sampling, so even a single mismatched value is detected. Each field
    maps to a type flag, and the bitwise OR of a column's flags determines its type.
    """
    content = archive.open(archive.listing())
    type_flag = (
        F.when(~F.col("text").contains(".") & is_castable("text", "bigint"), INTEGER)
        .when(is_castable("text", "double"), FRACTION)
        .when(is_castable("text", "timestamp_ntz"), TIME)
        .otherwise(OTHER)
    )
    column_stats_df = (
        scan_csv_fields(content)
        .groupBy("file_name", "position")
        .agg(F.bit_or(type_flag).alias("kinds"), F.count("*").alias("value_count"))
    )
    header_columns = [
        (file.name, position, name)
        for file, header in content.headers.items()
        for position, name in enumerate(header_fields(header))
    ]
    inferred_type = (
        F.when(F.col("kinds").isNull(), "empty")
        .when(F.col("kinds") == INTEGER, "integer")
        .when(F.col("kinds").isin(FRACTION, INTEGER | FRACTION), "double")
        .when(F.col("kinds") == TIME, "timestamp")
        .otherwise("string")
    )
    columns_df = create_local_dataframe(
        archive.spark,
        header_columns,
        "file_name string, position int, column_name string",
    )
    return columns_df.join(column_stats_df, ["file_name", "position"], "left").select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        inferred_type.alias("inferred_type"),
        F.zeroifnull("value_count").alias("value_count"),
    )


def find_contract_violations(archive: CsvArchive) -> DataFrame:
    """Check each file against its service's schema and return missing, unexpected and mistyped columns."""
    content = archive.open(
        [file for file in archive.listing() if file.service in SERVICES]
    )
    header_violations, expected_types = [], []
    for file, header in content.headers.items():
        schema, positions = SERVICES[file.service].columns, column_positions(header)
        header_violations += [
            (file.name, name, "missing", 0) for name in schema if name not in positions
        ]
        header_violations += [
            (file.name, name, "unexpected", 0)
            for name in positions
            if name not in schema
        ]
        expected_types += [
            (file.name, positions[name], name, schema[name])
            for name in positions
            if name in schema
        ]

    expected_types_df = create_local_dataframe(
        archive.spark,
        expected_types,
        "file_name string, position int, column_name string, data_type string",
    )
    is_type_mismatch = any_of(
        (F.col("data_type") == data_type) & ~is_castable("text", data_type)
        for data_type in TYPE_PATTERNS
    )
    type_violations_df = (
        scan_csv_fields(malformed_lines(content))
        .join(broadcast_if_small(expected_types_df), ["file_name", "position"])
        .filter(is_type_mismatch)
        .groupBy("file_name", "column_name")
        .agg(F.lit("wrong_type").alias("problem"), F.count("*").alias("bad_values"))
    )
    return type_violations_df.unionByName(
        create_local_dataframe(
            archive.spark, header_violations, type_violations_df.schema
        )
    )
