"""Readers for seeds: small, manually maintained, quoted UTF-8 CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill import files
from tripmill.sources.tables import SCHEMAS, read_table

# Standard CSV quoting. Only an unquoted empty field is null: "" is the empty string, and values such
# as None or NA are literal strings. Spark requires a null marker, so use one that no seed contains.
SEED_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\x01",
}


def load_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a seed with an explicit schema. A header or value that doesn't match the schema fails the job."""
    return spark.read.options(**SEED_CSV_OPTIONS).csv(
        path, schema=schema, enforceSchema=False, mode="FAILFAST"
    )


def scan_csv_inferred(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Read a CSV file for exploration, with an inferred schema or, if ``infer`` is false, all string columns."""
    return spark.read.csv(path, header=True, escape='"', inferSchema=infer)


def read_lookup(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a lookup table from its seed ``<table_name>.csv`` if present, otherwise from Parquet."""
    seed_path = f"{data_dir}/{table_name}.csv"
    return (
        load_seed(spark, seed_path, SCHEMAS[table_name])
        if files.exists(spark, seed_path)
        else read_table(spark, data_dir, table_name)
    )
