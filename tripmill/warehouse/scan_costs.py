"""Estimate the bytes a query scans for each storage layout of the yellow trips table."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.functions.expressions import all_of
from tripmill.functions.times import time_literal
from tripmill.operators.columns import union_all
from tripmill.periods import TimeWindow
from tripmill.session import get_shuffle_partitions
from tripmill.sources.tables import create_local_dataframe
from tripmill.warehouse.layout import DROPOFF_DATE_PARTITION, is_dropoff_in_range

VENDOR = "vendorid"
DROPOFF = DROPOFF_DATE_PARTITION.source

ROW_GROUP_SCHEMA = "file string, rows bigint, chunks map<string, struct<bytes: bigint, nulls: bigint, least: string, most: string>>"


@dataclass(frozen=True)
class ScanSpec:
    """A query that selects ``columns``, with optional filters on drop-off date range (``days``) and ``vendor``."""

    columns: Sequence[str] = ()
    days: TimeWindow | None = None
    vendor: int | None = None

    def rows(self, trips_df: DataFrame) -> DataFrame:
        filtered_df = (
            trips_df
            if self.days is None
            else trips_df.where(is_dropoff_in_range(trips_df, self.days))
        )
        filtered_df = (
            filtered_df
            if self.vendor is None
            else filtered_df.where(F.col(VENDOR) == self.vendor)
        )
        return filtered_df.select(*self.columns)

    def cost(self, query_name: str, is_partitioned: bool) -> Column:
        """Return an aggregate over :func:`read_row_group_stats` giving the scan cost after row group pruning."""
        scanned_columns, predicates = set(self.columns), []
        if self.days is not None:
            min_value, max_value, has_values = _get_column_bounds(
                DROPOFF, "timestamp_ntz"
            )
            predicates += [
                has_values,
                max_value >= time_literal(self.days.start),
                min_value < time_literal(self.days.end),
            ]
            scanned_columns |= set() if is_partitioned else {DROPOFF}
        if self.vendor is not None:
            min_value, max_value, has_values = _get_column_bounds(VENDOR, "bigint")
            predicates += [has_values, F.lit(self.vendor).between(min_value, max_value)]
            scanned_columns.add(VENDOR)
        is_scanned = F.coalesce(all_of(predicates), F.lit(True))
        size_bytes = sum(
            (
                F.zeroifnull(F.col("chunks")[column]["bytes"])
                for column in scanned_columns
            ),
            F.lit(0),
        )
        return F.struct(
            F.lit(query_name).alias("query_name"),
            F.lit(len(scanned_columns)).alias("columns_read"),
            F.count_distinct(F.when(is_scanned, F.col("file"))).alias("files_read"),
            F.count_if(is_scanned).alias("row_groups_read"),
            F.zeroifnull(F.sum(F.when(is_scanned, F.col("rows")))).alias(
                "rows_scanned"
            ),
            F.zeroifnull(F.sum(F.when(is_scanned, size_bytes))).alias("bytes_read"),
        )


def compare_scans(
    tables: Mapping[str, DataFrame], scans: Mapping[str, ScanSpec]
) -> DataFrame:
    """Return the scan cost of each query on each Parquet table.

    ``bytes_read`` is the compressed on-disk size of the column chunks that the query needs, in the
    row groups left after partition pruning and statistics-based skipping. Footers are not counted.
    """

    def compute_table_costs(table_kind: str, df: DataFrame) -> DataFrame:
        cost_exprs = (
            scan.cost(query_name, DROPOFF_DATE_PARTITION.name in df.columns)
            for query_name, scan in scans.items()
        )
        costs_df = (
            read_row_group_stats(df)
            .agg(F.array(*cost_exprs).alias("costs"))
            .select(F.inline("costs"))
        )
        return costs_df.select(
            "query_name", F.lit(table_kind).alias("table_kind"), *costs_df.columns[1:]
        )

    return union_all(
        compute_table_costs(table_kind, df) for table_kind, df in tables.items()
    )


def read_row_group_stats(df: DataFrame) -> DataFrame:
    """Return column chunk sizes and statistics for each Parquet row group. Footers are read on the executors."""

    def get_chunk_stats(chunk: pq.ColumnChunkMetaData) -> tuple[str, tuple]:
        stats = chunk.statistics.to_dict() if chunk.is_stats_set else {}
        bounds = (
            None if stats.get(key) is None else str(stats[key])
            for key in ("min", "max")
        )
        return chunk.path_in_schema.lower(), (
            chunk.total_compressed_size,
            stats.get("null_count"),
            *bounds,
        )

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path in (
            path for batch in batches for path in batch["file"].to_pylist()
        ):
            footer = pq.read_metadata(re.sub("^s3[an]:", "s3:", file_path))
            for row_group in map(footer.row_group, range(footer.num_row_groups)):
                chunks = [
                    get_chunk_stats(row_group.column(index))
                    for index in range(row_group.num_columns)
                ]
                yield pa.RecordBatch.from_pylist(
                    [{"file": file_path, "rows": row_group.num_rows, "chunks": chunks}],
                    schema,
                )

    spark = df.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(ROW_GROUP_SCHEMA))
    paths_df = create_local_dataframe(
        spark, zip(df.inputFiles()), "file string"
    ).repartition(get_shuffle_partitions(spark))
    return paths_df.mapInArrow(read_footers, ROW_GROUP_SCHEMA)


def _get_column_bounds(column: str, data_type: str) -> tuple[Column, Column, Column]:
    chunk = F.col("chunks")[column]
    return (
        chunk["least"].try_cast(data_type),
        chunk["most"].try_cast(data_type),
        chunk["nulls"] < F.col("rows"),
    )
