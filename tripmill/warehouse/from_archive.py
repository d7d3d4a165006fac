"""End-to-end pipeline that builds and tests the warehouse from an archive of monthly CSV files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.concurrency import run_concurrently
from tripmill.ingest.conversion import Conversion
from tripmill.operators.columns import union_all
from tripmill.periods import MonthRange
from tripmill.services import METERED_SERVICES, Service
from tripmill.sources.csv_archive import CsvArchive
from tripmill.warehouse.build import Sources, Warehouse


@dataclass(frozen=True)
class ArchiveBuildResult:
    """The conversion status of each service's ``months``, the built ``models`` by name, and the results of their ``tests``."""

    months: DataFrame
    models: dict[str, DataFrame]
    tests: DataFrame


def build_from_archive(
    warehouse: Warehouse, archive: CsvArchive, months: MonthRange, lookup_dir: str
) -> ArchiveBuildResult:
    """Convert pending yellow and green months, overwrite the raw tables, then build and test the warehouse.

    A file with a malformed line is reported and skipped. Safe to rerun after an interruption.
    """
    spark = warehouse.spark

    def convert_service(service: Service) -> DataFrame:
        converter = Conversion(spark, warehouse.raw_folder, service)
        report_df = converter.convert(archive, months)
        converter.load_table(allow_empty=True)
        return report_df.select(F.lit(service.name).alias("service"), "*")

    reports = run_concurrently(
        spark, *(partial(convert_service, service) for service in METERED_SERVICES)
    )
    models = warehouse.build(Sources.read(spark, warehouse.raw_folder, lookup_dir))
    return ArchiveBuildResult(union_all(reports), models, warehouse.test(models))
