"""Trip ingestion from a paginated JSON API."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.scratch import cached
from tripmill.sinks.table import Table
from tripmill.sources.json_records import INTEGER, NUMBER, TEXT, TIME_TEXT
from tripmill.sources.pages import explode_page_records, scan_paged_json

log = logging.getLogger(__name__)

RECORD_FIELDS = {
    "vendor_id": INTEGER,
    "payment_method": TEXT,
    "pickup_datetime": TIME_TEXT,
    "dropoff_datetime": TIME_TEXT,
    "passenger_count": INTEGER,
    "trip_distance": NUMBER,
    "fare_amount": NUMBER,
    "tip_amount": NUMBER,
    "total_amount": NUMBER,
}


@dataclass(frozen=True)
class ApiLoader:
    """Loads API records and the page numbers of malformed pages into two tables under ``root``."""

    spark: SparkSession
    root: str

    @property
    def records(self) -> Table:
        return Table(self.spark, f"{self.root}/api_trips")

    @property
    def damaged_pages(self) -> Table:
        return Table(self.spark, f"{self.root}/api_damaged_pages")

    def run(self, pages: DataFrame) -> DataFrame:
        """Overwrite both tables from ``pages`` and return the records. Malformed pages produce no records."""
        with cached(scan_paged_json(pages, RECORD_FIELDS)) as parsed_pages:
            records = self.records.replace(explode_page_records(parsed_pages))
            malformed_pages = self.damaged_pages.replace(
                parsed_pages.filter(~F.col("well_formed")).select("page_no")
            )
        if count := malformed_pages.count():
            log.warning(
                "%d damaged page(s) gave no records; they are listed in %s",
                count,
                self.damaged_pages.path,
            )
        return records
