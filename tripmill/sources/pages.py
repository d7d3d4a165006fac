"""Readers for paginated JSON APIs.

Pages are numbered from 1, each holds a JSON array of records, and the first empty page marks the end.
A *page source* is any DataFrame of ``page_no`` and ``body``: stored responses, or :func:`fetch_pages` output.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Sequence
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.text import matches
from tripmill.scratch import create_session_dir
from tripmill.sources.json_records import Fields, with_json_array
from tripmill.sources.tables import SCHEMAS, scan_parquet

PAGE_SCHEMA = SCHEMAS["trip_api_pages"]

Fetch = Callable[[int], str | None]


class IncompleteRead(RuntimeError):
    """Raised when a page before the end could not be fetched, or no end was found."""


def _is_empty_page() -> Column:
    return matches("body", r"[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*")


def url_fetch(
    url_template: str,
    timeout_seconds: float = 60,
    retry_delays: Sequence[float] = (1, 4),
) -> Fetch:
    """Build a fetch function for a URL template with a ``{page}`` placeholder.

    It returns ``None`` on HTTP 404. Other request failures are retried once per entry in ``retry_delays``.
    """

    def fetch_once(page_no: int) -> str | None:
        try:
            with urlopen(
                url_template.format(page=page_no), timeout=timeout_seconds
            ) as response:
                return response.read().decode()
        except HTTPError as error:
            if error.code == 404:
                return None
            raise

    def fetch_with_retries(page_no: int) -> str | None:
        for delay_seconds in retry_delays:
            try:
                return fetch_once(page_no)
            except OSError:
                time.sleep(delay_seconds)
        return fetch_once(page_no)

    return fetch_with_retries


def fetch_pages(
    spark: SparkSession,
    fetch: Fetch,
    connections: int = 16,
    first_wave: int = 64,
    last_page: int | None = None,
    longest_gap: int = 10_000,
) -> DataFrame:
    """Call ``fetch`` on the executors, ``connections`` at a time, and write the responses to shared storage.

    Pages are requested in batches that start at ``first_wave`` pages and double in size. Stored
    responses are never refetched. Pagination ends only at an empty page or at the ``last_page``
    reported by the API. Raises :class:`IncompleteRead` if a page before the end fails, or
    ``longest_gap`` consecutive pages are missing.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"page_no": pa.int64(), "body": pa.string(), "error": pa.string()}
        )
        for batch in batches:
            for page_no in batch.column(0).to_pylist():
                try:
                    response = {"body": fetch(page_no)}
                except Exception as error:
                    response = {"error": repr(error)}
                if response != {"body": None}:
                    yield pa.RecordBatch.from_pylist(
                        [{"page_no": page_no, **response}], schema
                    )

    folder = create_session_dir(spark, "pages")
    schema = f"{PAGE_SCHEMA}, error string"
    batch_paths, last_requested, last_found = [], 0, 0
    while True:
        start_page = last_requested + 1
        last_requested = min(
            last_requested + first_wave * 2 ** len(batch_paths), last_page or math.inf
        )
        batch_paths.append(f"{folder}/wave-{len(batch_paths)}")
        page_numbers_df = spark.range(
            start_page, last_requested + 1, numPartitions=connections
        )
        page_numbers_df.mapInArrow(fetch_batches, schema).write.parquet(batch_paths[-1])
        first_empty_page, failure, max_page = _summarize_fetch_batch(
            scan_parquet(spark, batch_paths[-1:], schema)
        )
        if failure and failure.page_no < (first_empty_page or math.inf):
            raise IncompleteRead(f"Page {failure.page_no} failed: {failure.error}")
        if first_empty_page or last_requested == last_page:
            return scan_parquet(spark, batch_paths, PAGE_SCHEMA).filter(
                F.col("body").isNotNull()
            )
        last_found = max_page or last_found
        if last_requested - last_found >= longest_gap:
            raise IncompleteRead(
                f"Pages {last_found + 1} to {last_requested} are absent, and none before them is empty."
            )


def _summarize_fetch_batch(responses_df: DataFrame) -> Row:
    """Return the first empty page, the first failed page with its error, and the highest page number recorded."""
    failure = F.when(F.col("error").isNotNull(), F.struct("page_no", "error"))
    return responses_df.agg(
        F.min(F.when(_is_empty_page(), F.col("page_no"))),
        F.min(failure),
        F.max("page_no"),
    ).first()


def scan_paged_json(pages_df: DataFrame, fields: Fields) -> DataFrame:
    """Parse the pages before the first empty one into ``page_no``, ``well_formed`` and ``records``."""
    numbered_df = pages_df.filter(F.col("page_no") >= 1)
    first_empty_page = (
        numbered_df.filter(_is_empty_page()).agg(F.min("page_no")).first()[0]
    )
    data_pages_df = (
        numbered_df
        if first_empty_page is None
        else numbered_df.filter(F.col("page_no") < first_empty_page)
    )
    return with_json_array(data_pages_df, "records", "body", fields).drop("body")


def explode_page_records(decoded_pages_df: DataFrame) -> DataFrame:
    """Explode well-formed pages into one row per record, with ``page_no`` and a 1-based ``record_no`` per page."""
    records_df = decoded_pages_df.filter("well_formed").select(
        "page_no", F.posexplode("records").alias("position", "record")
    )
    return records_df.select(
        "page_no", (F.col("position") + 1).alias("record_no"), "record.*"
    )
