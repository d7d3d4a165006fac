"""Write web pages to WARC archives and read archives of any size in parallel.

The reader splits files into byte ranges. Each task scans its split for the gzip magic bytes, validates
candidates by decoding them, and reads the records that start inside the split, so no index is needed.
Tasks open the files through Arrow's file systems: local or mounted paths, HDFS, S3 and GCS.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill import files
from tripmill.llm.columns import text_or_empty
from tripmill.llm.warc_format import Archive, Record, encode
from tripmill.operators.sizing import broadcast_if_small, prepare_for_skew_join
from tripmill.scratch import checkpoint_to_parquet
from tripmill.session import get_shuffle_partitions

MANIFEST = "manifest"
BATCH_BYTES = 4 << 20

# WARC requires a target URI, so pages without a URL use this placeholder.
NO_URL = "about:blank"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, rolling files over at about ``file_bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    is written as a response and the rest as revisit records. Rows tied on that id are all responses,
    and null ids sort lowest. Null html is written as an empty payload.

    Each task attempt writes its own files, and the manifest lists only those from successful
    attempts, so losing an executor never exposes partial or duplicate records to readers.
    Fails if ``output_dir`` already contains a manifest.
    """
    spark = pages.sparkSession
    output_dir = files.qualify_path(spark, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    files.make_folder(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_gzip_member(page, date)
            for batch in batches
            for page in _iter_rows(batch)
        )
        for first_member in members:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            filesystem, fs_path = _resolve_filesystem(f"{output_dir}/{file_name}")
            with filesystem.open_output_stream(
                fs_path, compression=None, buffer_size=BATCH_BYTES
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < file_bytes and (member := next(members, None)):
                    bytes_written += file.write(member)
            yield pa.record_batch({"name": [file_name], "length": [bytes_written]})

    manifest = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "name string, length long"
    )
    manifest.write.parquet(f"{output_dir}/{MANIFEST}")


def read_archives(
    spark: SparkSession, input_dir: str, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read all records from the archives in ``input_dir``, with the columns of :data:`RECORD_SCHEMA`.

    Reads the files listed in the manifest, or all ``*.warc.gz`` files if there is no manifest.
    ``payload_digest`` is the base32 SHA-1 of the payload, or the declared digest for a revisit
    record. A corrupt archive fails the job instead of silently dropping records.
    """
    input_dir = files.qualify_path(spark, input_dir)
    if files.exists(spark, f"{input_dir}/{MANIFEST}"):
        manifest = spark.read.parquet(f"{input_dir}/{MANIFEST}")
        archives = manifest.select(
            F.concat(F.lit(f"{input_dir}/"), "name").alias("path"), "length"
        )
    else:
        archives = spark.read.load(
            input_dir, "binaryFile", pathGlobFilter="*.warc.gz"
        ).select("path", "length")
    split_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = archives.where("length > 0").select(
        "path", F.explode(split_offsets).alias("start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_split(
                    split["path"], split["start"], split["start"] + split_bytes
                )

    return splits.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return response and revisit records, replacing the payload with its resolved size, ``payload_bytes``.

    ``refers_to`` is the page id a revisit references. Both columns are null if the referenced response is missing.
    """
    captures = records.where(F.col("record_type").isin("response", "revisit"))
    captures = checkpoint_to_parquet(
        captures.withColumn("own_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_response = F.col("record_type") == "response"
    originals = (
        captures.where(is_response)
        .groupBy(F.col("record_id").alias("original"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("own_bytes").alias("original_bytes"),
        )
    )
    # Responses join on their own record id to avoid skew from null join keys.
    join_key = F.coalesce("refers_to_record", "record_id")
    return captures.join(
        prepare_for_skew_join(originals), join_key == F.col("original"), "left"
    ).select(
        "page_id",
        F.when(is_response, F.col("own_bytes"))
        .otherwise(F.col("original_bytes"))
        .alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(~is_response, F.col("refers_to")).alias("refers_to"),
        "url",
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add a ``record_id`` to every page, and an ``original`` struct to those that will be written as revisits."""
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("content", F.sha2("payload", 256))
    pages = pages.withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "content")))
    )
    duplicates = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return pages.join(
        broadcast_if_small(checkpoint_to_parquet(duplicates)), "content", "left"
    ).select(
        "page_id",
        "url",
        "payload",
        "record_id",
        F.when(is_revisit, F.col("original")).alias("original"),
    )


def _record_id(name: Column) -> Column:
    """Build a deterministic version 3 UUID, so record ids are stable across writes."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _encode_gzip_member(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return encode(headers, http_headers.encode() + payload)
    headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
    headers["WARC-Refers-To"] = original["record_id"]
    headers["WARC-Refers-To-Target-URI"] = _escape_target_uri(original["url"])
    headers["WARC-Refers-To-Date"] = date
    return encode(headers, http_headers.encode())


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in the URL, since they would break the header."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or NO_URL)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _iter_rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[dict]:
    for start in range(0, len(batch), chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _read_split(path: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        rows, buffered_bytes = [], 0
        for record in Archive(path, file).records(start, end):
            rows.append(_record_to_row(path, record))
            buffered_bytes += len(record.block) + record.end - record.offset
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict:
    headers, payload = record.headers, record.payload
    declared_digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    page_id_match = re.fullmatch(r"-?[0-9]{1,19}", headers.get("page-id", ""))
    return {
        "path": path,
        "offset": record.offset,
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "date": headers["warc-date"],
        "url": headers.get("warc-target-uri"),
        "page_id": page_id_match and int(page_id_match[0]),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": (
            declared_digest if headers["warc-type"] == "revisit" else _digest(payload)
        ),
        "payload": payload,
    }
