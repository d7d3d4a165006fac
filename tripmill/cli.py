"""Command-line interface with one subcommand per job, for use from a scheduler or shell."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmill.audits import queries as audit_queries
from tripmill.ingest import queries as ingest_queries
from tripmill.ingest.api_load import ApiLoader
from tripmill.ingest.conversion import Conversion
from tripmill.ingest.database_load import load_csv_into_database
from tripmill.ingest.lake_loads import RawStore
from tripmill.ingest.merge_load import MergeLoader
from tripmill.ingest.parquet_load import load_monthly_files
from tripmill.landing import queries as landing_queries
from tripmill.landing.daily_report import DailyReport
from tripmill.learning import queries as learning_queries
from tripmill.operators.summaries import preview
from tripmill.periods import MonthRange, TimeWindow
from tripmill.reports import queries as report_queries
from tripmill.scratch import checkpoint_to_parquet
from tripmill.services import METERED_SERVICES, SERVICES, YELLOW
from tripmill.session import build_session, with_shuffle_partitions
from tripmill.sinks.compaction import compact
from tripmill.sinks.database import DatabaseTable, KeyedTable, database_url
from tripmill.sinks.table import Table
from tripmill.sources.csv_archive import open_archive
from tripmill.sources.monthly import find_raw_table_path, scan_months
from tripmill.sources.pages import fetch_pages, url_fetch
from tripmill.sources.seeds import read_lookup, scan_csv_inferred
from tripmill.sources.tables import SCHEMAS, filter_files_since, scan_parquet
from tripmill.streaming import delivery, lateness, live_report, windows
from tripmill.streaming import queries as streaming_queries
from tripmill.streaming.job import StreamJob
from tripmill.streaming.messages import GREEN_TRIPS, RIDES
from tripmill.streaming.topics import open_topic, read_parquet_stream
from tripmill.warehouse import layout
from tripmill.warehouse import queries as warehouse_queries
from tripmill.warehouse.build import Sources, Warehouse
from tripmill.warehouse.from_archive import build_from_archive

QUERIES = {
    name: function
    for module in (
        ingest_queries,
        warehouse_queries,
        landing_queries,
        report_queries,
        audit_queries,
        learning_queries,
        streaming_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SINGLE_TOPIC_JOBS = {
    "hourly-zone-revenue": windows.hourly_zone_revenue,
    "watermarked-zone-revenue": windows.watermarked_zone_revenue,
    "late-ride-audit": lateness.late_ride_audit,
    "dedup-rides": delivery.dedup_rides,
    "five-minute-zone-counts": windows.five_minute_zone_counts,
    "zone-sessions": windows.zone_sessions,
    "hourly-tips": windows.hourly_tips,
    "long-trip-counter": windows.long_trip_counter,
}

# Exit code for a job that completed, but had files that failed to load or checks that failed.
EXIT_DATA_QUALITY_FAILURE = 3


def _parse_month_range(args: Namespace) -> MonthRange | None:
    return MonthRange.parse(args.first, args.last) if args.first else None


def _report_failed_checks(check_results: DataFrame) -> bool:
    """Print the failed checks and return whether there are any."""
    failed_checks = check_results.filter("NOT passed")
    failed_checks.show(check_results.count(), truncate=False)
    return not failed_checks.isEmpty()


def _query(spark: SparkSession, args: Namespace) -> None:
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        Table(spark, args.output).replace(result)
    else:
        result.show(args.rows, truncate=False)


def _preview(spark: SparkSession, args: Namespace) -> None:
    is_csv = args.path.endswith((".csv", ".csv.gz"))
    df = (
        scan_csv_inferred(spark, args.path, not args.as_text)
        if is_csv
        else scan_parquet(spark, [args.path])
    )
    preview(df).show(len(df.columns), truncate=False)


def _load_database(spark: SparkSession, args: Namespace) -> bool:
    target = DatabaseTable(
        spark, args.url or database_url(spark), args.table, key="line_id"
    )
    return bool(
        load_csv_into_database(
            open_archive(spark, args.source),
            SERVICES[args.service],
            target,
            _parse_month_range(args),
        )
    )


def _merge(spark: SparkSession, args: Namespace) -> bool:
    loader = MergeLoader(spark, args.root, SERVICES[args.service])
    return bool(
        loader.backfill_months(
            open_archive(spark, args.source), _parse_month_range(args)
        )
    )


def _convert(spark: SparkSession, args: Namespace) -> bool:
    converter = Conversion(spark, args.root, SERVICES[args.service], args.tolerant)
    report = converter.convert(
        open_archive(spark, args.source), _parse_month_range(args)
    )
    report.show(report.count())
    converter.load_table()
    return not report.filter("status = 'failed'").isEmpty()


def _load_raw(spark: SparkSession, args: Namespace) -> None:
    store = RawStore(spark, args.root, args.mode)
    load = store.append_load if args.append else store.replace_load
    load(
        args.source,
        SERVICES[args.service],
        MonthRange.in_year(args.year, *args.months),
        args.load_id,
    )


def _load_api(spark: SparkSession, args: Namespace) -> bool:
    loader = ApiLoader(spark, args.root)
    loader.run(
        fetch_pages(
            spark, url_fetch(args.source), args.connections, last_page=args.last_page
        )
    )
    return not loader.damaged_pages.read().isEmpty()


def _repartition(spark: SparkSession, args: Namespace) -> None:
    trips = scan_months(spark, args.source, YELLOW)
    # Rows are distributed by their position in a file, which is lost when files with schema drift are unioned.
    scan = (
        trips
        if find_raw_table_path(spark, args.source, YELLOW)
        else checkpoint_to_parquet(trips)
    )
    layout.write_repartitioned(scan, f"{args.root}/by_month", args.files)


def _cluster(spark: SparkSession, args: Namespace) -> None:
    layout.write_partitioned_clustered(
        scan_months(spark, args.source, YELLOW), f"{args.root}/by_dropoff_date"
    )


def _build(spark: SparkSession, args: Namespace) -> bool:
    warehouse = Warehouse(spark, args.root, args.target)
    sample_window = TimeWindow.parse(*args.sample) if args.sample else None
    models = warehouse.build(
        Sources.read(spark, args.source, args.lookups), sample_window
    )
    warehouse.publish(args.source, sample_window)
    return _report_failed_checks(warehouse.test(models))


def _build_from_csv(spark: SparkSession, args: Namespace) -> bool:
    warehouse = Warehouse(spark, args.root, args.target)
    result = build_from_archive(
        warehouse,
        open_archive(spark, args.source),
        _parse_month_range(args),
        args.lookups or args.source,
    )
    warehouse.publish(warehouse.raw_folder)
    result.months.show(result.months.count())
    return (
        _report_failed_checks(result.tests)
        or not result.months.filter("status = 'failed'").isEmpty()
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    for target in args.targets:
        Warehouse(spark, args.root, target).publish()
    spark.sql(args.statement).show(args.rows, truncate=False)


def _load_parquet(spark: SparkSession, args: Namespace) -> None:
    for name in args.services:
        load_monthly_files(spark, args.source, args.root, SERVICES[name])


def _compact(spark: SparkSession, args: Namespace) -> None:
    report = compact(Table.open(spark, args.table), args.target_mib * 1024 * 1024)
    report.show(report.count())


def _update_fact(spark: SparkSession, args: Namespace) -> None:
    warehouse = Warehouse(spark, args.root, args.target)
    sources = Sources.read(spark, args.source, args.lookups)
    if args.files_since:
        warehouse.refresh_fact(
            sources,
            filter_files_since(sources.raw, MonthRange.parse(args.files_since).first),
        )
    else:
        warehouse.update_fact(sources)


def _freshness(spark: SparkSession, args: Namespace) -> bool:
    sources = audit_queries.source_freshness(spark, args.source, args.now).collect()
    for source in sources:
        print(
            f"{source.source_table}: {source.status}, latest pickup {source.max_loaded_at}"
        )
    return any(source.status == "error" for source in sources)


def _daily_report(spark: SparkSession, args: Namespace) -> bool:
    services = [SERVICES[name] for name in args.services]
    return _report_failed_checks(
        DailyReport(spark, args.root).run(
            args.source, TimeWindow.parse(*args.window), args.now, services
        )
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    message_type = RIDES if args.service == YELLOW.name else GREEN_TRIPS
    open_topic(spark, args.topic).publish(
        message_type.encode(
            scan_months(
                spark, args.source, message_type.service, _parse_month_range(args)
            )
        )
    )


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    get_topic = partial(open_topic, spark, files_per_batch=args.files_per_batch)
    if args.job in SINGLE_TOPIC_JOBS:
        return SINGLE_TOPIC_JOBS[args.job](get_topic(args.topic), args.folder)
    if args.job == "pass-through":
        target = DatabaseTable(
            spark, args.url or database_url(spark), args.table, key="msg_offset"
        )
        return delivery.rides_pass_through(get_topic(args.topic), target, args.folder)
    if args.job == "landing-to-report":
        landing = read_parquet_stream(
            spark, args.landing, SCHEMAS["trip_landing"], args.files_per_batch
        )
        return live_report.build_daily_report_job(
            landing, read_lookup(spark, args.lookups, "payment_lookup"), args.folder
        )
    topics = get_topic(args.rides), get_topic(args.green_trips)
    if args.job == "dead-letters":
        return delivery.dead_letters(*topics, args.folder, args.strict)
    return windows.borough_revenue(
        *topics, read_lookup(spark, args.lookups, "taxi_zone_lookup"), args.folder
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    if args.state_partitions:
        spark = with_shuffle_partitions(spark, args.state_partitions)
    if args.job == "windows-to-database":
        topics = (
            open_topic(spark, address, args.files_per_batch)
            for address in (args.rides, args.green_trips)
        )
        table_factory = partial(KeyedTable, spark, args.url or database_url(spark))
        jobs = windows.windows_to_database(*topics, args.folder, table_factory).values()
    else:
        jobs = [_build_stream_job(spark, args)]
    for job in jobs:
        if args.once:
            job.catch_up().show(truncate=False)
        else:
            job.start()
    if not args.once:
        spark.streams.awaitAnyTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmill", description="Load, model, check and stream taxi trip data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    metered = [service.name for service in METERED_SERVICES]
    now_kwargs = {
        "type": datetime.fromisoformat,
        "default": datetime.now(UTC).replace(tzinfo=None),
        "help": "in UTC",
    }

    def add_command(
        name: str, handler: Callable, summary: str, **positional: str
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=summary, description=summary)
        cmd.set_defaults(run=handler)
        for argument, help_text in positional.items():
            cmd.add_argument(argument, help=help_text)
        return cmd

    def add_month_args(
        cmd: argparse.ArgumentParser, services: Sequence[str], required: bool = False
    ) -> None:
        cmd.add_argument("--service", choices=services, default=YELLOW.name)
        cmd.add_argument(
            "--first", metavar="YYYY-MM", required=required, help="the first month"
        )
        cmd.add_argument(
            "--last",
            metavar="YYYY-MM",
            help="the last month, if not the same as the first",
        )

    def add_database_args(
        cmd: argparse.ArgumentParser, single_table: bool = True
    ) -> None:
        if single_table:
            cmd.add_argument("--table", required=True)
        cmd.add_argument(
            "--url", help="a JDBC URL; by default that in spark.tripmill.jdbc.url"
        )

    def add_target_args(cmd: argparse.ArgumentParser) -> None:
        cmd.add_argument("--target", default="prod")
        cmd.add_argument(
            "--lookups", help="the folder of the lookups, if not the source"
        )

    archive_help = "a CSV archive"
    raw_help = "a folder of raw trips"
    root_help = "the folder for the job's tables"

    cmd = add_command(
        "query", _query, "Run a job, report, audit or model with its standard settings."
    )
    cmd.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help=", ".join(sorted(QUERIES))
    )
    cmd.add_argument("data", help="the folder of the raw tables")
    cmd.add_argument(
        "--output", help="store the result as this table instead of printing it"
    )
    cmd.add_argument("--rows", type=int, default=20, help="how many rows to print")

    cmd = add_command(
        "preview",
        _preview,
        "Show a file's first rows and its columns.",
        path="a CSV or Parquet file",
    )
    cmd.add_argument(
        "--as-text", action="store_true", help="don't infer the types of a CSV file"
    )

    cmd = add_command(
        "load-database",
        _load_database,
        "Replace a database table with CSV files.",
        source=archive_help,
    )
    add_month_args(cmd, list(SERVICES))
    add_database_args(cmd)

    add_month_args(
        add_command(
            "merge",
            _merge,
            "Insert the unseen lines of CSV files.",
            source=archive_help,
            root=root_help,
        ),
        metered,
    )

    cmd = add_command(
        "convert",
        _convert,
        "Convert CSV files to Parquet, resumably.",
        source=archive_help,
        root=root_help,
    )
    add_month_args(cmd, list(SERVICES), required=True)
    cmd.add_argument(
        "--tolerant",
        action="store_true",
        help="drop malformed lines instead of failing their month",
    )

    cmd = add_command(
        "load-raw",
        _load_raw,
        "Load monthly files into the lake and a raw table.",
        source=raw_help,
        root=root_help,
    )
    cmd.add_argument("--service", choices=list(SERVICES), default=YELLOW.name)
    cmd.add_argument("--mode", choices=["dev", "prod"], default="dev")
    cmd.add_argument("--year", type=int, required=True)
    cmd.add_argument(
        "--months", type=int, nargs=2, default=(1, 12), metavar=("FIRST", "LAST")
    )
    cmd.add_argument("--load-id", type=int, required=True)
    cmd.add_argument("--append", action="store_true", help="keep the earlier loads")

    url_help = "a URL with {page} in it"
    cmd = add_command(
        "load-api",
        _load_api,
        "Replace a table with a paged JSON service.",
        source=url_help,
        root=root_help,
    )
    cmd.add_argument("--connections", type=int, default=16)
    cmd.add_argument(
        "--last-page", type=int, help="stop here, for a service that has no empty page"
    )

    cmd = add_command(
        "load-parquet",
        _load_parquet,
        "Unite drifting monthly files as raw tables.",
        source=raw_help,
        root=root_help,
    )
    cmd.add_argument("--services", nargs="+", choices=list(SERVICES), default=metered)

    cmd = add_command(
        "compact", _compact, "Merge a table's small files.", table="the table's folder"
    )
    cmd.add_argument("--target-mib", type=int, default=128)

    cmd = add_command(
        "repartition",
        _repartition,
        "Rewrite each yellow month as even files.",
        source=raw_help,
        root=root_help,
    )
    cmd.add_argument("--files", type=int, default=4, help="files per month")

    add_command(
        "cluster",
        _cluster,
        "Store the yellow trips by drop-off date and vendor.",
        source=raw_help,
        root=root_help,
    )

    cmd = add_command(
        "build",
        _build,
        "Build and test the star schema.",
        source=raw_help,
        root=root_help,
    )
    add_target_args(cmd)
    cmd.add_argument(
        "--sample", nargs=2, metavar=("START", "END"), help="stage only these pickups"
    )

    cmd = add_command(
        "build-from-csv",
        _build_from_csv,
        "Convert CSV files, then build.",
        source=archive_help,
        root=root_help,
    )
    add_target_args(cmd)
    cmd.add_argument("--first", metavar="YYYY-MM", required=True)
    cmd.add_argument("--last", metavar="YYYY-MM")

    cmd = add_command(
        "sql",
        _sql,
        "Query the stored models by name.",
        root="the warehouse",
        statement="a SQL query",
    )
    cmd.add_argument("--targets", nargs="+", default=["prod", "dev"])
    cmd.add_argument("--rows", type=int, default=20, help="how many rows to print")

    cmd = add_command(
        "update-fact",
        _update_fact,
        "Add the latest trips to the trip fact.",
        source=raw_help,
        root=root_help,
    )
    add_target_args(cmd)
    cmd.add_argument(
        "--files-since",
        metavar="YYYY-MM",
        help="recompute the months that these files touch instead",
    )

    add_command(
        "freshness", _freshness, "Tell how stale the raw tables are.", source=raw_help
    ).add_argument("--now", **now_kwargs)

    cmd = add_command(
        "daily-report",
        _daily_report,
        "Land, stage, report and check a window.",
        source=raw_help,
        root=root_help,
    )
    cmd.add_argument("--window", nargs=2, required=True, metavar=("START", "END"))
    cmd.add_argument("--services", nargs="+", choices=metered, default=metered)
    cmd.add_argument("--now", **now_kwargs)

    topic_help = "a folder, or kafka://<servers>/<name>"
    cmd = add_command(
        "publish",
        _publish,
        "Replay trips onto a topic as JSON.",
        source=raw_help,
        topic=topic_help,
    )
    add_month_args(cmd, metered, required=True)

    job_subparsers = add_command(
        "stream", _stream, "Run a streaming job."
    ).add_subparsers(dest="job", required=True)

    def add_stream_job(name: str, **inputs: str) -> argparse.ArgumentParser:
        job = job_subparsers.add_parser(name)
        for argument, help_text in {
            **inputs,
            "folder": "the folder for the job's progress and result",
        }.items():
            job.add_argument(argument, help=help_text)
        job.add_argument(
            "--once",
            action="store_true",
            help="stop when everything that has arrived is processed",
        )
        job.add_argument(
            "--files-per-batch",
            type=int,
            help="take at most this many of a folder's files at a time",
        )
        job.add_argument(
            "--state-partitions",
            type=int,
            help="split window state this many ways, from the first run",
        )
        return job

    for name in SINGLE_TOPIC_JOBS:
        add_stream_job(name, topic=topic_help)
    add_database_args(add_stream_job("pass-through", topic=topic_help))
    add_database_args(
        add_stream_job("windows-to-database", rides=topic_help, green_trips=topic_help),
        single_table=False,
    )
    add_stream_job(
        "dead-letters", rides=topic_help, green_trips=topic_help
    ).add_argument("--strict", action="store_true")
    add_stream_job(
        "borough-revenue",
        rides=topic_help,
        green_trips=topic_help,
        lookups="the folder of the zone lookup",
    )
    add_stream_job(
        "landing-to-report",
        landing="the landing table",
        lookups="the folder of the payment lookup",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    return EXIT_DATA_QUALITY_FAILURE if args.run(build_session(), args) else 0
