"""Resumable conversion of monthly CSV files to Parquet."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill import files
from tripmill.operators.columns import cast_columns
from tripmill.periods import MonthRange
from tripmill.services import ID_COLUMNS, Service
from tripmill.sinks.table import Table
from tripmill.sources.csv_archive import TINY_FILE_BYTES, CsvArchive, NoUsableFiles
from tripmill.sources.csv_rows import LineCounts, count_lines, scan_csv_tolerant
from tripmill.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

REPORT_SCHEMA = "file_month date, status string, rows_kept bigint, lines_dropped bigint"


@dataclass(frozen=True)
class Conversion:
    """Converts a service's monthly CSV files to Parquet and loads them into a table under ``root``.

    If ``tolerant`` is set, malformed lines are dropped; otherwise any malformed line fails its month.
    In both modes, a failed month writes no output and doesn't block other months.
    """

    spark: SparkSession
    root: str
    service: Service
    tolerant: bool = False

    @property
    def outputs(self) -> Table:
        """Converted data, partitioned by month. Input is read per file, so the write needs no shuffle."""
        path = f"{self.root}/converted/{self.service.name}"
        return Table(self.spark, path, partition_by=["file_month"], rebalance=False)

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.root}/{self.service.table}")

    def finished_months(self) -> set[date]:
        """Return the converted months, excluding any with a tiny file left by an interrupted copy."""
        sizes_by_month: dict[date, list[int]] = {}
        for entry in files.find(
            self.spark, self.outputs.path, "file_month=*/*.parquet"
        ):
            month = date.fromisoformat(entry.path.split("/")[-2].partition("=")[2])
            sizes_by_month.setdefault(month, []).append(entry.size)
        return {
            month
            for month, sizes in sizes_by_month.items()
            if min(sizes) > TINY_FILE_BYTES
        }

    def convert(self, archive: CsvArchive, months: MonthRange) -> DataFrame:
        """Convert all pending months in one job and return a report with one row per month in the range.

        The report contains ``status`` (converted, failed or missing), ``rows_kept`` and ``lines_dropped``.
        Line counts are persisted, so reruns return the same report without rereading converted files.
        """
        source_files = archive.choose(self.service, months)
        finished = self.finished_months()
        counts = self._saved_counts()
        content = archive.open(
            [
                file
                for file in source_files
                if file.month not in finished or file.name not in counts
            ]
        )
        if content.headers:
            counts |= {
                file.name: line_counts
                for file, line_counts in count_lines(content).items()
            }
            self._save_counts(counts)

        pending_files = {
            file.name
            for file in source_files
            if file.month not in finished and self._rows_kept(counts[file.name])
        }
        parsed_df = scan_csv_tolerant(content.only(pending_files), self.service).drop(
            "line_id", "file_name"
        )
        typed_df = cast_columns(parsed_df, dict.fromkeys(ID_COLUMNS, "bigint"))
        if pending_files:
            self.outputs.overwrite_partitions(typed_df)
        else:
            self.outputs.prepare(typed_df)

        report_rows = [
            self._outcome(
                month, [counts[f.name] for f in source_files if f.month == month]
            )
            for month in months
        ]
        return create_local_dataframe(self.spark, report_rows, REPORT_SCHEMA)

    def load_table(self, allow_empty: bool = False) -> DataFrame:
        """Overwrite the table with all converted months, unioned by column name."""
        finished = self.finished_months()
        if not finished and not allow_empty:
            raise NoUsableFiles(f"No month of {self.service.table} has been converted.")
        return self.table.replace(
            self.outputs.read({(month.isoformat(),) for month in finished})
        )

    def _rows_kept(self, counts: LineCounts) -> int:
        return counts.well_formed if self.tolerant or not counts.malformed else 0

    def _outcome(
        self, month: date, line_counts: list[LineCounts]
    ) -> tuple[date, str, int, int]:
        rows_kept = sum(map(self._rows_kept, line_counts))
        status = "converted" if rows_kept else "failed" if line_counts else "missing"
        if status == "failed":
            log.warning(
                "%s of %s is not converted: %s",
                self.service.table,
                month,
                "; ".join(map(str, line_counts)),
            )
        return (
            month,
            status,
            rows_kept,
            sum(counts.well_formed + counts.malformed for counts in line_counts)
            - rows_kept,
        )

    def _saved_counts(self) -> dict[str, LineCounts]:
        state = files.read_state(self.spark, f"{self.outputs.path}.lines")
        return {name: LineCounts(*values) for name, values in state.items()}

    def _save_counts(self, counts: dict[str, LineCounts]) -> None:
        state = {name: astuple(line_counts) for name, line_counts in counts.items()}
        files.write_state(self.spark, f"{self.outputs.path}.lines", state)
