"""Tables stored as plain, optionally partitioned, Parquet folders.

Overwrites are staged next to the table and then moved into place, so rows are encoded once and a
failed job leaves the table unchanged. A small state file, ``<table>.schema``, supports reading empty
tables and adding columns without opening every Parquet footer. It also records any pending commit
so that the next run can complete it. A table supports only one writer at a time.

A replaced partition is deleted only if this process wrote it. Any other replaced data is moved to
``<table>.replaced``, for its owner to restore or delete.
"""

from __future__ import annotations

import logging
import secrets
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill import files
from tripmill.functions.expressions import array_literal
from tripmill.functions.times import DateUnit, truncate_date
from tripmill.periods import TimeWindow
from tripmill.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The values of a table's partition columns, as strings.
Partition = tuple[str | None, ...]

# Folders created by this process. Their contents also count as owned by it.
_OWN_FOLDERS: set[str] = set()


class SchemaConflictError(ValueError):
    """Raised when an incoming column's type differs from the table schema."""


@dataclass(frozen=True)
class TimePartition:
    """A partition column that holds the day or month of the column ``source``."""

    name: str
    source: str
    unit: DateUnit

    def overlaps(self, value: str | None, window: TimeWindow) -> bool:
        start_date = window.first_day if self.unit == "day" else window.months().first
        return bool(value) and calendar_day(str(start_date)) <= calendar_day(
            value
        ) <= calendar_day(str(window.last_day))


def calendar_day(text: str) -> tuple[int, ...]:
    """Parse a Spark date string into a sortable tuple. Unlike ``date``, this supports any year."""
    return tuple(map(int, text.rsplit("-", 2)))


@dataclass(frozen=True)
class Table:
    """A table backed by a Parquet folder.

    It is partitioned by ``by_time``, which is derived on write, and then by ``partition_by``.
    Rows are rebalanced by partition before writing, so small partitions get one file and large
    ones many. Disable ``rebalance`` if each task already holds only a few partitions.
    ``options`` are passed to the Parquet writer.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    by_time: TimePartition | None = None
    sort_by: Sequence[str] = ()
    rebalance: bool = True
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        object.__setattr__(self, "path", self.path.rstrip("/"))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table, inferring its partition columns from the folder names."""
        columns: list[str] = []
        while entries := files.find(
            spark, path, "".join(f"{name}=*/" for name in columns) + "*=*"
        ):
            columns.append(unquote(entries[0].name.partition("=")[0]))
        return cls(spark, path, partition_by=columns)

    @property
    def partition_columns(self) -> list[str]:
        return (
            [self.by_time.name, *self.partition_by]
            if self.by_time
            else list(self.partition_by)
        )

    def schema(self) -> StructType | None:
        """Return the table schema, or ``None`` if the table has not been created."""
        state = self._state()
        return StructType.fromJson(state) if "fields" in state else None

    def exists(self) -> bool:
        return self.schema() is not None

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, in which case only their files are listed.

        Pass a partition-to-folder mapping from :meth:`partitions` to avoid listing the table again.
        """
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        if partitions is None:
            folders = [self.path]
        elif isinstance(partitions, Mapping):
            folders = list(partitions.values())
        else:
            folders = [
                folder
                for partition, folder in self.partitions().items()
                if partition in partitions
            ]
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.select(*(f"`{name}`" for name in schema.names))

    def read_window(self, window: TimeWindow) -> DataFrame:
        """Read the rows within ``window``, scanning only the partitions that overlap it."""
        return self.read(self.partitions_in(window)).filter(
            window.covers(self.by_time.source)
        )

    def partitions(self) -> dict[Partition, str]:
        """Map each existing partition to its folder. An unpartitioned table counts as one partition."""
        return self._partitions_below(self.path)

    def file_sizes(self) -> dict[Partition, list[int]]:
        """Return the sizes in bytes of each partition's data files."""
        sizes: dict[Partition, list[int]] = {}
        pattern = (
            "".join(f"{name}=*/" for name in self.partition_columns) + "[^._]*.parquet"
        )
        for entry in files.find(self.spark, self.path, pattern):
            segments = self._relative(entry.path.rpartition("/")[0]).split("/")[1:]
            sizes.setdefault(tuple(map(_parse_partition_value, segments)), []).append(
                entry.size
            )
        return sizes

    def partitions_in(self, window: TimeWindow) -> dict[Partition, str]:
        return {
            partition: folder
            for partition, folder in self.partitions().items()
            if self.by_time.overlaps(partition[0], window)
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct table partitions that the rows of ``df`` belong to."""
        return {
            tuple(row[0])
            for row in self.with_partition(df)
            .select(self.partition_name())
            .distinct()
            .collect()
        }

    def partition_name(self) -> Column:
        """Return each row's :data:`Partition` as an array column."""
        values = (
            F.nullif(F.col(name).cast("string"), F.lit(""))
            for name in self.partition_columns
        )
        return F.array(*values).cast("array<string>")

    def holds(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that matches rows in any of the given partitions."""
        return F.array_contains(
            array_literal(list(partitions), "array<array<string>>"),
            self.partition_name(),
        )

    def with_partition(self, df: DataFrame) -> DataFrame:
        if self.by_time is None:
            return df
        return df.withColumn(
            self.by_time.name, truncate_date(self.by_time.source, self.by_time.unit)
        )

    def prepare(self, df: DataFrame) -> None:
        """Prepare the table for writing rows with the schema of ``df``.

        Completes any interrupted rewrite, creates an empty table if none exists, and adds
        missing columns, which are null in existing rows.
        """
        incoming_schema = self.with_partition(df).schema
        current_schema = self.recover()
        if current_schema is None:
            self._require_empty_folder()
            if not files.exists(self.spark, self.path):
                files.make_folder(self.spark, self.path)
                _OWN_FOLDERS.add(self.path)
            self._save_state(incoming_schema.toNullable().jsonValue())
        elif (
            merged_schema := _merge_schemas(current_schema, incoming_schema)
        ) != current_schema:
            self._save_state(merged_schema.jsonValue())

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table, including its schema, and read it back. A failed write preserves existing rows."""
        if self.recover() is None:
            self._require_empty_folder()
        self._commit(
            self._stage(df), [""], [], self.with_partition(df).schema.toNullable()
        )
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self.prepare(df)
        append_parquet(self._writer(df), self.path)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.rewrite((), df)

    def rewrite(self, partitions: Collection[Partition], df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table.

        Any of ``partitions`` that receive no rows are cleared. After an interruption, either the
        table is unchanged or :meth:`recover` completes the commit.
        """
        self.prepare(df)
        change = self._stage(df)
        staged_partitions = self._partitions_below(self._staged(change))
        partitions_to_clear = set(partitions) - staged_partitions.keys()
        emptied = (
            [
                folder
                for partition, folder in self.partitions().items()
                if partition in partitions_to_clear
            ]
            if partitions_to_clear
            else []
        )
        filled = [self._relative(folder) for folder in staged_partitions.values()]
        self._commit(
            change,
            filled,
            [self._relative(folder) for folder in emptied],
            self.schema(),
        )

    def recover(self) -> StructType | None:
        """Complete any pending commit from an earlier run and return the table schema."""
        if pending := self._state().get("pending"):
            log.warning("Finishing an interrupted change of %s", self.path)
            self._publish(**pending)
        return self.schema()

    def _stage(self, df: DataFrame) -> str:
        """Write ``df`` to a staging folder next to the table and return the change ID."""
        change = uuid.uuid4().hex
        try:
            self._writer(df).parquet(self._staged(change))
        except Exception:
            self._discard_work(change)
            raise
        return change

    def _commit(
        self, change: str, filled: list[str], emptied: list[str], schema: StructType
    ) -> None:
        pending = {
            "change": change,
            "filled": filled,
            "emptied": emptied,
            "schema": schema.jsonValue(),
        }
        self._save_state({**self._state(), "pending": pending})
        self._publish(**pending)
        _OWN_FOLDERS.update(self.path + folder for folder in filled)
        self._discard_work(change)

    def _publish(
        self, change: str, filled: list[str], emptied: list[str], schema: dict
    ) -> None:
        """Swap staged folders into place. Paths are relative to the table root, and every step is idempotent."""
        for folder in filled:
            if files.exists(self.spark, self._staged(change) + folder):
                self._retire(folder, change)
                files.move(
                    self.spark, self._staged(change) + folder, self.path + folder
                )
        for folder in emptied:
            self._retire(folder, change)
        self._save_state(schema)
        self.spark.catalog.refreshByPath(self.path)

    def _retire(self, folder: str, change: str) -> None:
        fs, hadoop_path = files.resolve_path(self.spark, self.path + folder)
        if not fs.exists(hadoop_path):
            return
        if folder and not _OWN_FOLDERS.isdisjoint({self.path, self.path + folder}):
            fs.delete(hadoop_path, True)
        else:
            files.move(
                self.spark, self.path + folder, f"{self.path}.replaced/{change}{folder}"
            )

    def _staged(self, change: str) -> str:
        return f"{self.path}.staged-{change}"

    def _discard_work(self, change: str) -> None:
        fs, hadoop_path = files.resolve_path(self.spark, self._staged(change))
        fs.delete(hadoop_path, True)

    def _relative(self, partition_folder: str) -> str:
        segments = partition_folder.split("/")
        return "".join(
            f"/{segment}"
            for segment in segments[len(segments) - len(self.partition_columns) :]
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self.with_partition(df)
        if self.rebalance and self.partition_columns:
            df = df.hint("rebalance", *self.partition_columns)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_columns, *self.sort_by)
        return df.write.options(**self.options).partitionBy(*self.partition_columns)

    def _partitions_below(self, folder: str) -> dict[Partition, str]:
        depth = len(self.partition_columns)
        if depth == 0:
            return {(): folder}
        entries = files.find(
            self.spark, folder, "/".join(f"{name}=*" for name in self.partition_columns)
        )
        return {
            tuple(
                map(_parse_partition_value, entry.path.split("/")[-depth:])
            ): entry.path
            for entry in entries
        }

    def _require_empty_folder(self) -> None:
        if files.find(self.spark, self.path, "*"):
            raise FileExistsError(
                f"{self.path} holds files but is not a complete table; refusing to write there."
            )

    def _state(self) -> dict:
        return files.read_state(self.spark, f"{self.path}.schema")

    def _save_state(self, state: dict) -> None:
        files.write_state(self.spark, f"{self.path}.schema", state)


def append_parquet(writer: DataFrameWriter, path: str) -> None:
    """Append to a folder without committing orphaned files from a killed append.

    Hadoop commits everything in the attempt's working directory, and by default reuses the same attempt ID.
    """
    attempt_id = 1 + secrets.randbelow(2**30)
    writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
        path, mode="append"
    )


def _parse_partition_value(folder_name: str) -> str | None:
    value = unquote(folder_name.partition("=")[2])
    return None if value == NULL_PARTITION else value


def _merge_schemas(
    current_schema: StructType, incoming_schema: StructType
) -> StructType:
    """Append the new columns of ``incoming_schema`` to ``current_schema``, matching names case-insensitively."""
    existing_types = {field.name.lower(): field.dataType for field in current_schema}
    new_fields = []
    for field in incoming_schema.toNullable():
        existing_type = existing_types.get(field.name.lower())
        if existing_type is None:
            new_fields.append(field)
        elif existing_type != field.dataType:
            raise SchemaConflictError(
                f"{field.name} is stored as {existing_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    return StructType([*current_schema.fields, *new_fields])
