"""JDBC sinks for relational database tables.

Spark's JDBC writer has at-least-once semantics: a task that commits and then loses its executor is
retried. Every row therefore has a unique key, which is used to detect and remove duplicates.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import KW_ONLY, dataclass, field, replace
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripmill.scratch import create_session_dir
from tripmill.sources.tables import create_local_dataframe

JDBC_URL_CONF_KEY = "spark.tripmill.jdbc.url"

_DATABASE_SELECTION_LOCK = threading.Lock()


def database_url(spark: SparkSession) -> str:
    """Return the JDBC URL configured by ``spark.tripmill.jdbc.url``.

    If it is unset, a local-mode session falls back to an embedded Derby database that lasts as long
    as the application. Other sessions must set it, because remote executors cannot reach that database.
    """
    with _DATABASE_SELECTION_LOCK:
        if not spark.conf.get(JDBC_URL_CONF_KEY, None):
            if spark.sparkContext.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {JDBC_URL_CONF_KEY} to a database that every executor can reach."
                )
            database_dir = urlparse(create_session_dir(spark, "database")).path
            spark._jvm.System.setProperty(
                "derby.stream.error.file", f"{database_dir}/derby.log"
            )
            spark.conf.set(
                JDBC_URL_CONF_KEY, f"jdbc:derby:{database_dir}/trips;create=true"
            )
        return spark.conf.get(JDBC_URL_CONF_KEY)


@dataclass(frozen=True)
class JdbcTable:
    """A table called ``name`` in the database at ``url``.

    ``properties`` are JDBC connection properties, such as user and password. ``connections``
    limits how many tasks use the database concurrently; ``batch_rows`` is the insert batch and fetch size.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    _: KW_ONLY
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    def clear(self) -> None:
        """Delete all rows, if the table exists."""
        if self._exists():
            self._transact(f"DELETE FROM {self.name}")

    @property
    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quoted(self, *columns: str) -> str:
        return ", ".join(map(self._dialect.quoteIdentifier, columns))

    def _index_on(self, *columns: str) -> str:
        return f"CREATE INDEX {self.name.rpartition('.')[2]}_key ON {self.name} ({self._quoted(*columns)})"

    def _options(self) -> dict[str, str | int]:
        return {
            **self.properties,
            "url": self.url,
            "numPartitions": self.connections,
            "preferTimestampNTZ": "true",
        }

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self._options(), fetchsize=self.batch_rows
        )

    def _insert(self, df: DataFrame, keys: Sequence[str], mode: str) -> None:
        # Repartition explicitly, because the JDBC writer's coalesce would also reduce upstream parallelism.
        writer = df.repartition(self.connections, *keys).write.format("jdbc").mode(mode)
        writer.options(
            **self._options(), dbtable=self.name, batchsize=self.batch_rows
        ).save()

    def _exists(self) -> bool:
        """Check whether the table exists, using the same portable probe query as Spark."""
        with self._statement() as statement:
            try:
                statement.executeQuery(f"SELECT 1 FROM {self.name} WHERE 1 = 0")
            except Py4JJavaError:
                return False
        return True

    def _transact(self, *sql_statements: str) -> None:
        """Execute the statements atomically in a single transaction."""
        with self._statement() as statement:
            connection = statement.getConnection()
            connection.setAutoCommit(False)
            try:
                for sql in sql_statements:
                    statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _statement(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement, connecting through Spark so that drivers supplied with ``--jars`` are found."""
        jvm = self.spark._jvm
        options_map = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": self.name}
        )
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            options_map
        )
        connection_factory = self._dialect.createConnectionFactory(jdbc_options)
        with closing(connection_factory.apply(-1)) as connection, closing(
            connection.createStatement()
        ) as statement:
            yield statement


@dataclass(frozen=True)
class DatabaseTable(JdbcTable):
    """A table that supports full loads and appends. ``key`` names a unique, indexed integer column."""

    key: str

    def create_if_absent(self, schema: StructType) -> None:
        if not self._exists():
            self._write(create_local_dataframe(self.spark, [], schema), "errorifexists")
            self._transact(self._index_on(self.key))

    def replace(self, df: DataFrame) -> None:
        """Recreate the table with the schema and rows of ``df``, building the index after the load."""
        self._write(df, "overwrite")
        self._transact(self._index_on(self.key))
        if self._delete_repeats("1 = 1"):
            self.append(df)

    def append(self, df: DataFrame) -> None:
        """Insert only rows whose key is not already in the table, so that replaying a batch is idempotent."""
        min_key, max_key = df.agg(F.min(self.key), F.max(self.key)).first()
        if min_key is None:
            return
        range_condition = f"{self._quoted(self.key)} BETWEEN {min_key} AND {max_key}"
        while True:
            existing_df = (
                self._read(range_condition)
                if self._key_range(range_condition)
                else None
            )
            new_df = (
                df
                if existing_df is None
                else df.join(existing_df.select(self.key), self.key, "left_anti")
            )
            self._write(new_df, "append")
            if not self._delete_repeats(range_condition):
                return

    def read(self) -> DataFrame:
        """Read the whole table in parallel, partitioned by key range."""
        return self._read("1 = 1")

    def _write(self, df: DataFrame, mode: str) -> None:
        self._insert(df, [self.key], mode)

    def _read(self, condition: str) -> DataFrame:
        min_key, max_key = self._key_range(condition) or (0, self.connections)
        reader = self._reader().options(
            partitionColumn=self.key, lowerBound=min_key, upperBound=max_key
        )
        return reader.load(
            dbtable=f"(SELECT * FROM {self.name} WHERE {condition}) chosen"
        )

    def _key_range(self, condition: str) -> tuple[int, int] | None:
        key = self._quoted(self.key)
        with self._statement() as statement:
            result_set = statement.executeQuery(
                f"SELECT MIN({key}), MAX({key}) FROM {self.name} WHERE {condition}"
            )
            result_set.next()
            bounds = result_set.getLong(1), result_set.getLong(2)
            return None if result_set.wasNull() else bounds

    def _delete_repeats(self, condition: str) -> bool:
        """Delete all rows with a duplicated key, keeping no copy, and return whether any were found."""
        key = self._quoted(self.key)
        duplicate_keys_sql = f"SELECT {key} FROM {self.name} WHERE {condition} GROUP BY {key} HAVING COUNT(*) > 1"
        with self._statement() as statement:
            if not statement.executeQuery(duplicate_keys_sql).next():
                return False
            statement.executeUpdate(
                f"DELETE FROM {self.name} WHERE {key} IN ({duplicate_keys_sql})"
            )
            return True


@dataclass(frozen=True)
class KeyedTable(JdbcTable):
    """An aggregate table maintained by upserting on its primary key.

    Executors write each batch to a staging table, ``<name>_batch``, which is then merged into the target in
    one transaction. Readers never see a partial batch, and only portable SQL is required.
    """

    def create_if_absent(self, schema: StructType, keys: Sequence[str]) -> None:
        column_defs = ", ".join(
            f"{self._quoted(column.name)} {self._type_of(column)}{' NOT NULL' if column.name in keys else ''}"
            for column in schema
        )
        staging = self._batch
        if not self._exists():
            self._transact(
                f"CREATE TABLE {self.name} ({column_defs}, PRIMARY KEY ({self._quoted(*keys)}))"
            )
        if not staging._exists():
            create_sql = f"CREATE TABLE {staging.name} ({column_defs}, {self._quoted('stays')} INTEGER)"
            self._transact(create_sql, staging._index_on(*keys))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed`` and upsert ``df``. The operation is idempotent."""
        staging = self._batch
        changes = df.withColumn("stays", F.lit(1))
        if removed is not None:
            changes = changes.unionByName(removed.withColumn("stays", F.lit(0)))
        staging.clear()
        staging._insert(changes, keys, "append")
        value_cols = [name for name in df.columns if name not in keys]
        join_condition = " AND ".join(
            f"sent.{key} = {self.name}.{key}" for key in map(self._quoted, keys)
        )
        # Group by key to deduplicate rows inserted by task retries.
        select_list = ", ".join(
            [
                self._quoted(*keys),
                *(f"MAX({self._quoted(name)})" for name in value_cols),
            ]
        )
        self._transact(
            f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {staging.name} sent WHERE {join_condition})",
            f"INSERT INTO {self.name} ({self._quoted(*keys, *value_cols)}) SELECT {select_list} FROM {staging.name} "
            f"WHERE {self._quoted('stays')} = 1 GROUP BY {self._quoted(*keys)}",
        )

    def read(self) -> DataFrame:
        """Read the whole table. One connection is enough, as there is one row per window and key, not per message."""
        return self._reader().load(dbtable=self.name)

    @property
    def _batch(self) -> KeyedTable:
        return replace(self, name=f"{self.name}_batch")

    def _type_of(self, column: StructField) -> str:
        sql = self.spark._jvm.org.apache.spark.sql
        data_type = sql.types.DataType.fromJson(column.dataType.json())
        return sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            data_type, self._dialect
        ).databaseTypeDefinition()
