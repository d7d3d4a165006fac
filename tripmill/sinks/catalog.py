"""Register tables and views in the Spark catalog for SQL access.

Paths are passed as fully qualified URIs, because the catalog resolves relative paths against its own directory.
"""

from __future__ import annotations

import threading
from typing import Literal
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill import files

# Replacing a table is not atomic, so block lookups from other threads between the drop and the create.
_TABLE_REPLACE_LOCK = threading.Lock()


def create_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType | None = None
) -> DataFrame:
    """Create or replace an external table over existing Parquet files without modifying them."""
    with _TABLE_REPLACE_LOCK:
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists and is not an external table; refusing to replace it."
                )
            spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
        spark.catalog.createTable(
            name, path=files.qualify_path(spark, path), source="parquet", schema=schema
        )
        if any(column.isPartition for column in spark.catalog.listColumns(name)):
            spark.catalog.recoverPartitions(name)
        return spark.table(name)


def points_at(spark: SparkSession, name: str, path: str) -> bool:
    """Return whether table ``name`` exists in the catalog with ``path`` as its location."""
    with _TABLE_REPLACE_LOCK:
        if not spark.catalog.tableExists(name):
            return False
        details = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
        ).collect()
    locations = [
        files.qualify_path(spark, unquote(row.data_type))
        for row in details
        if row.col_name == "Location"
    ]
    return files.qualify_path(spark, path) in locations


def materialize(
    df: DataFrame, name: str, kind: Literal["view", "table"], path: str | None = None
) -> DataFrame:
    """Create or replace a temporary view or a Parquet table from ``df``.

    Tables are written to ``path`` if given, otherwise to the catalog's warehouse directory.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif path and not spark.catalog.tableExists(name) and files.find(spark, path, "*"):
        raise FileExistsError(
            f"{path} holds files but is not the table {name}; refusing to write there."
        )
    else:
        write_options = {"path": files.qualify_path(spark, path)} if path else {}
        df.write.saveAsTable(name, format="parquet", mode="overwrite", **write_options)
    return spark.table(name)


def create_persistent_view(df: DataFrame, name: str, path: str) -> None:
    """Create or replace a persistent view from ``df``, which may only project and filter the Parquet table at ``path``.

    Unlike a temporary view, it can belong to a schema and outlive the session. The required SQL is
    generated from the DataFrame's analyzed plan so that each model has a single definition.
    """
    spark = df.sparkSession

    def plan_to_sql(plan: JavaObject) -> str:
        if plan.nodeName() == "LogicalRelation":
            return f"SELECT * FROM parquet.`{files.qualify_path(spark, path)}`"
        expressions = plan.expressions()
        expressions_sql = ", ".join(
            expressions.apply(index).sql() for index in range(expressions.size())
        )
        if plan.nodeName() == "Project":
            return f"SELECT {expressions_sql} FROM ({plan_to_sql(plan.child())})"
        if plan.nodeName() == "Filter":
            return (
                f"SELECT * FROM ({plan_to_sql(plan.child())}) WHERE {expressions_sql}"
            )
        raise ValueError(
            f"{name} needs a {plan.nodeName()}, so it can only be published as a table."
        )

    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS {plan_to_sql(df._jdf.queryExecution().analyzed())}"
    )
