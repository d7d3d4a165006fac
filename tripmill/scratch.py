"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results are written to shared storage rather than executor-local
disk, so that they survive executor loss.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmill import files

# Collecting a finished plan takes two GC passes, and the background cleaners must run between them.
CLEANER_PAUSE_SECONDS = 0.6


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmill-"))
    return sc.getCheckpointDir()


def _create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    scratch_dir = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.make_folder(spark, scratch_dir)
    return scratch_dir


def create_session_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    scratch_dir = _create_scratch_dir(spark, prefix)
    fs, hadoop_path = files.resolve_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def _write_and_reload(df: DataFrame, scratch_dir: str) -> DataFrame:
    df.write.parquet(f"{scratch_dir}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage and giving it accurate size statistics."""
    return _write_and_reload(df, create_session_dir(df.sparkSession, "stored"))


@contextmanager
def stored_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`checkpoint_to_parquet`, but delete the files when the block exits. Suits long-running jobs."""
    scratch_dir = _create_scratch_dir(df.sparkSession, "stored")
    try:
        yield _write_and_reload(df, scratch_dir)
    finally:
        fs, hadoop_path = files.resolve_path(df.sparkSession, scratch_dir)
        fs.delete(hadoop_path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark cleans up the shuffle files of completed steps.

    Spark removes these files once their plans are garbage collected, but only forces a GC every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()
    time.sleep(CLEANER_PAUSE_SECONDS)
    spark._jvm.System.gc()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context. Lineage is preserved, so lost cache blocks are recomputed."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
