"""File listing and small state files on any file system that Spark can read."""

from __future__ import annotations

import json
import re
from contextlib import closing, suppress
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Java exceptions raised when reading a partially written file.
PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


@dataclass(frozen=True)
class FileEntry:
    """A file or folder found by :func:`find`."""

    path: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = JavaClass("org.apache.hadoop.fs.Path", spark._jvm._gateway_client)(
        path
    )
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[FileEntry]:
    """List the entries under ``folder`` that match the glob ``pattern``; empty if the folder doesn't exist."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = resolve_path(spark, f"{escaped_folder}/{pattern}")
    return [
        FileEntry(status.getPath().toString(), status.getLen())
        for status in fs.globStatus(hadoop_path) or []
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system. The target must not already exist."""
    fs, target_path = resolve_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_bytes(spark: SparkSession, path: str, offset: int, count: int) -> bytes:
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(offset)
        return bytes(stream.readNBytes(count))


def read_state(spark: SparkSession, path: str) -> dict:
    """Return the last state fully written by :func:`write_state`, or an empty dict if there is none."""
    return {
        name: value
        for name, value in _read_state_slots(spark, path)[-1][1].items()
        if name != "_version"
    }


def write_state(spark: SparkSession, path: str, state: dict) -> None:
    """Save a small JSON object, alternating between two files so a partial write leaves the last state readable."""
    (inactive_path, _), (_, latest_state) = _read_state_slots(spark, path)
    fs, hadoop_path = resolve_path(spark, inactive_path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(
            json.dumps(
                {**state, "_version": latest_state.get("_version", 0) + 1}
            ).encode()
        )


def _read_state_slots(spark: SparkSession, path: str) -> list[tuple[str, dict]]:
    """Return ``(path, state)`` for both state files, latest last. A missing or incomplete file has an empty state."""
    slots = [
        (slot_path, _read_json(spark, slot_path)) for slot_path in (path, f"{path}.alt")
    ]
    return sorted(slots, key=lambda slot: (slot[1].get("_version", 0), bool(slot[1])))


def _read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = resolve_path(spark, path)
    if fs.exists(hadoop_path):
        try:
            with closing(fs.open(hadoop_path)) as stream, suppress(ValueError):
                return json.loads(bytes(stream.readAllBytes()))
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                not in PARTIAL_WRITE_ERRORS
            ):
                raise
    return {}
