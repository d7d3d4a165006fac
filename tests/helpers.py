"""Helpers for building small test inputs and inspecting query plans."""

from __future__ import annotations

import contextlib
import gzip
import io
import json
from collections.abc import Iterator, Mapping
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from tripmill.services import Service
from tripmill.sources.tables import SCHEMAS, create_local_dataframe

at = datetime.fromisoformat


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextlib.contextmanager
def stopped_in(target: object, method: str) -> Iterator[None]:
    """Patch ``method`` to simulate a crash, and assert that the enclosed block fails because of it."""
    with mock.patch.object(
        target, method, side_effect=SimulatedCrash("stopped")
    ), pytest.raises(Exception, match="stopped"):
        yield


def make_raw_trips(spark: SparkSession, service: Service, *trips: Mapping) -> DataFrame:
    """Build a service's raw table. ``pickup`` and ``dropoff`` alias its timestamps; omitted trip columns are null."""
    aliases = {service.pickup: "pickup", service.dropoff: "dropoff"}
    rows = [
        (
            *(trip.get(aliases.get(name, name)) for name in service.columns),
            trip.get("file_month", date(2024, 1, 1)),
        )
        for trip in trips
    ]
    return create_local_dataframe(spark, rows, SCHEMAS[service.table])


def write_csv(directory: Path, name: str, *lines: str) -> None:
    """Write the lines to a Latin-1 file, gzip-compressed if ``name`` ends in ``.gz``."""
    content = "".join(f"{line}\n" for line in lines).encode("latin-1")
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )


def data_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final adaptive plan if the DataFrame has been executed."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def make_ride_message(
    pickup: str, zone: int | None = 1, total: float | None = 10.0
) -> str:
    millis = round((at(pickup) - datetime(1970, 1, 1)).total_seconds() * 1000)
    return json.dumps(
        {"PULocationID": zone, "total_amount": total, "tpep_pickup_datetime": millis}
    )


def make_green_trip_message(
    pickup: str, zone: int | None = 1, **extra_fields: float
) -> str:
    return json.dumps(
        {"PULocationID": zone, "lpep_pickup_datetime": str(at(pickup)), **extra_fields}
    )
