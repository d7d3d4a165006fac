"""The three taxi services and their raw file schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.text import read_integer


@dataclass(frozen=True)
class Service:
    """A taxi service type. ``columns`` maps each raw column, in file order, to its SQL type."""

    name: str
    pickup: str
    dropoff: str
    columns: Mapping[str, str] = field(compare=False, repr=False)

    @property
    def table(self) -> str:
        return f"{self.name}_tripdata"

    @property
    def label(self) -> str:
        """The service name used in warehouse tables."""
        return self.name.capitalize()

    def code(self, column: str) -> Column:
        """Return an ID column as an integer. Green files store IDs as strings; unparseable values become null."""
        return (
            read_integer(column) if self.columns[column] == "string" else F.col(column)
        )


ID_COLUMNS = ("vendorid", "ratecodeid", "pulocationid", "dolocationid")

YELLOW = Service(
    "yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    columns={
        "vendorid": "bigint",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "ratecodeid": "bigint",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
        "airport_fee": "double",
        "cbd_congestion_fee": "double",
    },
)

GREEN = Service(
    "green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    columns={
        "vendorid": "string",
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        "store_and_fwd_flag": "string",
        "ratecodeid": "string",
        "pulocationid": "string",
        "dolocationid": "string",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "bigint",
        "trip_type": "bigint",
        "congestion_surcharge": "double",
    },
)

FHV = Service(
    "fhv",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    columns={
        "dispatching_base_num": "string",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
    },
)

METERED_SERVICES = (YELLOW, GREEN)
SERVICES = {service.name: service for service in (YELLOW, GREEN, FHV)}
