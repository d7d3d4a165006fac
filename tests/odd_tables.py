"""Small synthetic raw tables covering ties, nulls, boundary values and malformed records.

Values are sampled from very short lists so that rows collide on every key and every tie-breaker is exercised.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripmill.services import FHV, GREEN, ID_COLUMNS, SERVICES, YELLOW, Service
from tripmill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

PICKUPS = (
    "1969-12-31 23:59:59.5",
    "2019-01-01 00:00:00",
    "2019-01-31 23:59:59.999999",
    "2019-02-01 00:00:00",
    "2019-10-05 10:00:59",
    "2019-12-31 23:59:00",
    "2020-01-01 00:00:00",
    "2020-02-29 12:00:00.120",
    "2024-01-20 08:00:00",
    "2024-02-29 23:59:59",
    "2024-03-10 02:30:00",
    "2024-03-15 23:55:00",
    "2024-06-30 23:59:59",
    "2025-10-31 23:59:59",
    "2025-11-01 00:00:00",
    "2025-11-02 01:30:00",
    "2025-11-15 00:00:00",
    "2025-11-25 07:00:00",
    "2025-12-01 06:00:00",
)
LANDED_PICKUPS = (
    "2021-12-31 23:59:59",
    "2022-01-01 00:00:00",
    "2022-02-10 11:59:59.999999",
    "2022-02-10 12:00:00",
    "2022-03-13 02:30:00",
    "2022-03-20 05:59:59.25",
    "2022-03-20 06:00:00",
    "2022-05-01 00:00:00",
)
FILE_MONTHS = (
    "2019-01",
    "2020-02",
    "2024-01",
    "2024-03",
    "2024-04",
    "2024-06",
    "2025-10",
    "2025-11",
)
DURATIONS_SECONDS = (-61, 0, 1, 300, 300.5, 900, 3 * 86_400)
NUMBERS = (
    None,
    0.0,
    -0.0,
    1.0,
    1.0,
    1.0,
    7.25,
    7.25,
    -7.25,
    0.0005,
    -2.0015,
    100.0,
    12_500_000.0,
)
CODES = {
    "vendorid": (None, 1, 1, 1, 2, 6),
    "pulocationid": (None, 1, 1, 12, 38, 999),
    "dolocationid": (None, 3, 23),
}
ZONES = (
    (1, "North", "Twin", "Core"),
    (3, "north", "twin", None),
    (12, None, "Twin", "Outer"),
    (23, "South", None, ""),
    (38, "South", "Larkmoor Quay", "Core"),
    (39, "South", "Larkmoor Quay", "Core"),
    (40, "Öde", ' "None", Upper ', "None"),
)


def write_table(
    output_dir: Path, name: str, rows: Iterable[Mapping], file_name: str | None = None
) -> None:
    """Write rows to Parquet using the schema in ``SCHEMAS[name]``. Missing columns are written as null."""
    columns = (column.split() for column in SCHEMAS[name].replace("`", "").split(", "))
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        output_dir / (file_name or f"{name}.parquet"),
    )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    for service in SERVICES.values():
        write_table(
            output_dir,
            service.table,
            _add_near_duplicates(rng, [_random_trip(rng, service) for _ in range(500)]),
        )
    write_table(
        output_dir,
        "trip_landing",
        _add_near_duplicates(rng, [_random_landing_row(rng) for _ in range(900)]),
    )
    write_table(output_dir, "ride_messages", _random_messages(rng, YELLOW))
    write_table(output_dir, "green_trip_messages", _random_messages(rng, GREEN))
    write_table(output_dir, "trip_api_pages", _random_api_pages(rng))
    _write_archive(rng, output_dir)
    zone_columns = ("locationid", "borough", "zone", "service_zone")
    write_table(
        output_dir,
        "taxi_zone_lookup",
        (dict(zip(zone_columns, zone)) for zone in ZONES),
    )
    labels = {0: "Unstated", 1: "Unstated", 2: None}
    write_table(
        output_dir,
        "payment_type_lookup",
        ({"payment_type": c, "description": d} for c, d in labels.items()),
    )
    names = {0: "quote", 1: "card", 2: "unknown"}
    write_table(
        output_dir,
        "payment_lookup",
        ({"payment_type_id": c, "payment_type_name": n} for c, n in names.items()),
    )


def _random_trip_times(
    rng: random.Random, pickups: Iterable[str]
) -> tuple[datetime | None, datetime | None]:
    pickup = datetime.fromisoformat(rng.choice(list(pickups)))
    dropoff = pickup + timedelta(seconds=rng.choice(DURATIONS_SECONDS))
    return tuple(
        None if rng.random() < 0.08 else timestamp for timestamp in (pickup, dropoff)
    )


def _random_trip(rng: random.Random, service: Service) -> dict:
    month = rng.choice(FILE_MONTHS)
    row = {"file_month": date.fromisoformat(f"{month}-01")}
    for name, data_type in service.columns.items():
        if data_type == "double":
            row[name] = rng.choice(
                (*NUMBERS, 1e15, float("inf")) if name == "extra" else NUMBERS
            )
        elif data_type == "bigint" or name in ID_COLUMNS:
            row[name] = rng.choice(CODES.get(name, (None, 0, 1, 1, 2, 99)))
            if data_type == "string" and row[name] is not None:
                row[name] = rng.choice(
                    ("{}", "{}", "{}", " {} ", "0{}", "{}.0", "{}x", "+{}", "")
                ).format(row[name])
        elif data_type == "string":
            row[name] = rng.choice((None, "Y", "N", "N", "n", " N", "", " ", "é"))
    eligible_pickups = (
        pickup for pickup in PICKUPS if pickup[:7] <= month or month == FILE_MONTHS[-1]
    )
    row[service.pickup], row[service.dropoff] = _random_trip_times(
        rng, eligible_pickups
    )
    return row


def _add_near_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add chains of near-duplicate rows, each differing from the previous one in at most two columns."""
    for row in rng.sample(rows, len(rows) // 3):
        for _ in range(rng.randint(1, 6)):
            name = rng.choice([*row, *(name for name in row if "datetime" in name)] * 2)
            is_event_time = isinstance(row[name], datetime) and name != "extracted_at"
            row = {
                **row,
                name: (
                    row[name] + timedelta(seconds=1)
                    if is_event_time
                    else rng.choice(rows).get(name)
                ),
            }
            if (row["pulocationid"], row["dolocationid"]) == (1, 23):
                rows.append({**row, "pulocationid": 12, "dolocationid": 3})
            rows.append(row)
    rng.shuffle(rows)
    return rows


def _random_landing_row(rng: random.Random) -> dict:
    trip = _random_trip(rng, YELLOW)
    row = {
        name: trip[name]
        for name in (
            *CODES,
            "payment_type",
            "trip_distance",
            "fare_amount",
            "total_amount",
        )
    }
    prefix = rng.choice(("tpep_", "lpep_", ""))
    for name, timestamp in zip(
        ("pickup_datetime", "dropoff_datetime"), _random_trip_times(rng, LANDED_PICKUPS)
    ):
        row[name] = rng.choice((None, "", "2022-02-30 10:00:00", "2022-04-01 10:00:00"))
        if timestamp is not None:
            row[prefix + name] = timestamp if prefix else str(timestamp)
    return {
        **row,
        "passenger_count": rng.choice((None, 1.0, -1.0)),
        "taxi_type": rng.choice(("yellow", "Yellow")),
        "source_url": rng.choice(
            ("https://a.invalid/x?y=1", "https://A.invalid/x?y=1", "")
        ),
        "extracted_at": datetime(2022, 5, rng.choice((1, 5, 9))),
    }


def _random_json_value(rng: random.Random, valid_value: object) -> object:
    return (
        valid_value
        if rng.random() < 0.96
        else rng.choice((None, None, "7", 2.5, True, [1], {"a": 1}, -1, 2**63))
    )


def _random_json_record(rng: random.Random, fields: Mapping[str, object]) -> dict:
    sampled_fields = [
        (name, _random_json_value(rng, value))
        for name, value in fields.items()
        if rng.random() < 0.97
    ]
    return dict(rng.sample(sampled_fields, len(sampled_fields)))


def _random_messages(rng: random.Random, service: Service) -> list[dict]:
    messages = []
    for index in range(600):
        pickup = datetime(2025, 3, 8, 22) + timedelta(
            seconds=index // 10 * 300 + rng.choice((0, 0, 1, 5, -6, -4000))
        )
        fields = {
            "PULocationID": rng.choice((1, 1, 12, 23, 999)),
            "DOLocationID": 3,
            "pulocationid": "not the listed field",
            "trip_distance": rng.choice((5, 5.0, 5.01)),
            "total_amount": rng.choice((None, 7.25, -7.25)),
        }
        if service == YELLOW:
            fields[service.pickup] = int(
                (pickup - datetime(1970, 1, 1)).total_seconds()
            ) * 1000 + rng.choice((0, 1))
        else:
            fields |= {
                service.pickup: str(pickup),
                "tip_amount": rng.choice((None, 1.5)),
                "passenger_count": 1,
            }
            fields[service.dropoff] = (
                str(pickup) if rng.random() < 0.97 else "2025-02-29 00:00:00"
            )
        payload = json.dumps(_random_json_record(rng, fields))
        if rng.random() < 0.06:
            payload = rng.choice(
                (
                    None,
                    "",
                    "  ",
                    "\t",
                    "null",
                    "42",
                    "{}",
                    payload[:-1],
                    payload * 2,
                    f"[{payload}]",
                )
            )
        messages.append(
            {"msg_offset": index**3 - 50, "sent_at": pickup, "payload": payload}
        )
    rng.shuffle(messages)
    return messages


def _random_api_pages(rng: random.Random) -> list[dict]:
    def generate_page() -> str:
        fields = {
            "vendor_id": 1,
            "payment_method": "Càrd ",
            "pickup_datetime": "2024-03-10 02:30:00",
            "fare_amount": 7,
        }
        return json.dumps(
            [_random_json_record(rng, fields) for _ in range(rng.randint(1, 4))]
        )

    bodies = {page_no: generate_page() for page_no in range(-1, 40) if page_no != 4}
    bodies |= {
        0: "[]",
        6: "[null]",
        7: "{}",
        8: generate_page()[:-1],
        9: "[{}]",
        10: "[[]]",
        11: "",
        30: " [\n] ",
        35: "[]",
    }
    return [{"page_no": page_no, "body": body} for page_no, body in bodies.items()]


def _format_csv_field(rng: random.Random, value: object) -> str:
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    if isinstance(value, int):
        return rng.choice(("{}", "{}", "{}.0", " {}")).format(value)
    return "" if value is None or value == float("inf") else str(value)


def _write_archive(rng: random.Random, output_dir: Path) -> None:
    manifest, lines = [], [("unlisted.csv", "1,2,3")]
    for service in SERVICES.values():
        row_pool = [
            {
                k: _format_csv_field(rng, v)
                for k, v in _random_trip(rng, service).items()
            }
            for _ in range(25)
        ]
        for month in range(1, 9):
            name = f"{service.table}_2020-{month:02}.csv"
            columns = rng.sample(
                list(service.columns), len(service.columns) - month % 2
            )
            columns += rng.choice(([], ["base_name"], ["Odd name.", ""], columns[:1]))
            columns += [
                name
                for name in ("trip_type", "airport_fee")
                if month == 2 and name not in columns
            ]
            header = ",".join(
                rng.choice((str.upper, str.lower))(column) for column in columns
            )
            body = [
                ",".join(row.get(column, "Café") for column in columns)
                for row in rng.choices(row_pool, k=month * 3)
            ]
            if month == 3 or (service == FHV and month > 6):
                body += ["", header, body[0] + ",", body[1].replace("-0", "-2")]
            manifest.append(
                (
                    name,
                    service.name,
                    date(2020, month, 1),
                    {5: None, 6: "<html>"}.get(month, header),
                )
            )
            lines += [(name, line) for line in ([] if month == 4 else body)]
    manifest.append(("boat.csv", "boat", date(2020, 1, 1), "a,b"))
    file_columns = ("file_name", "service", "file_month", "header_line")
    write_table(
        output_dir, "csv_files", (dict(zip(file_columns, entry)) for entry in manifest)
    )
    indexed_lines = enumerate(lines)
    rows = [
        {"line_id": 7 * i, "file_name": name, "raw_line": line.encode("latin-1")}
        for i, (name, line) in indexed_lines
    ]
    write_table(output_dir, "csv_lines", rng.sample(rows, len(rows)))
