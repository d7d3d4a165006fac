"""Tests for strict JSON decoding. The malformed payloads are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, get_physical_plan
from tripmill.sources import json_records
from tripmill.sources.json_records import EPOCH_MILLIS, INTEGER, NUMBER, TEXT, TIME_TEXT

FIELDS = {
    "Id": INTEGER,
    "fare": NUMBER,
    "note": TEXT,
    "time": TIME_TEXT,
    "millis": EPOCH_MILLIS,
}

WELL_FORMED = {
    "{}": {},
    ' {"Id": -0, "fare": 7, "note": "é\\"", "id": "other", "error": 1}\n': {
        "Id": 0,
        "fare": 7.0,
        "note": 'é"',
    },
    '{"Id": null, "note": null, "fare": 1e2}': {"fare": 100.0},
    '{"Id": 9223372036854775807, "fare": 99999999999999999999}': {
        "Id": 2**63 - 1,
        "fare": 1e20,
    },
    '{"time": "2024-03-10 02:30:00"}': {"time": at("2024-03-10 02:30:00")},
    '{"millis": 253402300799999}': {"millis": at("9999-12-31 23:59:59.999")},
    '{"Id": 1, "Id": 2}': {"Id": 2},
    '{"Id": 1, "Id": null}': {},
    '{"Id": "one", "fare": [1], "Id": 2, "fare": 0.5}': {"Id": 2, "fare": 0.5},
    '{"note": 1, "note": ""}': {"note": ""},
    '{"other": {"Id": "nested", "a": 1, "a": 2}, "\\u0049d": 5}': {"Id": 5},
}

MALFORMED = [
    None,
    "",
    " ",
    "null",
    "42",
    '""',
    "[]",
    '[{"Id": 1}]',
    '{"Id": 1',
    '{"Id": 1,}',
    '{"Id": 1} x',
    '{"Id": 1}{"Id": 2}',
    '{"Id": 1},{"Id": 2}',
    '{"Id": 1}],[',
    '{"Id": 1}],[{"seal": true}]]}',
    '{"Id": 1}]],"other":[[1',
    "{'Id': 1}",
    "{Id: 1}",
    '{"Id": 01}',
    '{"Id": 1.0}',
    '{"Id": 1e2}',
    '{"Id": "1"}',
    '{"Id": ""}',
    '{"Id": true}',
    '{"Id": 9223372036854775808}',
    '{"Id": 2, "Id": 1.0}',
    '{"fare": "1.5"}',
    '{"fare": "NaN"}',
    '{"fare": NaN}',
    '{"fare": 1e999}',
    '{"note": 5}',
    '{"note": {"a": 1}}',
    '{"time": "2023-02-29 00:00:00"}',
    '{"time": 20240101}',
    '{"millis": -1}',
    '{"millis": 253402300800000}',
    '{"millis": 9223372036854775807}',
]


def decode(frame, decoder, payloads):
    return decoder(
        frame("text string", *zip(payloads)), "decoded", "text", FIELDS
    ).collect()


def test_decodes_well_formed_objects(frame):
    for row in decode(frame, json_records.with_json_object, WELL_FORMED):
        assert row.well_formed, row.text
        assert row.decoded.asDict() == {
            **dict.fromkeys(FIELDS),
            **WELL_FORMED[row.text],
        }


def test_flags_malformed_objects_without_raising(frame):
    rows = decode(frame, json_records.with_json_object, MALFORMED)
    assert [row.text for row in rows if row.well_formed is not False] == []


def test_decoding_fuzzed_objects_matches_python_json(frame):
    def reject_constant(constant):
        raise ValueError(constant)

    def decode_with_python(text):
        try:
            record = json.loads(text, parse_constant=reject_constant)
        except ValueError:
            return None
        field_types = {"Id": (int,), "fare": (int, float), "note": (str,)}
        if isinstance(record, dict) and all(
            type(record.get(n)) in (*types, type(None))
            for n, types in field_types.items()
        ):
            return tuple(map(record.get, field_types))
        return None

    rng = random.Random(9)
    tokens = '{ "Id" : 12 , "x" : [ 1 , { "y" : "z" } ] , "fare" : -0.5 , "note" : "a" , "Id" : 7 }'.split()
    fuzz_tokens = [
        *tokens,
        "null",
        "true",
        "NaN",
        "\\",
        '"',
        " ",
        "\t",
        "e1",
        ".",
        "+",
        "/**/",
        "",
        "",
        "",
    ]
    payloads = set()
    for _ in range(20_000):
        mutated = list(tokens)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(mutated))
            mutated[position] = rng.choice(("", mutated[position])) + rng.choice(
                fuzz_tokens
            )
        payloads.add("".join(mutated))
    rows = decode(frame, json_records.with_json_object, payloads)
    assert 100 < sum(row.well_formed for row in rows) < len(rows) / 2
    assert [
        row.text
        for row in rows
        if (row.decoded[:3] if row.well_formed else None)
        != decode_with_python(row.text)
    ] == []


def test_array_with_invalid_element_is_malformed(frame):
    expected = {
        "[]": True,
        '[{"Id": 1}, {}]': True,
        '[{}, {"Id": "x"}]': False,
        "[{}, null]": False,
    }
    expected |= dict.fromkeys(
        ["{}", "null", "[1]", "[{}", "[{}] [{}]", "[{}],[{}]", '[{}]],"a":[1', '""'],
        False,
    )
    assert {
        row.text: row.well_formed
        for row in decode(frame, json_records.with_json_array, expected)
    } == expected


def test_filters_do_not_reparse_json(spark):
    raw_df = spark.range(1).select(F.col("id").cast("string").alias("text"))
    decoded_df = json_records.with_json_object(raw_df, "record", "text", FIELDS)
    plan = get_physical_plan(
        decoded_df.filter("well_formed AND record.Id > 0 AND record.fare > 0").select(
            "record.*"
        )
    )
    assert plan.count("StructField(Id,LongType") == 1


def test_json_encode_keeps_nulls_and_json_decode_raises_on_malformed_input(frame):
    encoded = (
        frame("a bigint", (None,))
        .select(json_records.json_encode({"Id": F.col("a")}))
        .first()[0]
    )
    assert json.loads(encoded) == {"Id": None}
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        frame("text string", ('{"Id": ',)).select(
            json_records.json_decode("text", FIELDS)
        ).collect()
