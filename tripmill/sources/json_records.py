"""Encoding flat records as JSON, and decoding them strictly.

``from_json`` alone forgives too much for a feed that others write to: it ignores text after
the value, turns numbers into strings and nulls fields of the wrong type. The strict decoders
call all of that malformed, so a caller can tell a damaged message from one with gaps.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.expressions import (
    ColumnOrName,
    all_of,
    as_column,
    finite_or_null,
)
from tripmill.functions.text import cast_valid_text, is_castable
from tripmill.functions.times import from_epoch_millis
from tripmill.operators.columns import with_column_evaluated_once
from tripmill.sources.tables import to_ddl

MAX_EPOCH_MILLIS = 253_402_300_799_999

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# A field name that no sender can know, so no text can imitate the envelope that it is parsed in.
_ENVELOPE_KEY = f"seal_{secrets.token_hex(6)}"


@dataclass(frozen=True)
class FieldKind:
    """What a field may hold.

    ``parsed_as`` is the type asked of the parser and ``json_types`` a pattern for the variant
    types that give it. ``accepts`` narrows the parsed values; ``value`` converts them and never fails.
    """

    parsed_as: str
    json_types: str
    accepts: Callable[[Column], Column] | None = None
    value: Callable[[Column], Column] = as_column


def _has_json_type(variant: Column, json_types: str) -> Column:
    return variant.isNull() | F.schema_of_variant(variant).rlike(
        f"^(VOID|{json_types})"
    )


def _is_valid_epoch_millis(millis: Column) -> Column:
    return millis.between(0, MAX_EPOCH_MILLIS)


INTEGER = FieldKind("bigint", "BIGINT")
NUMBER = FieldKind(
    "double",
    "BIGINT|DECIMAL|DOUBLE",
    accepts=lambda parsed: finite_or_null(parsed).isNotNull(),
)
TEXT = FieldKind(
    "variant",
    "STRING",
    accepts=lambda parsed: _has_json_type(parsed, "STRING"),
    value=lambda parsed: parsed.try_cast("string"),
)
TIME_TEXT = FieldKind(
    "string",
    "STRING",
    accepts=lambda parsed: is_castable(parsed, "timestamp_ntz"),
    value=lambda parsed: cast_valid_text(parsed, "timestamp_ntz"),
)
EPOCH_MILLIS = FieldKind(
    "bigint",
    "BIGINT",
    accepts=_is_valid_epoch_millis,
    value=lambda parsed: from_epoch_millis(
        F.when(_is_valid_epoch_millis(parsed), parsed)
    ),
)

Fields = Mapping[str, FieldKind]


def json_encode(fields: Mapping[str, Column]) -> Column:
    """One JSON object with the given fields. A null is written, never left out."""
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(record, {"ignoreNullFields": "false"})


def json_decode(text: ColumnOrName, fields: Fields) -> Column:
    """The fields of a trusted JSON object, just as they are written. Bad input fails the job."""
    return F.from_json(text, to_ddl(_parsed_types(fields)), {"mode": "FAILFAST"})


def with_json_object(
    rows: DataFrame, name: str, text: str, fields: Fields
) -> DataFrame:
    """Add ``well_formed``, whether ``text`` is exactly one well-formed object, and a struct of its fields.

    An object is well-formed if each listed field is absent, null or of its kind. Names are
    case-sensitive, other fields are ignored, and of repeated names the last counts.
    """
    parsed, records, intact = _parse_array(
        rows, F.concat(F.lit("["), text, F.lit("]")), fields
    )
    record = F.get(records, 0)
    well_formed = F.coalesce(
        intact & (F.size(records) == 1) & _is_valid_record(record, fields), F.lit(False)
    )
    return parsed.withColumns(
        {"well_formed": well_formed, name: _convert_record(record, fields)}
    ).drop("_parsed")


def with_json_array(rows: DataFrame, name: str, text: str, fields: Fields) -> DataFrame:
    """Add ``well_formed``, whether ``text`` is exactly one array of such objects, and an array of their structs."""
    parsed, records, intact = _parse_array(rows, F.col(text), fields)
    well_formed = F.coalesce(
        intact & F.forall(records, lambda record: _is_valid_record(record, fields)),
        F.lit(False),
    )
    converted = F.transform(records, lambda record: _convert_record(record, fields))
    return parsed.withColumns({"well_formed": well_formed, name: converted}).drop(
        "_parsed"
    )


def _parse_array(
    rows: DataFrame, text: Column, fields: Fields
) -> tuple[DataFrame, Column, Column]:
    """The rows with the text parsed, its records, and whether the parser had nothing to forgive.

    The text is parsed inside an envelope, as the first of two entries. The second is a seal, which
    is found in its place only if the text is one complete value.
    """
    envelope = F.concat(
        F.lit(f'{{"{_ENVELOPE_KEY}":['),
        text,
        F.lit(f',[{{"{_ENVELOPE_KEY}":true}}]]}}'),
    )
    entries = F.col("_parsed")[_ENVELOPE_KEY]
    intact = (
        (F.size(entries) == 2)
        & F.get(F.get(entries, 1), 0)[_ENVELOPE_KEY]
        & (F.col("_parsed.error").isNull() | _last_values_match_types(envelope, fields))
    )
    parsed = with_column_evaluated_once(
        rows, "_parsed", _parse_envelope(envelope, _parsed_types(fields))
    )
    return parsed, F.get(entries, 0), intact


def _parsed_types(fields: Fields) -> dict[str, str]:
    return {name: kind.parsed_as for name, kind in fields.items()}


def _parse_envelope(envelope: Column, types: Mapping[str, str]) -> Column:
    record = to_ddl({**types, _ENVELOPE_KEY: "boolean"})
    return F.from_json(
        envelope,
        f"{_ENVELOPE_KEY} array<array<struct<{record}>>>, error string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_record(record: Column, fields: Fields) -> Column:
    accepted = (
        record[name].isNull() | kind.accepts(record[name])
        for name, kind in fields.items()
        if kind.accepts
    )
    return record.isNotNull() & all_of(accepted)


def _convert_record(record: Column, fields: Fields) -> Column:
    return F.struct(
        *(kind.value(record[name]).alias(name) for name, kind in fields.items())
    )


def _last_values_match_types(envelope: Column, fields: Fields) -> Column:
    """A slower second look after a type error, which a repeated name may have put right."""

    def fits(record: Column) -> Column:
        return all_of(
            _has_json_type(record[name], kind.json_types)
            for name, kind in fields.items()
        )

    return F.exists(
        F.array(_parse_envelope(envelope, dict.fromkeys(fields, "variant"))),
        lambda parsed: parsed["error"].isNull()
        & F.forall(F.get(parsed[_ENVELOPE_KEY], 0), fits),
    )
