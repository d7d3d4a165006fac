"""String parsing and number formatting.

Spark's built-in casts accept values that are invalid in a trip file (``1e3``, ``NaN``, ``2024-01``),
so strings are validated against a regex for each type. Leading and trailing spaces are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.expressions import ColumnOrName, as_column

_DAY_OF_ANY_YEAR = (
    r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31)"
)
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

TYPE_PATTERNS = {
    "bigint": r" *-?[0-9]{1,18}(?:\.0)? *",
    "double": r" *-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *",
    "timestamp_ntz": rf" *(?:(?!0000)[0-9]{{4}}-{_DAY_OF_ANY_YEAR}|{_LEAP_YEAR}-02-29) {_TIME_OF_DAY} *",
}


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_castable(text: ColumnOrName, data_type: str) -> Column:
    """Check whether a string matches the pattern for ``data_type`` in :data:`TYPE_PATTERNS`."""
    return matches(text, TYPE_PATTERNS[data_type])


def cast_valid_text(text: ColumnOrName, data_type: str) -> Column:
    """Cast an already validated string to ``data_type``."""
    if data_type == "bigint":
        text = F.substring_index(text, ".", 1)
    return as_column(text).try_cast(data_type)


def safe_cast(text: ColumnOrName, data_type: str) -> Column:
    """Cast a string to ``data_type``. Malformed input returns null and never fails a job."""
    return F.when(is_castable(text, data_type), cast_valid_text(text, data_type))


def read_integer(text: ColumnOrName) -> Column:
    """Parse ``38``, ``' 38'``, ``038`` and ``38.0`` as 38; return null for ``38x``, ``?`` and the empty string."""
    return safe_cast(text, "bigint")


def read_time(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as ``TIMESTAMP_NTZ``; null if the date or time is invalid."""
    return safe_cast(text, "timestamp_ntz")


def decimal_text(number: ColumnOrName) -> Column:
    """Format a double as the shortest string with a decimal point and no exponent: 7.0, 0.0001."""
    # Adding zero turns a negative zero into zero.
    text = (as_column(number) + 0.0).cast("string")
    return F.when(text.contains("E"), _expand_scientific_notation(text)).otherwise(text)


def plain_text(number: ColumnOrName) -> Column:
    """Format like :func:`decimal_text`, but omit the decimal point for whole numbers: 7, 0.0001."""
    return F.rtrim(F.rtrim(decimal_text(number), F.lit("0")), F.lit("."))


def _expand_scientific_notation(text: Column) -> Column:
    digits = F.rtrim(F.translate(F.substring_index(text, "E", 1), "-.", ""), F.lit("0"))
    decimal_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), decimal_pos + 1), "0")
    fraction = F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits)
    unsigned = F.when(decimal_pos <= 0, fraction).otherwise(
        F.overlay(padded, F.lit("."), decimal_pos + 1, 0)
    )
    return F.concat(F.when(text.startswith("-"), "-").otherwise(""), unsigned)
