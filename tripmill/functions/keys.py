"""Hash keys. They are persisted in tables, so the way values are serialised must never change."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.expressions import ColumnOrName, as_column


def concat_key(
    columns: Iterable[ColumnOrName], separator: str, null_placeholder: str = ""
) -> Column:
    """Concatenate the columns as strings. Timestamps use ``yyyy-MM-dd HH:mm:ss``, plus any fractional seconds."""
    parts = (
        F.coalesce(as_column(column).cast("string"), F.lit(null_placeholder))
        for column in columns
    )
    return F.concat_ws(separator, *parts)


def surrogate_key(
    columns: Iterable[ColumnOrName], separator: str = "|", null_placeholder: str = ""
) -> Column:
    """Return the lower-case hexadecimal MD5 hash of :func:`concat_key`."""
    return F.md5(concat_key(columns, separator, null_placeholder))
