"""Decimal types and casts for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column

from tripmill.functions.expressions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,3)"
TOTAL_TYPE = "decimal(38,3)"


def exact_amount(number: ColumnOrName) -> Column:
    """Cast a double to a decimal, rounding half away from zero to three places; null on overflow."""
    return as_column(number).try_cast(AMOUNT_TYPE)
