"""Small building blocks for column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _reduce_balanced(
    combine: Callable[[Column, Column], Column], exprs: Sequence[Column]
) -> Column:
    """Reduce the expressions as a balanced tree; a long chain would overflow the analyser's stack."""
    if len(exprs) == 1:
        return exprs[0]
    middle = len(exprs) // 2
    return combine(
        _reduce_balanced(combine, exprs[:middle]),
        _reduce_balanced(combine, exprs[middle:]),
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return _reduce_balanced(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return _reduce_balanced(operator.or_, list(conditions) or [F.lit(False)])


def map_codes(code: ColumnOrName, names_by_code: Mapping[int, str]) -> Column:
    """Map a code to its name, or to null if the code is unknown."""
    return F.coalesce(
        *(F.when(as_column(code) == key, name) for key, name in names_by_code.items())
    )


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), as_column(number))


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal from a single JSON string; ``lit`` would send it to Spark element by element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
