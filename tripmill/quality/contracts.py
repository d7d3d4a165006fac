"""Schema contracts: the columns and types a model guarantees to downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


class ContractViolation(ValueError):
    """Raised when a model's schema does not match its contract."""


def check_contract(df: DataFrame, contract: Mapping[str, str]) -> DataFrame:
    """Validate that column names and types match the contract exactly, and select them in contract order.

    Only the schema is inspected, so an invalid model fails before any data is computed or written.
    """
    actual_types = dict(df.dtypes)
    violations = [f"{name} is missing" for name in contract if name not in actual_types]
    for name, data_type in actual_types.items():
        if name not in contract:
            violations.append(f"{name} is not declared")
        elif data_type != contract[name]:
            violations.append(f"{name} is {data_type}, not {contract[name]}")
    if violations:
        raise ContractViolation("; ".join(violations))
    return df.select(*contract)
