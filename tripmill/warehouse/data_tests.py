"""Data quality checks for each warehouse model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.plans.revenue import REVENUE_KEY
from tripmill.quality.checks import (
    Check,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
)
from tripmill.services import METERED_SERVICES


def build_primary_key_checks(column: str) -> list[Check]:
    return [check_unique(column), *check_not_null(column)]


def build_model_checks(zones_df: DataFrame) -> dict[str, list[Check]]:
    """Return the checks by model name. ``zones_df`` is the dimension that the fact table's zone IDs must reference."""
    service_type_check = check_accepted_values(
        "service_type", [service.label for service in METERED_SERVICES]
    )
    trip_checks = [
        *build_primary_key_checks("trip_id"),
        *check_not_null("vendor_id", "service_type", "pickup_datetime", "total_amount"),
        service_type_check,
    ]
    return {
        "stg_green_trips": check_not_null("vendor_id", "pickup_datetime"),
        "stg_yellow_trips": check_not_null("vendor_id", "pickup_datetime"),
        "int_trips": trip_checks,
        "fct_trips": [
            *trip_checks,
            check_relationships("pickup_location_id", zones_df, "location_id"),
            check_relationships("dropoff_location_id", zones_df, "location_id"),
        ],
        "dim_zones": build_primary_key_checks("location_id"),
        "dim_vendors": build_primary_key_checks("vendor_id"),
        "payment_type_lookup": build_primary_key_checks("payment_type"),
        "monthly_zone_revenue": [
            *check_not_null(
                *REVENUE_KEY, "revenue_monthly_total_amount", "total_monthly_trips"
            ),
            service_type_check,
            check_unique(*REVENUE_KEY),
        ],
    }
