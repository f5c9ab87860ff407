"""Column expressions shared by the operators."""

from stockledger.functions.expressions import (
    ci_equals,
    is_open_status,
    later_of,
    pack_date,
    ship_date,
    tier_sku_column,
)

__all__ = [
    "ci_equals",
    "is_open_status",
    "later_of",
    "pack_date",
    "ship_date",
    "tier_sku_column",
]
