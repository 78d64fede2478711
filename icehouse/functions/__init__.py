"""Column expressions shared by the queries and jobs."""

from icehouse.functions.calendar import (
    day_bounds_utc,
    local_time,
    month_bounds,
    month_bounds_utc,
    month_text,
    parse_month,
)
from icehouse.functions.rules import (
    BAG_SIZES,
    SKU_BY_SIZE,
    is_delivered,
    pool_of_client,
    pool_of_note,
    shift_of_hour,
    sku_weight,
)
from icehouse.functions.text import (
    is_blank,
    is_decimal_text,
    is_int_text,
    normalize_sku,
    strip_text,
    zero_pad,
)

__all__ = [
    "BAG_SIZES",
    "SKU_BY_SIZE",
    "day_bounds_utc",
    "is_blank",
    "is_decimal_text",
    "is_delivered",
    "is_int_text",
    "local_time",
    "month_bounds",
    "month_bounds_utc",
    "month_text",
    "normalize_sku",
    "parse_month",
    "pool_of_client",
    "pool_of_note",
    "shift_of_hour",
    "sku_weight",
    "strip_text",
    "zero_pad",
]
