"""Column expressions: document fields, date texts, calendar parts and labels."""

from quotebook.functions.dates import (
    calendar_parts,
    day_month_year,
    is_given,
    month_bounds,
    month_label,
    month_start,
    strict_date,
    weekday_monday0,
    weekend_flag,
)
from quotebook.functions.json_fields import (
    finite_or_null,
    json_market_cap,
    json_price,
    json_volume,
    market_data,
    measure,
    nan_to_null,
)
from quotebook.functions.labels import cents_half_even, price_label

__all__ = [
    "calendar_parts", "cents_half_even", "day_month_year", "finite_or_null",
    "is_given", "json_market_cap", "json_price", "json_volume", "market_data",
    "measure", "month_bounds", "month_label", "month_start", "nan_to_null",
    "price_label", "strict_date", "weekday_monday0", "weekend_flag",
]
