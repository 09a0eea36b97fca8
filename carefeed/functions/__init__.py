"""Column expressions of the feed parser and the derived fields."""

from carefeed.functions.calendar import (
    age_years,
    as_of_date,
    compact_date,
    days_since,
    elapsed_days,
    is_compact_date,
    last_consulted,
    period_days,
)
from carefeed.functions.text import (
    active_flag,
    country_key,
    field,
    route_for,
    split_fields,
    split_stripped,
    strip_whitespace,
    without_trailing_pipes,
)

__all__ = [
    "active_flag",
    "age_years",
    "as_of_date",
    "compact_date",
    "country_key",
    "days_since",
    "elapsed_days",
    "field",
    "is_compact_date",
    "last_consulted",
    "period_days",
    "route_for",
    "split_fields",
    "split_stripped",
    "strip_whitespace",
    "without_trailing_pipes",
]
