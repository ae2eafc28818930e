"""Column functions: pure expressions, evaluated inside Spark's generated code."""

from feedwright.functions.parsing import (
    parse_compact_date,
    parse_month_first_date,
    parse_whole_number,
)
from feedwright.functions.text import clean_token, field, split_fields, trim_blanks, trim_spaces
from feedwright.functions.attributes import (
    age_group,
    calendar_age,
    days_between,
    partner_type,
    stale_flag,
    tier_name,
)

__all__ = [
    "age_group",
    "calendar_age",
    "clean_token",
    "days_between",
    "field",
    "parse_compact_date",
    "parse_month_first_date",
    "parse_whole_number",
    "partner_type",
    "split_fields",
    "stale_flag",
    "tier_name",
    "trim_blanks",
    "trim_spaces",
]
