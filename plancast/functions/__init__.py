"""Column expressions shared by the operators."""

from plancast.functions.calendar import (
    fiscal_label_from_header,
    fiscal_month_label,
    fiscal_year_from_label,
    format_slash_date,
    iso_week_label,
    legacy_week_label,
    month_from_fiscal_label,
    week_from_label,
    week_start,
)
from plancast.functions.text import (
    round_half_even,
    strip_apostrophes,
    system_key,
    to_quantity,
    vendor_number,
)

__all__ = [
    "fiscal_label_from_header", "fiscal_month_label", "fiscal_year_from_label",
    "format_slash_date", "iso_week_label", "legacy_week_label",
    "month_from_fiscal_label", "week_from_label", "week_start",
    "round_half_even", "strip_apostrophes", "system_key", "to_quantity",
    "vendor_number",
]
