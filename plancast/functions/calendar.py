"""Calendar expressions: planning weeks, week labels and fiscal months.

All functions return Spark ``Column`` expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations used in fiscal month labels such as 'Apr-FY25'.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# First calendar month of the fiscal year (April).
FISCAL_START_MONTH = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(d: Column | str) -> Column:
    """Monday of the week containing ``d``."""
    return F.trunc(_col(d), "week")


def iso_week_monday(year: Column, week: Column) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year``.

    January 4th always falls in ISO week 1, so week 1 starts on the Monday of
    the week holding January 4th.
    """
    week1 = F.trunc(F.make_date(year, F.lit(1), F.lit(4)), "week")
    return F.date_add(week1, (week - F.lit(1)) * F.lit(7))


def week_from_label(label: Column | str) -> Column:
    """Monday of the week named by a header 'W{ISO week}.{ISO year}', e.g. 'W1.2026'.

    Parsed with plain string functions (no regular expression per row); text
    that is not such a header gives null.
    """
    c = F.trim(_col(label))
    dot = F.instr(c, ".")
    week = c.substr(F.lit(2), dot - F.lit(2)).try_cast("int")
    year = F.substring_index(c, ".", -1).try_cast("int")
    # Distances from the middle of 1 to 53 and of 1 to 9999: a range test would read the text twice.
    known_week = F.abs(week - F.lit(27).cast("long")) <= 26
    known_year = F.abs(year - F.lit(5000).cast("long")) <= 4999
    ok = c.startswith("W") & (dot > 2) & known_week & known_year
    return F.when(ok, iso_week_monday(year, week))


def legacy_week_label(d: Column | str) -> Column:
    """'W{ISO week}.{calendar year}', unpadded.

    This is the label the balance report matches supply on; it mixes the ISO
    week with the calendar year, so 2025-12-29 becomes 'W1.2025'.
    """
    c = _col(d)
    return F.concat(F.lit("W"), F.weekofyear(c).cast("string"), F.lit("."),
                    F.year(c).cast("string"))


def iso_week_label(d: Column | str) -> Column:
    """'W{ISO week}.{ISO week-numbering year}': 2025-12-29 becomes 'W1.2026'."""
    c = _col(d)
    return F.concat(F.lit("W"), F.weekofyear(c).cast("string"), F.lit("."),
                    F.extract(F.lit("YEAROFWEEK"), c).cast("string"))


def _month_number(abbrev: Column) -> Column:
    pairs = []
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.element_at(F.create_map(*pairs), abbrev)


def fiscal_label_from_header(header: Column | str, prefix_len: int = 28) -> Column:
    """The 'Mon-FYyy' label inside a month header.

    The export's header is a fixed-length prefix, the label and one closing
    character, e.g. 'Attach Rate Units per Sys. [Apr-FY24]'.
    """
    c = _col(header)
    return c.substr(F.lit(prefix_len + 1), F.length(c) - F.lit(prefix_len + 1))


def month_from_fiscal_label(label: Column | str) -> Column:
    """First day of the month named by 'Mon-FYyy'.

    The fiscal year yy starts in April of 20yy, so 'Mar-FY24' is 2025-03-01 and
    'Apr-FY25' is 2025-04-01.
    """
    c = _col(label)
    parts = F.regexp_extract(c, r"^([A-Za-z]{3})-FY(\d{1,2})$", 1)
    yy = F.regexp_extract(c, r"^([A-Za-z]{3})-FY(\d{1,2})$", 2)
    month = _month_number(parts)
    fy = F.lit(2000) + yy.cast("int")
    year = F.when(month >= FISCAL_START_MONTH, fy).otherwise(fy + F.lit(1))
    return F.when(yy != "", F.make_date(year, month, F.lit(1)))


def month_from_units_header(header: Column | str) -> Column:
    """First day of the month in a forecast header such as 'Units [Nov 2025]'; other text gives null."""
    pattern = r"\[([A-Za-z]{3}) (\d{4})\]"
    year = F.regexp_extract(_col(header), pattern, 2)
    return F.when(year != "", F.make_date(year.try_cast("int"), _month_number(F.regexp_extract(_col(header), pattern, 1)), F.lit(1)))


def fiscal_year_from_label(label: Column | str) -> Column:
    """Fiscal year named by 'Mon-FYyy' as 2000 + yy."""
    yy = F.regexp_extract(_col(label), r"^([A-Za-z]{3})-FY(\d{1,2})$", 2)
    return F.when(yy != "", F.lit(2000) + yy.cast("int"))


def fiscal_month_label(d: Column | str) -> Column:
    """'Mon-FYyy' for a date; the fiscal year is named for its starting year.

    2025-03-31 is 'Mar-FY24', 2025-04-01 is 'Apr-FY25'; years are unpadded.
    """
    c = _col(d)
    month = F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(c))
    fy = F.year(F.add_months(c, -(FISCAL_START_MONTH - 1))) % 100
    return F.concat(month, F.lit("-FY"), fy.cast("string"))


def format_slash_date(d: Column | str) -> Column:
    """'yyyy/MM/dd', the date format of purchase-order files."""
    return F.date_format(_col(d), "yyyy/MM/dd")


def calendar_week_stamp(d: Column | str) -> Column:
    """Run stamp 'CW{ww}_{yyyy}': zero-padded ISO week and calendar year, e.g. 'CW45_2025'."""
    c = _col(d)
    return F.concat(F.lit("CW"), F.lpad(F.weekofyear(c).cast("string"), 2, "0"), F.lit("_"),
                    F.year(c).cast("string"))


def day_stamp(ts: Column | str, with_time: bool = False) -> Column:
    """Run stamp 'ddMMyyyy', or 'ddMMyyyy_HHmm' with the time of day."""
    return F.date_format(_col(ts), "ddMMyyyy_HHmm" if with_time else "ddMMyyyy")


def monday(d: dt.date) -> dt.date:
    """Monday of the week containing a Python date."""
    return d - dt.timedelta(days=d.weekday())


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, n: int) -> dt.date:
    """First-of-month arithmetic on a Python date (the day is reset to 1)."""
    m = d.year * 12 + (d.month - 1) + n
    return dt.date(m // 12, m % 12 + 1, 1)
