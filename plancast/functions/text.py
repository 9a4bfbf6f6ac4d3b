"""Text and number rules of the planning extracts, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest sheet name a workbook accepts; system keys are cut to this length.
SHEET_NAME_LIMIT = 31


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_apostrophes(c: Column | str) -> Column:
    """Remove every apostrophe: the ERP export marks text cells and thousands with it.

    Few texts hold one; a search for it costs far less than rewriting every text.
    """
    text = _col(c)
    return F.when(text.contains("'"), F.translate(text, "'", "")).otherwise(text)


def to_quantity(c: Column | str) -> Column:
    """Integer quantity from a raw cell text.

    Apostrophes (thousands marks) and surrounding spaces are removed, the text is
    read as a decimal number and truncated toward zero: "1'234" gives 1234,
    "2.9" gives 2, "-2.9" gives -2. Empty or null text gives 0. Whole numbers
    (the common case) are read directly as integers; only texts with a decimal
    point go through an exact decimal.
    """
    txt = F.trim(strip_apostrophes(c))
    return (F.when(txt.isNull() | (txt == ""), F.lit(0).cast("long"))
            .when(F.instr(txt, ".") == 0, txt.cast("long"))
            .otherwise(txt.cast("decimal(38,10)").cast("long")))


def system_key(c: Column | str, max_len: int | None = SHEET_NAME_LIMIT) -> Column:
    """Sheet key of a system: spaces become '_', then the name is cut to 31 characters.

    Truncation can merge distinct systems; ``max_len=None`` keeps whole names.
    """
    key = F.translate(_col(c), " ", "_")
    return key if max_len is None else F.substring(key, 1, max_len)


def vendor_number(code: Column | str) -> Column:
    """Vendor number of the order files: '000' followed by the code's digits, not padded."""
    return F.concat(F.lit("000"), _col(code).cast("string"))


def round_half_even(c: Column | str) -> Column:
    """Round to an integer with halves to even (2.5 gives 2, 3.5 gives 4)."""
    return F.bround(_col(c), 0)
