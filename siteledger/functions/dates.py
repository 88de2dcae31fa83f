"""Date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteledger.functions.text import clean_text

# Spreadsheet day serials count days after this date.
SHEET_EPOCH = "1899-12-30"


def parse_sheet_date(c, cleaned: bool = False) -> Column:
    """Parse a workbook date cell.

    An integer 1..80000 is a spreadsheet day serial; otherwise ``dd/MM/yyyy``, ``dd/MM/yy`` (year
    2000 + yy) or ``yyyy-MM-dd`` with an optional `` HH:mm:ss``; anything else is null.  The shape
    is checked with a pattern first so that a two-digit year is never read as year 24.
    """
    v = (F.col(c) if isinstance(c, str) else c) if cleaned else clean_text(c)
    serial = F.when(
        v.rlike(r"^[0-9]{1,5}$") & (v.try_cast("int").between(1, 80000)),
        F.date_add(F.lit(SHEET_EPOCH).cast("date"), v.try_cast("int")),
    )
    dmy4 = F.when(v.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(v, "d/M/yyyy"))
    dmy2 = F.when(
        v.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"),
        F.try_to_date(
            F.concat(F.regexp_extract(v, r"^([0-9]{1,2}/[0-9]{1,2}/)", 1), F.lit("20"), F.substring(v, -2, 2)),
            "d/M/yyyy",
        ),
    )
    iso = F.when(
        v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"),
        F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd"),
    )
    return F.coalesce(serial, dmy4, dmy2, iso)


def add_months_minus_day(c, n: int) -> Column:
    """``add_months(start, n) - 1 day`` with the day clamped to the month end."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_sub(F.add_months(c, n), 1)
