"""Lenient number parsing for spreadsheet and API text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteledger.functions.text import clean_text


def _plain_number_text(c, cleaned: bool = False) -> Column:
    """Drops ``R$`` and spaces.  When a comma is present, dots are thousands marks and the comma
    is the decimal mark; otherwise a dot is the decimal mark."""
    v = (F.col(c) if isinstance(c, str) else c) if cleaned else clean_text(c)
    v = F.regexp_replace(v, r"R\$", "")
    v = F.regexp_replace(v, r"\s", "")
    return F.when(v.contains(","), F.regexp_replace(F.regexp_replace(v, r"\.", ""), ",", ".")).otherwise(v)


def parse_decimal(c, scale: int = 2, precision: int = 19, cleaned: bool = False) -> Column:
    """Money text to ``decimal(precision, scale)``, half-up; unparsable text or ``-`` gives null."""
    v = _plain_number_text(c, cleaned)
    num = F.when(v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), v).try_cast("decimal(38,10)")
    return F.round(num, scale).try_cast(f"decimal({precision},{scale})")


def parse_int_truncated(c, cleaned: bool = False) -> Column:
    """Integer text as written in workbooks: ``540.0`` is 540, fractions truncate, overflow is null."""
    v = _plain_number_text(c, cleaned)
    num = F.when(v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), v).try_cast("decimal(38,10)")
    return num.try_cast("int")


