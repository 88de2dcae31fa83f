"""Text cleaning and folding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters found in Portuguese text and their plain forms, used to fold panel types,
# cities and event labels before comparing them.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑáàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCNaaaaaeeeeiiiiooooouuuucn"


# Characters trimmed from the edges of workbook cells: space, tab and line breaks.
EDGE_WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """No-break spaces become spaces, zero-width characters and byte-order marks are removed,
    edges are trimmed and a blank value becomes null."""
    # One character map: no-break space to space; zero-width characters and byte-order marks
    # have no counterpart in the target string, so translate drops them.
    v = F.translate(_col(c), "\u00a0\u200b\u200c\u200d\ufeff", " ")
    v = F.trim(v, F.lit(EDGE_WHITESPACE))
    return F.when(v == "", F.lit(None)).otherwise(v)


def key_text(c) -> Column:
    """Cleaned text with inner runs of spaces collapsed, upper-cased."""
    return F.upper(F.regexp_replace(clean_text(c), r"\s+", " "))


def strip_accents(c) -> Column:
    return F.translate(_col(c), ACCENTED, PLAIN)


def fold(c) -> Column:
    """Trimmed, upper-cased and accent-free: the comparison form of labels and place names."""
    return F.upper(strip_accents(F.trim(_col(c))))


def digits_only(c) -> Column:
    """Tax ids: a trailing ``.0`` left by a spreadsheet is dropped, then only digits are kept."""
    v = F.regexp_replace(clean_text(c), r"\.0$", "")
    v = F.regexp_replace(v, r"[^0-9]", "")
    return F.when(v == "", F.lit(None)).otherwise(v)


def norm_key_part(c) -> Column:
    """Business-key form of a text part: trimmed, inner spaces collapsed, upper-case, null as ''."""
    return F.coalesce(F.upper(F.regexp_replace(F.trim(_col(c)), r"\s+", " ")), F.lit(""))


def upper_trim(c) -> Column:
    return F.upper(F.trim(_col(c)))
