"""Text cleaning expressions for raw intake fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact cell values that intake files use for "no value".
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]


def null_if_token(col: Column) -> Column:
    """NULL when the cell is one of the null tokens, else the cell unchanged."""
    return F.when(col.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` keeps tabs)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normalize_label(col: Column) -> Column:
    """Stripped and upper-cased, as used for status and severity."""
    return F.upper(strip_ws(col))


def normalize_category(col: Column) -> Column:
    """Stripped, upper-cased, each run of white space or hyphens made ``_``."""
    return F.regexp_replace(normalize_label(col), r"[\s\-]+", "_")
