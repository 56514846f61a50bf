"""Missing-value handling and code normalization for string columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightstar.functions import ColumnOrName

# The tracking service's placeholder for a missing value. 'NA' is a valid airline and country code.
MISSING_VALUE = "N/A"


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def normalize_code(code: ColumnOrName) -> Column:
    """Trim spaces from a code and uppercase its ASCII letters. Non-ASCII letters are unchanged."""
    return F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)
