"""Lenient numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def lenient_double(text: Column) -> Column:
    """Decimal text as a double; junk such as 'abc', '1d', 'NaN' or '' is null."""
    return F.when(F.regexp_like(text, F.lit(DECIMAL_NUMBER)), text.try_cast("double"))
