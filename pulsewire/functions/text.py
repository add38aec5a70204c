"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space at either end, like Python's str.strip(); Spark's trim
# removes spaces only.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True for a string that is empty or white space only."""
    return F.regexp_like(col, F.lit(r"(?U)^\s*$"))
