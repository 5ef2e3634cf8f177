"""Text cleaning for codes and names.

Spark's ``trim`` only removes the ASCII space, while exchange files carry tabs and
Unicode spaces (no-break space, ideographic space, ...).  ``strip_all`` removes every
Unicode white-space character at both ends, like Python's ``str.strip``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: (?U) turns \s into the Unicode White_Space class.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_all(col) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def to_symbol(col) -> Column:
    """Normalise a stored company code to a bare symbol: stripped and upper-cased."""
    return F.upper(strip_all(col))


def non_empty(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(c) > 0)
