"""Numeric cleaning.

Spark orders NaN above every number, so ``NaN > 1.0`` is true and NaN wins ``max``.
Measures are therefore cast to double and NaN turned into null before any filter,
ranking or aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_double(col) -> Column:
    """Cast to double and map NaN to null.  Infinities stay."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.try_cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)

