"""Small building blocks of column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` names it.

    Written out, an expression inside a higher-order function is worked out again for every
    element.
    """
    return F.transform(F.array(value), body)[0]
