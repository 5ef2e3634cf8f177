"""Calendar helpers: Friday week labels, fiscal period labels and naive times as instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first, as accepted in fiscal period labels.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_MONTH_YEAR = r"(?U)^([A-Za-z]{3})\s+([0-9]{4})\z"
_YEAR_ONLY = r"^([0-9]{4})\z"


def friday_week_end(col) -> Column:
    """Label a date with the Friday ending its Saturday-to-Friday week.

    A Friday maps to itself, Saturday and Sunday to the following Friday.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.next_day(F.date_sub(c, 1), "Fri")


def parse_fiscal_period(col) -> Column:
    """Parse ``'Mar 2025'`` (any case, any white-space run) to 2025-03-01 and ``'2025'``
    to 2025-01-01.  Anything else, including padded labels, is null."""
    c = F.col(col) if isinstance(col, str) else col
    mon = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(F.regexp_extract(c, _MONTH_YEAR, 1)))
    year_my = F.regexp_extract(c, _MONTH_YEAR, 2).try_cast("int")
    year_y = F.regexp_extract(c, _YEAR_ONLY, 1).try_cast("int")
    month_year = F.when(c.rlike(_MONTH_YEAR) & (mon > 0) & (year_my >= 1), F.make_date(year_my, mon.cast("int"), F.lit(1)))
    year_only = F.when(c.rlike(_YEAR_ONLY) & (year_y >= 1), F.make_date(year_y, F.lit(1), F.lit(1)))
    return F.coalesce(month_year, year_only)


def epoch_micros(naive) -> Column:
    """Microseconds from 1970 to a naive timestamp read as UTC, whatever the session's time
    zone and its daylight saving."""
    c = F.col(naive) if isinstance(naive, str) else naive
    seconds = F.unix_date(F.to_date(c)) * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds.cast("long") * 1_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
