"""Column expressions shared by the operators: text cleaning, numbers, dates, ordering."""

from equisift.functions.text import strip_all, to_symbol
from equisift.functions.numbers import clean_double
from equisift.functions.dates import epoch_micros, friday_week_end, parse_fiscal_period

__all__ = [
    "strip_all",
    "to_symbol",
    "clean_double",
    "friday_week_end",
    "parse_fiscal_period",
    "epoch_micros",
]
