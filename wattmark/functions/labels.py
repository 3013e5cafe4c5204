"""Locale-independent number and date formatting for reports. Null input yields a null label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmark.functions import ColumnOrName, as_column


def format_integer(value: ColumnOrName, unit: str) -> Column:
    """Format as an integer with a period as the thousands separator, e.g. '1.204 GWh'."""
    return _format_number(as_column(value), places=0, thousands=".", unit=unit)


def format_decimal(value: ColumnOrName, unit: str) -> Column:
    """Format with one decimal place and no thousands separator, e.g. '15.5 °C'."""
    return _format_number(as_column(value), places=1, thousands="", unit=unit)


def format_date(date: ColumnOrName) -> Column:
    """Format a date as DD/MM/YYYY, e.g. '28/02/2025'."""
    return F.date_format(date, "dd/MM/yyyy")


def _format_number(value: Column, places: int, thousands: str, unit: str) -> Column:
    """Format with half-even rounding. Negative values keep their sign even if rounded to zero."""
    digits = F.format_number(F.bround(F.abs(value), places), places)
    sign = F.when(value < 0, "-").otherwise("")
    return F.concat(sign, F.translate(digits, ",", thousands), F.lit(f" {unit}"))
