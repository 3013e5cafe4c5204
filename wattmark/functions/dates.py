"""Date, timestamp and Spanish calendar expressions, all independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmark.functions import ColumnOrName

# Labels used in the published calendar.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
DAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")
SEASONS = ("Invierno", "Primavera", "Verano", "Otoño")
WORKDAY, WEEKEND = "Laborable", "Fin de semana"

ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def local_date(text: ColumnOrName) -> Column:
    """Parse the local date from the start of an ISO-8601 string, or return null if invalid.

    The offset is deliberately ignored: parsed as a timestamp, local midnight at +01:00 would fall
    on the previous UTC day.
    """
    date_str = F.substring(text, 1, 10)
    return F.when(date_str.rlike(ISO_DATE), date_str.try_cast("date"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC, with fractional seconds only as needed."""
    return F.concat(
        F.translate(_to_utc_ntz(timestamp).cast("string"), " ", "T"), F.lit("+00:00")
    )


def time_bucket(date: ColumnOrName, unit: str) -> Column:
    """Truncate a date to the start of its `week` (Monday), `month`, `quarter` or `year`."""
    return F.trunc(date, unit)


def month_label(date: ColumnOrName) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(date, "yyyy-MM")


def inclusive_day_count(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the days from `start_date` to `end_date`, inclusive."""
    return (F.datediff(end_date, start_date) + 1).cast("long")


def iso_weekday(date: ColumnOrName) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(date) + 1).cast("long")


def is_weekend(date: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or Sunday. Public holidays are not considered."""
    return F.weekday(date) >= 5


def day_type(date: ColumnOrName) -> Column:
    """Label a date as a weekend day or a workday."""
    weekend = is_weekend(date)
    return F.when(weekend, WEEKEND).when(~weekend, WORKDAY)


def day_name(date: ColumnOrName, names: Sequence[str] = DAY_NAMES) -> Column:
    """Return the weekday name. `names` lists the seven days, starting with Monday."""
    return F.get(F.lit(list(names)), F.weekday(date))


def month_name(date: ColumnOrName, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return the month name. `names` lists the twelve months, starting with January."""
    return F.get(F.lit(list(names)), F.month(date) - 1)


def season(date: ColumnOrName, names: Sequence[str] = SEASONS) -> Column:
    """Return the meteorological season. Each lasts three months; the first starts in December."""
    return F.get(F.lit(list(names)), (F.month(date) % 12 / 3).cast("int"))


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return all calendar attributes of a date, keyed by column name."""
    return {
        "year_number": F.year(date).cast("long"),
        "quarter_number": F.quarter(date).cast("long"),
        "month_number": F.month(date).cast("long"),
        "month_name": month_name(date),
        "iso_weekday": iso_weekday(date),
        "day_name": day_name(date),
        "is_weekend": is_weekend(date),
        "season": season(date),
    }


def _to_utc_ntz(timestamp: ColumnOrName) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
