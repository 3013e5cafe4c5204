"""Domain constants and formulas for electricity and weather data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmark.functions import ColumnOrName, as_column
from wattmark.functions.numbers import exact_difference

# Technology classes reported by the grid API.
RENEWABLE = "Renovable"
ACCEPTED_CLASSES = (RENEWABLE, "No-Renovable")

# The daily mean temperature at which buildings need neither heating nor cooling.
BASE_TEMP_C = 18.0
# The (min, max) daily mean temperature expected from a working weather station.
PLAUSIBLE_TEMP_C = (-20.0, 50.0)


def is_subtotal(technology: ColumnOrName) -> Column:
    """Return whether the technology name denotes a subtotal of other technologies."""
    return as_column(technology).rlike("(?i)total")


def surrogate_key(name: ColumnOrName) -> Column:
    """Return a name's MD5 hex digest. Facts and dimensions both derive it, avoiding a lookup."""
    return F.md5(name)


def degree_days(
    temp_c: ColumnOrName,
    base_c: Column | float = BASE_TEMP_C,
    if_unknown: float | None = 0.0,
) -> dict[str, Column]:
    """Return heating and cooling degree days, or `if_unknown` where the daily mean is null."""
    delta_c = exact_difference(temp_c, F.lit(base_c))
    lower_bound = F.when(F.isnull(temp_c), if_unknown).otherwise(0.0)
    return {
        "heating_degree_days": F.greatest(lower_bound, -delta_c),
        "cooling_degree_days": F.greatest(lower_bound, delta_c),
    }


def to_gwh(mwh: ColumnOrName) -> Column:
    """Convert megawatt-hours to gigawatt-hours."""
    return as_column(mwh) / 1000
