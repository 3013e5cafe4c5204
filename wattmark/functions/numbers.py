"""Exact decimal arithmetic on double columns.

Meters report decimals, so ties, thresholds and rounding must follow decimal semantics: 0.1 + 0.2
has to equal 0.3 regardless of the order in which partitions are summed. Each double is therefore
interpreted as its shortest decimal representation. Sums and differences use decimals with scale 20.
Values too large or too small for that type are tracked separately as doubles, so no finite value
overflows or is lost.

These expressions duplicate their arguments in the plan, so pass columns instead of nesting calls.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from wattmark.functions import ColumnOrName, as_column

WIDE_DECIMAL = "decimal(37, 20)"
DECIMAL_MAGNITUDES = 1e-12, 1e16
MILLION = 1e6
# Doubles represent integers with up to this many digits exactly.
DOUBLE_DIGITS = 15


def exact_sum(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum over a group or window, ignoring nulls. The result is independent of row order."""
    decimal, remainder = _split_decimal_double(value)
    sums = F.try_sum(decimal), F.sum(remainder), F.sum(value)
    decimal_sum, remainder_sum, fallback = (
        agg if over is None else agg.over(over) for agg in sums
    )
    return F.coalesce(decimal_sum.cast("double") + remainder_sum, fallback)


def exact_mean(value: ColumnOrName) -> Column:
    """Return the group mean, ignoring nulls. Only the final division is inexact."""
    decimal, remainder = _split_decimal_double(value)
    return F.coalesce(
        F.try_avg(decimal).cast("double") + F.avg(remainder), F.avg(value)
    )


def exact_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract `right` from `left` with decimal semantics, so that 18 - 17.9 is 0.1."""
    left, right = as_column(left), as_column(right)
    return F.coalesce(
        (_to_millionths(left) - _to_millionths(right)) / MILLION,
        (_to_wide_decimal(left) - _to_wide_decimal(right)).cast("double"),
        left - right,
    )


def exact_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, times: int = 1
) -> Column:
    """Return `times * numerator / denominator`, or null if the denominator is 0.

    Equivalent fractions produce identical doubles.
    """
    scale = _scale_for(F.greatest(F.abs(numerator), F.abs(denominator)))
    return F.try_divide(
        _apply_scale(numerator, scale) * times, _apply_scale(denominator, scale)
    )


def safe_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if either is null or `total` is 0."""
    return exact_ratio(part, total, times=100)


def covariance(left: str, right: str) -> Column:
    """Return a group's population covariance, which is exactly 0 if either column is constant."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return F.when(both_vary, F.covar_pop(left, right)).otherwise(0.0)


def interpolate(
    start: Column, end: Column, step: Column | int, num_steps: Column | int
) -> Column:
    """Linearly interpolate from `start` to `end` at the fraction `step / num_steps`."""
    scale = _scale_for(F.greatest(F.abs(start), F.abs(end)) * num_steps)
    weighted_sum = (
        _apply_scale(start, scale) * (num_steps - step)
        + _apply_scale(end, scale) * step
    )
    return F.try_divide(weighted_sum, scale * num_steps)


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a sorted array, averaging the two middle values if its size is even."""
    count = F.size(values)
    lower, upper = (
        F.get(values, F.shiftright(position, 1)) for position in (count - 1, count)
    )
    return interpolate(lower, upper, 1, 2)


def round_scaled(value: ColumnOrName, places: int = 2) -> Column:
    """Round the shortest decimal representation half away from zero, so 1.005 becomes 1.01."""
    return F.round(value, places)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def nearest_rank(count: Column, percentile: int) -> Column:
    """Return the 1-based nearest rank of a percentile among `count` ascending values."""
    return F.ceil(count * percentile / 100)


def _split_decimal_double(value: ColumnOrName) -> tuple[Column, Column]:
    """Return a (wide decimal, double) pair in which one holds the value and the other is 0.

    Most measures have at most six decimal places and take an equivalent fast path that avoids
    string conversion.
    """
    value = as_column(value)
    fast_path = _to_millionths(value).cast("long").cast("decimal(15)") * F.lit(
        Decimal("0.000001")
    )
    decimal = F.coalesce(
        fast_path, _to_wide_decimal(value), F.when(value.isNotNull(), 0)
    )
    return decimal, F.when(_fits_decimal(value), 0.0).otherwise(value)


def _fits_decimal(value: Column) -> Column:
    return F.abs(value).between(*DECIMAL_MAGNITUDES)


def _to_wide_decimal(value: Column) -> Column:
    return F.when(_fits_decimal(value), value.cast(WIDE_DECIMAL))


def _to_millionths(value: Column) -> Column:
    """Convert to a whole number of millionths, or null if the conversion would be inexact."""
    scaled = F.rint(value * MILLION)
    return F.when(
        (scaled / MILLION == value) & (F.abs(value) < 10**DOUBLE_DIGITS / MILLION),
        scaled,
    )


def _scale_for(magnitude: Column) -> Column:
    """Return the power of ten that shifts a double's significant digits into the integer part."""
    places = DOUBLE_DIGITS - 1 - F.floor(F.log10(magnitude))
    return F.pow(10.0, F.greatest(F.least(places, F.lit(20)), F.lit(0)))


def _apply_scale(value: ColumnOrName, scale: Column) -> Column:
    """Multiply by a power of ten, removing float error if the decimal product is an integer."""
    value = as_column(value)
    scaled = F.rint(value * scale)
    return F.when(scaled / scale == value, scaled).otherwise(value * scale)
