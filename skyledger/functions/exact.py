"""Deterministic sums and means of measurements, independent of row order.

Means of one-decimal readings often land exactly on a rounding tie, where the last bit of a
floating-point sum would decide the result. Values are therefore summed as integer micro-units
(millionths) stored in doubles. These sums are exact up to 2**53, lose precision in the sixteenth digit
beyond that instead of overflowing, and aggregate several times faster than decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide

MILLION = 1e6

# rint rounds half to even; scaling by slightly more than a million makes ties round away from zero.
_SCALE = MILLION * (1 + 2**-51)


def to_micro_units(value: Column) -> Column:
    """Round the value to six decimals and return it as a whole number of micro-units."""
    return rint(value * _SCALE)


def from_micro_units(
    total: Column, count: Column | None = None, places: int | None = None
) -> Column:
    """Convert ``total / count`` back from micro-units, rounding half away from zero if ``places`` is given."""
    unit = MILLION / 10 ** (places or 0)
    quotient = total / unit if count is None else try_divide(total, count * unit)
    return quotient if places is None else F.round(quotient) / 10**places


def round_half_up(value: Column, places: int) -> Column:
    """Round the value to six decimals and then to ``places``, with ties rounded away from zero."""
    return from_micro_units(to_micro_units(value), places=places)


def exact_sum(value: Column, places: int | None = None) -> Column:
    """Return the sum of a group's non-null values, or null if there are none."""
    return from_micro_units(F.sum(to_micro_units(value)), places=places)


def exact_mean(value: Column, places: int | None = None) -> Column:
    """Return the mean of a group's non-null values, or null if there are none."""
    return from_micro_units(F.sum(to_micro_units(value)), F.count(value), places)


def varies(value: Column | str) -> Column:
    """Check whether a group's values differ. Variance is unreliable here: merging partials adds rounding error."""
    return F.min(value) < F.max(value)
