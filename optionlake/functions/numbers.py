"""Reading numbers that were landed as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col

# A decimal number, optionally signed, optionally in exponent form.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_or_null(text) -> Column:
    """Text as a double when it is a decimal number; anything else (``n/a``,
    empty, ``NaN``, other words, NULL) is NULL."""
    t = col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def whole_count(value) -> Column:
    """A count: NULL becomes 0, other values truncate toward zero."""
    return F.coalesce(col(value), F.lit(0.0)).try_cast("long")


def round_half_up(x: Column, places: int) -> Column:
    """The value of ``F.round``, which goes through decimal text, by plain arithmetic.

    Only numbers near a tie or too large for exact arithmetic still go that way.
    """
    unit = 10.0**places
    scaled = F.abs(x) * unit
    clear = (scaled < 1e12) & (F.abs(scaled - F.floor(scaled) - 0.5) > 1e-3)
    return F.when(clear, F.signum(x) * F.floor(scaled + 0.5) / unit + F.lit(0.0)).otherwise(F.round(x, places))  # the sum makes -0.0 a 0.0
