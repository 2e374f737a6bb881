"""Epoch conversions: pick the unit by magnitude, get seconds and dates.

Landed epochs arrive in seconds, milliseconds, microseconds or nanoseconds.
The automatic rule looks at the magnitude: at least 1e17 is nanoseconds, at
least 1e14 microseconds, at least 1e11 milliseconds, anything smaller whole
seconds.  For present-day instants these ranges never overlap.  ``legacy``
keeps an older rule (strictly above 1e18, 1e12 and 1e9), which dates present
day seconds and milliseconds in January 1970; it exists only to reproduce old
outputs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col, floor_div

# Divisor that turns a value in each unit into seconds.
UNIT_DIVISORS = {"ns": 1_000_000_000, "us": 1_000_000, "ms": 1_000, "s": 1}

# Smallest magnitude of each unit under the automatic rule.
AUTO_MIN_MAGNITUDE = {"ns": 10**17, "us": 10**14, "ms": 10**11}

# Exclusive lower bounds of the legacy rule.
LEGACY_ABOVE = {"ns": 10**18, "us": 10**12, "ms": 10**9}

SECONDS_PER_DAY = 86_400


def _at_least(c: Column, n: int) -> Column:
    # Compare both signs without abs(), which overflows on the smallest long.
    return (c >= F.lit(n)) | (c <= F.lit(-n))


def epoch_unit(value, unit: str = "auto") -> Column:
    """Name of the unit of each epoch: ``ns``, ``us``, ``ms`` or ``s``.

    ``unit`` is ``auto`` (by magnitude), ``legacy`` or one fixed unit name.
    NULL stays NULL.
    """
    c = col(value)
    if unit in UNIT_DIVISORS:
        return F.when(c.isNotNull(), F.lit(unit))
    if unit == "auto":
        chain = F.when(_at_least(c, AUTO_MIN_MAGNITUDE["ns"]), "ns")
        chain = chain.when(_at_least(c, AUTO_MIN_MAGNITUDE["us"]), "us")
        chain = chain.when(_at_least(c, AUTO_MIN_MAGNITUDE["ms"]), "ms")
    elif unit == "legacy":
        chain = F.when(c > F.lit(LEGACY_ABOVE["ns"]), "ns")
        chain = chain.when(c > F.lit(LEGACY_ABOVE["us"]), "us")
        chain = chain.when(c > F.lit(LEGACY_ABOVE["ms"]), "ms")
    else:
        raise ValueError(f"unknown epoch unit {unit!r}")
    return chain.when(c.isNotNull(), "s")


def _divisor(value, unit: str) -> Column:
    """Long divisor turning the epoch into seconds, chosen in one CASE."""
    c = col(value)
    if unit in UNIT_DIVISORS:
        return F.when(c.isNotNull(), F.lit(UNIT_DIVISORS[unit]).cast("long"))
    if unit == "auto":
        chain = F.when(_at_least(c, AUTO_MIN_MAGNITUDE["ns"]), F.lit(UNIT_DIVISORS["ns"]))
        chain = chain.when(_at_least(c, AUTO_MIN_MAGNITUDE["us"]), F.lit(UNIT_DIVISORS["us"]))
        chain = chain.when(_at_least(c, AUTO_MIN_MAGNITUDE["ms"]), F.lit(UNIT_DIVISORS["ms"]))
    elif unit == "legacy":
        chain = F.when(c > F.lit(LEGACY_ABOVE["ns"]), F.lit(UNIT_DIVISORS["ns"]))
        chain = chain.when(c > F.lit(LEGACY_ABOVE["us"]), F.lit(UNIT_DIVISORS["us"]))
        chain = chain.when(c > F.lit(LEGACY_ABOVE["ms"]), F.lit(UNIT_DIVISORS["ms"]))
    else:
        raise ValueError(f"unknown epoch unit {unit!r}")
    return chain.when(c.isNotNull(), F.lit(1)).cast("long")


def epoch_seconds(value, unit: str = "auto") -> Column:
    """Seconds since 1970-01-01 UTC as a double, unit chosen by ``unit``."""
    c = col(value)
    return c.cast("double") / _divisor(c, unit).cast("double")


def whole_seconds(value, unit: str = "auto") -> Column:
    """Integer floor of the epoch in seconds, computed without rounding."""
    c = col(value)
    if unit in UNIT_DIVISORS:
        return floor_div(c, UNIT_DIVISORS[unit])
    return floor_div(c, _divisor(c, unit))


def trade_date(value, unit: str = "auto", tz: str = "UTC") -> Column:
    """Calendar date of each epoch in zone ``tz``, independent of the session.

    UTC uses pure integer day arithmetic: the floor of the value over
    (unit divisor x seconds per day) equals the floor of the whole seconds
    over a day, so no rounding can cross midnight.  Other zones shift a
    zone-free timestamp with ``convert_timezone``, so daylight saving
    applies and the session time zone never enters.
    """
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        c = col(value)
        per_day = _divisor(c, unit) * F.lit(SECONDS_PER_DAY)
        return F.date_from_unix_date(floor_div(c, per_day).cast("int"))
    secs = whole_seconds(value, unit)
    epoch0 = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    utc_wall = F.timestamp_add("SECOND", secs, epoch0)
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return local_wall.cast("date")


def utc_date(moment) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(moment), 1_000_000 * SECONDS_PER_DAY).cast("int"))


def date_of_epoch_ms(value) -> Column:
    """UTC date of an epoch in milliseconds."""
    return F.date_from_unix_date(floor_div(col(value), 86_400_000).cast("int"))
