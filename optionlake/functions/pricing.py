"""Per-row option features and the expire-in-the-money label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col
from .numbers import round_half_up

DAYS_PER_YEAR = 365.0
MONEYNESS_DECIMALS = 6


def days_to_expiry(expiration, trade) -> Column:
    """Calendar days from the trade date to expiry; negative after expiry."""
    return F.datediff(col(expiration), col(trade))


def years_to_expiry(days) -> Column:
    """Days over 365 as a double, unrounded."""
    return col(days) / F.lit(DAYS_PER_YEAR)


def moneyness(close, strike) -> Column:
    """(close - strike) / strike rounded half-up to 6 places, the same sign
    for calls and puts; NULL when an input is NULL or the strike is 0."""
    c, k = col(close), col(strike)
    return round_half_up(F.try_divide(c - k, k), MONEYNESS_DECIMALS)


def label_expire_itm(is_call, expiry_close, strike) -> Column:
    """1 for a call whose expiry close is above the strike or a put whose
    expiry close is below it; 0 otherwise, also at equality or on NULL."""
    call, s, k = col(is_call), col(expiry_close), col(strike)
    return (
        F.when((call == 1) & (s > k), F.lit(1))
        .when((call == 0) & (s < k), F.lit(1))
        .otherwise(F.lit(0))
    )


def nan_to_null(c) -> Column:
    """Missing is NULL everywhere in the library; NaN would pass ``> 0``."""
    c = col(c)
    return F.when(~F.isnan(c), c)
