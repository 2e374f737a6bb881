"""Column functions: native Spark expressions, no Python per row."""

from .epoch import date_of_epoch_ms, epoch_seconds, epoch_unit, trade_date, utc_date, whole_seconds
from .keys import file_date, file_name
from .numbers import decimal_or_null, whole_count
from .occ import (
    encode_occ,
    expiration_from_yymmdd,
    is_call_from_cp,
    occ_expiration,
    occ_is_call,
    occ_parts,
    occ_strike,
    option_type,
    strike_from_raw,
)
from .pricing import days_to_expiry, label_expire_itm, moneyness, nan_to_null, years_to_expiry

__all__ = [
    "date_of_epoch_ms",
    "days_to_expiry",
    "decimal_or_null",
    "encode_occ",
    "epoch_seconds",
    "epoch_unit",
    "expiration_from_yymmdd",
    "file_date",
    "file_name",
    "is_call_from_cp",
    "label_expire_itm",
    "moneyness",
    "nan_to_null",
    "occ_expiration",
    "occ_is_call",
    "occ_parts",
    "occ_strike",
    "option_type",
    "strike_from_raw",
    "trade_date",
    "utc_date",
    "whole_count",
    "whole_seconds",
    "years_to_expiry",
]
