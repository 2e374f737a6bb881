"""Cleaning of flattened option-chain snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import decimal_or_null, option_type, whole_count

NUMERIC_COLUMNS = (
    "strike_price",
    "underlying_price",
    "last_quote_bid",
    "last_quote_ask",
    "volume",
    "open_interest",
)
COUNT_COLUMNS = ("volume", "open_interest")


def coerce_numeric(df: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Read numeric texts as doubles; bad values become NULL."""
    return df.withColumns({c: decimal_or_null(c) for c in cols})


def fill_counts(df: DataFrame, cols=COUNT_COLUMNS) -> DataFrame:
    """Missing counts become 0; others truncate toward zero to long."""
    return df.withColumns({c: whole_count(c) for c in cols})


def add_option_type(df: DataFrame) -> DataFrame:
    return df.withColumn("option_type", option_type("option_type_raw", "contract_symbol"))


def clean_snapshot(raw: DataFrame, prev_close: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flattened raw snapshot rows → typed, filled rows: numbers read from
    text, a missing underlying price taken from the previous close, counts
    filled with 0, and the type read from the symbol when the feed omits it.

    The previous-close side is unique on ``ticker``, so the join never adds or
    drops a row.  ``keep`` names further columns to carry along.
    """
    from .joins import backfill_underlying_price

    typed = add_option_type(coerce_numeric(raw))
    filled = fill_counts(backfill_underlying_price(typed, prev_close))
    return filled.select(*SNAPSHOT_COLUMNS, *keep)


SNAPSHOT_COLUMNS = (
    "ticker",
    "contract_symbol",
    "expiration_date",
    "option_type_raw",
    "option_type",
    "strike_price",
    "underlying_price",
    "last_quote_bid",
    "last_quote_ask",
    "volume",
    "open_interest",
)
