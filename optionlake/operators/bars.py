"""Bar operators: projection, dating, symbol decoding, root filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import epoch_seconds, nan_to_null, trade_date
from ..functions.occ import occ_expiration, occ_is_call, occ_root, occ_strike

# The underlying that holds the largest share of bars in the landed feed.
HOT_UNDERLYING = "QVX"


def project_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep the bar columns the decode job uses, under their stage names."""
    return raw_bars.select(
        F.col("ticker").alias("contract_symbol"),
        F.col("volume"),
        nan_to_null("close").alias("option_close"),
        F.col("window_start").alias("window_start_raw"),
    )


def date_bars(bars: DataFrame, unit: str = "auto", tz: str = "UTC") -> DataFrame:
    """Add ``epoch_seconds`` and ``trade_date`` to projected bars."""
    return bars.withColumns(
        {
            "epoch_seconds": epoch_seconds("window_start_raw", unit),
            "trade_date": trade_date("window_start_raw", unit, tz),
        }
    )


def decode_contracts(bars: DataFrame) -> DataFrame:
    """Decode ``contract_symbol`` into root, expiry, side and strike.

    Symbols that do not decode keep their row with NULL pieces and a call
    flag of 0, so data checks can count them.
    """
    return bars.select(
        *bars.columns,
        occ_root("contract_symbol").alias("underlying_root"),
        occ_expiration("contract_symbol").alias("expiration_date"),
        occ_is_call("contract_symbol").alias("option_is_call"),
        occ_strike("contract_symbol").alias("strike_price"),
    )


def decode_bars(raw_bars: DataFrame, unit: str = "auto", tz: str = "UTC") -> DataFrame:
    """Raw bar lines → dated, decoded contract rows, one per line.

    A chain of narrow projections: no shuffle, and the scan reads only the
    four bar columns.
    """
    out = decode_contracts(date_bars(project_bars(raw_bars), unit, tz))
    return out.select(*schemas.names(schemas.CONTRACTS))


def filter_underlying(df: DataFrame, roots: Sequence[str] = (HOT_UNDERLYING,)) -> DataFrame:
    """Rows whose ``underlying_root`` is one of ``roots``, exactly."""
    roots = list(roots)
    if not roots:
        return df.limit(0)
    return df.where(F.col("underlying_root").isin(roots))
