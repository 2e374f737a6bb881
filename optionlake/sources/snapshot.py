"""Flattening of landed option-chain snapshot pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (output column, path inside one results element), all landed text.
SNAPSHOT_FIELDS = (
    ("contract_symbol", "details.ticker"),
    ("expiration_date", "details.expiration_date"),
    ("option_type_raw", "details.type"),
    ("strike_price", "details.strike_price"),
    ("underlying_price", "underlying_price"),
    ("last_quote_bid", "last_quote.bid"),
    ("last_quote_ask", "last_quote.ask"),
    ("volume", "details.volume"),
    ("open_interest", "details.open_interest"),
)


def scan_option_snapshot(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One raw row per non-NULL listed contract of every page; numbers stay
    text.  ``ticker`` is the page's underlying.  A missing ``details`` or
    ``last_quote`` gives NULL columns; NULL or empty pages give no rows.
    ``keep`` names further page columns to carry along."""
    items = pages.select(F.col("root").alias("ticker"), *keep, F.explode("results").alias("item"))
    return items.where(F.col("item").isNotNull()).select(
        "ticker", *keep, *[F.col(f"item.{path}").alias(name) for name, path in SNAPSHOT_FIELDS]
    )
