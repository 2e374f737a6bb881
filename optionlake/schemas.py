"""Declared schemas of the landed tables and of the stages the jobs write.

Landed tables are always read with these schemas, never inferred, so that a
file with extra, reordered or retyped columns cannot silently change a job.
"""

from pyspark.sql import types as T

DAY_BARS = T.StructType(
    [
        T.StructField("source_key", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("transactions", T.LongType()),
    ]
)

# The four bar columns the decode job uses.
RAW_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("window_start", T.LongType()),
    ]
)

_AGG_SESSION = T.StructType(
    [
        T.StructField("t", T.LongType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("vw", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)

UNDERLYING_AGGS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("adjusted", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("results", T.ArrayType(_AGG_SESSION)),
    ]
)

# Previous-close elements carry both a ``T`` (ticker) and a ``t`` (epoch)
# field, which collide under Spark's case-insensitive resolution.  Only the
# close is read, so only ``c`` is declared.
PREV_CLOSES = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "results", T.ArrayType(T.StructType([T.StructField("c", T.DoubleType())]))
        ),
    ]
)

_SNAPSHOT_DETAILS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("exercise_style", T.StringType()),
        T.StructField("expiration_date", T.StringType()),
        T.StructField("strike_price", T.StringType()),
        T.StructField("shares_per_contract", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("open_interest", T.StringType()),
    ]
)

_SNAPSHOT_ITEM = T.StructType(
    [
        T.StructField("details", _SNAPSHOT_DETAILS),
        T.StructField("underlying_price", T.StringType()),
        T.StructField(
            "last_quote",
            T.StructType(
                [
                    T.StructField("bid", T.StringType()),
                    T.StructField("ask", T.StringType()),
                    T.StructField("last_updated", T.LongType()),
                ]
            ),
        ),
    ]
)

CHAIN_SNAPSHOTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("results", T.ArrayType(_SNAPSHOT_ITEM)),
    ]
)

LANDING_OBJECTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("etag", T.StringType()),
    ]
)

LOADED_DAYS = T.StructType(
    [
        T.StructField("file_date", T.DateType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)

LANDED = {
    "day_bars": DAY_BARS,
    "underlying_aggs": UNDERLYING_AGGS,
    "prev_closes": PREV_CLOSES,
    "chain_snapshots": CHAIN_SNAPSHOTS,
    "landing_objects": LANDING_OBJECTS,
    "loaded_days": LOADED_DAYS,
}


def _struct(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


BARS = _struct(
    ("contract_symbol", T.StringType()),
    ("volume", T.LongType()),
    ("option_close", T.DoubleType()),
    ("window_start_raw", T.LongType()),
    ("epoch_seconds", T.DoubleType()),
    ("trade_date", T.DateType()),
)

CONTRACTS = T.StructType(
    BARS.fields
    + _struct(
        ("underlying_root", T.StringType()),
        ("expiration_date", T.DateType()),
        ("option_is_call", T.IntegerType()),
        ("strike_price", T.DoubleType()),
    ).fields
)

FEATURES = T.StructType(
    CONTRACTS.fields
    + _struct(
        ("underlying_close", T.DoubleType()),
        ("days_to_expiry", T.IntegerType()),
        ("T_years", T.DoubleType()),
        ("moneyness", T.DoubleType()),
    ).fields
)

LABELLED = T.StructType(
    FEATURES.fields
    + _struct(
        ("underlying_close_at_expiry", T.DoubleType()),
        ("label_expire_itm", T.IntegerType()),
    ).fields
)

CLOSES = _struct(
    ("underlying_root", T.StringType()),
    ("trade_date", T.DateType()),
    ("underlying_close", T.DoubleType()),
)

SNAPSHOT_RAW = _struct(
    ("ticker", T.StringType()),
    ("contract_symbol", T.StringType()),
    ("expiration_date", T.StringType()),
    ("option_type_raw", T.StringType()),
    ("strike_price", T.StringType()),
    ("underlying_price", T.StringType()),
    ("last_quote_bid", T.StringType()),
    ("last_quote_ask", T.StringType()),
    ("volume", T.StringType()),
    ("open_interest", T.StringType()),
)

SNAPSHOT = _struct(
    ("ticker", T.StringType()),
    ("contract_symbol", T.StringType()),
    ("expiration_date", T.StringType()),
    ("option_type_raw", T.StringType()),
    ("option_type", T.StringType()),
    ("strike_price", T.DoubleType()),
    ("underlying_price", T.DoubleType()),
    ("last_quote_bid", T.DoubleType()),
    ("last_quote_ask", T.DoubleType()),
    ("volume", T.LongType()),
    ("open_interest", T.LongType()),
)

# Model features, in the network's fixed input order.
MODEL_FEATURES = (
    "option_is_call",
    "strike_price",
    "underlying_close",
    "T_years",
    "moneyness",
    "volume",
    "option_close",
)
LABEL = "label_expire_itm"


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
