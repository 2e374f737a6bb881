"""Underlying closes and previous closes from landed aggregate responses."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import date_of_epoch_ms, nan_to_null


def _latest_first(*extra):
    # Order of precedence between responses: latest fetch, then greater id.
    return F.struct(F.col("fetched_at"), F.col("request_id"), *extra)


def session_candidates(aggs: DataFrame, adjusted: bool = True) -> DataFrame:
    """Every usable (root, session day, close) of OK responses, with the
    response's fetch time and id; split-adjusted or unadjusted ones."""
    return (
        aggs.where((F.col("adjusted") == adjusted) & (F.col("status") == "OK"))
        .select("root", "fetched_at", "request_id", F.explode("results").alias("r"))
        .where(F.col("r.t").isNotNull() & F.col("r.c").isNotNull() & ~F.isnan("r.c"))
        .select(
            F.col("root").alias("underlying_root"),
            date_of_epoch_ms("r.t").alias("trade_date"),
            F.col("r.c").alias("underlying_close"),
            "fetched_at",
            "request_id",
        )
    )


def latest_closes(candidates: DataFrame) -> DataFrame:
    """One close per (root, day): the latest response wins.

    ``max_by`` is a plain aggregate, so Spark combines map-side before the
    shuffle and a root with many sessions never gathers in one task.  The
    close itself breaks a tie inside one response, keeping the result
    deterministic.
    """
    return candidates.groupBy("underlying_root", "trade_date").agg(
        F.max_by("underlying_close", _latest_first(F.col("underlying_close"))).alias(
            "underlying_close"
        )
    )


def scan_underlying_closes(
    aggs: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Daily-aggregate responses → ``(underlying_root, trade_date,
    underlying_close)``, unique on the first two, within inclusive dates."""
    cand = session_candidates(aggs)
    if start is not None:
        cand = cand.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        cand = cand.where(F.col("trade_date") <= F.lit(end).cast("date"))
    return latest_closes(cand)


def scan_prev_close(prev: DataFrame) -> DataFrame:
    """``(ticker, prev_close)``: ``c`` of the first element of each root's
    latest response; NULL when there is no element or ``c`` is NULL or NaN."""
    first_c = nan_to_null(F.try_element_at("results", F.lit(1))["c"])
    return (
        prev.select("root", "fetched_at", "request_id", first_c.alias("c"))
        .groupBy(F.col("root").alias("ticker"))
        .agg(F.max_by("c", _latest_first()).alias("prev_close"))
    )
