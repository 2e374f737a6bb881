"""Row filters of the labelling flow."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import label_expire_itm


def outcome_known() -> Column:
    """Traded on or before expiry and both closes present.  Expiry-day rows count."""
    return F.coalesce(
        (F.col("days_to_expiry") >= 0)
        & F.col("underlying_close").isNotNull()
        & F.col("underlying_close_at_expiry").isNotNull(),
        F.lit(False),
    )


def prices_positive() -> Column:
    """Strike and both closes strictly positive; NULL and NaN fail."""
    def positive(c):
        return F.coalesce((F.col(c) > 0) & ~F.isnan(c), F.lit(False))

    return positive("strike_price") & positive("underlying_close") & positive("underlying_close_at_expiry")


def filter_labelable(df: DataFrame) -> DataFrame:
    return df.where(outcome_known())


def filter_positive_prices(df: DataFrame) -> DataFrame:
    return df.where(prices_positive())


def add_label(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "label_expire_itm",
        label_expire_itm("option_is_call", "underlying_close_at_expiry", "strike_price"),
    )


def drop_incomplete(df: DataFrame, features, label: str = "label_expire_itm") -> DataFrame:
    """Drop rows with NULL or NaN in a feature, the label or ``trade_date``;
    the label becomes int and ``trade_date`` a date."""
    cond = F.col("trade_date").isNotNull() & F.col(label).isNotNull()
    for c in features:
        dtype = dict(df.dtypes)[c]
        ok = F.col(c).isNotNull()
        if dtype in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.where(cond).withColumns(
        {label: F.col(label).cast("int"), "trade_date": F.col("trade_date").cast("date")}
    )


SPOT_CASES = (
    # (case, expected label, condition)
    ("call_otm", 0, lambda: (F.col("option_is_call") == 1) & (F.col("underlying_close_at_expiry") <= F.col("strike_price"))),
    ("put_itm", 1, lambda: (F.col("option_is_call") == 0) & (F.col("underlying_close_at_expiry") < F.col("strike_price"))),
)


def spot_case() -> tuple:
    """``(case, expected_label)`` columns; NULL for rows no rule forces."""
    case = None
    expected = None
    for name, label, cond in SPOT_CASES:
        case = (F if case is None else case).when(cond(), F.lit(name))
        expected = (F if expected is None else expected).when(cond(), F.lit(label))
    return case, expected


def label_spot_checks(labelled: DataFrame) -> DataFrame:
    """Labelled rows whose label the rule forces, tagged with that label: calls
    that closed at or below the strike must be 0, puts below it must be 1."""
    case, expected = spot_case()
    return (
        labelled.withColumns({"case": case, "expected_label": expected})
        .where(F.col("case").isNotNull())
        .select(
            "contract_symbol",
            "trade_date",
            "option_is_call",
            "strike_price",
            "underlying_close_at_expiry",
            "label_expire_itm",
            "case",
            "expected_label",
        )
    )
