"""Volatility and closes read from option prices, against the pricing formula and hand-made rows."""

import datetime as dt
import math
import random

import pytest

from optionlake.plans.option_prices import add_implied_volatility, fill_closes, infer_closes

DAY = dt.date(2025, 3, 3)
COLUMNS = "underlying_root string, trade_date date, expiration_date date, option_is_call int, strike_price double, underlying_close double, days_to_expiry int, T_years double, option_close double"


def option(close, strike, days, call, price, root="ABC"):
    return root, DAY, DAY + dt.timedelta(days=days), call, strike, close, days, days / 365, price


def worth(s, k, t, v, call, rate=0.04):
    n = lambda x: math.erfc(-x / math.sqrt(2)) / 2
    paid, w = k * math.exp(-rate * t), v * math.sqrt(t)
    d = math.log(s / paid) / w + w / 2
    return s * n(d) - paid * n(d - w) if call else paid * n(w - d) - s * n(-d)


def test_volatility_gives_the_price_back(spark):
    rnd, rows = random.Random(1), []
    for _ in range(3000):
        s, days, v = 10 ** rnd.uniform(0, 3), rnd.randint(1, 800), 10 ** rnd.uniform(-2, 1)
        k = s * math.exp(rnd.gauss(0, 0.4))
        paid = k * math.exp(-0.04 * days / 365)
        call = int(s < paid)  # out of the money, where a price pins the volatility down
        price = worth(s, k, days / 365, v, call)
        if price > 1e-250 and price < 0.999999 * min(s, paid):
            rows.append((*option(s, k, days, call, price), v))
    assert len(rows) > 2000
    got = add_implied_volatility(spark.createDataFrame(rows, COLUMNS + ", v double")).collect()
    assert len(got) == len(rows)
    assert all(r.implied_vol == pytest.approx(r.v, rel=1e-7) for r in got)


def test_impossible_prices_have_no_volatility(spark):
    floor = 100 - 80 * math.exp(-0.04)
    rows = [
        option(100.0, 80.0, 365, 1, floor),  # no more than its value at volatility 0
        option(100.0, 80.0, 365, 1, floor + 1e-6),
        option(100.0, 80.0, 365, 1, 100.0),
        option(100.0, 80.0, 365, 0, 80 * math.exp(-0.04) + 0.01),
        option(100.0, 80.0, 365, 1, 99.9999999),
        option(100.0, 100 * math.exp(0.04), 365, 1, 1e-9),  # at the money
    ]
    left_out = [option(100.0, 80.0, 0, 1, 25.0), option(None, 80.0, 9, 1, 25.0), option(100.0, 80.0, 9, 1, 0.0), option(100.0, 80.0, 9, 1, float("inf"))]
    got = {r.option_close: r.implied_vol for r in add_implied_volatility(spark.createDataFrame(rows + left_out, COLUMNS)).collect()}
    assert [got[r[-1]] is None for r in rows] == [True, False, True, True, False, False]
    assert worth(100, 80, 1, got[99.9999999], 1) == pytest.approx(99.9999999, abs=1e-12) and got[99.9999999] > 9
    assert got[1e-9] == pytest.approx(1e-9 / 100 * math.sqrt(2 * math.pi), rel=1e-3)


def test_closes_follow_from_pairs_and_fill_gaps_only(spark):
    paid = lambda k: k * math.exp(-0.04 * 73 / 365)
    rows = [
        option(None, 50.0, 73, 1, 4.0), option(None, 50.0, 73, 1, 4.0), option(None, 50.0, 73, 0, 2.0), option(None, 50.0, 73, 0, 1.0),
        option(None, 60.0, 73, 1, 1.0), option(None, 70.0, 73, 0, 9.0), option(None, 50.0, 80, 0, 9.0),
        option(30.0, 30.0, 0, 1, 1.5, "abc"), option(30.0, 30.0, 0, 0, 1.0, "abc"),
    ]
    inferred = infer_closes(spark.createDataFrame(rows, COLUMNS))
    got = {r.underlying_root: r for r in inferred.collect()}
    assert got["ABC"].n_pairs == 2 and got["ABC"].inferred_close == pytest.approx(paid(50) + 2.5) and got["ABC"].underlying_close is None
    assert tuple(got["abc"])[2:] == (1, 30.5, 30.0)
    closes = spark.createDataFrame([("abc", DAY, 30.0), ("XYZ", DAY, 7.0)], "underlying_root string, trade_date date, underlying_close double")
    filled = {r[0]: (r[2], r[3]) for r in fill_closes(closes, inferred).collect()}
    assert filled == {"abc": (30.0, False), "XYZ": (7.0, False), "ABC": (got["ABC"].inferred_close, True)}
