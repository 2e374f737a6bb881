"""Landed JSON responses against the tables they make up, and odd documents."""

import os

import pytest
from pyspark.sql import functions as F

from optionlake.plans import duckdb_sql as sql
from optionlake.plans.flow import Landing
from optionlake.plans.responses import SCANS, load_responses
from optionlake.sources.responses import FEEDS, parse_responses
from tests.oracle import assert_same_bag, duck


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_documents_give_the_same_tables(spark, scratch, mid_dir, odd_dir, which):
    folder = mid_dir if which == "mid" else odd_dir
    land = Landing(spark, folder)
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    for feed in FEEDS:
        text = F.to_json(F.struct("*"), micros)
        if feed != "chain_snapshots":
            text = F.regexp_replace(text, ':"NaN"', ":null")
        land.table(feed).select(text).write.text(f"{scratch}/{feed}")
        os.makedirs(f"{scratch}/{feed}/later")
        with open(f"{scratch}/{feed}/later/more.txt", "w") as f:
            f.write('{"root": "CUT", "results": [{"t": 1\n\n')
    load = load_responses(spark, scratch)
    for feed in FEEDS:
        want, got = SCANS[feed](land.table(feed)), load.tables[feed]
        assert got.count() == want.count() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        assert [r.document[:14] for r in load.set_aside[feed].collect()] == ['{"root": "CUT"']
    assert_same_bag(load.report, duck(folder), sql.RESPONSE_ARRIVALS_SQL)


def test_odd_documents(spark):
    # Responses made up for the test.
    good = ['{"root": "A", "new": {"x": [1]}, "results": [null, {}, {"c": 1.5}]}', '{"root": "a"}', '  {"results": []}']
    bad = ['{"root": "A"} x', '{"root": "A"}}', '{"root": "A"}, {"root": "B"}', '[{"root": "A"}]', "null", "A", '{"results": 5}']
    rows = parse_responses(spark.createDataFrame([(t,) for t in [*good, *bad, "", "  "]], "value string"), "prev_closes").collect()
    assert sorted(r.document for r in rows if r.document) == sorted(bad)
    read = {r.root: r.results for r in rows if not r.document}
    assert read.keys() == {"A", "a", None} and read["a"] is None and read[None] == []
    assert read["A"][0] is None and read["A"][1].c is None and read["A"][2].c == 1.5


def test_numbers_in_text_fields_are_read_as_text(spark):
    page = '{"root": "A", "results": [{"underlying_price": 1.5, "details": {"strike_price": 450, "volume": "n/a"}}]}'
    item = parse_responses(spark.createDataFrame([(page,)], "value string"), "chain_snapshots").first().results[0]
    assert (item.underlying_price, item.details.strike_price, item.details.volume) == ("1.5", "450", "n/a")
