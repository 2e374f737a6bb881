"""Versioned stages, the versions of the labelled table, and day loads from a streamed listing."""

import datetime

import pytest
from pyspark.sql import functions as F

from optionlake import schemas
from optionlake.operators.quality import bag_changes
from optionlake.plans import duckdb_sql as sql, versions
from optionlake.plans.flow import Landing
from optionlake.plans.versions import publish_new_versions, version_report
from optionlake.sources.stages import write_stage
from optionlake.sources.versions import VersionedStage
from optionlake.streaming.day_loads import bars_by_day, load_listed_days, stream_day_loads

from .oracle import assert_same_bag, duck


def same_bag(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_versions_stay_readable_and_appear_whole(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "n long, part string")
    stage = VersionedStage(spark, f"{scratch}/stage", rows((1, "a")).schema, "part")
    held = lambda version=None: sorted(tuple(r) for r in stage.read(version).collect())
    assert held() == [] and stage.latest() is None
    write = lambda name, df: write_stage(df, f"{scratch}/{name}", ("part",))
    assert stage.publish(write("1", rows((1, "a"), (2, "b"), (3, "c")))) == 1
    half = write("2", rows((4, "b")))
    assert held() == [(1, "a"), (2, "b"), (3, "c")]  # written, but not published
    assert stage.publish(half, ["b", "c"]) == 2
    assert held() == [(1, "a"), (4, "b")]
    assert held(1) == [(1, "a"), (2, "b"), (3, "c")]
    with pytest.raises(ValueError):
        stage.read(9)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_each_fetch_date_is_a_version(spark, scratch, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    stage = publish_new_versions(spark, folder, f"{scratch}/stage")
    report = version_report(stage).orderBy("version").collect()
    same_bag(stage.read(), Landing(spark, folder).labelled().select(*schemas.names(schemas.LABELLED)))
    rows, before = 0, spark.createDataFrame([], schemas.LABELLED)
    for r in report:
        now = stage.read(r.version)
        assert (r.n_rows, r.n_roots) == (now.count(), now.select("underlying_root").distinct().count())
        assert (r.n_added, r.n_removed) == (now.exceptAll(before).count(), before.exceptAll(now).count())
        rows, before = rows + r.n_added - r.n_removed, now
        assert r.n_rows == rows
    assert len(report) >= 2
    publish_new_versions(spark, folder, f"{scratch}/stage")
    assert stage.versions().count() == len(report)


def test_versions_compare_only_rows_that_changed_closes_can_change(spark, scratch, monkeypatch):
    # Made up for the test: AA has a bar twice and one close corrected, CC gets its closes late, two bars have no underlying.
    days = [datetime.date(2025, 3, d) for d in (3, 4, 7)]
    noon = lambda day: 1741003200 + 86400 * (day.day - 3)
    bars = [(f"O:{r}250307C00010000", noon(d)) for r in ("AA", "BB", "CC") for d in days]
    bars += [("O:AA250307C00010000", noon(days[1])), (None, noon(days[0])), ("unreadable", noon(days[1]))]
    lines = spark.createDataFrame([("bars/2025/03/07.csv.gz", symbol, 1, 1.5, at) for symbol, at in bars], "source_key string, ticker string, volume long, close double, window_start long")
    lines.write.parquet(f"{scratch}/land/day_bars.parquet")
    closes = [("AA", 10, days, 11.0), ("BB", 10, days, 11.0), ("AA", 11, days[1:2], 12.0), ("CC", 12, days, 11.0), ("BB", 13, days, 11.0)]
    fetched = [(str(i), root, datetime.datetime(2025, 3, day, 12), True, "OK", [(noon(d) * 1000, c) for d in of]) for i, (root, day, of, c) in enumerate(closes)]
    responses = spark.createDataFrame(fetched, "request_id string, root string, fetched_at timestamp, adjusted boolean, status string, results array<struct<t: long, c: double>>")
    responses.write.parquet(f"{scratch}/land/underlying_aggs.parquet")
    compared = []
    monkeypatch.setattr(versions, "bag_changes", lambda old, new: compared.append((old and old.count(), new.count())) or bag_changes(old, new))
    report = version_report(publish_new_versions(spark, f"{scratch}/land", f"{scratch}/stage")).orderBy("version").collect()
    assert [(r.n_rows, r.n_roots, r.n_added, r.n_removed) for r in report] == [(7, 2, 7, 0), (7, 2, 2, 2), (10, 3, 3, 0), (10, 3, 0, 0)]
    assert compared == [(None, 7), (2, 2), (0, 3), (0, 0)]


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_day_loads_match_sql(spark, mid_dir, odd_dir, which):
    folder = mid_dir if which == "mid" else odd_dir
    assert_same_bag(stream_day_loads(spark, folder), duck(folder), sql.DAY_LOADS_SQL, 0)


def test_a_smaller_key_that_arrives_later_replaces_a_day(spark, scratch, small_dir):
    land, root = f"{scratch}/land", f"{scratch}/loads"
    # Two made-up listings of one day, under both key layouts, and one of another day.
    early, late, other = "bars/2025/03/2025-03-04.csv.gz", "bars/2025/03/04.csv.gz", "bars/2025/03/05.csv.gz"
    bars = spark.read.parquet(f"{small_dir}/day_bars.parquet").limit(30)
    key = F.element_at(F.array(*map(F.lit, (early, late, other))), (F.col("n") % 3 + 1).cast("int"))
    bars.withColumn("n", F.monotonically_increasing_id()).withColumn("source_key", key).drop("n").write.parquet(f"{land}/day_bars.parquet")
    spark.read.parquet(f"{small_dir}/loaded_days.parquet").limit(0).write.parquet(f"{land}/loaded_days.parquet")
    listing = spark.read.parquet(f"{small_dir}/landing_objects.parquet").limit(1)

    def list_keys(*keys):
        rows = listing.drop("key", "size_bytes").crossJoin(spark.createDataFrame([(k, 5) for k in keys], "key string, size_bytes long"))
        rows.select(*listing.columns).write.mode("append").parquet(f"{land}/landing_objects.parquet")

    got = lambda: {r.file_date.day: (r.source_key, r.n_bars) for r in load_listed_days(spark, land, root, 1).collect()}
    landed = spark.read.parquet(f"{land}/day_bars.parquet")
    n = {k: landed.where(F.col("source_key") == k).count() for k in (early, late, other)}
    list_keys(max(early, late), other)
    assert got() == {4: (max(early, late), n[max(early, late)]), 5: (other, n[other])}
    list_keys(min(early, late))
    for _ in range(2):  # a run with nothing new changes nothing
        assert got() == {4: (min(early, late), n[min(early, late)]), 5: (other, n[other])}
    held = bars_by_day(spark, root).read()
    same_bag(held.drop("file_date"), landed.where(F.col("source_key").isin(min(early, late), other)))
    assert {r.file_date for r in held.select("file_date").distinct().collect()} == {datetime.date(2025, 3, 4), datetime.date(2025, 3, 5)}
