"""Incremental jobs: loads are idempotent and resumable, merges equal a
full scan, refreshes equal a full rebuild."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from optionlake import schemas
from optionlake.plans import incremental
from optionlake.plans.flow import FlowRun, Landing, labelled_from, run_decode, run_features, run_labelled
from optionlake.plans.incremental import (
    _closes_of,
    first_refetch,
    ingest_days,
    merge_closes,
    new_days,
    refresh_labelled_stage,
    refreshed_labelled,
)


def same_bag(a, b):
    b = b.select(*a.columns)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_ingest_loads_each_new_day_once(spark, scratch, mid_dir, odd_dir, which):
    folder = mid_dir if which == "mid" else odd_dir
    target, log = f"{scratch}/bars", f"{scratch}/log"
    dry = ingest_days(spark, folder, target, log, dry_run=True)
    n_days = dry.count()
    assert not _has(spark, target)
    first = ingest_days(spark, folder, target, log)
    assert first.count() == n_days
    bars = Landing(spark, folder).table("day_bars")
    want = bars.join(first.select("source_key", "file_date"), "source_key")
    got = spark.read.parquet(target)
    same_bag(got, want)
    # A second run with the updated log finds nothing and changes nothing.
    assert ingest_days(spark, folder, target, log).count() == 0
    same_bag(spark.read.parquet(target), want)
    # A run whose log append was lost redoes the same days without doubling them.
    redo = ingest_days(spark, folder, target, f"{scratch}/log-lost")
    assert redo.count() == n_days
    same_bag(spark.read.parquet(target), want)


def _has(spark, path):
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def test_new_days_skip_loaded_days_however_often(spark, mid_dir):
    land = Landing(spark, mid_dir)
    loaded = {r["file_date"] for r in land.table("loaded_days").select("file_date").collect()}
    got = {r["file_date"] for r in new_days(spark, mid_dir).collect()}
    assert not (got & loaded)


@pytest.mark.parametrize("rounds", [1, 3])
def test_merge_equals_full_scan_for_any_cutoff(spark, scratch, mid_dir, rounds):
    aggs = Landing(spark, mid_dir).table("underlying_aggs")
    full = _closes_of(aggs)
    times = sorted({r["fetched_at"] for r in aggs.select("fetched_at").collect()})
    for i, cutoff in enumerate([first_refetch(aggs), times[len(times) // 2], times[0]]):
        table = f"{scratch}/closes-{rounds}-{i}"
        merge_closes(spark, table, aggs.where(F.col("fetched_at") < F.lit(cutoff)))
        later = aggs.where(F.col("fetched_at") >= F.lit(cutoff))
        slot = F.abs(F.xxhash64("fetched_at")) % rounds
        for r in range(rounds):
            merge_closes(spark, table, later.where(slot == r))
        got = spark.read.parquet(table).select("underlying_root", "trade_date", "underlying_close")
        same_bag(got, full)
        # Merging the same responses again changes nothing.
        merge_closes(spark, table, later)
        same_bag(spark.read.parquet(table).select(*got.columns), full)


def test_refresh_equals_full_rebuild(spark, mid_dir):
    land = Landing(spark, mid_dir)
    aggs = land.table("underlying_aggs")
    cutoff = first_refetch(aggs)
    assert cutoff is not None
    from optionlake.session import new_run_dir

    run = run_decode(spark, land.raw_scan(), FlowRun(new_run_dir(spark, "flow")))
    run = run_labelled(spark, run_features(spark, _closes_of(aggs.where(F.col("fetched_at") < F.lit(cutoff))), run))
    report = refresh_labelled_stage(spark, run, land.all_closes())
    stage = refreshed_labelled(spark, run).read()
    same_bag(stage, land.labelled().select(*schemas.names(schemas.LABELLED)))
    assert report.count() >= 1
    # A second refresh with the same closes finds nothing to do.
    assert refresh_labelled_stage(spark, run, land.all_closes()).count() == 0
    # An underlying without any close left has no labelled rows left either.
    lost = stage.select("underlying_root").first()[0]
    rest = land.all_closes().where(F.col("underlying_root") != lost)
    gone = {r.underlying_root: (r.n_replaced, r.n_added) for r in refresh_labelled_stage(spark, run, rest).collect()}
    assert gone == {lost: (stage.where(F.col("underlying_root") == lost).count(), 0)}
    same_bag(refreshed_labelled(spark, run).read(), stage.where(F.col("underlying_root") != lost))


def test_refresh_labels_only_rows_whose_closes_changed(spark, scratch, monkeypatch):
    # Made up for the test: two underlyings traded on three days, one close of which is corrected.
    days = [dt.date(2025, 3, d) for d in (3, 4, 7)]
    bars = [(f"O:{r}250307C00010000", 1, 1.5, 1740978000 + 86400 * (d.day - 3)) for r in ("AA", "BB") for d in days]
    closes = {(r, d): 11.0 for r in ("AA", "BB") for d in days}
    table = lambda: spark.createDataFrame([(r, d, c) for (r, d), c in closes.items()], schemas.CLOSES)
    run = run_decode(spark, spark.createDataFrame(bars, "ticker string, volume long, close double, window_start long"), FlowRun(f"{scratch}/run"))
    run = run_labelled(spark, run_features(spark, table(), run))
    closes["AA", days[1]] = 12.0
    labelled = []
    monkeypatch.setattr(incremental, "labelled_from", lambda features, closes: labelled.append(features) or labelled_from(features, closes))
    assert [tuple(r) for r in refresh_labelled_stage(spark, run, table()).collect()] == [("AA", 1, 1)]
    (features,) = labelled
    assert [(r.underlying_root, r.trade_date, r.underlying_close) for r in features.collect()] == [("AA", days[1], 12.0)]
    assert refreshed_labelled(spark, run).read().count() == len(bars)


def test_refresh_reads_only_underlyings_whose_closes_changed(spark, scratch):
    # Made up for the test: CC has a bar twice and gets its closes late; two bars have no underlying.
    days = [dt.date(2025, 3, d) for d in (3, 4, 7)]
    bar = lambda symbol, day: (symbol, 1, 1.5, 1740978000 + 86400 * (day.day - 3))
    bars = [bar(f"O:{r}250307C00010000", d) for r in ("AA", "BB", "CC") for d in days]
    bars += [bar("O:CC250307C00010000", days[0]), bar(None, days[0]), bar("unreadable", days[1])]
    closes = {(r, d): 11.0 for r in ("AA", "BB") for d in days}
    table = lambda: spark.createDataFrame([(r, d, c) for (r, d), c in closes.items()], schemas.CLOSES)
    run = run_decode(spark, spark.createDataFrame(bars, "ticker string, volume long, close double, window_start long"), FlowRun(f"{scratch}/run"))
    run = run_labelled(spark, run_features(spark, table(), run))
    refreshed_labelled(spark, run)
    held = [file for of in (run.features, run.labelled) for file in Path(of).glob("*=BB/part-*")]
    assert len(held) >= 2
    kept = {file: file.read_bytes() for file in held}
    for file in held:
        file.write_text("made up for the test: no Parquet, so reading it fails")
    closes |= {("CC", d): 12.0 for d in days} | {("AA", days[1]): 12.0}
    assert sorted(map(tuple, refresh_labelled_stage(spark, run, table()).collect())) == [("AA", 1, 1), ("CC", 0, 4)]
    for file in held:
        file.write_bytes(kept[file])
    stored = refreshed_labelled(spark, run).read().groupBy("underlying_root").count()
    assert dict(stored.collect()) == {"AA": 3, "BB": 3, "CC": 4}
