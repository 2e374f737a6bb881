"""Stage checks and reports of the bar-to-label flow."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from optionlake import schemas
from optionlake.functions.occ import occ_root
from optionlake.plans import flow
from optionlake.plans.feature_drift import complete_features
from optionlake.plans.flow import FlowRun, Landing, check_labelled, run_decode, run_features, run_flow
from optionlake.sources.stages import scan_stage, write_stage


def test_flow_stores_reports_and_a_bad_label_stops_it(spark):
    run = run_flow(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    labelled = scan_stage(spark, run.labelled, schemas.LABELLED)
    report = {r["stage"]: r["n_rows"] for r in spark.read.parquet(f"{run.root}/reports/decode").collect()}
    assert report["bars"] == report["contracts"] > 0
    assert spark.read.parquet(f"{run.root}/reports/class-balance").count() == 2
    check_labelled(labelled)
    with pytest.raises(ValueError, match="wrong label"):
        check_labelled(labelled.withColumn("label_expire_itm", 1 - F.col("label_expire_itm")))
    with pytest.raises(ValueError, match="after expiry"):
        check_labelled(labelled.withColumn("days_to_expiry", F.lit(-1)))


def test_roots_without_closes_share_a_folder(spark, scratch):
    # Made up for the test: two priced underlyings and forty others.
    roots = ["AA", "1234"] + [f"X{i}Y" for i in range(40)]
    bars = spark.createDataFrame([(f"O:{r}250620C00010000", 1, 1.5, 1740978000) for r in roots], "ticker string, volume long, close double, window_start long")
    closes = spark.createDataFrame([(r, dt.date(2025, 3, 3), 11.0) for r in roots[:2]], schemas.CLOSES)
    run = run_features(spark, closes, run_decode(spark, bars, FlowRun(f"{scratch}/run")))
    assert sorted(n for n in os.listdir(run.features) if "=" in n) == ["priced_root=1234", "priced_root=AA", "priced_root=__HIVE_DEFAULT_PARTITION__"]
    stored = {r.underlying_root: r.underlying_close for r in scan_stage(spark, run.features, schemas.FEATURES).collect()}
    assert stored == {r: 11.0 if r in roots[:2] else None for r in roots}


def test_bars_are_not_sorted_to_find_their_closes(spark, small_dir):
    plan = Landing(spark, small_dir).features()._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_symbols_are_decoded_once_for_labelled_rows(spark, small_dir):
    plan = Landing(spark, small_dir).labelled()._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE" not in plan.upper()


def test_symbols_are_decoded_once_for_complete_features(spark, small_dir):
    plan = complete_features(Landing(spark, small_dir).features())._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE" not in plan.upper()


def test_stages_are_written_without_sampling_bars_or_moving_features(spark, small_dir, monkeypatch):
    plans = {}

    def noted(df, path, *args, **kwargs):
        plans[os.path.basename(path)] = df._jdf.queryExecution().executedPlan().toString()
        return write_stage(df, path, *args, **kwargs)

    monkeypatch.setattr(flow, "write_stage", noted)
    run_flow(spark, small_dir)
    assert "rangepartitioning" not in plans["bars"]
    assert "Exchange" not in plans["labelled"].replace("BroadcastExchange", "")


@pytest.mark.parametrize("symbols, failed", [(["O:AA250620C00010000"] * 2 + ["unreadable", "", None], 3), ([], 0)])
def test_decoded_rows_are_counted_while_they_are_written(spark, scratch, monkeypatch, symbols, failed):
    # Bars made up for the test: one comes twice, and three have no underlying.
    bars = spark.createDataFrame([(s, 1, 1.5, 1740978000) for s in symbols], schemas.RAW_BARS)
    read = []
    monkeypatch.setattr(flow, "scan_stage", lambda spark, path, *schema: read.append(os.path.basename(path)) or scan_stage(spark, path, *schema))
    run = run_decode(spark, bars, FlowRun(f"{scratch}/run"))
    assert read == ["bars"]
    report = spark.read.parquet(f"{run.root}/reports/decode").select("stage", "n_rows", "n_failed")
    assert sorted(map(tuple, report.collect())) == [("bars", len(symbols), None), ("contracts", len(symbols), failed)]
    assert scan_stage(spark, run.contracts, schemas.CONTRACTS).count() == len(symbols)


def test_only_whole_symbols_decode(spark):
    # Symbols made up for the test.
    good = {"O:A250620C00450000": "A", "O:1250620P00450000": "1", "O:C250620C00450000250620P00000001": "C250620C00450000"}
    bad = ["O:250620C00450000", "O:A250620C00450000\n", "o:A250620C00450000", "O:A25062C004500001", "O:É250620C00450000", "O:A250620X00450000", " O:A250620C00450000", ""]
    rows = spark.createDataFrame([(s,) for s in [*good, *bad]], "s string").select("s", occ_root("s").alias("root")).collect()
    assert {r.s: r.root for r in rows if r.root} == good
