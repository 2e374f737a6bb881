"""Streaming jobs: after the stream is drained the sink holds exactly the
batch job's rows, across a stop and a restart from the checkpoint."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from optionlake import schemas
from optionlake.operators.bars import decode_bars
from optionlake.operators.snapshot import clean_snapshot
from optionlake.sources.closes import scan_prev_close
from optionlake.sources.landing import read_landed
from optionlake.sources.snapshot import scan_option_snapshot
from optionlake.streaming.jobs import run_decode_stream, run_snapshot_stream


def same_bag(a, b):
    cols = a.columns
    b = b.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land_in_two_parts(spark, src_dir, dst_dir, table, key):
    """Copy ``table`` into ``dst_dir`` as a folder of files, half now and a
    function that lands the other half later."""
    df = read_landed(spark, src_dir, table)
    half = F.abs(F.xxhash64(F.col(key))) % 2
    path = f"{dst_dir}/{table}.parquet"
    df.where(half == 0).repartition(3).write.parquet(path)

    def land_rest():
        df.where(half == 1).repartition(2).write.mode("append").parquet(path)

    return land_rest


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_decode_stream_restart_has_no_loss_or_duplicate(spark, scratch, mid_dir, odd_dir, which):
    src = mid_dir if which == "mid" else odd_dir
    land = f"{scratch}/land"
    land_rest = land_in_two_parts(spark, src, land, "day_bars", "source_key")
    sink, ckpt = f"{scratch}/contracts", f"{scratch}/ckpt"
    first = run_decode_stream(spark, land, sink, ckpt, max_files_per_trigger=1)
    n_first = first.count()
    land_rest()
    after = run_decode_stream(spark, land, sink, ckpt, max_files_per_trigger=2)
    want = decode_bars(read_landed(spark, src, "day_bars")).select(*schemas.names(schemas.CONTRACTS))
    same_bag(after, want)
    assert 0 < n_first < after.count()
    # A run with nothing new adds nothing.
    again = run_decode_stream(spark, land, sink, ckpt)
    assert again.count() == after.count()


def test_decode_stream_survives_a_lost_checkpoint_batch(spark, scratch, mid_dir):
    """Drop the record of the last finished batch, as if the job died before
    committing it: the rerun redoes that batch and the sink still holds each
    row once."""
    land = f"{scratch}/land"
    land_in_two_parts(spark, mid_dir, land, "day_bars", "source_key")
    sink, ckpt = f"{scratch}/contracts", f"{scratch}/ckpt"
    done = run_decode_stream(spark, land, sink, ckpt, max_files_per_trigger=1).count()

    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    os.makedirs(f"{scratch}/moved")
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            shutil.move(f"{ckpt}/commits/{name}", f"{scratch}/moved/{name}")
    redone = run_decode_stream(spark, land, sink, ckpt, max_files_per_trigger=1)
    assert redone.count() == done


def test_snapshot_stream_equals_batch_clean(spark, scratch, mid_dir):
    land = f"{scratch}/land"
    land_rest = land_in_two_parts(spark, mid_dir, land, "chain_snapshots", "request_id")
    shutil.copy(f"{mid_dir}/prev_closes.parquet", f"{land}/prev_closes.parquet")
    sink, ckpt = f"{scratch}/snapshot", f"{scratch}/ckpt"
    run_snapshot_stream(spark, land, sink, ckpt)
    land_rest()
    after = run_snapshot_stream(spark, land, sink, ckpt)
    want = clean_snapshot(
        scan_option_snapshot(read_landed(spark, mid_dir, "chain_snapshots")),
        scan_prev_close(read_landed(spark, mid_dir, "prev_closes")),
    )
    same_bag(after, want)


def test_stream_ignores_tables_of_similar_names(spark, scratch, small_dir):
    from optionlake.streaming.jobs import stream_decode_bars

    bars = spark.read.parquet(f"{small_dir}/day_bars.parquet")
    bars.write.parquet(f"{scratch}/day_bars.parquet")
    bars.write.parquet(f"{scratch}/day_bars_old.parquet")
    assert stream_decode_bars(spark, scratch).count() == bars.count()
