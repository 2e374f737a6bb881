"""Day files count as a whole or not at all."""

import datetime as dt
import gzip
import os

import pytest

from optionlake import schemas
from optionlake.operators.bars import decode_bars
from optionlake.plans.archives import load_archives
from optionlake.sources.bars import scan_day_bars_table

# Bar lines made up for the test.
DAY = 1_748_822_400_000_000_000  # 2025-06-02 in nanoseconds
GOOD = f"""ticker,volume,open,close,high,low,window_start,transactions
O:SPY250620C00450000,3,1,1.5,2,1,{DAY},1
O:SPY250620C00450000 ,4,1,,2,1,{DAY},1
"O:A""
B",,1,NaN,2,1,{DAY + 86_400_000_000_000},1
"",5,1,2,2,1,{DAY},1
,6,1,2,2,1,{DAY},1
"""
MOVED = f"window_start,extra,close,ticker,volume\n{DAY},x,2.5,O:QVX250620P00100000,7\n"


@pytest.fixture()
def landing(scratch):
    def put(key, text, cut=None):
        path = f"{scratch}/feed/{key}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(gzip.compress(text.encode())[:cut])

    put("2025/06/02.csv.gz", GOOD)
    put("2025/06/2025-06-03.csv.gz", MOVED)
    put("2025/06/04.csv.gz", MOVED.splitlines()[0] + "\n")
    put("2025/06/05.csv.gz", GOOD * 500, cut=-20)
    put("2025/06/06.csv.gz", MOVED.replace("close", "last"))
    put("2025/06/07.csv.gz", MOVED + "soon,x,1,O:QVX250620P00100000,1\n")
    put("2025/06/08.csv.gz", "")
    put("2025/06/09.csv.gz", "", cut=0)  # no bytes at all: not read
    put("2025/06/notes.txt", "no day file")
    return f"{scratch}/feed"


def test_sound_files_load_and_others_are_set_aside(spark, landing):
    load = load_archives(spark, landing)
    loaded = {r.source_key: tuple(r)[1:] for r in load.loaded.collect()}
    june = lambda day: dt.date(2025, 6, day)
    assert loaded == {
        "2025/06/02.csv.gz": (june(2), 5, 4, june(2), june(3), 18),
        "2025/06/2025-06-03.csv.gz": (june(3), 1, 0, june(2), june(2), 7),
        "2025/06/04.csv.gz": (june(4), 0, 0, None, None, 0),
    }
    aside = {r.source_key[8:10]: r.problem for r in load.set_aside.collect()}
    assert aside.keys() == {"05", "06", "07", "08"}
    assert "runcated" in aside["05"] and "close" in aside["06"] and "soon" in aside["07"]
    lines = [
        ("O:SPY250620C00450000", 3, 1.5, DAY),
        ("O:SPY250620C00450000 ", 4, None, DAY),
        ('O:A"\nB', None, float("nan"), DAY + 86_400_000_000_000),
        ("", 5, 2.0, DAY),
        (None, 6, 2.0, DAY),
        ("O:QVX250620P00100000", 7, 2.5, DAY),
    ]
    want = decode_bars(spark.createDataFrame(lines, schemas.RAW_BARS))
    got = load.contracts(spark)
    assert got.count() == 6 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_every_bar_table_file_needs_its_columns(spark, scratch):
    bars = spark.createDataFrame([("k", "O:SPY250620C00450000", 1, 1.0, 1.0, 1.0, 1.0, DAY, 1)], schemas.DAY_BARS)
    bars.write.parquet(f"{scratch}/bars")
    assert scan_day_bars_table(spark, f"{scratch}/bars").count() == 1
    bars.drop("close").write.mode("append").parquet(f"{scratch}/bars")
    with pytest.raises(ValueError, match="close"):
        scan_day_bars_table(spark, f"{scratch}/bars")
