"""Removing runs of lines that stand earlier in the corpus.

The documents' lines, each known by its hash, form one long text.  Its suffixes
are ranked by prefix doubling: ranks by the first n lines, taken in pairs n
lines apart, give the ranks by the first 2n.  Suffixes of equal rank are an
interval of the suffix array whose longest common prefix is at least that long;
the interval's first suffix in document order is the original, the others are
later copies.  Suffixes whose rank occurs once drop out, so later rounds handle
only what still repeats.  Overlapping copies add up to maximal repeated runs,
which are deleted.  Runs of empty lines alone stay, as they only set paragraphs
apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optionlake.llm.shared import stored


def repeated_stretches(lines: DataFrame) -> DataFrame:
    """Stretches of 1, 2, 4, ... lines of ``lines(doc_id, line, hash)`` that also stand earlier: doc_id, line, n.

    Of those that begin at a line, the longest is given.  Earlier means in a document with a smaller doc_id, or higher up in the same.
    """
    rows = lines.select("doc_id", "line", F.col("hash").alias("head"), F.lit(0).cast("long").alias("tail"))
    found, n = [], 1
    while True:
        pairs = rows.groupBy("head", "tail").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "line")).alias("first")).where("copies > 1")
        ordered = pairs.repartitionByRange("head", "tail").sortWithinPartitions("head", "tail")
        intervals = stored(ordered.select("head", "tail", "first", F.monotonically_increasing_id().alias("rank")), "line-intervals")
        ranked = stored(rows.join(intervals, ["head", "tail"]).select("doc_id", "line", "rank", "first"), "line-ranks")
        if ranked.isEmpty():
            break
        found.append(ranked.where(F.col("first") < F.struct("doc_id", "line")).select("doc_id", "line", F.lit(n).alias("n")))
        ahead = ranked.select("doc_id", (F.col("line") - n).alias("line"), F.col("rank").alias("tail"))
        rows = ranked.join(ahead, ["doc_id", "line"]).select("doc_id", "line", F.col("rank").alias("head"), "tail")
        n *= 2
    if not found:
        return lines.select("doc_id", "line", F.lit(1).alias("n")).limit(0)
    runs = found[0]
    for level in found[1:]:
        runs = runs.union(level)
    return runs.groupBy("doc_id", "line").agg(F.max("n").alias("n"))


def _kept(lines: list[str], copies: dict[int, int], min_chars: int) -> list[str]:
    """The lines outside repeated runs of ``min_chars`` or more; ``copies`` gives the length of each stretch by its first line."""
    kept, run, reach = [], [], 0
    for i, line in enumerate(lines):
        if i >= reach:  # stretches that overlap are one run
            kept += run if sum(map(len, run)) < min_chars else []
            run = []
        reach = max(reach, i + copies.get(i, 0))
        (run if i < reach else kept).append(line)
    return kept + (run if sum(map(len, run)) < min_chars else [])


def remove_repeated_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """``docs`` with later copies of line runs deleted from text, and n_lines and n_removed added.

    Runs shorter than ``min_chars`` characters stay; by default those are the
    ones without any text.

    Lines end at \\n.  All columns are kept, as are documents that lose all their
    lines (their text is then empty).  A null text stays null with no lines.
    Rows without a doc_id are left alone; rows that repeat a doc_id are taken as
    copies of one document, and each loses the lines found in any of them.
    """
    text = F.col("text").cast("string")
    split = docs.where("doc_id is not null and text is not null").dropDuplicates(["doc_id", "text"]).select("doc_id", F.posexplode(F.split(text, "\n", -1)).alias("line", "words"))
    lines = stored(split.select("doc_id", "line", F.xxhash64("words").alias("hash")), "lines")
    runs = repeated_stretches(lines).groupBy("doc_id").agg(F.collect_list(F.struct("line", "n")).alias("_runs"))
    names = [c for c in docs.columns if c != "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_removed = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("_runs").to_pylist()):
                text = text.as_py()
                own = text.split("\n") if text is not None else []
                kept = _kept(own, {r["line"]: r["n"] for r in runs}, min_chars) if runs else own
                texts.append(text if len(kept) == len(own) else "\n".join(kept))
                n_lines.append(len(own))
                n_removed.append(len(own) - len(kept))
            columns = {c: batch.column(c) for c in names} | {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int32()), "n_removed": pa.array(n_removed, pa.int32())}
            yield pa.RecordBatch.from_arrays([columns[c] for c in out], out)

    out = [*docs.columns, "n_lines", "n_removed"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", n_lines int, n_removed int"
    return docs.join(runs, "doc_id", "left").select(*docs.columns, "_runs").mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with repeated line runs removed: the kept text and the number of lines it lost."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
