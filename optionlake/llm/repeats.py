"""Removing long passages that already stand in an earlier document.

Documents are indexed by blocks of 25 words that do not overlap, so any passage
of 50 words holds a whole block.  Every rolling window of 25 words is a probe of
that index.  A block that is indexed and stands in several documents is an anchor
in each of them.

Hits are extended from there: each passage of 50 words goes, together with its
neighbours, to the anchor inside it whose hash is smallest, which is the same one
wherever the passage stands.  There it is compared with the passages around the
other places of that anchor.  What comes back is one row for each repeated
stretch, however many tasks share the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optionlake.llm import words
from optionlake.llm.shared import stored

WINDOW = 50
# Bytes of text whose windows one task compares, on average.
PART_BYTES = 1 << 24

_DEALT = "part int, docs binary, counts binary, hashes binary, indexed boolean"
_NONE = np.iinfo(np.uint64).max


def _packed(doc_ids: np.ndarray, owner: np.ndarray, keys: np.ndarray, parts: int, indexed: bool) -> pa.RecordBatch:
    """One row for each part of the hash space: document ids, how many hashes each has, and the upper halves of the hashes."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, owner, keys = part[order], owner[order], (keys[order] >> np.uint64(32)).astype(np.uint32)
    edge = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else np.zeros(0, np.int64)
    rows = []
    for lo, hi in zip(edge.tolist(), [*edge[1:].tolist(), len(part)]):
        new = np.flatnonzero(np.concatenate([[True], owner[lo + 1 : hi] != owner[lo : hi - 1]]))
        counts = np.diff(np.append(new, hi - lo)).astype(np.uint32)
        rows.append((int(part[lo]), doc_ids[owner[lo + new]].tobytes(), counts.tobytes(), keys[lo:hi].tobytes(), indexed))
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.bool_()))], ["part", "docs", "counts", "hashes", "indexed"])


def _codes(keys: np.ndarray, parts: int) -> np.ndarray:
    """What is known of a hash after it was dealt: its part and its upper half."""
    return (keys % np.uint64(parts)) << np.uint64(32) | keys >> np.uint64(32)


def _anchors(table: pa.Table) -> pa.Table:
    """The indexed blocks that several documents have, for each of these documents."""
    whole = lambda rows, name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
    known = np.unique(whole(table.filter(table.column("indexed")), "hashes", np.uint32))
    probes = table.filter(pa.compute.invert(table.column("indexed")))
    keys = whole(probes, "hashes", np.uint32)
    at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    met = np.flatnonzero(known[at] == keys) if len(known) else np.zeros(0, np.int64)
    ends = np.cumsum(whole(probes, "counts", np.uint32), dtype=np.int64)
    doc, at = whole(probes, "docs", np.int64)[np.searchsorted(ends, met, "right")], at[met]
    least, most = np.full(len(known), np.iinfo(np.int64).max), np.full(len(known), np.iinfo(np.int64).min)
    np.minimum.at(least, at, doc)
    np.maximum.at(most, at, doc)
    several = least[at] < most[at]
    doc, at = doc[several], at[several]
    code = known[at].astype(np.int64) + (table.column("part")[0].as_py() << 32)
    return pa.table({"doc_id": pa.array(doc), "anchor": pa.array(code)})


def _least_ahead(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each n consecutive values; one for each start."""
    width = 1
    while 2 * width <= n:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - (n - width)], values[n - width :])


def _repeated(table: pa.Table, window: int) -> pa.Table:
    """For each run of passages at one anchor, the words of those that an earlier document has as well."""
    runs = [table.column(c).to_numpy() for c in ("doc_id", "own", "start")]
    hashed = table.column("hashes").to_pylist()
    n = np.array([len(h) // 8 for h in hashed], np.int64)
    run, passage = np.repeat(np.arange(len(n)), n), np.frombuffer(b"".join(hashed), np.uint64)
    anchor, doc = table.column("anchor").to_numpy()[run], runs[0][run]
    order = np.lexsort((anchor, passage))
    new = np.flatnonzero(np.concatenate([[True], (passage[order][1:] != passage[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])]))
    earliest = np.empty(len(run), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(doc[order], new), np.diff(np.append(new, len(run))))
    again = np.flatnonzero(doc > earliest)
    at, first = np.unique(run[again], return_index=True)
    last = np.append(first[1:], len(again)) - 1
    place = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    start = runs[2][at]
    return pa.table(
        {"doc_id": runs[0][at], "own": runs[1][at], "from": (start + place[again[first]]).astype(np.int64), "to": (start + place[again[last]] + window).astype(np.int64)}
        if len(at)
        else {c: pa.array([], pa.int64()) for c in ("doc_id", "own", "from", "to")}
    )


class _Windows:
    """Words and window hashes of a slice of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends, self.before = words.spans(data, offsets)
        self.hashed = words.hashes(data, self.starts, self.ends)
        self.n = np.diff(self.before)
        self.owner = np.repeat(np.arange(len(self.n)), self.n)

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of each window that lies in one text."""
        keys = words.rolling(self.hashed, size)
        whole = np.flatnonzero(self.owner[: len(keys)] == self.owner[size - 1 :]) if len(keys) else np.zeros(0, np.int64)
        return whole, keys[whole]

    def anchors(self, lists: list, size: int, parts: int) -> np.ndarray:
        """The anchor that begins at each word, or a value above all anchors."""
        at, keys = self.of(size)
        codes, out = _codes(keys, parts), np.full(len(self.starts), _NONE)
        edge = np.searchsorted(at, self.before).tolist()
        for own, lo, hi in zip(lists, edge[:-1], edge[1:]):
            met = lo + np.flatnonzero(np.isin(codes[lo:hi], np.asarray(own, np.int64).astype(np.uint64)))
            out[at[met]] = codes[met]
        return out


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop each word covered by ``window`` words that also stand in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and text (the kept words, joined by one
    space).  Passages are judged on the input.  A null text has no words.  Rows
    that repeat a doc_id never count as earlier than each other; rows without a
    doc_id are kept whole.
    """
    block = window // 2
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, offsets in words.slices(batch.column("text"), 4 * words.SLICE_BYTES):
                w = _Windows(data, offsets)
                at, keys = w.of(block)
                ids_here = ids[row : row + len(w.n)]
                yield _packed(ids_here, w.owner[at], keys, parts, False)
                fixed = (at - w.before[w.owner[at]]) % block == 0
                yield _packed(ids_here, w.owner[at[fixed]], keys[fixed], parts, True)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, own = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "own"))
            lists = batch.column("anchors").to_pylist()
            for row, data, offsets in words.slices(batch.column("text"), 4 * words.SLICE_BYTES):
                w = _Windows(data, offsets)
                at, keys = w.of(window)
                if not len(at):
                    continue
                nearest = _least_ahead(w.anchors(lists[row : row + len(w.n)], block, parts), window - block + 1)[at]
                at, keys, nearest = at[nearest != _NONE], keys[nearest != _NONE], nearest[nearest != _NONE]
                # A run is cut after ``block`` passages, so that all of its passages overlap.
                apart = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1] + 1) | (nearest[1:] != nearest[:-1]) | (w.owner[at[1:]] != w.owner[at[:-1]])])) if len(at) else np.zeros(0, np.int64)
                inside = np.arange(len(at)) - np.repeat(apart, np.diff(np.append(apart, len(at))))
                first = np.flatnonzero(inside % block == 0)
                raw, owner = keys.tobytes(), w.owner[at[first]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": ((nearest[first] >> np.uint64(32)) % np.uint64(parts)).astype(np.int32),
                        "anchor": nearest[first].astype(np.int64),
                        "doc_id": ids[row + owner].astype(np.int64),
                        "own": own[row + owner].astype(np.int64),
                        "start": (at[first] - w.before[owner]).astype(np.int64),
                        "hashes": pa.array([raw[8 * lo : 8 * hi] for lo, hi in zip(first.tolist(), [*first[1:].tolist(), len(at)])], pa.binary()),
                    }
                )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, n_words, n_removed, texts = batch.column("repeated").to_pylist(), [], [], []
            for row, data, offsets in words.slices(batch.column("text")):
                w = _Windows(data, offsets)
                change = np.zeros(len(w.starts) + 1, np.int64)
                for begin, own in zip(w.before.tolist(), lists[row : row + len(w.n)]):
                    for r in own or ():
                        change[begin + r["from"]] += 1
                        change[begin + r["to"]] -= 1
                kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                raw, at = words.spaced(data, w.starts[kept], w.ends[kept])
                edge = np.searchsorted(kept, w.before)
                texts += [raw[at[lo] : max(at[hi] - 1, at[lo])].decode("utf-8") for lo, hi in zip(edge[:-1].tolist(), edge[1:].tolist())]
                n_words += w.n.tolist()
                n_removed += (w.n - np.diff(edge)).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    docs = docs.withColumn("own", F.xxhash64("text"))  # tells rows with the same doc_id apart
    known = docs.where("doc_id is not null")
    hits = known.select("doc_id", "text").mapInArrow(probes, _DEALT).groupBy("part").applyInArrow(_anchors, "doc_id long, anchor long")
    anchors = stored(hits.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "anchors")  # frees the dealt hashes
    around = known.join(anchors, "doc_id")
    runs = around.mapInArrow(passages, "part int, anchor long, doc_id long, own long, start long, hashes binary")
    later = runs.groupBy("part").applyInArrow(lambda table: _repeated(table, window), "doc_id long, own long, from long, to long")
    later = stored(later.groupBy("doc_id", "own").agg(F.collect_list(F.struct("from", "to")).alias("repeated")), "repeats")
    return docs.join(later, ["doc_id", "own"], "left").select("doc_id", "text", "repeated").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
