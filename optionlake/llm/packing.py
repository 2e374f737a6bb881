"""Packing tokenized documents into sequences of fixed length.

Pieces are first placed best-fit, longest first.  A local search then works on
the sequences that are not full: it moves documents and exchanges one for one
or two for one so that fuller sequences get fuller, which raises the sum of
squared fills, until sequences run empty and are dropped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optionlake.llm.shared import stored
from optionlake.llm.tokens import encoder, tokenizer_path

LENGTH = 2048
# Pieces packed together by one task.
GROUP_PIECES = 20_000


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Bins of item numbers: longest first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[b].append(i)
        else:
            room, b = length, len(bins)
            bins.append([i])
        if room > size:
            by_room.setdefault(room - size, []).append(b)
            rooms |= 1 << (room - size)
    return bins


def improve(bins: list[list[int]], sizes: np.ndarray, length: int) -> list[list[int]]:
    """Empty bins by moves and exchanges among those that are not full."""
    fill = np.array([int(sizes[b].sum()) for b in bins], np.int64)
    open_bins = np.flatnonzero(fill < length)
    if len(open_bins) < 2:
        return bins
    items = np.array([i for b in open_bins.tolist() for i in bins[b]], np.int64)
    home = np.repeat(open_bins, [len(bins[b]) for b in open_bins.tolist()])
    size = sizes[items].astype(np.int64)

    def outgoing(b: int) -> tuple[np.ndarray, list[tuple[int, ...]]]:
        """Every size that one or two documents of bin b add up to, and the sizes it is made of."""
        own, n = np.unique(size[home == b], return_counts=True)
        first, second = np.triu_indices(len(own))
        both = (first != second) | (n[first] > 1)
        pairs = np.stack([own[first[both]], own[second[both]]], axis=1)
        made_of = [(s,) for s in own.tolist()] + [tuple(p) for p in pairs.tolist()]
        return np.concatenate([own, pairs.sum(1)]), made_of

    def step(b: int) -> bool:
        """The move or exchange that takes most out of bin b for a bin at least as full."""
        room = np.where((fill >= fill[b]) & (np.arange(len(fill)) != b) & (fill < length), length - fill, 0)
        outs, made_of = outgoing(b)
        moved = np.where(outs <= room.max(), outs, 0)
        # An exchange takes back a document of some size; what counts is the most room beside one.
        beside = np.zeros(length + 1, np.int64)
        np.maximum.at(beside, size, room[home])
        back = np.flatnonzero(beside)
        gain = outs[:, None] - back
        gain[(gain <= 0) | (gain > beside[back])] = 0
        best = int(gain.max(initial=0))
        if best > moved.max():
            which, k = np.unravel_index(int(gain.argmax()), gain.shape)
            returned = int(np.flatnonzero((size == back[k]) & (room[home] == beside[back[k]]))[0])
            t = int(home[returned])
        else:
            which, best, returned = int(moved.argmax()), int(moved.max()), None
            if not best:
                return False
            t = int(np.where(room >= best, room, length + 1).argmin())
        for s in made_of[which]:
            home[np.flatnonzero((home == b) & (size == s))[0]] = t
        if returned is not None:
            home[returned] = b
        fill[t] += best
        fill[b] -= best
        return True

    for b in open_bins[np.argsort(fill[open_bins], kind="stable")].tolist():
        while fill[b] and step(b):
            pass
    order = np.argsort(home, kind="stable")
    found, first = np.unique(home[order], return_index=True)
    moved = dict(zip(found.tolist(), np.split(items[order], first[1:])))
    untouched = np.setdiff1d(np.arange(len(bins)), open_bins).tolist()
    return [bins[b] for b in untouched] + [m.tolist() for m in moved.values()]


def token_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """The token ids of each document and an end id, cut into pieces only where longer than ``length``.

    Columns: doc_id, piece, start, length, ids_crc32 and, if asked for, ids
    (binary, little-endian uint32).  A null text counts as empty: the end id alone.
    """
    path = tokenizer or tokenizer_path()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * keep_ids]
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(path).encode(batch.column("text"))):
                raw = ids.astype("<u4").tobytes() + np.array([end_id], "<u4").tobytes()
                for n, at in enumerate(range(0, len(raw), 4 * length)):
                    part = raw[at : at + 4 * length]
                    rows.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part), *[part] * keep_ids))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, schema)


def pack(pieces: DataFrame, length: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place rows by their ``length`` column into sequences: adds sequence_id and offset.

    Rows are dealt at random to groups of about ``group_pieces``, so no key can
    make a group large.  The sequences that a group could not fill are taken
    apart and packed again with those of all other groups, until they fit one
    group or no longer get fewer by half.  All columns of ``pieces`` are kept,
    but for earlier ones named sequence_id or offset, which are replaced.
    Repeated rows are packed each.  Lengths must lie between 1 and ``length``.
    """
    rows = stored(pieces.drop("sequence_id", "offset"), "pieces")
    names, n, done = rows.columns, rows.count(), []
    while True:
        groups = max(1, round(n / group_pieces))
        placed = _pack_groups(rows, length, groups, first_id=len(done) << 56)
        if groups == 1:
            break
        placed = stored(placed, "sequences")
        left = placed.where("not _full")
        n, before = left.count(), n
        if 2 * n > before:
            break
        done.append(placed.where("_full"))
        rows = left.select(*names)
    return reduce(DataFrame.unionByName, [*done, placed]).drop("_full")


def _pack_groups(pieces: DataFrame, length: int, groups: int, first_id: int) -> DataFrame:
    """``pieces`` packed in ``groups`` random groups, with sequence_id, offset and whether the sequence is full."""

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["length"].to_numpy(np.int64)
        bins = improve(best_fit(sizes, length), sizes, length)
        order = np.array([i for b in bins for i in b], np.int64)
        counts = np.array([len(b) for b in bins], np.int64)
        ends = np.cumsum(sizes[order])
        firsts = np.cumsum(counts) - counts
        begin = ends - sizes[order]
        full = np.add.reduceat(sizes[order], firsts) == length
        rows = rows.iloc[order].drop(columns="_group")
        number = first_id + (int(key[0]) << 24) + np.repeat(np.arange(len(bins)), counts)
        return rows.assign(sequence_id=number, offset=begin - np.repeat(begin[firsts], counts), _full=np.repeat(full, counts))

    dealt = pieces.withColumn("_group", F.floor(F.rand(seed=1) * groups))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long, _full boolean"
    return dealt.groupBy("_group").applyInPandas(place, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces placed in sequences of at most 2048 tokens."""
    return pack(token_pieces(spark.read.parquet(f"{folder}/documents.parquet")))
