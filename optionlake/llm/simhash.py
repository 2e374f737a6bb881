"""Near-duplicate documents by SimHash fingerprints in vantage-point trees.

A fingerprint's bits are the majority of its shingles' hash bits.  Distinct
fingerprints are dealt to shards by a tree of vantage points: at each node,
those within a radius of the vantage point go one way and the rest the other.
A fingerprint near the boundary also visits the other side, so the triangle
bound guarantees that every pair within the allowed distance meets in a shard.
Inside a shard the tree goes on in memory until few are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optionlake.llm import words
from optionlake.llm.components import components
from optionlake.llm.shared import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SHARD_ROWS = 20_000  # distinct fingerprints that have their home in a shard, about
SAMPLE_ROWS = 50_000  # fingerprints that the vantage points are chosen from, at most
_LEAF = 256
_SEED = 42


def _fingerprints(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The 64-bit fingerprints of consecutive texts, slice by slice."""
    for _, data, offsets in words.slices(texts):
        data = words.LOWER[data]
        starts, ends, before = words.spans(data, offsets)
        # One space after each word, and nothing else between words.
        lengths = ends - starts
        at = np.cumsum(lengths + 1) - lengths - 1
        tidy = np.full(int(lengths.sum()) + len(starts), 0x20, np.uint8)
        tidy[words.ranges(at, lengths)] = data[words.ranges(starts, lengths)]
        raw = tidy.tobytes()
        n_words = np.diff(before)
        n = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
        first = words.ranges(before[:-1], n)
        last = np.minimum(first + shingle_words - 1, np.repeat(before[1:], n) - 1)
        begin, end = at[first].tolist(), (at[last] + lengths[last]).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(raw[s:e], _SEED) for s, e in zip(begin, end)), "<u8", len(begin))
        out = np.zeros(len(n), np.uint64)
        some = np.flatnonzero(n)
        if len(some):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            set_bits = np.add.reduceat(bits, (np.cumsum(n) - n)[some], axis=0, dtype=np.int64)
            out[some] = np.packbits(2 * set_bits > n[some, None], axis=1, bitorder="little").view("<u8").ravel()
        yield out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint of its whole text, as a signed long.

    A-Z count as a-z; a text of fewer words than a shingle is one shingle, and
    one without words (or null) has fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64), *_fingerprints(batch.column("text"), shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def distance(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that leave points on both sides, as even as a few tries find."""
    best = None
    for v in points[rng.integers(0, len(points), 4)]:
        d = distance(points, v)
        r = int(np.median(d))
        for radius in (r - 1, r):
            less = int((d <= radius).sum())
            if 0 < less < len(points) and (best is None or abs(2 * less - len(points)) < best[0]):
                best = abs(2 * less - len(points)), v, radius
    return best and best[1:]


def build_tree(sample: np.ndarray, shards: int) -> list[tuple]:
    """Nodes (vantage, radius, inside, outside); a child below zero is shard -child-1."""
    nodes, rng, made = [], np.random.default_rng(_SEED), [0]

    def grow(points: np.ndarray, parts: int) -> int:
        cut = _split(points, rng) if parts > 1 and len(points) > 1 else None
        if cut is None:
            made[0] += 1
            return -made[0]
        at = len(nodes)
        nodes.append(None)
        near = distance(points, cut[0]) <= cut[1]
        inside = grow(points[near], parts // 2)
        nodes[at] = (*cut, inside, grow(points[~near], parts - parts // 2))
        return at

    grow(sample, shards)
    return nodes


def route(nodes: list[tuple], points: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, numbers of the points, whether each has its home there)."""
    todo = [(0 if nodes else -1, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, at, home = todo.pop()
        if node < 0:
            yield -node - 1, at, home
            continue
        vantage, radius, inside, outside = nodes[node]
        d = distance(points[at], vantage)
        for child, own, visits in ((inside, d <= radius, d <= radius + max_bits), (outside, d > radius, ~home & (d > radius - max_bits))):
            go = (home & own) | visits
            if go.any():
                todo.append((child, at[go], (home & own)[go]))


def _near(members: np.ndarray, visitors: np.ndarray, max_bits: int, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (member, member or visitor) within ``max_bits``, searched down an in-memory tree."""
    cut = _split(members, rng) if len(members) > _LEAF else None
    if cut is None:
        both = np.concatenate([members, visitors])
        for lo in range(0, len(members), _LEAF):
            i, j = np.nonzero(np.bitwise_count(members[lo : lo + _LEAF, None] ^ both[None, :]) <= max_bits)
            keep = j > i + lo
            if keep.any():
                yield _thinned(members[lo + i[keep]], both[j[keep]])
        return
    vantage, radius = cut
    d, e = distance(members, vantage), distance(visitors, vantage)
    near = d <= radius
    yield from _near(members[near], np.concatenate([members[~near & (d <= radius + max_bits)], visitors[e <= radius + max_bits]]), max_bits, rng)
    yield from _near(members[~near], visitors[e > radius - max_bits], max_bits, rng)


def _thinned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer pairs that connect the same values: each value with the least of its group."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j, label = at[: len(a)], at[len(a) :], np.arange(len(values))
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    rest = label != np.arange(len(values))
    return values[rest], values[label[rest]]


def near_fingerprints(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    ``classes(fingerprint)`` holds each fingerprint once.  The tree's nodes are
    sent to every task: one for each ``SHARD_ROWS`` rows, and fewer than the
    ``SAMPLE_ROWS`` fingerprints they are chosen from.
    """
    shards = max(1, -(-classes.count() // SHARD_ROWS))
    sample = classes.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_ROWS).toPandas()["fingerprint"].to_numpy(np.int64)
    nodes = build_tree(sample.view(np.uint64), min(shards, max(1, len(sample) // 8)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            for shard, at, home in route(nodes, points.view(np.uint64), max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), shard, np.int32)), pa.array(points[at]), pa.array(home)], ["shard", "fingerprint", "home"])

    def search(table: pa.Table) -> pa.Table:
        points = table.column("fingerprint").to_numpy().view(np.uint64)
        home = table.column("home").to_numpy()
        pairs = list(_near(points[home], points[~home], max_bits, np.random.default_rng(_SEED)))
        a, b = (np.concatenate([np.zeros(0, np.uint64), *(p[k] for p in pairs)]).view(np.int64) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    dealt = classes.select("fingerprint").mapInArrow(deal, "shard int, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id reachable over links.

    Documents link when their fingerprints differ in at most ``max_bits`` bits.
    Repeated rows are kept and share a component; a null doc_id gets the
    component of its fingerprint, which is null only if no id is in it.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint-classes")
    linked = components(near_fingerprints(classes, max_bits))
    members = linked.join(classes, F.col("node") == F.col("fingerprint"))
    groups = members.groupBy("component").agg(F.min("least").alias("component_id"))
    of_linked = members.join(groups, "component").select("fingerprint", "component_id")
    of_all = classes.join(of_linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return found.join(of_all, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
