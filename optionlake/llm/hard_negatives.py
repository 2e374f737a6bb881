"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are inner products of quantized vectors and must be exact, as ties and
window limits depend on the last digit.  Matrix products are fastest in float32,
which is exact only up to 2**24.  So the components are taken modulo several
small primes, one float32 product is computed for each prime, and the signed
score is put together from its remainders (Chinese remainder theorem).

The anchors are taken in blocks of bounded size.  Each block is sent to all
tasks, and every task scores it against the rows that it reads, keeping only the
best few for each anchor.  A first pass finds each anchor's positives, a second
one the negatives inside each positive's window of scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optionlake.llm.shared import stored
from optionlake.session import new_run_dir

# Vector components of a block of anchors, which bounds what is sent to the tasks.
BLOCK_COMPONENTS = 4_000_000
# Scores that a task holds at once.
CELLS = 1 << 21
# Components multiplied at once; longer vectors are multiplied in pieces.
PIECE = 1024
# The largest sum that float32 holds exactly.
EXACT = 1 << 24

NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Mining:
    """What is mined: how many positives an anchor has, how many negatives each of
    them gets, and the share of the positive's score, in percent, that a negative must have."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256


def primes_for(width: int, bound: float) -> list[int]:
    """Primes whose float32 products are exact for vectors of ``width`` and which together tell scores up to ``bound`` apart."""
    if bound >= 1 << 62:
        raise ValueError("the vectors' components are too large for 64-bit scores")
    most = int(2 * np.sqrt(EXACT / min(max(width, 1), PIECE))) - 2
    found, product = [], 1
    for p in range(min(most, 2000), 2, -1):
        if all(p % q for q in range(2, int(p**0.5) + 1)):
            found.append(p)
            product *= p
            if product > 4 * bound:
                break
    return found


def _near_zero(x: np.ndarray, p: int) -> np.ndarray:
    """The remainder modulo p that lies closest to 0."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Whole-numbered vectors modulo each prime, as float32 between -p/2 and p/2."""
    out = []
    for p in primes:
        r = np.fmod(vectors, p)
        out.append((r - p * np.rint(r / p)).astype(np.float32))
    return out


def scores(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of a with all rows of b, from their residues."""
    digits: list[np.ndarray] = []
    for k, p in enumerate(primes):
        rest = np.zeros((len(a[k]), len(b[k])), np.float32)
        for at in range(0, a[k].shape[1], PIECE):
            rest = _near_zero(rest + _near_zero(a[k][:, at : at + PIECE] @ b[k][:, at : at + PIECE].T, p), p)
        for q, digit in zip(primes, digits):  # score = d0 + p0 * (d1 + p1 * (d2 + ...))
            rest = _near_zero(_near_zero(rest - digit, p) * np.float32(pow(q, -1, p)), p)
        digits.append(rest)
    total = digits[-1].astype(np.int64)
    for p, digit in zip(primes[-2::-1], digits[-2::-1]):
        total = total * p + digit.astype(np.int64)
    return total


class Best:
    """The highest ``k`` scores of each of ``n`` searches, equal ones by smaller id."""

    def __init__(self, n: int, k: int):
        self.scores = np.full((n, k), NO_SCORE)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def offer(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        last = self.scores[search, -1]
        better = (score > last) | ((score == last) & (ids < self.ids[search, -1]))
        search, score, ids = search[better], score[better], ids[better]
        if not len(search):
            return
        k, touched = self.scores.shape[1], np.unique(search)
        search = np.concatenate([np.repeat(touched, k), search])
        score = np.concatenate([self.scores[touched].ravel(), score])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, ~score, search))  # ~x falls as x rises, over the whole range
        search, score, ids = search[order], score[order], ids[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept = place < k
        self.scores[search[kept], place[kept]] = score[kept]
        self.ids[search[kept], place[kept]] = ids[kept]


@dataclass
class Anchors:
    """A block of anchors as the tasks get it."""

    ids: np.ndarray
    labels: np.ndarray
    residues: list[np.ndarray]


def _vectors(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Quantized vectors as a matrix; shorter ones are filled up with 0."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def usable(rows: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of finite numbers only, as (vec_id, label, vector)."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    typed = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    return typed.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~bad)


def _search(rows: DataFrame, task: Callable[[np.ndarray, np.ndarray, np.ndarray, Best], None], n: int, k: int, n_anchors: int, width: int, scale: int) -> DataFrame:
    """The best of all tasks: (search, rank, score, vec_id).  ``task`` offers a few rows' ids, labels and vectors to the best so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = Best(n, k), 8  # few rows first, so that later ones meet a high bar
        for batch in batches:
            at = 0
            while at < len(batch):
                part = batch.slice(at, step)
                vector = part.column("vector")
                task(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _vectors(vector, width, scale), best)
                at, step = at + step, min(2 * step, max(1, CELLS // n_anchors))
        search, place = np.nonzero(best.scores != NO_SCORE)
        yield pa.RecordBatch.from_pydict({"search": search.astype(np.int32), "score": best.scores[search, place], "vec_id": best.ids[search, place]})

    found = rows.mapInArrow(run, "search int, score long, vec_id long")
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return found.select("search", rank, "score", "vec_id").where(F.col("rank") <= k)


def _percent(score: np.ndarray, percent: int) -> np.ndarray:
    """percent * score / 100, rounded down, without leaving 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


def _mine(rows: DataFrame, anchors: pa.Table, width: int, primes: list[int], how: Mining) -> DataFrame:
    """Hard negatives of one block of anchors."""
    spark = rows.sparkSession
    vectors = _vectors(anchors.column("vector").combine_chunks(), width, how.scale)
    block = spark.sparkContext.broadcast(Anchors(anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), residues(vectors, primes)))
    n = len(anchors)

    def positives(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, best: Best) -> None:
        a = block.value
        found = scores(a.residues, residues(vectors, primes), primes)
        i, j = np.nonzero((a.labels[:, None] == labels) & (a.ids[:, None] != ids) & (found >= best.scores[:, -1:]))
        best.offer(i, found[i, j], ids[j])

    top = _search(rows, positives, n, how.positives, n, width, how.scale).toPandas()  # a few for each anchor of the block
    anchor, score = top["search"].to_numpy(np.int64), top["score"].to_numpy(np.int64)
    # Negatives must reach the lower share and not exceed the upper one; no score does if the positive's is negative.
    least, most = -_percent(-score, how.least_percent), _percent(score, how.most_percent)
    windows = spark.sparkContext.broadcast((anchor, least, most))

    def negatives(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, best: Best) -> None:
        a, (anchor, least, most) = block.value, windows.value
        found = scores(a.residues, residues(vectors, primes), primes)
        found[a.labels[:, None] == labels] = NO_SCORE
        bar = np.maximum(least, best.scores[:, -1])
        rows_at_once = max(1, CELLS // max(len(ids), 1))
        for at in range(0, len(anchor), rows_at_once):
            some = slice(at, at + rows_at_once)
            own = found[anchor[some]]
            i, j = np.nonzero((own >= bar[some, None]) & (own <= most[some, None]))
            best.offer(i + at, own[i, j], ids[j])

    ids = anchors.column("vec_id").to_numpy()[anchor]
    pairs = spark.createDataFrame(
        pa.table({"search": pa.array(np.arange(len(top)), pa.int32()), "anchor_id": ids, "positive_id": top["vec_id"].to_numpy(np.int64), "positive_score": score})
    )
    negative = _search(rows, negatives, len(top), how.negatives, n, width, how.scale)
    return negative.join(F.broadcast(pairs), "search").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def hard_negatives(rows: DataFrame, is_anchor: Column, how: Mining = Mining()) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels inside the positive's window.

    ``rows`` have vec_id, label and embedding; ``is_anchor`` picks anchors by
    vec_id.  Components are multiplied by the scale and rounded down; a score is
    the inner product.  Positives are the best-scoring other rows with the
    anchor's label.  Higher scores come first, equal ones by smaller vec_id.
    Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.

    Rows with a null id, label or vector, or with a component that is null or not
    finite, take no part.  Shorter vectors are filled up with 0.  Rows that repeat
    a vec_id are each found; as an anchor, the one with the smallest label and
    vector counts, and it never meets rows with its own id.  Scores beyond 62
    bits raise ValueError.
    """
    spark = rows.sparkSession
    good = usable(rows)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.floor(x * how.scale).cast("double") * F.floor(x * how.scale))
    width, bound = good.agg(F.max(F.size("vector")), F.max(square)).first()
    anchors = good.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
    anchors = stored(anchors.select("vec_id", "own.label", "own.vector"), "anchors")
    n_anchors = anchors.count()
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if not n_anchors:
        return empty
    primes = primes_for(width, bound)
    n_blocks = -(-n_anchors * max(width, 1) // BLOCK_COMPONENTS)
    folder, paths = new_run_dir(spark, "hard-negatives"), []
    for k in range(n_blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == k).toArrow()  # bounded by BLOCK_COMPONENTS
        if len(block):
            paths.append(f"{folder}/block-{k}")
            _mine(good, block, width, primes, how).write.parquet(paths[-1])
    return spark.read.schema(empty.schema).parquet(*paths)
