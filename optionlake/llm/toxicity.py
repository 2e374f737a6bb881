"""Toxic spans and document scores by a linear-chain conditional random field.

Documents carry only a label for the whole text, so tokens are labelled first:
words and word beginnings that stand almost only in toxic documents are found,
and their tokens in toxic documents are the positive ones.  A two-state chain is then fitted to those
labelled tokens.  Its forward-backward marginals give the offending spans and,
through their expected number, the score of the document.
"""

from __future__ import annotations

import io
import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optionlake.llm import words
from optionlake.llm.shared import stored

# Documents of each label that the model is fitted on, at most.  Their texts
# are read whole, as in scoring.
FIT_DOCS = 1000

ROUNDS = 60
# The labelled texts are kept in shards of about so many bytes, dealt to so many tasks.
SHARD_BYTES = 1 << 20
SHARD_TASKS = 16

_FEATURES = 1 << 18
_BLOCK = 256
_PLAIN = re.compile(r"[\W_]+")


def features(word: str) -> list[str]:
    """The word without punctuation, and its beginnings of 3 to 6 letters."""
    word = _PLAIN.sub("", word.lower())
    return [f"={word}", *(word[:n] for n in range(3, 7) if len(word) >= n)] if word else []


def _chain(push: np.ndarray, restart: np.ndarray, first: float, a: float, b: float, c: float, d: float) -> np.ndarray:
    """x[t] = push[t] * (a + b * x[t-1]) / (c + d * x[t-1]), and push[t] * first where ``restart``.

    All blocks of the chain run side by side; each starts from what the block
    before it ended with, until that no longer changes.
    """
    n = len(push)
    width = -(-n // _BLOCK)
    grid = np.ones(width * _BLOCK)
    grid[:n] = push
    begins = np.zeros(width * _BLOCK, bool)
    begins[:n] = restart
    grid, begins = np.ascontiguousarray(grid.reshape(width, _BLOCK).T), np.ascontiguousarray(begins.reshape(width, _BLOCK).T)
    out, start = np.empty_like(grid), np.full(width, first)
    while True:
        x = start
        for t in range(_BLOCK):
            x = grid[t] * np.where(begins[t], first, (a + b * x) / (c + d * x))
            out[t] = x
        following = np.concatenate([[first], x[:-1]])
        if np.allclose(following, start, rtol=1e-9, atol=1e-12):
            return out.T.ravel()[:n]
        start = following


def weighed(p: np.ndarray) -> np.ndarray:
    """Marginals as they count towards a document: only tokens more likely toxic than not."""
    return np.where(p < 0.5, 0.0, p)


@dataclass
class ToxicityModel:
    """``weights`` of hashed word features, log transition weights (01, 10, 11), and the document calibration."""

    weights: np.ndarray
    bias: float
    moves: tuple[float, float, float]
    slope: float = 1.0
    offset: float = 0.0

    def emission(self, word: str) -> float:
        return self.bias + sum(float(self.weights[zlib.crc32(f.encode()) % _FEATURES]) for f in features(word))

    def marginals(self, emissions: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """P(toxic) of each token, and the forward and backward ratios it comes from.

        ``starts`` marks the first token of each document.
        """
        if not len(emissions):
            return (np.zeros(0),) * 3
        push = np.exp(np.clip(emissions, -30, 30))
        m01, m10, m11 = np.exp(self.moves)
        forward = _chain(push, starts, m01, m01, m11, 1.0, m10)
        # Backward: u[t] = push[t] * ratio[t], taken from the end of each document.
        ends = np.concatenate([starts[1:], [True]])
        u = _chain(push[::-1], ends[::-1], 1.0, m10, m11, 1.0, m01)[::-1]
        back = u / push
        odds = forward * back
        return odds / (1 + odds), forward, back

    def score(self, expected: np.ndarray) -> np.ndarray:
        """The document score for an expected number of toxic tokens; see ``weighed``."""
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(expected + 0.01) + self.offset, -30, 30)))


def toxic_features(bad: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Which features mark toxic tokens: nearly all their surroundings are toxic documents.

    ``bad`` and ``clean`` count each feature's different surroundings in toxic and
    other documents, so that a text copied many times counts once.  A feature is
    taken only if chance would hardly have put so many of them on the toxic side,
    which holds ``share`` of all tokens.
    """
    n = np.count_nonzero(bad + clean)
    return (20 * clean <= bad) & (bad * -math.log(max(share, 1e-9)) > math.log(20 * max(n, 1)))


class Shard:
    """Some labelled texts as arrays, from which the chain is fitted."""

    _ARRAYS = ("token", "size", "toxic", "key", "per_word", "feature")

    def __init__(self, texts: list[str], toxic: np.ndarray):
        docs = [t.split() for t in texts]
        names = {w: i for i, w in enumerate(dict.fromkeys(w for d in docs for w in d))}
        self.token = np.array([names[w] for d in docs for w in d], np.int32)
        self.size, self.toxic = np.array([len(d) for d in docs], np.int64), np.asarray(toxic, np.int8)
        self.key = np.array([zlib.crc32(w.encode()) for w in names], np.int64)  # the same for a word in every shard
        each = [features(w) for w in names]
        self.per_word = np.array([len(f) for f in each], np.int64)
        self.feature = np.array([zlib.crc32(f.encode()) % _FEATURES for fs in each for f in fs], np.int32)

    def packed(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self._ARRAYS})
        return out.getvalue()

    @classmethod
    def unpacked(cls, raw: bytes) -> Shard:
        self = cls.__new__(cls)
        with np.load(io.BytesIO(raw)) as arrays:
            for name in cls._ARRAYS:
                setattr(self, name, arrays[name])
        return self

    def _layout(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word of each feature, and for each token its document and whether it is the first one there."""
        doc = np.repeat(np.arange(len(self.size)), self.size)
        starts = np.ones(len(self.token), bool)
        starts[1:] = doc[1:] != doc[:-1]
        return np.repeat(np.arange(len(self.per_word)), self.per_word), doc, starts

    def surroundings(self) -> np.ndarray:
        """Different (feature, hash of the words beside it, toxic), as columns."""
        bad = self.toxic[self._layout()[1]].astype(np.uint64)
        word = np.concatenate([[0], 1 + self.key[self.token], [0]]).astype(np.uint64)
        around = words.mix(word[:-2]) + word[2:]
        n = self.per_word[self.token]
        seen = self.feature[words.ranges((np.cumsum(self.per_word) - self.per_word)[self.token], n)]
        return np.unique(np.stack([seen.astype(np.uint64), np.repeat(around, n), np.repeat(bad, n)]), axis=1)

    def emissions(self, x: np.ndarray) -> np.ndarray:
        of_word = self._layout()[0]
        return (np.bincount(of_word, x[self.feature], len(self.per_word)) + x[-4])[self.token]

    def gradient(self, x: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likelihood's gradient as places in ``x`` and values.  Tokens with a marked feature in toxic documents are the toxic ones."""
        of_word, doc, starts = self._layout()
        if not len(self.token):
            return np.zeros(0, np.int64), np.zeros(0)
        y = (np.bincount(of_word, marks[self.feature], len(self.per_word)) > 0)[self.token] * self.toxic[doc].astype(float)
        before = np.concatenate([[0.0], y[:-1]]) * ~starts
        e = self.emissions(x)
        p, forward, back = _model(x).marginals(e, starts)
        r = np.concatenate([[0.0], forward[:-1]]) * ~starts
        u = np.exp(np.clip(e, -30, 30)) * back
        m01, m10, m11 = np.exp(x[-3:])
        pair = np.stack([m01 * u, m10 * r, m11 * r * u])
        pair /= 1 + pair.sum(0)
        seen = np.stack([(1 - before) * y, before * (1 - y), before * y])
        error = np.bincount(self.token, y - p, len(self.per_word))
        used, at = np.unique(self.feature, return_inverse=True)
        places = np.concatenate([used, _FEATURES + np.arange(4)]).astype(np.int64)
        return places, np.concatenate([np.bincount(at, error[of_word], len(used)), [(y - p).sum()], (seen - pair).sum(1)])

    def expected(self, x: np.ndarray) -> np.ndarray:
        """How many toxic tokens each text is expected to have."""
        _, doc, starts = self._layout()
        return np.bincount(doc, weighed(_model(x).marginals(self.emissions(x), starts)[0]), len(self.size))


def _model(x: np.ndarray) -> ToxicityModel:
    return ToxicityModel(x[:-4].astype(np.float32), float(x[-4]), tuple(x[-3:].tolist()))


def _ascend(gradient: Callable[[np.ndarray], np.ndarray], rounds: int) -> np.ndarray:
    """Weights of all features, the bias and three transitions, by gradient ascent from 0."""
    x = np.concatenate([np.zeros(_FEATURES), [-4.0, 0.0, 0.0, 0.0]])
    m, v = np.zeros_like(x), np.zeros_like(x)
    for k in range(1, rounds + 1):
        grad = gradient(x) - 0.1 * x
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        x = x + 0.3 * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    return x


def _calibrated(x: np.ndarray, expected: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    model = _model(x)
    model.slope, model.offset = _calibrate(np.log(expected + 0.01), toxic)
    return model


def fit(texts: list[str], toxic: np.ndarray, rounds: int = ROUNDS) -> ToxicityModel:
    """Fit the chain to a few texts in memory."""
    shard = Shard(texts, toxic)
    feature, _, bad = shard.surroundings().astype(np.int64)
    counts = np.bincount(feature, bad, _FEATURES), np.bincount(feature, 1 - bad, _FEATURES)
    marks = toxic_features(*counts, float((shard.size * shard.toxic).sum() / max(shard.size.sum(), 1)))

    def gradient(x: np.ndarray) -> np.ndarray:
        places, values = shard.gradient(x, marks)
        return np.bincount(places, values, len(x))

    x = _ascend(gradient, rounds)
    return _calibrated(x, shard.expected(x), np.asarray(toxic, float))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton steps."""
    if not len(x):
        return 1.0, 0.0
    a = np.stack([x, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve((a.T * (p * (1 - p))) @ a + 0.01 * np.eye(2), a.T @ (y - p) - 0.01 * w)
    return float(w[0]), float(w[1])


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that nothing is learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def _each_shard(shards: DataFrame, task: Callable[[Shard], dict], schema: str) -> DataFrame:
    """What ``task`` makes of every shard, one row or more for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column("shard"):
                yield pa.RecordBatch.from_pydict(task(Shard.unpacked(raw.as_py())))

    return shards.mapInArrow(run, schema)


def _shards(texts: DataFrame) -> DataFrame:
    """``texts(text, toxic)`` as stored arrays, of a few texts or one long one each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, _, offsets in words.slices(batch.column("text"), SHARD_BYTES):
                last = first + len(offsets) - 1
                yield pa.RecordBatch.from_pydict({"shard": pa.array([Shard(batch.column("text")[first:last].to_pylist(), toxic[first:last]).packed()], pa.binary())})

    return stored(texts.repartition(SHARD_TASKS).mapInArrow(pack, "shard binary"), "labelled-texts")


def fit_on(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS, rounds: int = ROUNDS) -> ToxicityModel:
    """A model fitted on up to ``fit_docs`` labelled documents of each label, none of them held out.

    The texts stay with the tasks, which send back gradients.
    """
    spark = docs.sparkSession
    known = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    totals = dict(known.groupBy("toxic").count().collect())
    present = known.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    sample = [present.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_docs) for label in (1, 0)]
    chosen = texts.join(F.broadcast(sample[0].union(sample[1])), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("toxic").alias("toxic"))
    shards = _shards(chosen)

    columns = ("feature", "around", "toxic")
    seen = _each_shard(shards, lambda s: dict(zip(columns, s.surroundings().astype(np.int64))), "feature long, around long, toxic long").distinct()
    counted = seen.groupBy("feature").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).toArrow()  # a row for each feature, 2**18 at most
    feature, bad, both = (counted.column(c).to_numpy() for c in ("feature", "bad", "all"))
    sizes = _each_shard(shards, lambda s: {"toxic": s.toxic.astype(np.int64), "n": s.size}, "toxic long, n long").agg(F.sum(F.col("toxic") * F.col("n")), F.sum("n")).first()
    marks = toxic_features(np.bincount(feature, bad, _FEATURES), np.bincount(feature, both - bad, _FEATURES), (sizes[0] or 0) / (sizes[1] or 1))

    def gradient(x: np.ndarray) -> np.ndarray:
        sent = spark.sparkContext.broadcast((x, marks))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(sent.value[0]))
            for batch in batches:
                for raw in batch.column("shard"):
                    places, values = Shard.unpacked(raw.as_py()).gradient(*sent.value)
                    total[places] += values
            yield pa.RecordBatch.from_pydict({"place": np.flatnonzero(total).astype(np.int32), "value": total[total != 0]})

        got = shards.mapInArrow(run, "place int, value double").toArrow()  # at most 2**18 rows from each task
        sent.destroy()
        return np.bincount(got.column("place").to_numpy(), got.column("value").to_numpy(), len(x))

    x = _ascend(gradient, rounds)
    sent = spark.sparkContext.broadcast(x)
    each = _each_shard(shards, lambda s: {"expected": s.expected(sent.value), "toxic": s.toxic.astype(float)}, "expected double, toxic double").toArrow()
    expected, y = (each.column(c).to_numpy() for c in ("expected", "toxic"))
    model = _calibrated(x, expected, y)
    # The sample holds toxic documents more often than the corpus does.
    model.offset += math.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1)) - math.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs' doc_id with score (0 to 1), predicted (1 from 0.5) and spans of toxic tokens.

    A span gives start and end in code points.  A null or empty text scores as
    one without toxic tokens.  Repeated rows are scored each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = sent.value, np.zeros(1 << 14)

        def learn(new: list[str], first: int) -> None:
            nonlocal known
            if first + len(new) > len(known):
                known = np.concatenate([known, np.zeros(max(len(known), first + len(new) - len(known)))])
            known[first : first + len(new)] = [own.emission(w) for w in new]

        memo = words.WordMemo(learn)
        for batch in batches:
            scores, spans = [np.zeros(0)], []
            for _, data, offsets in words.slices(batch.column("text")):
                begin, end, before = words.spans(data, offsets)
                starts = np.zeros(len(begin), bool)
                starts[before[:-1][np.diff(before) > 0]] = True
                number = memo.numbers(data, begin, end)  # may extend ``known``
                p = own.marginals(known[number], starts)[0]
                total = np.concatenate([[0.0], np.cumsum(weighed(p))])
                scores.append(own.score(np.maximum(total[before[1:]] - total[before[:-1]], 0)))
                found: list[list[dict]] = [[] for _ in range(len(before) - 1)]
                if len(bad := np.flatnonzero(p >= 0.5)):
                    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    rows = np.searchsorted(before, bad, "right") - 1
                    for row, s, e in zip(rows.tolist(), (chars[begin[bad]] - chars[offsets[rows]]).tolist(), (chars[end[bad]] - chars[offsets[rows]]).tolist()):
                        if found[row] and found[row][-1]["end"] + 1 == s:
                            found[row][-1]["end"] = e
                        else:
                            found[row].append({"start": s, "end": e})
                spans += found
            got = np.concatenate(scores)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(got), pa.array((got >= 0.5).astype(np.int32)), pa.array(spans, kind)], ["doc_id", "score", "predicted", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int, spans array<struct<start: int, end: int>>")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score and offending spans of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score(docs, fit_on(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")
