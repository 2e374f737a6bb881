"""Training documents that hold items of a benchmark.

The items form a BM25 inverted index whose postings are cut into blocks with
the highest impact of each term.  Every passage of every document is a query.
Its terms' block maxima bound the score of all items in a block, so only blocks
whose bound reaches the threshold are scored (block-max WAND, for all passages
of a slice at once).  All items above the threshold are then verified word by
word: both the question and the answer must stand in the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optionlake.llm import words
from optionlake.llm.shared import stored

K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
# Share of an item's own BM25 score that a passage must reach to be verified.
LEAST_SCORE = 0.6
# Share of the question's and of the answer's shingles that must stand in the passage.
LEAST_OVERLAP = 0.8
SHINGLE_WORDS = 5
# Items indexed and sent to every task at a time; more items take further passes.
INDEX_ITEMS = 2000

_PLAIN = re.compile(r"[\W_]+")
_SENTENCE = re.compile(r"(?<=[.!?])\s+")


def normal(text: str) -> list[str]:
    """Lower-case words without punctuation."""
    return [w for raw in text.split() if (w := _PLAIN.sub("", raw.lower()))]


def shingles(ws: list[str]) -> set[tuple[str, ...]]:
    return {tuple(ws[i : i + SHINGLE_WORDS]) for i in range(max(1, len(ws) - SHINGLE_WORDS + 1))} if ws else set()


def overlap(part: set, whole: list[str]) -> float:
    """Share of a part's shingles that stand in ``whole``; 1 for an empty part."""
    if not part:
        return 1.0
    n = len(next(iter(part)))
    there = {tuple(whole[i : i + n]) for i in range(len(whole) - n + 1)}
    return len(part & there) / len(part)


class ItemIndex:
    """Impacts of terms on items, each item's scaled to a total of one.

    ``df`` gives the number of items that hold a term, out of ``n_items`` with
    ``mean_words`` words each; those may be more than the ``items`` indexed here.
    """

    def __init__(self, items: list[tuple[object, str, str]], df: dict[str, int], n_items: int, mean_words: float):
        self.ids = [i for i, _, _ in items]
        self.parts = [(shingles(normal(q)), shingles(normal(a))) for _, q, a in items]
        docs = [normal(f"{q} {a}") for _, q, a in items]
        self.terms = {t: n for n, t in enumerate(dict.fromkeys(t for d in docs for t in d))}
        count = np.zeros((len(self.terms) + 1, len(docs)), np.float32)
        for k, d in enumerate(docs):
            np.add.at(count[:, k], [self.terms[t] for t in d], 1)
        held = np.array([*(df[t] for t in self.terms), 0])
        idf = np.log(1 + (n_items - held + 0.5) / (held + 0.5))
        impact = idf[:, None] * count * (K1 + 1) / (count + K1 * (1 - B + B * count.sum(0) / mean_words))
        self.impact = (impact / np.maximum(impact.sum(0), 1e-9)).astype(np.float32)
        self.block_max = np.maximum.reduceat(self.impact, np.arange(0, len(docs), BLOCK_ITEMS), axis=1)
        self.longest = max(len(d) for d in docs)

    def search(self, passage: np.ndarray, term: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(passage, item, score) for all scores from ``LEAST_SCORE``; rows are distinct and sorted by passage."""
        if not len(passage):
            return
        first = np.flatnonzero(np.concatenate([[True], passage[1:] != passage[:-1]]))
        bound = np.add.reduceat(self.block_max[term], first, axis=0)
        last = np.append(first[1:], len(passage))
        for p, block in np.argwhere(bound >= LEAST_SCORE - 1e-4).tolist():
            lo = block * BLOCK_ITEMS
            score = self.impact[term[first[p] : last[p]], lo : lo + BLOCK_ITEMS].sum(0)
            for k in np.flatnonzero(score >= LEAST_SCORE - 1e-4).tolist():
                yield int(passage[first[p]]), lo + k, float(score[k])


def _find(docs: DataFrame, index: ItemIndex, item_type: pa.DataType, schema: str) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(index)
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = sent.value, np.zeros(1 << 14, np.int32)
        step, other = own.longest + 2, len(own.terms)

        def learn(new: list[str], first: int) -> None:
            nonlocal known
            if first + len(new) > len(known):
                known = np.concatenate([known, np.zeros(max(len(known), first + len(new) - len(known)), np.int32)])
            # Unknown words get a term without impact, punctuation none at all.
            plain = [_PLAIN.sub("", w.lower()) for w in new]
            known[first : first + len(new)] = [own.terms.get(w, other) if w else -1 for w in plain]

        memo = words.WordMemo(learn)
        for batch in batches:
            found: dict[tuple, tuple] = {}
            for row, data, offsets in words.slices(batch.column("text")):
                begin, end, before = words.spans(data, offsets)
                number = memo.numbers(data, begin, end)
                term = known[number]
                kept = np.flatnonzero(term >= 0)
                begin, end, term, before = begin[kept], end[kept], term[kept], np.searchsorted(kept, before)
                # Passages of two steps begin at every step, so each item lies whole in one.
                n_words = np.diff(before)
                n = -(-n_words // step)
                owner = np.repeat(np.arange(len(n)), n_words)
                place = np.arange(len(term)) - before[:-1][owner]
                passage_of = (np.cumsum(n) - n)[owner] + place // step
                here = np.flatnonzero(term < other)
                earlier = here[place[here] >= step]
                keys = np.unique(np.concatenate([passage_of[here], passage_of[earlier] - 1]) * (other + 1) + np.concatenate([term[here], term[earlier]]))
                of_passage = np.repeat(np.arange(len(n)), n)
                for p, item, score in own.search(keys // (other + 1), (keys % (other + 1)).astype(np.int64)):
                    doc = int(of_passage[p])
                    lo = int(before[doc]) + (p - int((np.cumsum(n) - n)[doc])) * step
                    hi = min(lo + 2 * step, int(before[doc + 1]))
                    passage = normal(data[begin[lo] : end[hi - 1]].tobytes().decode("utf-8", "replace"))
                    q, a = (overlap(part, passage) for part in own.parts[item])
                    if min(q, a) >= LEAST_OVERLAP:
                        key = (row + doc, item)
                        found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (score, q, a))
            if found:
                ids = batch.column("doc_id").take(pa.array([r for r, _ in found]))
                values = [pa.array(c, pa.float64()) for c in zip(*found.values())]
                yield pa.RecordBatch.from_arrays([ids, pa.array([own.ids[k] for _, k in found], item_type), *values], names)

    return docs.mapInArrow(run, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that stands in it.

    ``benchmark`` has item_id and either question and answer, or text, whose
    last sentence then counts as the answer.  Items without words are never
    found, nor is anything in a null or empty text.  Columns: doc_id, item_id,
    score (share of the item's own BM25 score), question_overlap,
    answer_overlap.  Repeated documents are reported each.
    """
    spark = docs.sparkSession
    items = stored(_parts(benchmark), "items")
    kind = items.schema["item_id"].dataType
    schema = f"doc_id long, item_id {kind.simpleString()}, score double, question_overlap double, answer_overlap double"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    n_items, mean_words = items.agg(F.count(F.lit(1)), F.avg("n_words")).first()
    passes = -(-n_items // INDEX_ITEMS)
    # Word rarity and mean length are those of all items, however many passes they take.
    terms = items.select(F.explode("terms").alias("term"), (F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(max(1, passes)))).alias("pass"))
    held = stored(terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.collect_set("pass").alias("passes")), "terms")
    out = spark.createDataFrame([], schema)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(passes)) == k).select("item_id", "question", "answer").collect()
        if part:
            df = dict(held.where(F.array_contains("passes", F.lit(k).cast("long"))).select("term", "n").collect())
            out = out.union(_find(rows, ItemIndex([tuple(r) for r in part], df, n_items, mean_words), _arrow(kind), schema))
    return out


def _parts(benchmark: DataFrame) -> DataFrame:
    """Distinct items with words: item_id, question, answer, n_words and their distinct terms."""
    split = {"question", "answer"} <= set(benchmark.columns)
    texts = ["question", "answer"] if split else ["text"]
    items = benchmark.select("item_id", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in texts]).distinct()

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = list(zip(*(batch.column(c).to_pylist() for c in texts)))
            if not split:
                sentences = [_SENTENCE.split(t.strip()) for (t,) in both]
                both = [(" ".join(s[:-1]), s[-1]) for s in sentences]
            ws = [normal(f"{q} {a}") for q, a in both]
            columns = [batch.column("item_id"), *(pa.array([b[i] for b in both], pa.string()) for i in (0, 1))]
            columns += [pa.array([len(w) for w in ws], pa.int32()), pa.array([list(dict.fromkeys(w)) for w in ws], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "question", "answer", "n_words", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(prepare, f"item_id {kind}, question string, answer string, n_words int, terms array<string>").where("n_words > 0")


def _arrow(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold an item of the benchmark, with the items."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
