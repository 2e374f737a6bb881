"""Quality rules: does a text's make-up match that of its language?

Each language's reference holds two histograms over all of its documents: how
often each class of character occurs, and how often each common word does.  All
documents weigh the same, so no long one sets the standard.  A text is compared with the references by Jensen-Shannon distance, the square
root of the divergence in bits, which runs from 0 (alike) to 1 (nothing in
common).  Histograms of short texts are mostly chance, so each comparison has a
least length, and below it the text gets the benefit of the doubt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optionlake.llm import words
from optionlake.llm.shared import stored

# A common word makes up at least this share of its language's words, and a
# language needs this share of all documents to have a reference.  So there are at
# most 200 references of at most 500 words, however large the corpus.
COMMON_WORD = 1 / 500
COMMON_LANGUAGE = 1 / 200
# Documents that a reference needs; one of a few would only show those few.
LEAST_DOCUMENTS = 20

CLASSES = ("lower", "upper", "digit", "blank", "break", "mark", "symbol", "other")
SYMBOLS = b"#*$%&|<>"

# What a document weighs in its language's histograms; whole numbers add up alike in any order.
WEIGHT = 1_000_000


def _byte_classes() -> np.ndarray:
    """The class of each byte as a place in CLASSES; UTF-8 continuation bytes, which start no character, come after them."""
    table = np.full(256, CLASSES.index("symbol"), np.int64)
    for name, members in {
        "lower": b"abcdefghijklmnopqrstuvwxyz",
        "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "digit": b"0123456789",
        "blank": b" \t",
        "break": b"\n\r\v\f",
        "mark": b".,;:!?'\"()-",
    }.items():
        table[list(members)] = CLASSES.index(name)
    table[0x80:0xC0] = len(CLASSES)
    table[0xC0:] = CLASSES.index("other")
    return table


BYTE_CLASS = _byte_classes()
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class Limits:
    """When a text counts as unlike its language, and from which length on each comparison is made.

    Chance alone moves the histogram of n things by about 1/sqrt(n), so that much
    is allowed on top of each distance.
    """

    class_distance: float = 0.2
    class_chars: int = 200
    word_distance: float = 0.3
    word_words: int = 100

    def exceeded(self, by_class: np.ndarray, n_chars: np.ndarray, by_word: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        odd_characters = by_class > self.class_distance + 1 / np.sqrt(np.maximum(n_chars, 1))
        odd_words = by_word > self.word_distance + 1 / np.sqrt(np.maximum(n_words, 1))
        return odd_characters & (n_chars >= self.class_chars) | odd_words & (n_words >= self.word_words)


@dataclass(frozen=True)
class Reference:
    """Shares of the character classes, and of common words with all other words last."""

    classes: np.ndarray
    words: dict[str, int]
    shares: np.ndarray


def _per_row(rows: np.ndarray, kinds: np.ndarray, n_rows: int, n_kinds: int) -> np.ndarray:
    """How often each kind occurs in each row."""
    return np.bincount(rows * n_kinds + kinds, minlength=n_rows * n_kinds).reshape(n_rows, n_kinds)


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance of each row of counts from a reference distribution; 0 for an empty row."""
    total = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(total, 1)
    middle = (p + reference) / 2

    def bits(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    both = (bits(p) + bits(np.broadcast_to(reference, p.shape))) / 2
    return np.where(total[:, 0] > 0, np.sqrt(np.clip(both, 0, 1)), 0.0)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights of words and of character classes by language, for a few texts at a time."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
        for first, data, offsets in words.slices(batch.column("text")):
            n = len(offsets) - 1
            own = codes[first : first + n].astype(np.int64)
            folded = words.LOWER[data]
            starts, ends, before = words.spans(folded, offsets)
            lang_of_word, weight = (np.repeat(x, np.diff(before)) for x in (own, WEIGHT / np.maximum(np.diff(before), 1)))
            keys = words.hashes(folded, starts, ends) ^ words.mix(lang_of_word.astype(np.uint64) + np.uint64(1))
            _, at, back = np.unique(keys, return_index=True, return_inverse=True)
            raw = folded.tobytes()
            found = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[at].tolist(), ends[at].tolist())]
            per_class = _per_row(np.repeat(np.arange(n), np.diff(offsets)), BYTE_CLASS[data], n, len(CLASSES) + 1)[:, :-1]
            by_lang = np.zeros((len(names), len(CLASSES)))
            np.add.at(by_lang, own, WEIGHT * per_class / np.maximum(per_class.sum(axis=1, keepdims=True), 1))
            lang, kind = np.nonzero(by_lang)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([names[i] for i in [*lang_of_word[at].tolist(), *lang.tolist()]], pa.string()),
                    "word": pa.array([*found, *[None] * len(lang)], pa.string()),
                    "class": pa.array([*[None] * len(found), *kind.tolist()], pa.int32()),
                    "weight": pa.array(np.rint(np.concatenate([np.bincount(back, weight, len(at)), by_lang[lang, kind]])).astype(np.int64)),
                }
            )


def references(docs: DataFrame) -> dict[str, Reference]:
    """The reference of each language that makes up enough of ``docs(text, lang)``, from all of its documents."""
    named = docs.where("lang is not null and text is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    tallies = named.mapInArrow(_tally, "lang string, word string, class int, weight long")
    weights = stored(tallies.groupBy("lang", "word", "class").agg(F.sum("weight").alias("weight")), "language-weights")
    per_lang = weights.where("class is null").groupBy("lang").agg(F.sum("weight").alias("total"))
    everything = per_lang.agg(F.sum("total")).first()[0] or 0
    large = per_lang.where(F.col("total") >= max(LEAST_DOCUMENTS * WEIGHT * 0.999, everything * COMMON_LANGUAGE))
    common = weights.join(F.broadcast(large), "lang").where(F.col("class").isNotNull() | (F.col("weight") >= F.col("total") * COMMON_WORD))
    rows: dict[str, list] = {}
    for row in common.collect():  # bounded by the two shares
        rows.setdefault(row["lang"], []).append(row)
    return {lang: _reference(own) for lang, own in sorted(rows.items())}


def _reference(rows: list) -> Reference:
    classes = np.zeros(len(CLASSES))
    for row in rows:
        if row["class"] is not None:
            classes[row["class"]] = row["weight"]
    common = sorted((row["word"], row["weight"]) for row in rows if row["class"] is None)
    shares = np.array([weight for _, weight in common], float) / rows[0]["total"]
    return Reference(classes / classes.sum(), {w: i for i, (w, _) in enumerate(common)}, np.append(shares, max(0.0, 1 - shares.sum())))


def _repeat_words(hashed: np.ndarray, before: np.ndarray, size: int = 3) -> np.ndarray:
    """For each row, its words inside windows of ``size`` words that the row holds more than once."""
    rows = np.repeat(np.arange(len(before) - 1), np.diff(before))
    windows = words.rolling(hashed, size)
    inside = rows[: len(windows)] == rows[size - 1 :][: len(windows)]
    keys = np.stack([rows[: len(windows)][inside].astype(np.uint64), windows[inside]], axis=1)
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    same = (keys[order][1:] == keys[order][:-1]).all(axis=1)
    again = np.zeros(len(order), bool)
    again[order] = np.append(same, False) | np.insert(same, 0, False) if len(order) else False
    covered = np.zeros(len(hashed), bool)
    for k in range(size):
        covered[np.flatnonzero(inside)[again] + k] = True
    return np.bincount(rows[covered], minlength=len(before) - 1)


def _dup_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row, its lines with a word that equal an earlier line of the row."""
    n_rows = len(offsets) - 1
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = np.where(data[ends - 1] == 0x0A, ends - 1, ends)
    filled = np.concatenate([[0], np.cumsum(words.SPACE[data] == 0)])
    with_word = filled[ends] > filled[starts]
    starts, ends = starts[with_word], ends[with_word]
    rows = np.searchsorted(offsets, starts, "right") - 1
    keys = np.stack([rows.astype(np.uint64), words.hashes(data, starts, ends), (ends - starts).astype(np.uint64)], axis=1)
    distinct = np.unique(keys, axis=0)[:, 0].astype(np.int64)
    return np.bincount(rows, minlength=n_rows) - np.bincount(distinct, minlength=n_rows)


def measure(docs: DataFrame, refs: dict[str, Reference], limits: Limits = Limits()) -> DataFrame:
    """Counts, distances and verdict of each text of ``docs(doc_id, text, lang)``.

    Columns: doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words in
    three-word windows that occur again), class_distance, word_distance (each to
    the closest reference) and unlike (either is over its limit).

    A row whose language has no reference is not judged, as nothing shows what
    is normal for it; one without a language is compared with all of them, as
    is every other, so a wrong label does no harm.  A null text is empty.
    Repeated rows are each measured, other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list[int]] = [[] for _ in refs]

        def learn(new: list[str], first: int) -> None:
            for ref, known in zip(refs.values(), columns):
                del known[first:]
                known += [ref.words.get(w, len(ref.words)) for w in new]

        memo = words.WordMemo(learn)
        for batch in batches:
            judged = np.array([lang is None or lang in refs for lang in batch.column("lang").to_pylist()], bool)
            for first, data, offsets in words.slices(batch.column("text")):
                n = len(offsets) - 1
                starts, ends, before = words.spans(data, offsets)
                n_words = np.diff(before)
                rows = np.repeat(np.arange(n), np.diff(offsets))
                per_class = _per_row(rows, BYTE_CLASS[data], n, len(CLASSES) + 1)[:, :-1]
                in_words = (BYTE_CLASS[data] < len(CLASSES)) & (words.SPACE[data] == 0)
                by_class = by_word = np.zeros(n)
                if refs:
                    by_class = np.min([distance(per_class, ref.classes) for ref in refs.values()], axis=0)
                    numbers = memo.numbers(words.LOWER[data], starts, ends)
                    row_of_word = np.repeat(np.arange(n), n_words)
                    by_word = np.min(
                        [
                            distance(_per_row(row_of_word, np.array(known, np.int64)[numbers], n, len(ref.shares)), ref.shares)
                            for ref, known in zip(refs.values(), columns)
                        ],
                        axis=0,
                    )
                unlike = limits.exceeded(by_class, per_class.sum(axis=1), by_word, n_words)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id")[first : first + n],
                        "n_words": n_words.astype(np.int64),
                        "word_chars": np.bincount(rows[in_words], minlength=n).astype(np.int64),
                        "n_symbols": np.bincount(rows[IS_SYMBOL[data]], minlength=n).astype(np.int64),
                        "n_dup_lines": _dup_lines(data, offsets).astype(np.int64),
                        "n_repeat_words": _repeat_words(words.hashes(data, starts, ends), before).astype(np.int64),
                        "class_distance": by_class,
                        "word_distance": by_word,
                        "unlike": unlike & judged[first : first + n],
                    }
                )

    out = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, class_distance double, word_distance double, unlike boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")).mapInArrow(run, out)


def judge(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The measures of :func:`measure` against references from ``docs`` themselves, with two verdicts.

    base_failed: under 50 words, or over half of the words in repeated windows.
    kept: neither that nor unlike every language.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = measure(docs, references(docs), limits).withColumn("base_failed", failed)
    return rows.withColumn("kept", ~F.col("base_failed") & ~F.col("unlike")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
