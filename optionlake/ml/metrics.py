"""Exact ROC AUC, calibration and the classification report, as aggregations."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges of scores, about equally full, inside which running sums are taken.
BUCKETS = 64


def _with_below(per_score: DataFrame, count: str, by: Sequence[str] = (), buckets: int = BUCKETS) -> DataFrame:
    """Add ``below``: the sum of ``count`` over the lower scores ``s`` of the same ``by`` group.

    Running sums are taken inside ranges of scores, and each range adds the
    total of those under it, so no task orders all scores.  ``per_score`` holds
    each score once and is read several times.
    """
    cuts = sorted(set(per_score.approxQuantile("s", [i / buckets for i in range(1, buckets)] or [0.5], 1 / (4 * buckets))))
    bucket = F.size(F.filter(F.lit(cuts), lambda c: c < F.col("s"))) if cuts else F.lit(0)
    placed = per_score.withColumn("bucket", F.coalesce(F.when(F.col("s").isNotNull(), bucket), F.lit(0)))
    earlier = (Window.unboundedPreceding, -1)
    totals = placed.groupBy(*by, "bucket").agg(F.sum(count).alias("_total"))
    under = totals.select(*by, "bucket", F.sum("_total").over(Window.partitionBy(*by).orderBy("bucket").rowsBetween(*earlier)).alias("_under"))
    inside = F.sum(count).over(Window.partitionBy(*by, "bucket").orderBy("s").rowsBetween(*earlier))
    below = F.coalesce(inside, F.lit(0)) + F.coalesce("_under", F.lit(0))
    return placed.join(under, [*by, "bucket"]).withColumn("below", below).drop("bucket", "_under")


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = (), buckets: int = BUCKETS) -> DataFrame:
    """Exact area under the ROC curve, ties counted half; NaN when a class is
    absent.  ``n_pos``, ``n_neg`` and ``auc``, in one row or one for each ``by`` group.

    auc = Σ over distinct scores of pos × (negatives below + ½ negatives
    tied), divided by n_pos × n_neg.  Rows are first counted per distinct
    score, so a score shared by a third of the rows is one row.  Groups are
    matched exactly and must not be NULL.
    """
    per = (
        scored.groupBy(*by, F.col(score).cast("double").alias("s"))
        .agg(
            F.count_if(F.col(label) == 1).cast("double").alias("pos"),
            F.count_if(F.col(label) == 0).cast("double").alias("neg"),
        )
        .checkpoint()
    )
    credit = F.col("pos") * (F.col("below") + 0.5 * F.col("neg"))
    sums = _with_below(per, "neg", by, buckets).groupBy(*by).agg(
        F.coalesce(F.sum("pos"), F.lit(0.0)).alias("p"),
        F.coalesce(F.sum("neg"), F.lit(0.0)).alias("n"),
        F.coalesce(F.sum(credit), F.lit(0.0)).alias("c"),
    )
    return sums.select(
        *by,
        F.col("p").cast("long").alias("n_pos"),
        F.col("n").cast("long").alias("n_neg"),
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("c") / (F.col("p") * F.col("n")))
        .otherwise(F.lit(float("nan")))
        .alias("auc"),
    )


def calibration_by_decile(scored: DataFrame, probability: str = "probability", label: str = "label") -> DataFrame:
    """Share of positives and mean probability per decile of the probability.

    A row's decile is 1 + ⌊10 × rows with a lower probability / all rows⌋, so
    equal probabilities share one.  No rows give no deciles.
    """
    per = (
        scored.groupBy(F.col(probability).alias("s"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("itm"))
        .checkpoint()
    )
    total = per.agg(F.sum("n")).first()[0] or 1
    decile = (F.floor(F.col("below") * 10 / total) + 1).cast("int").alias("decile")
    return (
        _with_below(per, "n")
        .groupBy(decile)
        .agg(F.sum("n").alias("n_rows"), F.sum("itm").alias("n_itm"), (F.sum(F.col("s") * F.col("n")) / F.sum("n")).alias("avg_probability"))
        .select("decile", "n_rows", "n_itm", (F.col("n_itm") / F.col("n_rows")).alias("itm_rate"), "avg_probability")
    )


def packed_auc(packs: DataFrame, score, cuts: np.ndarray) -> float:
    """Exact area under the ROC curve of packed rows, ties counted half; NaN when a class is absent.

    ``packs`` have x and y as packed doubles, and ``score`` maps a pack's x to its
    scores.  Every pack deals its distinct scores to the ranges between ``cuts``,
    a task orders each range, and one small row for each reaches the driver.
    """

    def deal(batches):
        import pyarrow as pa

        for batch in batches:
            for x, y in zip(batch.column("x"), batch.column("y")):
                s, at = np.unique(score(np.frombuffer(x.as_py())), return_inverse=True)
                positive = np.frombuffer(y.as_py()) == 1
                counts = np.stack([np.bincount(at, positive, len(s)), np.bincount(at, ~positive, len(s))])
                ends = np.searchsorted(s, cuts, side="right")
                parts = [(i, a, b) for i, (a, b) in enumerate(zip([0, *ends], [*ends, len(s)])) if a < b]
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array([i for i, _, _ in parts], pa.int32()),
                        "s": pa.array([s[a:b].tobytes() for _, a, b in parts], pa.binary()),
                        "pos": pa.array([counts[0, a:b].tobytes() for _, a, b in parts], pa.binary()),
                        "neg": pa.array([counts[1, a:b].tobytes() for _, a, b in parts], pa.binary()),
                    }
                )

    def order(table):
        import pyarrow as pa

        s, pos, neg = (np.frombuffer(b"".join(table.column(c).to_pylist())) for c in ("s", "pos", "neg"))
        _, at = np.unique(s, return_inverse=True)
        pos, neg = np.bincount(at, pos), np.bincount(at, neg)
        credit = float((pos * (np.cumsum(neg) - neg / 2)).sum())
        return pa.table({"bucket": table.column("bucket")[:1], "pos": [pos.sum()], "neg": [neg.sum()], "credit": [credit]})

    dealt = packs.select("x", "y").mapInArrow(deal, "bucket int, s binary, pos binary, neg binary")
    ranges = dealt.groupBy("bucket").applyInArrow(order, "bucket int, pos double, neg double, credit double").collect()
    below, credit, n_pos = 0.0, 0.0, 0.0
    for r in sorted(ranges):
        credit += r["credit"] + r["pos"] * below
        below += r["neg"]
        n_pos += r["pos"]
    return credit / (n_pos * below) if n_pos and below else float("nan")


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _f1(p, r):
    return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Precision, recall, F1 and support for classes 0 and 1, accuracy, and
    the macro and support-weighted averages; a zero denominator gives 0 and
    values are rounded half-up to 3 places.  One aggregation of the four
    confusion counts; the five rows are derived from that one row.  ``by`` gives
    each group its own five."""
    y = F.col(label)
    yhat = F.col(prediction)
    c = scored.groupBy(*by).agg(
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        F.count_if((y == 0) & (yhat == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp

    def row(name, precision, recall, f1, support):
        def r3(v):
            return F.round(v, 3) if v is not None else F.lit(None).cast("double")

        return F.struct(
            F.lit(name).alias("row_name"),
            r3(precision).alias("precision"),
            r3(recall).alias("recall"),
            r3(f1).alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", None, None, _ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row(
            "weighted avg",
            _ratio(p0 * s0 + p1 * s1, n),
            _ratio(r0 * s0 + r1 * s1, n),
            _ratio(f1_0 * s0 + f1_1 * s1, n),
            n,
        ),
    )
    return c.select(*by, F.inline(rows))
