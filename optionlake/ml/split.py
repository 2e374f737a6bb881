"""Model rows and the chronological train/test split."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators.filters import drop_incomplete

TRAIN = "train"
TEST = "test"


def model_rows(labelled: DataFrame, keep=("expiration_date",)) -> DataFrame:
    """Labelled rows with every model feature, the label and the trade date
    present, keeping ``keep`` columns for later steps."""
    kept = drop_incomplete(labelled, schemas.MODEL_FEATURES)
    return kept.select("trade_date", *keep, *schemas.MODEL_FEATURES, F.col(schemas.LABEL).alias("label"))


def assemble_features(rows: DataFrame, cols=schemas.MODEL_FEATURES, out: str = "features") -> DataFrame:
    """Replace the feature columns by one array of doubles in the model's order."""
    rest = [c for c in rows.columns if c not in cols]
    return rows.select(*rest, F.array(*[F.col(c).cast("double") for c in cols]).alias(out))


def day_counts(rows: DataFrame) -> DataFrame:
    """How many rows (``n``) share a trade date, expiration date and label.
    The functions below take such counts in place of the rows."""
    return rows.groupBy("trade_date", "expiration_date", "label").agg(F.count(F.lit(1)).alias("n"))


def _rows(df: DataFrame, condition=None):
    """The number of rows that meet a condition, given rows or counts of them."""
    n = F.col("n") if "n" in df.columns else F.lit(1)
    return F.coalesce(F.sum(n if condition is None else F.when(condition, n)), F.lit(0)).cast("long")


def cutoff_date(rows: DataFrame, fraction: float = 0.8):
    """The trade date at 0-based index ``floor(fraction * n)`` of the ``n``
    sorted distinct trade dates; ``None`` when there are none.

    Only the distinct dates are ordered (one row per session day, a few
    thousand at most), and only the one date reaches the driver.
    """
    dates = rows.select("trade_date").distinct()
    ranked = dates.select(
        "trade_date",
        (F.row_number().over(Window.orderBy("trade_date")) - 1).alias("idx"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"),
    )
    hit = ranked.where(F.col("idx") == F.floor(F.lit(float(fraction)) * F.col("n"))).first()
    return hit["trade_date"] if hit else None


def with_split(rows: DataFrame, cutoff) -> DataFrame:
    """Tag each row ``train`` (on or before the cutoff) or ``test`` (after)."""
    return rows.withColumn(
        "split", F.when(F.col("trade_date") <= F.lit(cutoff), F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def split_summary(split_rows: DataFrame, cutoff) -> DataFrame:
    """Rows, positives and date range per split, with the cutoff."""
    return split_rows.groupBy("split").agg(
        _rows(split_rows).alias("n_rows"),
        _rows(split_rows, F.col("label") == 1).alias("n_pos"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    ).withColumn("cutoff_date", F.lit(cutoff).cast("date"))


def purged_summary(split_rows: DataFrame, cutoff) -> DataFrame:
    """Rows and positives kept per split after the purge, and rows dropped."""
    leaks = F.coalesce((F.col("split") == TRAIN) & (F.col("expiration_date") > F.lit(cutoff)), F.lit(False))
    return split_rows.groupBy("split").agg(
        _rows(split_rows, ~leaks).alias("n_rows"),
        _rows(split_rows, ~leaks & (F.col("label") == 1)).alias("n_pos"),
        _rows(split_rows, leaks).alias("n_dropped"),
    ).withColumn("cutoff_date", F.lit(cutoff).cast("date"))


def class_weights(train: DataFrame) -> DataFrame:
    """One row per label present in training: negatives weigh 1, positives
    weigh neg / max(pos, 1), so both classes carry the same total weight."""
    counts = train.agg(
        _rows(train, F.col("label") == 1).alias("pos"),
        _rows(train, F.col("label") == 0).alias("neg"),
    )
    both = F.array(
        F.struct(F.lit(0).alias("label"), F.col("neg").alias("n_rows"), F.lit(1.0).alias("weight")),
        F.struct(
            F.lit(1).alias("label"),
            F.col("pos").alias("n_rows"),
            (F.col("neg") / F.greatest(F.col("pos"), F.lit(1))).cast("double").alias("weight"),
        ),
    )
    return counts.select(F.inline(both)).where(F.col("n_rows") > 0)


def positive_weight(train: DataFrame) -> float:
    """neg / max(pos, 1) over the training rows, as one number."""
    row = train.agg(
        _rows(train, F.col("label") == 1).alias("pos"),
        _rows(train, F.col("label") == 0).alias("neg"),
    ).first()
    return float(row["neg"]) / max(int(row["pos"]), 1)
