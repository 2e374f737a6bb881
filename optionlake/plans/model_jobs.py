"""Model jobs over a landing folder: split, scale, weigh, train, score,
evaluate and save the expire-in-the-money classifier.

Report-style jobs (split sizes, class weights, the moneyness baseline's AUC
and report) stay lazy over the flow.  Training runs the stage jobs first and
reads the labelled stage, so its many epochs reread stored columns, not the
landed files; every artefact of a run (stored rows, model, history, report)
goes under one fresh folder.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..ml.classifier import ExpiryModel, TrainConfig, fit, score_scaled
from ..ml.metrics import classification_report as report_of
from ..ml.metrics import calibration_by_decile as calibration_of
from ..ml.metrics import roc_auc as auc_of
from ..ml.scaler import Scaler
from ..ml.split import (
    TEST,
    TRAIN,
    assemble_features as assemble,
    class_weights as weights_of,
    cutoff_date,
    day_counts,
    model_rows,
    positive_weight,
    purged_summary,
    split_summary,
    with_split,
)
from ..operators.joins import add_moneyness, add_time_to_expiry
from ..operators.snapshot import clean_snapshot
from ..session import new_run_dir
from ..sources.closes import scan_prev_close
from ..sources.snapshot import scan_option_snapshot
from ..sources.stages import scan_stage
from .flow import Landing, require_rows, run_flow


def _day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of complete labelled rows per trade date, expiration date and label, kept for several reads."""
    return day_counts(model_rows(Landing(spark, folder).labelled())).checkpoint()


def _split_rows(spark: SparkSession, folder: str, columns: Sequence[str], fraction: float = 0.8) -> DataFrame:
    """Complete labelled rows tagged by split, with the trade date and label.

    The chosen columns are written once, so that finding the cutoff and every
    later pass read them instead of running the flow again.
    """
    path = f"{new_run_dir(spark, 'model-rows')}/rows"
    model_rows(Landing(spark, folder).labelled(), keep=("underlying_root",)).select("trade_date", "label", *columns).write.parquet(path)
    rows = spark.read.parquet(path)
    return with_split(rows, cutoff_date(rows, fraction))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete labelled row as its seven-double feature vector."""
    rows = assemble(model_rows(Landing(spark, folder).labelled(), keep=()))
    return rows.select("trade_date", "features", "label")


def chronological_split(spark: SparkSession, folder: str, fraction: float = 0.8) -> DataFrame:
    """Rows, positives and date range of the train and test splits."""
    counts = _day_counts(spark, folder)
    cutoff = cutoff_date(counts, fraction)
    return split_summary(with_split(counts, cutoff), cutoff).select("split", "n_rows", "n_pos", "first_date", "last_date", "cutoff_date")


def purged_split(spark: SparkSession, folder: str, fraction: float = 0.8) -> DataFrame:
    """The split less training rows that expire after the cutoff."""
    counts = _day_counts(spark, folder)
    cutoff = cutoff_date(counts, fraction)
    return purged_summary(with_split(counts, cutoff), cutoff).select("split", "n_rows", "n_pos", "n_dropped", "cutoff_date")


def standardize(spark: SparkSession, folder: str, fraction: float = 0.8) -> DataFrame:
    """Every row z-scored with the training rows' statistics, which are saved for scoring."""
    rows = assemble(_split_rows(spark, folder, schemas.MODEL_FEATURES, fraction))
    scaler = Scaler.fit(rows.where(F.col("split") == TRAIN), width=len(schemas.MODEL_FEATURES))
    scaler.to_frame(spark).coalesce(1).write.parquet(f"{new_run_dir(spark, 'scaler')}/statistics")
    return scaler.transform(rows).select("split", "scaled", "label")


def class_weights(spark: SparkSession, folder: str, fraction: float = 0.8) -> DataFrame:
    counts = _day_counts(spark, folder)
    return weights_of(with_split(counts, cutoff_date(counts, fraction)).where(F.col("split") == TRAIN))


def _baseline_scored(spark: SparkSession, folder: str, fraction: float) -> DataFrame:
    """Test rows scored by signed moneyness: moneyness for calls, its
    negative for puts; predicted in the money when that is at least 0."""
    split = _split_rows(spark, folder, ("underlying_root", "option_is_call", "moneyness"), fraction)
    s = F.when(F.col("option_is_call") == 1, F.col("moneyness")).otherwise(-F.col("moneyness"))
    return (
        split.where(F.col("split") == TEST)
        .withColumn("score", s)
        .withColumn("prediction", (F.col("score") >= 0).cast("int"))
    )


def roc_auc(spark: SparkSession, folder: str, fraction: float = 0.8) -> DataFrame:
    """Exact test AUC of the signed-moneyness score."""
    return auc_of(_baseline_scored(spark, folder, fraction), "score", "label")


def auc_by_root(spark: SparkSession, folder: str, fraction: float = 0.8) -> DataFrame:
    """Exact test AUC of the signed-moneyness score per underlying, to find
    those where moneyness alone is a weak signal."""
    return auc_of(_baseline_scored(spark, folder, fraction), "score", "label", by=["underlying_root"])


def classification_report(spark: SparkSession, folder: str, fraction: float = 0.8) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the signed-moneyness
    prediction on the test split."""
    return report_of(_baseline_scored(spark, folder, fraction), "label", "prediction")


# --- Training --------------------------------------------------------------------


@dataclass
class TrainRun:
    """What one training run wrote and measured."""

    root: str
    model: ExpiryModel
    model_path: str
    history_path: str
    report_path: str
    test_path: str
    metrics: dict


def train_model(spark: SparkSession, folder: str, cfg: TrainConfig = TrainConfig(), fraction: float = 0.8) -> TrainRun:
    """Labelled stage → split → scaler → class weight → network with early
    stopping; saves the model, the per-epoch history and the test report.

    The test split drives early stopping and gives the final metrics, so the
    reported AUC is optimistic; hold out a third split for an unbiased one.
    """
    root = new_run_dir(spark, "train")
    flow = run_flow(spark, folder)
    labelled = scan_stage(spark, flow.labelled, schemas.LABELLED)
    # Cutoff, class weight and number of rows all follow from these counts.
    counts = require_rows(day_counts(model_rows(labelled)).checkpoint(), "training input")
    cutoff = cutoff_date(counts, fraction)
    split = with_split(assemble(model_rows(labelled, keep=())), cutoff)
    train = split.where(F.col("split") == TRAIN)
    train_counts = require_rows(with_split(counts, cutoff).where(F.col("split") == TRAIN), "training rows")
    n_train = train_counts.agg(F.sum("n")).first()[0]
    width = len(schemas.MODEL_FEATURES)
    scaler = Scaler.fit(train, width=width)
    pos_weight = positive_weight(train_counts)

    test_path = f"{root}/test-rows"
    split.where(F.col("split") == TEST).select("trade_date", "features", "label").write.parquet(test_path)
    test = spark.read.parquet(test_path)
    test_scaled = scaler.transform(test)

    params, sizes, history = fit(scaler.transform(train), test_scaled, pos_weight, root, n_train, cfg, width)
    model = ExpiryModel(scaler, sizes, params, history)
    model_path = model.save(spark, f"{root}/model")

    history_path = f"{root}/history"
    spark.createDataFrame(history, "epoch int, auc double, is_best boolean").coalesce(1).write.parquet(history_path)

    scored = score_scaled(test_scaled, sizes, params, "scaled")
    report_path = f"{root}/report"
    report_of(scored, "label", "prediction").coalesce(1).write.parquet(report_path)

    tested = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("label") == 1).alias("n_test_pos"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).first()
    best = [h for h in history if h[2]][-1]
    metrics = {
        "n_train": n_train,
        "n_test": tested["n_test"],
        "n_test_pos": tested["n_test_pos"],
        "auc": best[1],
        "accuracy": (tested["correct"] / tested["n_test"]) if tested["n_test"] else float("nan"),
        "epochs_run": len(history),
        "best_epoch": best[0],
    }
    return TrainRun(root, model, model_path, history_path, report_path, test_path, metrics)


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Train the classifier and report its test metrics in one row."""
    m = train_model(spark, folder).metrics
    return spark.createDataFrame(
        [(m["n_train"], m["n_test"], m["n_test_pos"], m["auc"], m["accuracy"], m["epochs_run"], m["best_epoch"])],
        "n_train long, n_test long, n_test_pos long, auc double, accuracy double, epochs_run int, best_epoch int",
    )


def calibration_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of test rows that expired in the money per decile of the trained
    model's probability."""
    run = train_model(spark, folder)
    return calibration_of(run.model.score(spark.read.parquet(run.test_path)))


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch test AUC of the training run and the epoch whose weights
    were kept."""
    return spark.read.parquet(train_model(spark, folder).history_path)


def fit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted scaler and network as ``(tensor, position, value)``."""
    return spark.read.parquet(train_model(spark, folder).model_path)


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save a fitted model, load it back, and return the test rows scored
    by the loaded model."""
    run = train_model(spark, folder)
    return score(spark, folder, run)


def score(spark: SparkSession, folder: str, run: TrainRun | None = None) -> DataFrame:
    """Test rows with the probability of expiring in the money and the 0/1
    prediction of a saved model."""
    run = run or train_model(spark, folder)
    model = ExpiryModel.load(spark, run.model_path)
    test = spark.read.parquet(run.test_path)
    return model.score(test).select("trade_date", "label", "probability", "prediction")


def listed_contract_features(snapshot: DataFrame) -> DataFrame:
    """The model's features of listed contracts, from a cleaned snapshot with its ``snapshot_at``.

    The snapshot's day stands for the trade date, the underlying's price for its
    close, and the middle of bid and ask for the option's close.
    """
    text = F.col("expiration_date")
    expiry = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    rows = snapshot.withColumns(
        {
            "snapshot_date": F.to_date("snapshot_at"),
            "expiration_date": expiry,
            "option_is_call": F.when(F.col("option_type") == "call", 1).when(F.col("option_type") == "put", 0),
            "underlying_close": F.col("underlying_price"),
            "option_close": (F.col("last_quote_bid") + F.col("last_quote_ask")) / 2,
        }
    )
    return add_moneyness(add_time_to_expiry(rows.withColumn("trade_date", F.col("snapshot_date"))))


def score_contracts(contracts: DataFrame, model: ExpiryModel) -> DataFrame:
    """Add probability and prediction; both are NULL where a feature is missing or the contract has expired."""
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in schemas.MODEL_FEATURES]) & (F.col("days_to_expiry") >= 0)
    vector = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in schemas.MODEL_FEATURES])
    scored = model.score(contracts.withColumns({"features": vector, "_usable": usable}))
    return scored.withColumns({c: F.when(F.col("_usable"), F.col(c)) for c in ("probability", "prediction")}).drop("features", "_usable")


def score_listed_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed contract's chance of expiring in the money, by the saved model."""
    land = Landing(spark, folder)
    raw = scan_option_snapshot(land.table("chain_snapshots"), keep=["snapshot_at"])
    snapshot = clean_snapshot(raw, scan_prev_close(land.table("prev_closes")), keep=["snapshot_at"])
    model = ExpiryModel.load(spark, train_model(spark, folder).model_path)
    return score_contracts(listed_contract_features(snapshot), model).select(
        "ticker", "contract_symbol", "snapshot_date", "expiration_date", "option_is_call", "days_to_expiry", "moneyness", "option_close", "probability", "prediction"
    )
