"""Z-scoring of the feature array with statistics of the training rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Scaler:
    """Per-position mean and population standard deviation; a zero deviation
    is stored as 1 so a constant feature scales to 0."""

    means: list[float]
    stds: list[float]

    @classmethod
    def fit(cls, train: DataFrame, col: str = "features", width: int | None = None) -> "Scaler":
        """One aggregation over the training rows; 2 × width numbers reach
        the driver."""
        if width is None:
            width = train.select(F.size(col).alias("w")).where(F.col("w") >= 0).first()["w"]
        stats = train.agg(
            *[F.avg(F.col(col)[i]).alias(f"m{i}") for i in range(width)],
            *[F.stddev_pop(F.col(col)[i]).alias(f"s{i}") for i in range(width)],
        ).first()
        means = [float(stats[f"m{i}"]) for i in range(width)]
        stds = [float(stats[f"s{i}"]) for i in range(width)]
        return cls(means, [s if s != 0.0 else 1.0 for s in stds])

    def transform(self, df: DataFrame, col: str = "features", out: str = "scaled") -> DataFrame:
        """Add ``out``: (value - mean) / deviation per position, as column
        arithmetic with the statistics as literals."""
        scaled = F.array(
            *[(F.col(col)[i] - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(zip(self.means, self.stds))]
        )
        return df.withColumn(out, scaled)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, m, s) for i, (m, s) in enumerate(zip(self.means, self.stds))]
        return spark.createDataFrame(rows, "position int, mean double, std double")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scaler":
        rows = sorted(df.collect(), key=lambda r: r["position"])
        return cls([r["mean"] for r in rows], [r["std"] for r in rows])
