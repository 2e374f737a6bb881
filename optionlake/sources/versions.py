"""Parquet stages of which every published version stays readable.

A stage is kept in one folder per partition value.  A version is one row of a
small log that names the folder of each value, so publishing rewrites only what
changed and the rest stays where it is.  The row arrives as a single file after
all data is written: readers see a version whole or not at all, and a run that
stops before it leaves the last version current.
"""

import datetime
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from .stages import scan_if_there, scan_stage

LOG_SCHEMA = (
    "version int, as_of date, n_added long, n_removed long, "
    "parts array<struct<value: string, source: string, folder: string, n_rows: long>>"
)


@dataclass(frozen=True)
class VersionedStage:
    """The versions under ``root`` of a stage with ``schema``, kept per value of
    the column ``by``.  Its values become folder names, so they are symbols'
    roots, dates and the like.  One job publishes at a time; any number read."""

    spark: SparkSession
    root: str
    schema: T.StructType
    by: str

    def versions(self) -> DataFrame:
        log = scan_if_there(self.spark, f"{self.root}/versions", LOG_SCHEMA)
        return self.spark.createDataFrame([], LOG_SCHEMA) if log is None else log

    def latest(self) -> Row | None:
        """The log row of the current version."""
        return self.versions().orderBy(F.desc("version")).first()

    def rows_per_value(self) -> dict[str, int]:
        """How many rows the current version holds of each value of ``by``."""
        last = self.latest()
        return {part.value: part.n_rows for part in last.parts} if last else {}

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of one version, by default the current one; no rows before the first."""
        row = self.latest() if version is None else self.versions().where(F.col("version") == version).first()
        if row is None and version is not None:
            raise ValueError(f"{self.root} has no version {version}")
        paths: dict[str, list[str]] = {}
        for part in row.parts if row else []:
            if part.n_rows:
                paths.setdefault(part.folder, []).append(f"{part.folder}/{self.by}={part.value}")
        reads = [self.spark.read.schema(self.schema).option("basePath", base).parquet(*some) for base, some in paths.items()]
        return reduce(DataFrame.unionByName, reads, self.spark.createDataFrame([], self.schema)).select(*self.schema.names)

    def publish(
        self,
        folder: str,
        replaced: Iterable[str] | None = None,
        sources: dict[str, str] | None = None,
        as_of: datetime.date | None = None,
        n_added: int | None = None,
        n_removed: int | None = None,
    ) -> int:
        """Make the rows written to ``folder``, partitioned by ``by``, part of a
        new version.  They take the place of the ``replaced`` values, or of all;
        a replaced value without new rows is empty from then on.  ``sources``
        notes what each value was made from."""
        last = self.latest()
        counts = scan_stage(self.spark, folder, self.schema).groupBy(F.col(self.by).cast("string")).count()
        new = {value: n for value, n in counts.collect()}
        gone = None if replaced is None else {*replaced, *new}
        kept = [tuple(p) for p in last.parts if p.value not in gone] if last and gone is not None else []
        parts = kept + [(v, (sources or {}).get(v), folder, new.get(v, 0)) for v in sorted(new if gone is None else gone)]
        version = last.version + 1 if last else 1
        row = self.spark.createDataFrame([(version, as_of, n_added, n_removed, parts)], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return version


def labelled_versions(spark: SparkSession, root: str) -> VersionedStage:
    """The versions of a labelled stage, kept per underlying."""
    return VersionedStage(spark, root, schemas.LABELLED, "underlying_root")
