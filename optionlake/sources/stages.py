"""Parquet stages and the other files the jobs write."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_stage(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet stage.  With ``schema`` the columns come back in its
    order and partition values take its types, so a root such as ``1234`` is
    never read as a number."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def scan_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Read a Parquet folder, or nothing where none has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def write_stage(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    replace_partitions: bool = False,
) -> str:
    """Write ``df`` as a Parquet stage.  ``replace_partitions`` overwrites only
    the partitions present in ``df`` (dynamic partition overwrite)."""
    w = df.write.mode(mode)
    if replace_partitions:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_per_underlying(df: DataFrame, path: str, replace_partitions: bool = False, folder: str = "underlying_root") -> str:
    """Write a stage kept per underlying: one folder for each value of ``folder``.

    Rows are rebalanced on the root first: small roots share a task, and a root
    holding a third of all rows is split across many tasks and files, while a
    plain hash on the root would put it in a single task.
    """
    return write_stage(df.hint("rebalance", "underlying_root"), path, (folder,), replace_partitions=replace_partitions)


def union_parts(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Bag union, by column name, of every ``.parquet`` file under ``root``.

    Files are found recursively and matched by name; a column missing from a
    file is NULL in its rows.  Recursive lookup turns off partition discovery,
    so a partition column held only in folder names is recovered from the
    file path.
    """
    reader = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .option("mergeSchema", True)
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    if schema is None:
        return df
    # Looking for every column would make the code of a row too long for the JVM to compile.
    in_folders = {folder.split("=")[0] for file in df.inputFiles() for folder in file.split("/")[:-1] if "=" in folder}
    out = []
    for f in schema.fields:
        if f.name not in in_folders:
            out.append(F.col(f.name))
        else:
            values = F.regexp_extract_all("_metadata.file_path", F.lit(rf"/{f.name}=(?!__HIVE_DEFAULT_PARTITION__/)([^/]+)/"), F.lit(1))
            from_folder = F.url_decode(F.try_element_at(values, F.lit(1))).cast(f.dataType)
            out.append(F.coalesce(F.col(f.name), from_folder).alias(f.name))
    return df.select(*out)


def export_training_set(df: DataFrame, path: str, max_files: int = 10) -> str:
    """Write ``df`` to ``path`` as at most ``max_files`` Parquet files,
    replacing an earlier export.  ``repartition`` rather than ``coalesce``, so
    the upstream joins keep their full parallelism."""
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    df.repartition(max_files).write.mode("overwrite").parquet(path)
    return path


# How both the writer and the reader of snapshot files treat texts.
SNAPSHOT_TEXTS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_snapshot_csv(df: DataFrame, path: str) -> str:
    """Write a snapshot as CSV files with a header line and no index column,
    replacing earlier output.  NULL is written as an empty field; blanks, line
    breaks, quotes and backslashes inside texts are kept."""
    df.write.mode("overwrite").options(header=True, **SNAPSHOT_TEXTS).csv(path)
    return path


def read_snapshot_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_snapshot_csv` wrote; NULL and empty text stay apart."""
    empty = "\ue000empty"  # stands for an empty text while reading, which Spark would else make NULL
    rows = spark.read.schema(schema).options(header=True, enforceSchema=False, multiLine=True, emptyValue=empty, **SNAPSHOT_TEXTS).csv(path)
    texts = [f.name for f in schema.fields if f.dataType == T.StringType()]
    return rows.withColumns({c: F.when(F.col(c) == empty, "").otherwise(F.col(c)) for c in texts})
