"""Daily bar files as they are landed: gzipped CSV, one file for each day.

A file counts as a whole or not at all.  Each is read to its end, and its needed
columns are found by their names in its own header, before any of its rows are
passed on.  A file that is cut short, lacks a column or holds a value of another
type is set aside with the reason.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

_ARROW_TYPES = {T.StringType(): "string", T.LongType(): "int64", T.DoubleType(): "float64"}


def _open(content: bytes):
    """The needed columns of one gzipped CSV file, a block of rows at a time."""
    import pyarrow as pa
    from pyarrow import csv

    wanted = {f.name: pa.type_for_alias(_ARROW_TYPES[f.dataType]) for f in schemas.RAW_BARS.fields}
    return csv.open_csv(
        pa.CompressedInputStream(pa.BufferReader(content), "gzip"),
        parse_options=csv.ParseOptions(newlines_in_values=True),
        # An empty field is NULL, an empty text in quotes is a text.
        convert_options=csv.ConvertOptions(
            column_types=wanted, include_columns=list(wanted), null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False
        ),
    )


def _problem(content: bytes) -> str | None:
    """Why a file can't be loaded, or None."""
    import pyarrow as pa

    try:
        for _ in _open(content):
            pass
    except (pa.ArrowException, OSError, KeyError) as error:
        return str(error).strip("'\"")
    return None


def _lines(batches: Iterator) -> Iterator:
    """One row for each file with what is wrong with it, then its lines if nothing is."""
    import pyarrow as pa

    names = schemas.names(schemas.RAW_BARS)
    kinds = [pa.type_for_alias(_ARROW_TYPES[f.dataType]) for f in schemas.RAW_BARS.fields]
    for batch in batches:
        for key, content in zip(batch.column("source_key"), batch.column("content")):
            content = content.as_py()
            problem = _problem(content)
            file = [pa.array([key.as_py()], pa.string()), pa.array([True]), pa.array([problem], pa.string()), *[pa.nulls(1, kind) for kind in kinds]]
            yield pa.RecordBatch.from_arrays(file, ["source_key", "is_file", "problem", *names])
            if problem is None:
                for rows in _open(content):
                    n = len(rows)
                    same = [pa.array([key.as_py()] * n, pa.string()), pa.array([False] * n), pa.nulls(n, pa.string())]
                    yield pa.RecordBatch.from_arrays([*same, *[rows.column(c) for c in names]], ["source_key", "is_file", "problem", *names])


def path_below(folder: str) -> Column:
    """A file's path below ``folder``, which is its object key if the folder mirrors the store."""
    root = "/" + folder.split("://", 1)[-1].strip("/") + "/"
    return F.substr("path", F.locate(root, F.col("path")) + F.lit(len(root)))


def read_archives(spark: SparkSession, folder: str, source_key: Column | None = None) -> DataFrame:
    """Every ``.csv.gz`` file below ``folder``: source_key, is_file, problem and the needed bar columns.

    A file gives one row with ``is_file`` and, if it was set aside, the
    ``problem``; a sound one also gives a row for each of its lines.
    ``source_key`` names a file from its ``path``; by default it is the path
    below the folder.  A task holds one compressed file at a time.  Files of no
    bytes are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv.gz").load(folder)
    named = files.select((path_below(folder) if source_key is None else source_key).alias("source_key"), "content")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_BARS.fields)
    return named.mapInArrow(_lines, f"source_key string, is_file boolean, problem string, {columns}")
