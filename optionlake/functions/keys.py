"""Object keys of landed daily bar files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col

# A key ends in YYYY/MM/<name>.csv.gz where <name> is DD or YYYY-MM-DD.
DAY_FILE_PATTERN = r"(?:^|/)([0-9]{4})/([0-9]{2})/([0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz\z"


def _pieces(key):
    k = col(key)
    year = F.regexp_extract(k, DAY_FILE_PATTERN, 1)
    month = F.regexp_extract(k, DAY_FILE_PATTERN, 2)
    name = F.regexp_extract(k, DAY_FILE_PATTERN, 3)
    long_form = F.length(name) == 10
    # The long name must repeat the folder's year and month.
    consistent = ~long_form | (
        (F.substring(name, 1, 4) == year) & (F.substring(name, 6, 2) == month)
    )
    day = F.when(long_form, F.substring(name, 9, 2)).otherwise(name)
    return k.rlike(DAY_FILE_PATTERN) & consistent, year, month, day


def file_date(key) -> Column:
    """Trade day named by a day-file key; NULL for other keys or bad dates."""
    ok, year, month, day = _pieces(key)
    return F.when(ok, F.try_to_date(F.concat(year, month, day), "yyyyMMdd"))


def file_name(key) -> Column:
    """Canonical ``YYYY-MM-DD.csv.gz`` name of a day-file key, else NULL."""
    d = file_date(key)
    return F.when(d.isNotNull(), F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(".csv.gz")))


def month_folder(key, pattern: str = DAY_FILE_PATTERN) -> Column:
    """``(year, month)`` of the folder a file lies in, as a struct of ints;
    ``pattern`` captures the year and month as its first two groups."""
    k = col(key)
    return F.struct(
        F.regexp_extract(k, pattern, 1).cast("int").alias("year"),
        F.regexp_extract(k, pattern, 2).cast("int").alias("month"),
    )
