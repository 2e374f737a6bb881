"""Small helpers shared by the column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, n) -> Column:
    """Exact integer floor division of a long column by a positive constant
    or positive long column.

    Spark's ``/`` converts to double, which can round an epoch in nanoseconds
    across a second or a day boundary; ``div`` on the exactly divisible
    difference stays in long arithmetic.
    """
    c = col(c)
    n = F.lit(n) if isinstance(n, int) else n
    return F.call_function("div", c - F.pmod(c, n), n)
