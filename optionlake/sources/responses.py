"""Landed JSON responses of the three vendor feeds, one document on each line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

FEEDS = ("underlying_aggs", "prev_closes", "chain_snapshots")
_BAD = "_not_read"


def parse_responses(documents: DataFrame, feed: str) -> DataFrame:
    """The documents in column ``value`` as rows of a feed's table, with ``document``: the text of an invalid one, else NULL.

    A document is invalid if it is no single JSON object or if a field holds a
    value of another type.  Unknown fields are ignored, missing ones are NULL,
    texts stay as they were landed, and a number in a text field becomes one.
    Blank lines are no documents.
    """
    schema = schemas.LANDED[feed]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_json("value", f"{fields}, {_BAD} string", {"columnNameOfCorruptRecord": _BAD})
    # Inside brackets, anything that follows the object shows.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit("]")))
    alone = whole.isNotNull() & F.try_variant_get(whole, "$[1]", "variant").isNull()
    rows = documents.where(F.col("value").rlike(r"\S")).select("value", parsed.alias("r"), alone.alias("alone"))
    invalid = ~F.col("alone") | F.col(f"r.{_BAD}").isNotNull()
    return rows.select(*[F.col(f"r.{f.name}") for f in schema.fields], F.when(invalid, F.col("value")).alias("document"))


def read_responses(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Parse the text files below ``path``, gzipped or plain; see :func:`parse_responses`."""
    return parse_responses(spark.read.option("recursiveFileLookup", True).text(path), feed)


def arrivals(responses: DataFrame, feed: str) -> DataFrame:
    """What arrived for each root: responses, those without results, and items that are not null."""
    n_items = F.size(F.filter("results", lambda item: item.isNotNull()))
    empty = F.col("results").isNull() | (F.size("results") == 0)
    return responses.groupBy(F.lit(feed).alias("feed"), "root").agg(
        F.count("*").alias("n_responses"),
        F.count_if(empty).alias("n_empty"),
        F.coalesce(F.sum(F.when(~empty, n_items)), F.lit(0)).alias("n_items"),
    )
