"""Document fingerprints that tell how far two versions differ.

A text is cut into paragraphs, and long paragraphs into pieces, whose digests go
into an invertible Bloom lookup sketch: every digest is added to one cell in each
of three tables.  A cell holds how many digests it got, their bits combined, and
their check sums combined.  Subtracting the sketches of two versions cancels what
they share.  A cell left with a single digest gives it away; taking it out of its
other cells lays further ones bare, until all differing digests are recovered.
Pairs for which that fails are tried again with larger sketches.

Cells are rows, built, subtracted and peeled by aggregates.  All cells of one pair
lie in one partition, so each sketch size takes a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optionlake.llm.shared import stored

PIECE_CHARS = 100
TABLES = 3
# Cells of each table of a fingerprint.
CELLS = 8
# Digests whose cells one task handles at once, on average.
TASK_DIGESTS = 400_000
# How often each table is searched for single digests before a sketch counts as too small.
_CYCLES = 4

_CELL = ["n", "key", "check"]


def digests(text: Column) -> Column:
    """The distinct digests of a text's paragraph pieces; none for a null or empty text."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^\\n]{{1,{PIECE_CHARS}}}"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))


def _slot(digest: str, table: int) -> str:
    """The cell of a table that a digest belongs to, numbered through all tables of ``cells`` each."""
    return f"cast(pmod(xxhash64({digest}, {table}), cells) + {table} * cells as int)"


def _spread(rows: DataFrame, key: str, arrays: list[str]) -> DataFrame:
    """Rows dealt by ``key``, into as many partitions as the digests in their arrays ask for."""
    total = rows.agg(F.sum(sum(F.size(a).cast("long") for a in arrays))).first()[0] or 0
    return rows.repartition(total // TASK_DIGESTS + 1, key)


def _combined(rows: DataFrame, by: list[str]) -> DataFrame:
    """Cells added up; those that come out empty are gone."""
    added = rows.groupBy(*by).agg(F.expr("sum(n) as n"), F.expr("bit_xor(key) as key"), F.expr("bit_xor(check) as check"))
    return added.where("n <> 0 or key <> 0 or check <> 0")


def _sketched(rows: DataFrame, by: list[str]) -> DataFrame:
    """The cells of the sketches of ``rows(*by, digest, cells)``: by, slot, n, key and check."""
    slots = ", ".join(_slot("digest", t) for t in range(TABLES))
    placed = rows.selectExpr(*by, f"explode(array({slots})) as slot", "1L as n", "digest as key", "xxhash64(digest) as check")
    return _combined(placed, [*by, "slot"])


def fingerprints(rows: DataFrame, key: str, arrays: list[str]) -> DataFrame:
    """``key`` and, for each array of digests, its sketch as text under the array's name.

    The text lists the cells in use: two hexadecimal digits for the cell, eight
    for the number of digests, sixteen each for the digests and check sums.
    Equal texts have equal fingerprints; that of an empty text is empty.
    ``key`` must be unique.
    """
    named = F.posexplode(F.array(*arrays)).alias("which", "all")
    each = _spread(rows, key, arrays).select(key, named).select(key, "which", F.explode("all").alias("digest"), F.lit(CELLS).cast("long").alias("cells"))
    hexed = lambda c, width: F.lpad(F.hex(c), width, "0")
    cell = F.lower(F.concat(hexed("slot", 2), hexed("n", 8), hexed("key", 16), hexed("check", 16)))
    cells = _sketched(each, [key, "which"]).select(key, "which", cell.alias("cell"))
    texts = cells.groupBy(key).agg(*[F.array_join(F.sort_array(F.collect_list(F.when(F.col("which") == i, F.col("cell")))), "").alias(a) for i, a in enumerate(arrays)])
    return rows.select(key).join(texts, key, "left").fillna("", arrays)


def _peeled(cells: DataFrame, by: list[str]) -> DataFrame:
    """Differences of sketches, searched for single digests.

    The rows that come back are recovered digests (``lost``, with n = 1 if only
    the first text has it and -1 if only the second) and cells that kept their secret.
    """
    state = cells.selectExpr(*by, "slot", "cast(null as long) as lost", *_CELL)
    slots = [_slot("key", t) for t in range(TABLES)]
    entry = lambda *values: "named_struct({})".format(", ".join(f"'{name}', {v}" for name, v in zip(["slot", "lost", *_CELL], values)))
    for table in [*range(TABLES)] * _CYCLES:
        # A digest stands once in each table, so no two cells of one table give away the same.
        single = f"lost is null and abs(n) = 1 and xxhash64(key) = check and slot = {slots[table]}"
        others = ", ".join(entry(slots[t], "cast(null as long)", "-n", "key", "check") for t in range(TABLES) if t != table)
        taken = entry("cast(null as int)", "key", "n", "0L", "0L")
        rows = f"inline(if({single}, array({taken}, {others}), array({entry('slot', 'lost', 'n', 'key', 'check')}))) as (slot, lost, n, key, check)"
        state = _combined(state.selectExpr(*by, rows), [*by, "slot", "lost"])
    return state


def compare(pairs: DataFrame, key: str, keep_digests: bool = False) -> DataFrame:
    """How many digests only one text of each pair holds, recovered by subtracting the texts' sketches.

    ``pairs`` have a unique ``key`` and arrays ``a`` and ``b`` of distinct
    digests.  Returns key, only_a and only_b: counts, or the digests themselves
    if asked for.  First the two fingerprints are subtracted.  Where they are too
    small, new sketches with room for all digests of both texts are made, then
    four times as large ones, until every pair is solved.
    """
    asked, found = pairs.select(key), None
    pairs = pairs.select(key, "a", "b", F.lit(CELLS).cast("long").alias("cells"))
    while True:
        by = [key, "cells"]
        each = _spread(pairs, key, ["a", "b"]).select(*by, F.posexplode(F.array("a", "b")).alias("which", "all"))
        sketches = _sketched(each.select(*by, "which", F.explode("all").alias("digest")), [*by, "which"])
        signed = F.when(F.col("which") == 0, F.col("n")).otherwise(-F.col("n")).alias("n")
        difference = _combined(sketches.select(*by, "slot", signed, "key", "check"), [*by, "slot"])
        state = _peeled(difference, by)
        recovered = lambda sign: F.when(F.col("lost").isNotNull() & (F.col("n") == sign), F.col("lost"))
        gather = F.collect_list if keep_digests else F.count
        result = state.groupBy(key).agg(gather(recovered(1)).alias("only_a"), gather(recovered(-1)).alias("only_b"), F.count_if(F.col("lost").isNull()).alias("hidden"))
        result = stored(result, "differences")
        done = result.where("hidden = 0").drop("hidden")
        found = done if found is None else found.union(done)
        failed = result.where("hidden > 0").select(key)
        if failed.isEmpty():
            break
        room = F.ceil((F.size("a").cast("long") + F.size("b")) * 2 / 3)
        pairs = pairs.join(failed, key, "left_semi").select(key, "a", "b", F.greatest(4 * F.col("cells"), room).alias("cells"))
    nothing = F.array().cast("array<long>") if keep_digests else F.lit(0).cast("long")
    return asked.join(found, key, "left").select(key, *[F.coalesce(c, nothing).alias(c) for c in ("only_a", "only_b")])


def likeness(n_a: Column, n_b: Column, apart: Column) -> Column:
    """Shared digests over all digests of two texts with ``n_a`` and ``n_b`` of them, 0 to 1; two texts without any are alike."""
    return F.when(n_a + n_b == 0, 1.0).otherwise((n_a + n_b - apart) / (n_a + n_b + apart))
