"""The trie of conversations that begin alike, for sharing their prefixes.

A conversation's turns are cut into blocks of a fixed length.  Each block has a
digest of all turns up to its end, so conversations are first grouped by whole
blocks.  Where a block is the only one that follows its predecessor, all
conversations in it agree on every turn, and its turns are nodes as they stand.
Only where several blocks follow the same one are their turn boundaries
compared, to find how far the siblings still agree.

Sums over subtrees need no walk through the levels.  Each node belongs to its
smallest conversation, whose nodes form one chain from where it leaves smaller
ones to its end.  A chain is summed from its end, and its total is added to the
nodes above it on the conversation's own path.

Only digests and word counts of the turns are moved, never their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optionlake.llm.running import running
from optionlake.llm.shared import stored

BLOCK = 4

# A key with this share of all rows is joined by broadcast; there are at most 1,000 such keys.
HOT_SHARE = 1 / 1000

WORD = r"[^\x20\x09-\x0D]+"


def turn_digests(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` as conv_id, turn, two digests x and y of role and text, and n_words.

    A null role or text is empty.  Other columns are left out, repeated rows stay.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("x"),
        F.xxhash64(F.lit(2), role, text).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
    )


def numbered(digests: DataFrame) -> DataFrame:
    """The turns with their place in the conversation, from 1: by turn, null first, and equal turns by digest."""
    return running(digests, "conv_id", ["turn", "x", "y"], sums={"place": F.lit(1).cast("long")})


def _looked_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of rows to the one row that ``table`` has for each key; keys that fill many rows are spread over all tasks."""
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    least = (rows.count() or 1) * HOT_SHARE
    hot = stored(table.join(F.broadcast(counts.where(F.col("_n") > least).select(*keys)), keys), "hot-keys")
    rest = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(hot), keys).unionByName(rest.join(table, keys))


def _xor(a: str | Column, b: str | Column) -> Column:
    return (F.col(a) if isinstance(a, str) else a).bitwiseXOR(F.col(b) if isinstance(b, str) else b)


def _blocks(digests: DataFrame) -> DataFrame:
    """Each conversation's blocks: conv_id, block, turns, and the digest (a, b) of all turns up to the block's end."""
    block = F.floor((F.col("place") - 1) / BLOCK).alias("block")
    turns = F.sort_array(F.collect_list(F.struct("place", "x", "y", "n_words"))).alias("turns")
    own = numbered(digests).groupBy("conv_id", block).agg(turns)
    return stored(running(own, "conv_id", ["block"], xors={"a": F.xxhash64(F.lit(1), "turns"), "b": F.xxhash64(F.lit(2), "turns")}), "blocks")


def _places(blocks: DataFrame) -> DataFrame:
    """Each turn of each distinct block, with the digests of all turns up to it (node_a, node_b) and up to the one before (up_a, up_b).

    ``shared`` says whether other blocks follow the same predecessor.
    """
    before = [_xor(k, F.xxhash64(F.lit(i), "turns")).alias(f"from_{k}") for i, k in enumerate("ab", 1)]
    distinct = blocks.select("*", *before).groupBy("a", "b").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), *[F.first(c).alias(c) for c in ("turns", "from_a", "from_b")]
    )
    distinct = stored(distinct, "distinct-blocks")
    followers = distinct.groupBy("from_a", "from_b").agg(F.count("*").alias("k"), F.min("a").alias("a"), F.min("b").alias("b"))
    alone = followers.where("k = 1").select("a", "b", F.lit(False).alias("shared"))

    def upto(i: Column, k: str, lane: int) -> Column:
        return F.when(i == 0, F.col(f"from_{k}")).otherwise(_xor(f"from_{k}", F.xxhash64(F.lit(lane), F.slice("turns", 1, i))))

    turns = distinct.join(alone, ["a", "b"], "left").select("*", F.posexplode("turns").alias("i", "t"))
    return stored(
        turns.select(
            "a", "b", "n", "first",
            F.coalesce("shared", F.lit(True)).alias("shared"),
            F.col("t.place").alias("depth"),
            F.col("t.n_words").alias("n_words"),
            *[upto(F.col("i") + 1, k, lane).alias(f"node_{k}") for lane, k in enumerate("ab", 1)],
            *[upto(F.col("i"), k, lane).alias(f"up_{k}") for lane, k in enumerate("ab", 1)],
        ),
        "places",
    )


def _nodes(places: DataFrame) -> DataFrame:
    """Each distinct prefix of one turn or more; boundaries are merged only where blocks diverge."""
    key = ["node_a", "node_b"]
    same = ["depth", "n_words", "up_a", "up_b"]
    refined = places.where("shared").groupBy(*key).agg(F.sum("n").alias("n"), F.min("first").alias("first"), *[F.first(c).alias(c) for c in same])
    plain = places.where("not shared").select(*key, "n", "first", *same)
    nodes = stored(plain.unionByName(refined), "nodes")
    children = nodes.groupBy(F.col("up_a").alias("node_a"), F.col("up_b").alias("node_b")).agg(F.count("*").alias("n_children"))
    return stored(nodes.join(children, key, "left").fillna(0, ["n_children"]), "nodes")


def _subtree_sums(blocks: DataFrame, places: DataFrame, nodes: DataFrame) -> DataFrame:
    """n_leaves and saved_tokens of each node's subtree, by node_a and node_b."""
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n") - 1) * F.col("n_words")
    valued = nodes.select("node_a", "node_b", "first", "depth", leaf.alias("leaf"), saved.alias("saved"), (-F.col("depth")).alias("height"))
    chains = running(valued, "first", ["height"], sums={"n_leaves": F.col("leaf"), "saved_tokens": F.col("saved")})
    tops = valued.groupBy(F.col("first").alias("conv_id")).agg(F.min("depth").alias("top"), F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))

    # A chain's total counts for every node above it, up to the depth before its top.
    above = _looked_up(blocks.select("conv_id", "a", "b", F.col("turns")[0]["place"].alias("start")), tops.where("top > 1"), ["conv_id"]).where("start < top")
    last = F.least(F.col("top") - F.col("start"), F.lit(BLOCK)).alias("reach")
    gains = above.groupBy("a", "b", "start", last).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    inherited = places.select("a", "b", "node_a", "node_b", "depth").join(gains, ["a", "b"]).where("depth < start + reach")
    both = chains.select("node_a", "node_b", "n_leaves", "saved_tokens").unionByName(inherited.select("node_a", "node_b", "n_leaves", "saved_tokens"))
    return both.groupBy("node_a", "node_b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (node_a, node_b, conv_id) as one comma-joined text for each node in a batch."""
    for batch in batches:
        out: dict[tuple, list[int]] = {}
        for a, b, conv in zip(*(batch.column(c).to_pylist() for c in ("node_a", "node_b", "conv_id"))):
            out.setdefault((a, b), []).append(conv)
        if out:
            yield pa.RecordBatch.from_pydict(
                {
                    "node_a": pa.array([a for a, _ in out], pa.int64()),
                    "node_b": pa.array([b for _, b in out], pa.int64()),
                    "first": pa.array([ids[0] for ids in out.values()], pa.int64()),
                    "ids": [",".join(map(str, ids)) for ids in out.values()],
                }
            )


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node, over its texts in order; a node's texts follow each other but may fill many batches."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node_a": pa.array([node[0]], pa.int64()), "node_b": pa.array([node[1]], pa.int64()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("node_a", "node_b", "ids"))):
            if node == (a, b):
                digest.update(b",")
            else:
                if node is not None:
                    done.append(row())
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if node is not None:
        yield row()


def _ends(blocks: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their sorted ids; (0, 0) is the root.

    The ids of a node that very many conversations end at are sorted and joined
    in many tasks.  Only the hash itself, which has to see them in order, runs
    in one, over joined texts and in constant memory.
    """
    ends = blocks.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "block").alias("end"))
    ends = conversations.join(ends, "conv_id", "left").select(
        F.coalesce("end.a", F.lit(0)).alias("node_a"), F.coalesce("end.b", F.lit(0)).alias("node_b"), "conv_id"
    )
    order = ["node_a", "node_b", "conv_id"]
    texts = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_joined_ids, "node_a long, node_b long, first long, ids string")
    texts = texts.repartition("node_a", "node_b").sortWithinPartitions("node_a", "node_b", "first")
    return texts.mapInArrow(_hashed_ids, "node_a long, node_b long, ends_sha256 string")


def prefix_trie(digests: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one on.

    ``digests`` are turns as :func:`turn_digests` gives them; ``conversations``
    lists further conv_ids that may have no turns.  Columns: conv_id (the
    smallest that begins so), depth (its turns), parent_conv_id (the smallest of
    the prefix one turn shorter), n_convs, n_children (prefixes one turn
    longer), n_leaves (prefixes in its subtree that none continues),
    saved_tokens (words that need not be processed again if each prefix in its
    subtree is processed once) and ends_sha256 (of the sorted, comma-joined ids
    of the conversations that end here).

    Turns follow each other by turn, null first; equal turns by their digests, so
    repeated rows are repeated turns.  Rows without a conv_id are left out.  No
    conversations give no rows.
    """
    digests = digests.where("conv_id is not null")
    blocks = _blocks(digests)
    ids = blocks.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    ids = stored(ids.distinct(), "conversations")
    places = _places(blocks)
    nodes = _nodes(places)
    key = ["node_a", "node_b"]
    full = nodes.join(_subtree_sums(blocks, places, nodes), key)

    everyone = ids.agg(F.min("conv_id").alias("first"), F.count("*").alias("n")).first()
    root = nodes.agg(
        F.count_if(F.col("depth") == 1).alias("n_children"),
        F.greatest(F.count_if(F.col("n_children") == 0), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum((F.col("n") - 1) * F.col("n_words")), F.lit(0)).alias("saved_tokens"),
    )
    zero, first = F.lit(0).cast("long"), F.lit(everyone["first"]).cast("long")
    root = root.where(F.lit(everyone["n"] > 0)).select(
        zero.alias("node_a"), zero.alias("node_b"), zero.alias("depth"), first.alias("first"), F.lit(None).cast("long").alias("parent"),
        F.lit(everyone["n"]).cast("long").alias("n"), "n_children", "n_leaves", "saved_tokens",
    )
    parents = nodes.select(F.col("node_a").alias("up_a"), F.col("node_b").alias("up_b"), F.col("first").alias("parent"))
    parents = parents.union(root.select("node_a", "node_b", "first"))
    below = _looked_up(stored(full, "summed-nodes"), parents, ["up_a", "up_b"]).select(*root.columns)
    return (
        below.unionByName(root)
        .join(_ends(blocks, ids), key, "left")
        .select(
            F.col("first").alias("conv_id"),
            "depth",
            F.col("parent").alias("parent_conv_id"),
            F.col("n").alias("n_convs"),
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
