"""Hard negatives, quality measures and the conversation trie against brute force, on made-up rows with odd ones among them."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from optionlake.llm import conversation_trie, divergence, hard_negatives

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# --- Hard negatives


def vectors(n=230, width=9, seed=1):
    rng = np.random.default_rng(seed)
    rows = [(i, int(rng.integers(4)), [float(x) for x in rng.normal(0, 0.4, width)]) for i in range(n)]
    rows[50] = (50, rows[10][1], rows[10][2])  # a copy of an anchor
    for i in (60, 61, 62, 63):
        rows[i] = (i, 3, rows[20][2])  # ties
    odd = [(900, None, [0.1] * width), (901, 1, None), (902, 1, [None] + [0.1] * (width - 1)), (910, 1, [float("nan")] * width), (911, 2, [float("inf")] * width), (None, 1, [0.1] * width)]
    return rows, odd


def brute_negatives(rows, how):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    whole = np.floor(how.scale * np.array([r[2] for r in rows])).astype(np.int64).astype(object)
    for a in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[a]
        order = sorted(range(len(rows)), key=lambda j: (-score[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[a] and j != a][: how.positives]:
            fit = [j for j in order if labels[j] != labels[a] and how.least_percent * score[p] <= 100 * score[j] <= how.most_percent * score[p]]
            for rank, j in enumerate(fit[: how.negatives], 1):
                yield tuple(map(int, (ids[a], ids[p], rank, ids[j], score[p], score[j])))


@pytest.mark.parametrize("scale", [256, 200_000_000])  # the second needs more than 53 bits
def test_hard_negatives_equal_brute_force(spark, scale):
    rows, odd = vectors()
    how = hard_negatives.Mining(scale=scale)
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, label int, embedding array<double>, score int").repartition(5)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, how)
    assert sorted(map(tuple, found.collect())) == sorted(brute_negatives(rows, how))


def test_anchor_blocks_give_the_same(spark, monkeypatch):
    rows, _ = vectors()
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 50)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(brute_negatives(rows, hard_negatives.Mining()))


def test_no_anchors_and_too_large_vectors(spark):
    schema = "vec_id long, label int, embedding array<double>"
    assert hard_negatives.hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") % 10 == 0).count() == 0
    with pytest.raises(ValueError, match="too large"):
        hard_negatives.hard_negatives(spark.createDataFrame([(0, 1, [1e30])], schema), F.col("vec_id") % 10 == 0)


@pytest.mark.parametrize("width", [1, 64, 3000])
def test_scores_from_remainders_are_exact(width):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-(10**6), 10**6, (n, width)) for n in (7, 11))
    primes = hard_negatives.primes_for(width, 1e12 * width)
    got = hard_negatives.scores(hard_negatives.residues(a.astype(float), primes), hard_negatives.residues(b.astype(float), primes), primes)
    assert (got == a @ b.T).all()


# --- Quality measures


def prose(rng, n_words, words=("the", "and", "river", "stone", "of", "cold", "a", "walks", "slowly", "home")):
    text = [rng.choice(words) + rng.choice(["", "", "", ",", "."]) for _ in range(n_words)]
    return "\n".join(" ".join(text[i : i + 12]) for i in range(0, n_words, 12))


def brute_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_counts_equal_brute_force_and_junk_is_unlike(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(3000)]
    good = [prose(rng, 300, vocabulary + ["the"] * 400 + ["and"] * 300 + ["of"] * 200) for _ in range(60)]
    junk = [" ".join(w.upper() + "%%&&" for w in rng.choices(vocabulary, k=300)), " | ".join(rng.choices(vocabulary, k=300)) + " 0123456789" * 90]
    odd = ["", None, " \n\n\t", "a a a a\na a a a\n", "é ß\r\n日本 x\n#|", "word " * 50_000, good[0]]
    texts = [*good, *junk, *odd]
    rows = [(i, t, None if i % 7 == 3 else "en", 1) for i, t in enumerate(texts)] + [(1000, junk[0], "is", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int").repartition(4)
    found = {r.doc_id: r for r in divergence.judge(df).collect()}
    for i, t in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_counts(t), i
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert all(found[i].kept for i in range(len(good)))
    assert not any(found[len(good) + i].kept for i in range(2))
    assert not found[len(good) + 1].base_failed


def test_distance_is_zero_for_equal_and_one_for_disjoint():
    reference = np.array([0.5, 0.5, 0.0])
    assert divergence.distance(np.array([[4, 4, 0], [0, 0, 9], [0, 0, 0]]), reference) == pytest.approx([0, 1, 0])


def test_language_without_reference_is_not_judged(spark):
    rng = random.Random(5)
    rare = ("ZZ##", "YY$$", "XX%%")
    rows = [(i, prose(rng, 2000), "en") for i in range(30)] + [(99, prose(rng, 200, rare), "is")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in divergence.measure(df, divergence.references(df)).collect()}
    assert found[99].class_distance > 0.5 and not found[99].unlike


def test_quality_of_no_documents(spark):
    assert divergence.judge(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


# --- Conversation trie


def made_up_conversations(n=60, seed=2):
    """Chat turns made up for the test: many begin alike and part ways at any turn; some are equal, one is long."""
    rng = random.Random(seed)
    made = {c: [(rng.choice(["user", "assistant"]), prose(rng, rng.randint(0, 3), ("yes", "no"))) for _ in range(rng.randint(1, 11))] for c in range(n)}
    for c in range(8, n, 3):
        made[c] = made[c % 5][: rng.randint(1, 9)] + made[c][: rng.randint(0, 4)]
    made[20] = made[30] = made[40] = made[1]
    made[7] = [("user", str(i)) for i in range(150)]
    return made


def brute_trie(conversations):
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = sum(leaves[p] for p in children[prefix]) or 1
        own = (len(members[prefix]) - 1) * len(WORD.findall(prefix[-1][1])) if prefix else 0
        saved[prefix] = own + sum(saved[p] for p in children[prefix])
    for prefix, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        yield ids[0], len(prefix), parent, len(ids), len(children[prefix]), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()


def by_place(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[1], r[0], r[3:]))


def test_trie_equals_brute_force(spark):
    made = made_up_conversations()
    rows = [(c, None if i == 0 else i, role or None, text or None, 1) for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame([*rows, (None, 1, "user", "x", 1)], "conv_id long, turn long, role string, text string, depth int").repartition(6)
    none = spark.createDataFrame([(500,), (501,), (3,)], "conv_id long")
    found = conversation_trie.prefix_trie(conversation_trie.turn_digests(df), none).collect()
    assert by_place(found) == by_place(brute_trie({**made, 500: [], 501: []}))


def test_trie_of_few_or_no_turns(spark):
    digests = conversation_trie.turn_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert conversation_trie.prefix_trie(digests).count() == 0
    alone = conversation_trie.prefix_trie(digests, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert by_place(alone) == by_place(brute_trie({4: []}))
