"""The text operators against brute force, on small made-up rows with nulls, repeats and empty texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from optionlake.llm import benchmark_leaks, html_text, licenses, line_runs, packing, records, repeats, simhash, sketches, tokens, toxicity

SCHEMA = "doc_id long, text string, length int"  # a column whose name the operators use themselves


def made_up_texts(n=40, seed=3):
    """Random words, with copies, a shared long passage, repeated lines and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda k: " ".join(rng.choices(vocabulary, k=k))
    passage = prose(70)
    texts = ["\n".join(prose(rng.randint(3, 40)) for _ in range(rng.randint(1, 8))) for _ in range(n)]
    for i in (5, 11, 17):
        texts[i] = f"{texts[i]} {passage}\n{prose(10)}"
    texts[20] = texts[21] = texts[2]
    return [*texts, "", None, "   \n\n", "x " * 400, texts[3].replace(" ", "\t", 1), "It's 10% «déjà»!"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(3 * i, t, 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokens.tokenizer_path())


def test_encoder_equals_the_tokenizer(texts):
    odd = ["<|endoftext|> a", "'ll''s x's", "a%«b", "éa ́x", "日本 12", "İΣΑΣ", "\x1cfoo\x85bar"]
    own = tokens.Encoder(tokens.tokenizer_path()).encode(pa.array([*texts, *odd]))
    for text, ids in zip([*texts, *odd], own):
        assert ids.tolist() == tokenizer().encode(text or "", add_special_tokens=False).ids


def test_records_round_trip(spark, docs, texts, nothing):
    files = records.write_records(docs)
    rows = records.read_records(files).orderBy("doc_id").collect()
    start = 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (3 * i, start, ids)
        start += len(ids)
    some = files.orderBy("shard").first()
    assert records.read_record(some.file, 0)[0] == 0
    assert records.read_records(records.write_records(nothing)).count() == 0


def test_damaged_record_is_refused():
    import io

    good = records.frame(b"payload")
    assert records._read_frame(io.BytesIO(good)) == b"payload"
    with pytest.raises(ValueError):
        records._read_frame(io.BytesIO(good[:14] + b"X" + good[15:]))


def test_packing_loses_nothing_and_fits(docs, texts, nothing):
    pieces = packing.token_pieces(docs, length=64)
    rows = packing.pack(pieces, length=64).toPandas()
    want = sum(len(tokenizer().encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    assert rows["length"].sum() == want
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= -(-want // 64) * 1.05 + 1
    assert packing.pack(packing.token_pieces(nothing)).count() == 0


def test_local_search_empties_bins():
    sizes = np.array([6, 3, 5, 4])
    assert len(packing.improve([[0], [1], [2], [3]], sizes, 10)) == 2


def test_exchanges_look_at_every_pair():
    # Only the last two documents of the first bin fill the gap beside the 60.
    sizes = np.array([1, 1, 1, 1, 1, 1, 1, 1, 1, 17, 23, 60, 9])
    bins = packing.improve([list(range(11)), [11], [12]], sizes, 100)
    assert sorted(i for b in bins for i in b) == list(range(13))
    assert sorted(int(sizes[b].sum()) for b in bins) == [18, 100]


def test_groups_share_what_they_could_not_fill(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(1, 60), "kept", -1) for i in range(4000)]
    pieces = spark.createDataFrame(rows, "id long, length long, note string, offset long")
    got = packing.pack(pieces, length=100, group_pieces=200).toPandas()
    assert sorted(zip(got["id"], got["length"])) == [(i, n) for i, n, *_ in rows] and set(got["note"]) == {"kept"}
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= 100
    assert got["sequence_id"].nunique() == -(-got["length"].sum() // 100)


def brute_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    ws = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(ws[i : i + 4]) for i in range(max(1, len(ws) - 3))] if ws else []
    hashed = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def test_near_duplicates(docs, texts, nothing):
    prints = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    rows = simhash.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(r.fingerprint, r.component_id) for r in rows] == [(f"{p:016x}", 3 * g) for p, g in zip(prints, group)]
    assert simhash.near_duplicates(nothing).count() == 0


def test_vantage_point_shards_lose_no_pair():
    rng = np.random.default_rng(0)
    points = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    points = np.unique(np.concatenate([points, points[:500] ^ np.uint64(0b1011), points[:200] ^ np.uint64(1 << 40)]))
    nodes = simhash.build_tree(points[::3], 8)
    met = set()
    for _, at, home in simhash.route(nodes, points, 4):
        for a, b in simhash._near(points[at][home], points[at][~home], 4, rng):
            met |= {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    linked = {x for pair in met for x in pair}
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= 4
    assert linked == set(points[close.sum(1) > 1].tolist())


def test_repeated_passages(docs, texts, nothing):
    ws = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for i, w in enumerate(ws):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    got = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert sum(r.n_removed for r in got) > 100
    for i, (w, row) in enumerate(zip(ws, got, strict=True)):
        gone = {q for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for q in range(k, k + 50)}
        assert (row.n_words, row.n_removed, row.text) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert repeats.remove_repeats(nothing).count() == 0


def test_repeated_line_runs(spark, nothing):
    rows = [(1, "one long line that repeats\nb\nc\nunique 1", 0), (2, "x\none long line that repeats\nb\nc", 0), (3, "b\nc", 0), (4, None, 0), (None, "b", 0), (5, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.text, r.n_removed) for r in line_runs.remove_repeated_lines(docs, min_chars=20).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("x", 3), 3: ("b\nc", 0), 4: (None, 0), None: ("b", 0), 5: ("", 0)}
    got = {r.doc_id: (r.text, r.n_removed) for r in line_runs.remove_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("x", 3), 3: ("", 2), 4: (None, 0), None: ("b", 0), 5: ("", 0)}
    assert line_runs.remove_repeated_lines(nothing).count() == 0


def test_short_repeated_lines_go_and_empty_lines_stay(spark):
    rows = [(1, "a\nb", 0), (2, "new\n\nb\nolder", 0), (3, "b\n\n\na", 0), (4, "\n", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.text, r.n_removed) for r in line_runs.remove_repeated_lines(docs).collect()}
    assert got == {1: ("a\nb", 0), 2: ("new\n\nolder", 1), 3: ("\n", 2), 4: ("\n", 0)}
    assert {r.doc_id for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()} == {1, 2, 4}


def test_toxic_tokens_are_learned_and_found(spark):
    # Made-up insults; "grumf" and any word that begins with "zlork".
    rng = random.Random(1)
    plain = ["".join(rng.choices("abcdefg", k=5)) for _ in range(200)]
    def text(bad):
        ws = rng.choices(plain, k=30)
        for _ in range(3 * bad):
            ws[rng.randrange(30)] = rng.choice(["grumf", "zlork" + rng.choice(plain)])
        return " ".join(ws)
    labels = np.array([i % 2 for i in range(300)], float)
    model = toxicity.fit([text(int(y)) for y in labels], labels)
    rows = [(i, text(i % 2), 0) for i in range(100)] + [(100, None, 0), (101, "", 0), (102, "you Grumf! there", 0)]
    got = {r.doc_id: r for r in toxicity.score(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert sum(got[i].predicted == i % 2 for i in range(100)) >= 97
    assert got[100].predicted == got[101].predicted == 0
    assert [tuple(s) for s in got[102].spans] == [(4, 10)]


def test_late_toxic_words_are_learned(spark):
    # Made-up texts whose insult "grumf" stands only near the end.
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefg", k=5)) for _ in range(200)]
    text = lambda bad: " ".join([*rng.choices(plain, k=600), *(["grumf", rng.choice(plain)] * 3 if bad else [])])
    docs = spark.createDataFrame([(i, text(i % 2), 0) for i in range(200)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.fit_on(docs, labels)).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in got) >= 195


def test_marginals_equal_enumeration():
    model = toxicity.ToxicityModel(np.zeros(1), 0.0, (-1.0, 0.5, 1.5))
    e = np.array([0.3, -1.0, 2.0, 0.1])
    moves = np.array([[0, -1.0], [0.5, 1.5]])
    total, each = 0.0, np.zeros(4)
    for k in range(16):
        y = [k >> b & 1 for b in range(4)]
        weight = np.exp(sum(e[t] * y[t] for t in range(4)) + moves[0, y[0]] + sum(moves[y[t - 1], y[t]] for t in range(1, 4)))
        total, each = total + weight, each + weight * np.array(y)
    assert np.allclose(model.marginals(e, np.array([True, False, False, False]))[0], each / total)


def test_main_text():
    html = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a>menu</a></nav><div class="ad">Buy now &amp; save</div>
    <article><header><h1>A  &amp; B</h1></header><p>First <b>long</b>
    paragraph of the article.<br>Second line.<p>Short.</p></article><div id="comments">I liked it</div><footer>&copy; me</footer>"""
    assert html_text.main_text(html) == "A & B\n\nFirst long paragraph of the article. Second line.\n\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p><br></p>") == ""


def test_short_texts_inside_an_article_stay():
    long, short = "word" * 100, [f"cell {n:03}" for n in range(16)]
    table = "<table><tr>" + "".join(f"<td>{s}</td>" for s in short) + "</tr></table>"
    boxes = "".join(f"<section><div>{s}</div></section>" for s in short)
    for tag in ("article", "main"):
        for inner in (table, boxes):
            html = f"<body><{tag}><p>{long}</p>{inner}<p>{long}</p></{tag}><div>outside</div></body>"
            assert html_text.main_text(html).split("\n\n")[:18] == [long, *short, long]


def test_end_tags_may_be_left_out_of_dropped_elements():
    long = "word" * 100
    for dropped in ('<ul><li class="share">tweet<li>one</ul>', '<ul><li>one<li class="share">tweet</ul>', '<table><tr><td class="ad">buy<td>one</table>', '<div>one<span class="ad">buy</div>'):
        assert html_text.main_text(f"<article><p>{long}</p>{dropped}<p>{long}</article>") == f"{long}\n\none\n\n{long}"


def test_short_texts_stay_on_pages_without_an_article():
    long = "word" * 100
    inner = "".join(f"<div>{t}</div>" for t in (long, "No.", long, "Maybe.", "", long, "Yes.", "So.", "Well."))
    page = f"<body><div>{inner}</div><div>a</div><div>b</div></body>"
    assert html_text.main_text(page).split("\n\n") == [long, "No.", long, "Maybe.", long, "Yes.", "So.", "Well."]


def test_leaks_do_not_depend_on_the_number_of_passes(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, f"{prose(12)}? {prose(6)}.") for i in range(120)]
    # Some documents hold an item whole, some only most of its words.
    texts = [f"{prose(30)} {items[i][1] if i % 2 else ' '.join(w for w in items[i][1].split() if rng.random() < 0.9)} {prose(30)}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    once = sorted(tuple(r) for r in benchmark_leaks.find_leaks(docs, benchmark).collect())
    monkeypatch.setattr(benchmark_leaks, "INDEX_ITEMS", 25)
    assert np.allclose(once, sorted(tuple(r) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()), atol=1e-5)
    assert {(i, i) for i in range(1, 60, 2)} <= {r[:2] for r in once}


def test_benchmark_leaks(spark, docs, texts, nothing):
    item = "What colour is the quick brown fox that jumps over dogs? It is brown of course."
    rows = [(1, "before it. " + item + " after", 0), (2, "What colour is the quick brown fox that jumps over dogs?", 0), (3, None, 0), (4, item.upper(), 0)]
    items = spark.createDataFrame([(7, item), (8, ""), (9, None)], "item_id long, text string")
    got = benchmark_leaks.find_leaks(docs.union(spark.createDataFrame(rows, SCHEMA)).where("doc_id < 5"), items)
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(1, 7), (4, 7)]
    assert benchmark_leaks.find_leaks(nothing, items).count() == benchmark_leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_sketches_recover_the_difference(spark):
    lines = lambda *names: "\n".join(f"paragraph {n}" for n in names)
    texts = [(lines(*range(60)), lines(*range(5, 64))), ("", None), ("a", "b"), (lines(1, 2), lines(2, 1)), (lines(*range(9000)), lines(*range(4000, 9005))), ("", lines(*range(40)))]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "id long, a string, b string")
    rows = rows.select("id", sketches.digests(F.col("a")).alias("a"), sketches.digests(F.col("b")).alias("b"))
    found = sketches.compare(rows, "id", keep_digests=True).join(rows, "id").collect()
    assert len(found) == len(texts)
    for r in found:
        assert sorted(r.only_a) == sorted(set(r.a) - set(r.b)) and sorted(r.only_b) == sorted(set(r.b) - set(r.a))
    counts = {r.id: (r.only_a, r.only_b) for r in sketches.compare(rows, "id").collect()}
    assert counts == {0: (5, 4), 1: (0, 0), 2: (1, 1), 3: (0, 0), 4: (4000, 5), 5: (0, 40)}
    prints = {r.id: (r.a, r.b) for r in sketches.fingerprints(rows, "id", ["a", "b"]).collect()}
    assert [prints[i][0] == prints[i][1] for i in range(6)] == [False, True, False, True, False, False]
    assert sketches.compare(rows.limit(0), "id").count() == 0


def test_fingerprints_hold_what_peeling_needs(spark):
    texts = spark.createDataFrame([(1, "a\nb\nc"), (2, "a")], "id long, text string").select("id", sketches.digests(F.col("text")).alias("print"))
    whole = {r.id: r.print for r in sketches.fingerprints(texts, "id", ["print"]).collect()}
    cells = lambda text: {text[i : i + 2]: [int(x, 16) for x in (text[i + 2 : i + 10], text[i + 10 : i + 26], text[i + 26 : i + 42])] for i in range(0, len(text), 42)}
    more, less = cells(whole[1]), cells(whole[2])
    assert sum(n for n, _, _ in more.values()) == 9 and sum(n for n, _, _ in less.values()) == 3
    assert less.keys() <= more.keys()


def test_likeness(spark):
    row = spark.range(1).select(*[sketches.likeness(*map(F.lit, x)).alias(str(i)) for i, x in enumerate([(60, 59, 9), (0, 0, 0), (1, 1, 2), (2, 2, 0)])]).first()
    assert tuple(row) == (55 / 64, 1.0, 0.0, 1.0)


def test_licenses(spark, nothing):
    rows = [(1, "Under the MIT License. mit-license", 0), (2, "Licensed under CC BY-NC 4.0.", 0), (3, None, 0), (4, "the mit has a license", 0)]
    got = {r.doc_id: tuple(r)[1:7] for r in licenses.scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (6, 2, 2, 4, "mit", "mit"), 2: (7, 0, None, None, "", "cc-by-nc"), 3: (0, 0, None, None, "", ""), 4: (5, 0, None, None, "", "")}
    assert licenses.scan(nothing).count() == 0
