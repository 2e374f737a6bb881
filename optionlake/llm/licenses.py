"""Licences named or granted in texts, by a positional index of rare licence words.

Each licence has templates: wordings that name or grant it.  The index posts the
templates' words with the highest inverse document frequency in the corpus,
each with its position in the template.  A text's own occurrences of those words
are looked up; where several agree on where a template would begin, the
template's key phrase is verified there, word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that alone give a label wherever their words stand consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# label, wording, and the phrase of it that must stand in its place.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    ("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),
]

RARE_WORDS = 4  # words of each template that are posted
LEAST_SHARE = 0.5  # of a template's posted words that must agree on its place

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII, with A-Z as a-z."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, _SEPARATORS), lambda w: w != "")


def _stands_at(words: Column, phrase: str, at: Column) -> Column:
    """Whether a phrase's words stand at position ``at``, counted from 0."""
    here = F.lit(True)
    for k, w in enumerate(phrase.split()):
        here = here & F.coalesce(F.get(words, at + k) == w, F.lit(False))
    return here


def _places(words: Column, phrase: str) -> Column:
    first = F.transform(words, lambda w, i: F.when((w == phrase.split()[0]) & _stands_at(words, phrase, i), i))
    return F.when(F.array_contains(words, phrase.split()[0]) & F.array_contains(words, phrase.split()[-1]), F.filter(first, lambda i: i.isNotNull())).otherwise(F.array().cast("array<int>"))


def _agreement(label: str, wording: str, key: str, posts: list[tuple[str, int]]) -> Column:
    """How far a text's posted words agree on one place of a template where its key phrase stands.

    ``rare`` holds the text's posted words and their positions.  Each of them
    says where the template would begin.
    """
    offset = len(wording[: wording.index(key)].split())
    begins = F.flatten(F.transform("rare", lambda h: F.array_compact(F.array(*[F.when(h.word == w, h.at - i) for w, i in posts]))))
    verified = F.filter(F.array_distinct(begins), lambda s: _stands_at(F.col("words"), key, s + offset))
    shares = F.transform(verified, lambda s: F.size(F.filter(begins, lambda x: x == s)) / len(posts))
    share = F.coalesce(F.array_max(shares), F.lit(0.0))
    least = max(2, round(LEAST_SHARE * len(posts))) / len(posts)
    return F.struct(F.lit(label).alias("label"), share.alias("share"), F.lit(least).alias("least"))


def rare_postings(docs: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES) -> list[list[tuple[str, int]]]:
    """For each template its words that fewest documents have, with their positions.

    Document frequencies are counted over all of ``docs``; there are as many
    counts as template words.
    """
    vocabulary = sorted({w for _, wording, _ in templates for w in wording.split()})
    found = docs.select(F.explode(F.array_intersect(text_words(F.col("text")), F.lit(vocabulary))).alias("word"))
    df = dict(found.groupBy("word").count().collect())
    postings = []
    for _, wording, _ in templates:
        ws = wording.split()
        rare = sorted(dict.fromkeys(ws), key=lambda w: (df.get(w, 0), w))[:RARE_WORDS]
        postings.append([(w, i) for i, w in enumerate(ws) if w in rare])
    return postings


def scan(docs: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES) -> DataFrame:
    """Words, phrase places and licence labels of each document.

    Columns: doc_id, n_words, n_base (places of ``PHRASES``), first_word and
    last_word (smallest and largest of them), base_labels, labels (with those of
    the templates), score (the best agreement with a template or phrase, 0 to
    1).  A null text is empty and has no labels; repeated rows are kept.
    """
    postings = rare_postings(docs, templates)
    posted = sorted({w for p in postings for w, _ in p})
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_words(F.col("text")).alias("words"))
    hit = lambda w, i: F.when(w.isin(posted), F.struct(w.alias("word"), i.alias("at")))
    rows = rows.withColumn("rare", F.filter(F.transform("words", hit), lambda h: h.isNotNull()))

    scored = [_agreement(*template, posts) for template, posts in zip(templates, postings)]
    none = F.array().cast("array<struct<label: string, share: double, least: double>>")
    rows = rows.withColumn("granted", F.when(F.size("rare") > 1, F.filter(F.array(*scored), lambda t: t.share >= t.least)).otherwise(none))

    places = {label: _places(F.col("words"), phrase) for phrase, label in PHRASES.items()}
    rows = rows.withColumns({f"in_{label}": p for label, p in places.items()})
    base = F.array_compact(F.array(*[F.when(F.size(f"in_{label}") > 0, label) for label in places]))
    rows = rows.select("doc_id", F.size("words").cast("long").alias("n_words"), F.concat(*[f"in_{label}" for label in places]).alias("places"), base.alias("base"), "granted")
    labels = F.array_sort(F.array_union("base", F.transform("granted", lambda t: t.label)))
    return rows.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.greatest(F.when(F.size("base") > 0, 1.0).otherwise(0.0), F.coalesce(F.array_max(F.transform("granted", lambda t: t.share)), F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of every document."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet"))
