"""Find license phrases and notices in texts by diagonal voting.

Every two neighbouring words of a text are joined, as a hash, with the places
of the same two words in the templates.  A match votes for its diagonal: the
template's start in the text.  A phrase whose pairs all vote for one diagonal
stands there word for word.  For notices, neighbouring diagonals are merged into
one span, so a word more or less does not hide them.  The span is then verified
against the template: enough different pairs of the notice must be in it, and
all words that name the license.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payflow.llm.rows import text_or_empty

#: Phrases that must stand word for word, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Wordings of common licenses; most of a notice's words must stand together.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the creative commons attribution license": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under the gnu general public license": "gpl",
    "this work is dedicated to the public domain": "public-domain",
}
#: Words that tell licenses apart; a notice that has them is found only with them.
NAMES = {"mit", "apache", "creative", "commons", "attribution", "cc", "by", "nc", "sa", "mozilla",
         "gnu", "general", "domain"}
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_FOUND = 0.8  # share of a notice's word pairs
SHIFT = 2  # words between diagonals that are merged


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``pair, template, label, is_phrase, pairs, names, place``: a row for every two neighbouring template words.

    ``names`` are the places of the words that name the license.
    """
    rows = []
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        words = re.findall(WORD, text)
        rows += [(a, b, number, label, number < len(phrases), len(words) - 1,
                  [at for at, word in enumerate(words) if word in NAMES], place)
                 for place, (a, b) in enumerate(zip(words, words[1:], strict=False))]
    return (spark.createDataFrame(rows, "a string, b string, template int, label string, is_phrase boolean, "
                                        "pairs int, names array<int>, place int")
            .withColumn("pair", F.xxhash64("a", "b")).drop("a", "b"))


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """License phrases and notices of every document.

    One row per row of ``documents``, equal ids and rows included: ``doc_id,
    n_words, n_base`` (places of phrases), ``first_word, last_word`` (their
    smallest and largest start), ``base_labels, labels`` (sorted, joined by
    commas; empty if none) and ``score``, the largest share of a template's word
    pairs found, 0 without labels.  A NULL text counts as empty.  Only white
    space, punctuation and letter case are ignored.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    if any(len(re.findall(WORD, text)) < 2 for text in [*phrases, *notices]):
        raise ValueError("a template needs two words or more")
    templates = template_pairs(documents.sparkSession, phrases, notices)
    # lower() changes letters beyond A-Z too, but never into or out of the words above.
    words = F.regexp_extract_all(F.lower(text_or_empty("text")), F.lit(WORD), F.lit(0))
    texts = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words"))
    pairs = (texts.select("row", "doc_id", F.size("words").alias("n_words"),
                          F.posexplode_outer(F.arrays_zip(F.col("words").alias("a"),
                                                          F.expr("slice(words, 2, greatest(size(words), 1))").alias("b")))
                          .alias("word_no", "two"))
             .select("row", "doc_id", "n_words", "word_no", F.xxhash64("two.a", "two.b").alias("pair")))
    # A document's first pair stays without a match too, so that every document has a row.
    votes = (pairs.join(F.broadcast(templates), "pair", "left")  # the templates are a fixed, short list
             .filter(F.col("template").isNotNull() | (F.coalesce("word_no", F.lit(0)) == 0))
             .withColumn("start", F.col("word_no") - F.col("place"))
             .groupBy("row", "doc_id", "n_words", "template", "label", "is_phrase", "pairs", "names", "start")
             .agg(F.count(F.lit(1)).alias("votes"), F.collect_set("place").alias("places")))
    near = Window.partitionBy("row", "template").orderBy("start").rangeBetween(-SHIFT, SHIFT)
    exact = F.col("is_phrase") & (F.col("votes") == F.col("pairs"))
    # A pair found twice in a span counts once.
    span = F.array_distinct(F.flatten(F.collect_list("places").over(near)))
    named = F.forall("names", lambda at: F.array_contains("span", at) | F.array_contains("span", at - 1))
    found = (votes.withColumn("span", span).withColumn("exact", F.coalesce(exact, F.lit(False)))
             .withColumn("share", F.when(exact, 1.0).when(~F.col("is_phrase") & named, F.size("span") / F.col("pairs"))))
    verified = F.coalesce(F.col("share") >= MIN_FOUND, F.lit(False))

    def joined(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return found.groupBy("row", "doc_id", F.col("n_words").cast("long").alias("n_words")).agg(
        F.count(F.when(F.col("exact"), 1)).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).cast("long").alias("last_word"),
        joined(F.col("exact")).alias("base_labels"), joined(verified).alias("labels"),
        F.coalesce(F.max(F.when(verified, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")
