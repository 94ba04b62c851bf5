"""Made-up documents with odd rows, and the columns that the text operators read."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, line string"


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


def documents(spark, rows):
    """``rows`` of (doc_id, text, lang, source), with extra columns whose names clash with internal ones."""
    return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t), "extra", None) for i, t, lang, s in rows], SCHEMA)


def odd_documents(spark):
    long = prose(1, 30_000)
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", None), (None, "one two", "en", "b"),
            (4, "12 34 !!", None, "a"), (5, prose(2, 60), "en", "a"), (5, prose(2, 60), "en", "a"),
            (6, prose(2, 60) + " end", "en", "c"), (7, long, "en", "b"), (8, long + " tail", None, "c"), (None, None, None, None)]
    return documents(spark, rows)
