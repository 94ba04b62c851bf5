"""Language identification in two steps: the language family, then the language within it.

A multinomial logistic regression tells families apart.  Inside a family,
one linear support vector machine per pair of languages votes, which separates
closely related languages better than one model for all.  Features are the
relative frequencies of hashed three-byte sequences of the lower-cased text.
With such frequencies, a linear model's value is the mean weight over the
text's sequences, so whole texts of any length are scored from lookup tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.sources.scratch import Scratch

#: Families of common language codes; any other language is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sr": "slavic",
    "fi": "uralic", "hu": "uralic", "et": "uralic", "tr": "turkic", "az": "turkic",
    "hi": "indic", "bn": "indic", "ur": "indic", "ar": "semitic", "he": "semitic",
}
UNDETERMINED = "und"
BUCKETS = 1 << 14
PIECE = 1 << 20  # bytes of a text that are scored at a time

_LETTER = regex.compile(r"\p{L}")
#: Six bits for each byte: a-z, the bytes of other scripts, and 0 for all else.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[ord("a"):ord("z") + 1] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % 37
#: Bucket of each three symbols; three blanks are bucket 0, which carries no weight.
_BUCKET = (1 + (np.arange(1 << 18, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40))
           % np.uint64(BUCKETS - 1)).astype(np.int32)
_BUCKET[0] = 0


def sequences(text: str) -> Iterator[np.ndarray]:
    """The buckets of all three-byte sequences of a text, a bounded piece at a time."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b" ", np.uint8)
    for start in range(0, len(data) - 2, PIECE):
        s = _SYMBOL[data[start:start + PIECE + 2]]
        yield _BUCKET[s[:-2] << 12 | s[1:-1] << 6 | s[2:]]


def _frequencies(text: str) -> SparseVector:
    counts = np.zeros(BUCKETS)
    for found in sequences(text):
        counts += np.bincount(found, minlength=BUCKETS)
    counts[0] = 0
    used = np.flatnonzero(counts)
    return SparseVector(BUCKETS, used, counts[used] / max(1.0, counts.sum()))


@dataclass(frozen=True)
class LanguageModel:
    """Weights per bucket: one column per family, then one per pair of related languages."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    intercepts: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is (0 to 1); ``und`` without text or letters."""
        if not self.families or text is None or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        total, n = np.zeros(self.weights.shape[1]), 0
        for found in sequences(text):
            counts = np.bincount(found, minlength=BUCKETS)
            n += len(found) - int(counts[0])
            total += counts @ self.weights
        values = total / max(1, n) + self.intercepts
        chances = np.exp(values[:len(self.families)] - values[:len(self.families)].max())
        best = int(chances.argmax())
        votes = dict.fromkeys(self.families[best], 0.0)
        sure = dict.fromkeys(self.families[best], 1.0)
        for (a, b), margin in zip(self.pairs, values[len(self.families):], strict=True):
            if a in votes:
                votes[a if margin > 0 else b] += 1 + min(abs(margin), 1e3) * 1e-6  # a tie goes to the wider margins
                chance = 1 / (1 + np.exp(-np.clip(2 * margin, -50, 50)))
                sure[a], sure[b] = min(sure[a], chance), min(sure[b], 1 - chance)
        lang = max(votes, key=votes.get)
        return lang, float(chances[best] / chances.sum() * sure[lang])


def training_sample(rows: DataFrame, sizes: DataFrame, languages: int, train_rows: int) -> DataFrame:
    """``lang, features`` of at most ``train_rows`` rows, chosen by a hash of the text in equal shares of the languages.

    ``sizes`` has the number of rows, ``n``, of each ``lang``.
    """
    vector = F.udf(_frequencies, VectorUDT())
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) * F.col("n")
    return (rows.join(F.broadcast(sizes), "lang").withColumn("draw", draw).filter(F.col("draw") < train_rows / languages)
            .select("lang", vector("text").alias("features"), "draw", F.sha1("text").alias("text"))
            .sort("draw", "text", "lang").limit(train_rows).select("lang", "features"))


def train(labelled: DataFrame, train_rows: int = 6000, max_iter: int = 25) -> LanguageModel:
    """Fit the model on ``text`` and ``lang`` of at most ``train_rows`` labelled rows.

    The bound is shared evenly by the languages; which rows are taken depends on
    a hash of the text alone.  Rows without text, letters or language are left
    out.  Without any labelled row, every prediction is ``und``.
    """
    rows = labelled.select("text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    languages = [r.lang for r in sizes.sort("lang").collect()]
    if not languages:
        return LanguageModel([], [], np.zeros((BUCKETS, 0)), np.zeros(0))
    sample = Scratch(labelled.sparkSession, "language-sample").save(training_sample(rows, sizes, len(languages), train_rows))
    by_family: dict[str, list[str]] = {}
    for lang in languages:
        by_family.setdefault(FAMILIES.get(lang, lang), []).append(lang)
    families = list(by_family.values())

    def place(groups: list[list[str]]) -> Column:
        return F.coalesce(*(F.when(F.col("lang").isin(g), float(k)) for k, g in enumerate(groups)))

    columns, intercepts, pairs = [], [], []
    if len(families) == 1:
        columns, intercepts = [np.zeros(BUCKETS)], [0.0]
    else:
        fitted = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=max_iter).fit(
            sample.withColumn("label", place(families)))
        matrix = fitted.coefficientMatrix.toArray()
        columns += list(matrix)
        intercepts += list(fitted.interceptVector.toArray())
    for a, b in (pair for group in families for pair in combinations(group, 2)):
        fitted = LinearSVC(regParam=1e-3, maxIter=max_iter).fit(
            sample.filter(F.col("lang").isin(a, b)).withColumn("label", place([[b], [a]])))
        pairs.append((a, b))
        columns.append(fitted.coefficients.toArray())
        intercepts.append(fitted.intercept)
    weights = np.stack(columns, axis=1)
    weights[0] = 0
    return LanguageModel(families, pairs, weights, np.array(intercepts))


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct ``lang, score`` for a text column."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fold of documents that no model learns from; false for a NULL id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def language_predictions(documents: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside the held-out fold, then predict every document.

    One row per row of ``documents``: ``doc_id, held_out, lang_pred, score``.
    Texts that are NULL or have no letter get ``und`` and score 0.  Documents
    without an id are predicted but never learned from.
    """
    model = train(documents.filter(F.col("doc_id").isNotNull() & ~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"),
                             predicted_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose language can be told; a NULL ``lang`` gets the predicted one.

    A document goes only if it has no text or no letter in it.  Where no
    document has a ``lang`` to learn from, a missing one stays NULL.
    """
    model = train(documents.filter(F.col("doc_id").isNotNull() & ~held_out()))
    documents = documents.filter(F.col("text").rlike(r"\p{L}"))
    if not model.families:
        return documents
    found = F.nullif(predicted_language(model, F.col("text"))["lang"], F.lit(UNDETERMINED))
    return documents.withColumn("lang", F.coalesce("lang", found))
