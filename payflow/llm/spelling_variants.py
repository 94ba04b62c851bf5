"""Group spelling variants of words by range searches in k-d trees over letter counts.

One inserted, deleted or replaced letter changes the letter counts of a word by
two at most: one count up, one count down.  Words of equal length lie in a k-d
tree over their counts.  A search for the near words of a word visits only the
boxes that one such step reaches, and compares letter by letter what is there.

One tree per length, fitted to a sample of the words, deals all words to tasks:
each to its own leaf, and as a visitor to the few leaves that can hold a near
word.  Within a leaf a second, finer tree finds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.llm.rows import text_or_empty
from payflow.sources.scratch import Scratch

WORD = r"[A-Za-zÀ-ÿ]+"
COUNTS = 32  # letters whose code points are equal modulo 32 are counted together
SAMPLE_WORDS = 100_000  # that the trees are fitted to
LEAF_WORDS = 10_000  # in a task's leaf, about
BUCKET_WORDS = 48  # in a leaf of the finer tree
COMPARED = 1 << 21  # pairs at a time

#: An inner node is (letter, largest count of the left side, left, right), a leaf the rows it was built from.
Node = tuple | np.ndarray


def letters(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each of ``COUNTS`` classes of letters occurs in a row of ``codes``."""
    cells = np.arange(len(codes))[:, None] * COUNTS + codes % COUNTS
    return np.bincount(cells.ravel(), minlength=len(codes) * COUNTS).reshape(-1, COUNTS)


def grow(counts: np.ndarray, rows: np.ndarray, most: int) -> Node:
    """A k-d tree whose leaves hold at most ``most`` rows, but for rows with equal counts."""
    if len(rows) <= most:
        return rows
    own = counts[rows]
    middle = np.sort(own, axis=0)[(len(rows) - 1) // 2]
    left = (own <= middle).sum(axis=0)
    lower = (own < middle).sum(axis=0)  # a cut below the median may be the more even one
    uneven, uneven_lower = np.abs(2 * left - len(rows)), np.abs(2 * lower - len(rows))
    letter = int(np.minimum(uneven, uneven_lower).argmin())
    cut = int(middle[letter]) - int(uneven_lower[letter] < uneven[letter])
    smaller = own[:, letter] <= cut
    if smaller.all() or not smaller.any():
        return rows
    return letter, cut, grow(counts, rows[smaller], most), grow(counts, rows[~smaller], most)


def reached(node: Node, counts: np.ndarray, may_fall: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each leaf, the rows of ``counts`` that reach its box by one count up and, if allowed, one down, and which lie in it."""
    none = np.full(len(counts), -1)

    def visit(node: Node, rows: np.ndarray, up: np.ndarray, down: np.ndarray) -> Iterator[tuple]:
        if not len(rows):
            return
        if isinstance(node, np.ndarray):
            yield node, rows, (up < 0) & (down < 0)
            return
        letter, cut, left, right = node
        count = counts[rows, letter] + (up == letter) - (down == letter)
        small = count <= cut
        rise = (count == cut) & (up < 0)
        fall = (count == cut + 1) & (down < 0) & may_fall
        for side, stay, step in ((left, small, fall), (right, ~small, rise)):
            moved = np.full(int(step.sum()), letter)
            yield from visit(side, np.concatenate([rows[stay], rows[step]]),
                             np.concatenate([up[stay], up[step] if side is left else moved]),
                             np.concatenate([down[stay], moved if side is left else down[step]]))

    yield from visit(node, np.arange(len(counts)), none, none)


def _marks(counts: np.ndarray) -> np.ndarray:
    """64 bits: which letters occur once and twice.  One edit changes two of them at most."""
    bits = np.concatenate([counts > 0, counts > 1], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def _one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether each row of ``shorter`` becomes that of ``longer`` by one replaced or, if longer, inserted letter."""
    length, more = shorter.shape[1], longer.shape[1] - shorter.shape[1]
    front = np.logical_and.accumulate(shorter == longer[:, :length], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((shorter == longer[:, more:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= length if more else (front + back == length - 1)


def near_pairs(words: list[str], visitors: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of each visitor and word that are one edit apart; words have one length, visitors it or one letter less."""
    if not words or not visitors:
        return np.zeros(0, int), np.zeros(0, int)
    codes, length = letters(words, len(words[0])), len(visitors[0])
    own = letters(visitors, length)
    counts, visiting = letter_counts(codes), letter_counts(own)
    marks, visiting_marks = _marks(counts), _marks(visiting)
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for bucket, guests, _ in reached(grow(counts, np.arange(len(words)), BUCKET_WORDS), visiting, length == len(words[0])):
        step = max(1, COMPARED // len(bucket))
        for part in (guests[at:at + step] for at in range(0, len(guests), step)):
            a, b = np.nonzero(np.bitwise_count(visiting_marks[part][:, None] ^ marks[bucket][None, :]) <= 2)
            a, b = part[a], bucket[b]
            near = _one_edit(own[a], codes[b])
            found.append((a[near], b[near]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _dealt(trees: dict[int, Node]):
    """``word, n, length, leaf, home`` for each leaf of a tree that a word lies in (its home) or visits."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(letters(own["word"].tolist(), length))
                for tree in (length, length + 1):
                    for leaf, rows, inside in reached(trees.get(tree, np.zeros(1, int)), counts, tree == length):
                        yield own.iloc[rows].assign(length=tree, leaf=leaf[0], home=inside & (tree == length))

    return deal


def _near_in_leaf(rows: pd.DataFrame) -> pd.DataFrame:
    """``word, near, near_n`` for the words at home in a leaf and its visitors."""
    words, length = rows[rows["home"]], rows["length"].iloc[0]
    found = [pd.DataFrame({"word": [], "near": [], "near_n": []}).astype({"near_n": int})]
    for visitors in (rows[rows["word"].str.len() == length], rows[rows["word"].str.len() < length]):
        a, b = near_pairs(words["word"].tolist(), visitors["word"].tolist())
        guests, hosts = visitors.iloc[a], words.iloc[b]
        found.append(pd.DataFrame({"word": guests["word"].to_numpy(), "near": hosts["word"].to_numpy(), "near_n": hosts["n"].to_numpy()}))
        if len(a) and len(guests["word"].iloc[0]) < length:  # a longer word never visits a shorter one
            found.append(pd.DataFrame({"word": hosts["word"].to_numpy(), "near": guests["word"].to_numpy(), "near_n": guests["n"].to_numpy()}))
    return pd.concat(found, ignore_index=True)


def word_uses(documents: DataFrame, min_length: int = 6, min_uses: int = 5) -> DataFrame:
    """``word, n``: the words of all texts, A-Z in lower case, that are long and frequent enough."""
    runs = F.filter(F.regexp_extract_all(text_or_empty("text"), F.lit(WORD), F.lit(0)), lambda word: F.length(word) >= min_length)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (documents.select(F.explode(runs).alias("run")).groupBy("run").count()
            .groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.sum("count").alias("n")).filter(F.col("n") >= min_uses))


def spelling_variants(documents: DataFrame, min_length: int = 6, min_uses: int = 5, ratio: int = 5) -> DataFrame:
    """What each word of the texts is probably a misspelling of.

    One row per different word: ``word, form, root, n, n_near, form_n``.  Two
    words are near if one letter inserted, deleted or replaced tells them apart.
    ``form`` is the most frequent near word (ties: the first by code point) if it
    has at least ``ratio`` times the word's uses, else NULL; ``root`` is where
    following forms ends.  Texts that are NULL or without words add nothing.
    Only words with the same counts of letters cannot be dealt over several tasks.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "spelling")
    words = scratch.save(word_uses(documents, min_length, min_uses))
    total, largest = words.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    drawn = F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < SAMPLE_WORDS
    sample = pd.Series([row.word for row in words.filter(drawn).select("word").collect()], dtype=str)
    most = max(1, LEAF_WORDS * len(sample) // max(total, 1))
    trees = {int(length): grow(letter_counts(letters(own.tolist(), length)), np.arange(len(own)), most)
             for length, own in sample.groupby(sample.str.len())}

    dealt = words.mapInPandas(_dealt(trees), "word string, n long, length int, leaf long, home boolean")
    pairs = dealt.groupBy("length", "leaf").applyInPandas(_near_in_leaf, "word string, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("uses"), "near"))
    near = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.uses") >= ratio * F.col("n")
    found = scratch.save(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.uses")).alias("form_n")))

    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    steps = log(max(largest / min_uses, 1), ratio) + 1e-9  # each form has ratio times the uses of the one before
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = scratch.save(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
