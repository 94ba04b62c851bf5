"""Pack tokenized documents into sequences of equal length by cutting-stock column generation.

Documents are cut at multiples of the sequence length; the ends are packed.
Their lengths, in steps of 16 tokens, form a histogram of bounded size.  A
linear program chooses how often to use each pattern of lengths; a knapsack
dynamic program over the program's prices proposes the next pattern until none
improves it.  The rounded patterns are slots.  Spark draws which ends of a length
go to which pattern, and hands them out in the order of the documents.  All
patterns are used evenly from the first sequence to the last, so the sequences
follow that order too.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payflow.llm.rows import from_files
from payflow.operators.running import running_total
from payflow.sources.scratch import Scratch

STEP = 16  # tokens between length classes
CACHE = 150_000  # words whose ids a worker keeps, about
TEXTS = 500  # that are tokenized at a time
GOLDEN = (5 ** 0.5 - 1) / 2

PIECES = "doc_id long, place long, start long, length long, ids_crc32 long, doc_tokens long"


#: Bytes that byte-level vocabularies write as the character of the same number; the others follow from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _SHOWN} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)}.difference(_SHOWN)))}
LONG_WORD = 200  # bytes; longer words take the time of their square in the fast encoder
#: Lower-case letters (a-z, \u00df-\u00ff, \u0430-\u045f in UTF-8), which no normalization changes, then ASCII punctuation.
PLAIN_WORD = re.compile(rb"^((?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf]|\xd0[\xb0-\xbf]|\xd1[\x80-\x9f])++)([!-/:-@\[-`{-~]*+)$", re.M)


class AmbiguousMerges(ValueError):
    """A vocabulary that makes a token from more than one pair."""


class LetterWords:
    """Token ids of normalized words of letters, many times faster than the tokenizer itself.

    A word's end, ``</w>`` in the vocabulary, is the blank after the word.  The
    encoder merges by what a pair becomes, not by the pair.  That is the same
    for merges learned one after another, which make each token from one pair.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        tokens = [*_BYTE_OF, *(c + "</w>" for c in _BYTE_OF), *merges]  # in the order in which they merge
        if len(set(tokens)) < len(tokens):
            raise AmbiguousMerges(path)
        ranks = {bytes(_BYTE_OF[c] for c in t.removesuffix("</w>")) + b" " * t.endswith("</w>"): n for n, t in enumerate(tokens)}
        self.encoding = tiktoken.Encoding("letters", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.id_of = np.array([model["vocab"][t] for t in tokens], np.uint32)
        self.ends_word = np.array([t.endswith("</w>") for t in tokens])

    def ids(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids as unsigned 32-bit numbers."""
        ranks = self.encoding.encode_to_numpy(b" ".join([*words, b""]).decode(), disallowed_special=())
        ends = (4 * (np.flatnonzero(self.ends_word[ranks]) + 1)).tolist()
        data = self.id_of[ranks].tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends, strict=False)]


class WordIds:
    """Token ids of whole texts, word by word, for tokenizers that never join words across white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
        self.tokenizer = Tokenizer.from_file(path)
        try:
            self.letters = LetterWords(path)
        except AmbiguousMerges:  # then the tokenizer does all words itself
            self.letters = None
        self.known: dict[bytes, bytes] = {}

    def _tokenize(self, words: set[bytes]) -> None:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(words, found, strict=True))

    def _learn(self, new: set[bytes]) -> None:
        if self.letters:  # letters and the punctuation after them are tokenized apart
            parts = [(word, end) for word, end in PLAIN_WORD.findall(b"\n".join(new)) if len(word) <= LONG_WORD]
            letters = list({word for word, _ in parts}.difference(self.known))
            self.known.update(zip(letters, self.letters.ids(letters), strict=True))
            self._tokenize({end for _, end in parts if end}.difference(self.known))
            self.known.update([(word + end, self.known[word] + self.known[end]) for word, end in parts if end])
        self._tokenize(new.difference(self.known))

    def ids(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as unsigned 32-bit numbers in the machine's order."""
        # The tokenizer lower-cases anyway; Python treats a capital sigma differently at a word's end.
        words = [(text if "\u03a3" in text else text.lower()).encode("utf-8", "replace").split() for text in texts]
        if len(self.known) > CACHE:
            self.known = dict(islice(self.known.items(), CACHE // 4))  # frequent words came first
        self._learn(set().union(*words).difference(self.known))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]


@functools.cache
def _word_ids(path: str) -> WordIds:
    """One for each Python worker, which keeps it from task to task."""
    return WordIds(path)


def stored_place() -> Column:
    """Where a row stands in its stored table: by the number that Spark gives its file, then within the file."""
    file = F.regexp_extract("_metadata.file_path", r"part-(\d+)[^/]*$", 1).try_cast("long")
    return F.shiftleft(F.coalesce(file, F.lit(0).cast("long")), 40) + F.col("_metadata.row_index")


def tokenized_pieces(documents: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Every document's ids and the end id, cut into pieces of at most ``length`` tokens."""
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _word_ids(tokenizer)
        for batch in batches:
            rows = []
            for at in range(0, len(batch), TEXTS):
                part = batch.iloc[at:at + TEXTS]
                for doc_id, place, ids in zip(part["doc_id"], part["place"], words.ids([text or "" for text in part["text"]]), strict=True):
                    ids += end
                    for start in range(0, len(ids), 4 * length):
                        piece = ids[start:start + 4 * length]
                        rows.append((doc_id, place, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pd.DataFrame(rows, columns=["doc_id", "place", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc_id": "Int64"})

    return from_files(documents).select("doc_id", "text", stored_place().alias("place")).mapInPandas(cut, PIECES)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable choice of sizes, repeats allowed, that fits the capacity."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fits = int(np.searchsorted(sizes, room, "right"))
        if fits:
            worth = value[room - sizes[:fits]] + prices[:fits]
            best = int(worth.argmax())
            if worth[best] > value[room]:
                value[room], choice[room] = worth[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return value[capacity], pattern


def cutting_patterns(demand: dict[int, int], capacity: int, max_columns: int = 5000) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{size: items}`` and how often to use each, for exactly the demanded items.

    The linear program is solved by the revised simplex method with generated
    columns.  Its solution is rounded down; what is left, less than one pattern
    per size, is packed largest first.  ``max_columns`` bounds the steps; an
    earlier stop only costs padding.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0))
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes.tolist()], float)
    basis = np.diag((capacity // sizes).astype(float))  # one pattern in each column
    inverse, used = np.linalg.inv(basis), wanted / (capacity // sizes)
    for step in range(max_columns):
        value, pattern = _best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + 1e-7:
            break
        change = inverse @ pattern
        ratio = np.full(len(used), np.inf)
        np.divide(used, change, out=ratio, where=change > 1e-9)
        leaves = int(ratio.argmin())
        basis[:, leaves] = pattern
        if step % 100 == 99:
            inverse = np.linalg.inv(basis)
        else:
            row = inverse[leaves] / change[leaves]
            inverse -= np.outer(change, row)
            inverse[leaves] = row
        used = np.maximum(inverse @ wanted, 0)
    left, plan = wanted.astype(int), []
    for column, times in zip(basis.T.round().astype(int), np.floor(used + 1e-6).astype(int), strict=True):
        times = min([int(times), *(left[column > 0] // column[column > 0]).tolist()])
        if times > 0:
            left = left - times * column
            plan.append(({int(s): int(n) for s, n in zip(sizes, column, strict=True) if n}, times))
    rest: Counter[tuple[tuple[int, int], ...]] = Counter()
    while left.any():
        room, last = capacity, {}
        for k in range(len(sizes) - 1, -1, -1):
            if n := min(int(left[k]), room // int(sizes[k])):
                last[int(sizes[k])] = n
                left[k] -= n
                room -= n * int(sizes[k])
        rest[tuple(last.items())] += 1
    return plan + [(dict(items), times) for items, times in rest.items()]


def pack(documents: DataFrame, tokenizer: str, end_id: int = 2, length: int = 4096) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.  Every row of ``documents`` is a document of its own,
    also with a repeated or NULL id; a NULL text is only its end id.  ``length``
    is a multiple of 16.  Sequences follow the order in which ``documents`` are
    stored, as closely as the number of documents of each length allows.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "packing")
    pieces = scratch.save(tokenized_pieces(documents, tokenizer, end_id, length)
                          .withColumn("steps", F.ceil(F.col("length") / STEP).cast("int")))
    demand = {r.steps: r["count"] for r in pieces.groupBy("steps").count().collect()}
    slots, served = [], Counter()
    for number, (pattern, times) in enumerate(cutting_patterns(demand, length // STEP)):
        slot = 0
        for steps, items in pattern.items():
            slots.append((steps, served[steps], served[steps] + items * times, items, slot, number, times, number * GOLDEN % 1))
            served[steps] += items * times
            slot += items
    slots = spark.createDataFrame(slots, "steps int, first long, end long, items int, slot int, pattern int, times long, shift double")
    lots = pieces.withColumn("lot", F.xxhash64("place", "start")).withColumn("part", F.shiftright("lot", 54))
    drawn = scratch.save(running_total(lots, ["steps"], "part", ["lot", "place", "start"], F.lit(1), "rank")
                         .join(F.broadcast(slots), "steps").filter("rank >= first and rank < end")  # at most a pattern per length class
                         .withColumn("part", F.shiftright("place", 13)))
    # A pattern's n-th use takes its n-th pieces and stands that far into all sequences.
    placed = scratch.save(running_total(drawn, ["steps", "pattern"], "part", ["place", "start"], F.lit(1), "turn")
                          .withColumn("use", F.expr("turn div items")).withColumn("slot", F.expr("slot + turn % items"))
                          .withColumn("position", (F.col("use") + F.col("shift")) / F.col("times"))
                          .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "pattern", "use", "slot", "position"))
    sequences = placed.filter("slot = 0").select("pattern", "use", "position", F.floor(F.col("position") * 4096).alias("part"))
    sequences = running_total(sequences, [], "part", ["position", "pattern"], F.lit(1), "sequence_id")
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.join(sequences.select("pattern", "use", F.col("sequence_id").cast("long")), ["pattern", "use"])
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                    F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")))
