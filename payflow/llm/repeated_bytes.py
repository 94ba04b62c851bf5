"""Remove byte passages that repeat anywhere in a corpus, by ranking ever longer strings.

Ranking every position of a corpus moves many times its size.  Here only
anchors are ranked at first: of every 200 bytes, the 50-byte string with the
smallest hash.  Equal passages have equal anchors, so Spark sorts the anchors
and drops those that are unique.  The others are ranked again by a longer
string, all bytes for which they are the anchor; where it repeats, its bytes are
settled.  Only at the ends of repeats, where the anchor repeats but the longer
string does not, single positions are ranked: by the pair of ranks of their two
halves, at a distance of half the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from payflow.llm.rows import ROW_KEY, text_or_empty, with_row_key
from payflow.llm.shingles import mixed
from payflow.sources.scratch import Scratch

PIECE = 1 << 17  # bytes that are hashed at a time
BROADCAST_BYTES = 64 << 20
_BASE = 0xD6E8FEB86659FD93
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.full(PIECE + 1, base, np.uint64)) * np.uint64(pow(base, -1, 1 << 64))


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Hashes:
    """Hashes of any strings within a piece of at most ``PIECE`` bytes."""

    def __init__(self, data: bytes):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * _UP[:len(data)], out=self.sums[1:])

    def at(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[first]) * _DOWN[first])

    def every(self, length: int) -> np.ndarray:
        """Of the strings of this length, by their start."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:length + n] - self.sums[:n]) * _DOWN[:n])


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """``data, text, offset, end`` of parts of texts: joined bytes, and for each part its text, where it
    starts there, and where it ends in the data.  Parts of a long text overlap by ``length - 1``."""
    parts, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - length + 1), PIECE // 2):
            part = text[offset:offset + PIECE // 2 + length - 1]
            if size + len(part) > PIECE:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((part, number, offset))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[bytes, int, int]]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    data, texts, offsets = zip(*parts, strict=True)
    return b"".join(data), np.array(texts), np.array(offsets), np.cumsum(list(map(len, data)))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - width + span], values[width - span:]) if width > span else values


def _anchors(length: int):
    """``anchor, block, __row_key, first, last``: the starts ``first`` to ``last`` have this anchor."""
    short = length // 4
    mask = np.uint64(PIECE * 2 - 1)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch[ROW_KEY].to_numpy()
            texts = [(text or "").encode("utf-8", "surrogatepass") for text in batch["text"]]
            for data, text, offset, end in _pieces(texts, length):
                if len(data) < length:
                    continue
                hashes = Hashes(data)
                ranks = hashes.every(short)
                place = (_least(ranks & ~mask | np.arange(len(ranks), dtype=np.uint64), length - short + 1) & mask).astype(np.int64)
                part = np.searchsorted(end, np.arange(len(place)), "right")
                inside = np.flatnonzero(np.arange(len(place)) + length <= end[part])
                if not len(inside):
                    continue
                new = np.flatnonzero((np.diff(place[inside], prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
                first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
                start = end - np.diff(end, prepend=0)  # of each part in the data
                shift = (offset - start)[part[first]]
                yield pd.DataFrame({"anchor": ranks[place[first]].view(np.int64),
                                    "block": hashes.at(first, last + length).view(np.int64),
                                    ROW_KEY: keys[text[part[first]]], "first": first + shift, "last": last + shift})

    return read


def _position_ranks(length: int):
    """``rank, __row_key, start``: positions of a document, each by the pair of its halves' ranks."""
    half = length // 2

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, places in zip(batch[ROW_KEY], batch["text"], batch["places"], strict=True):
                data = text.encode("utf-8", "surrogatepass")
                ranks, starts = [], []
                for place in places:
                    own = Hashes(data[place["first"]:place["last"] + length]).every(half)
                    ranks.append(mixed(own[:len(own) - half] * np.uint64(3) + own[half:]))
                    starts.append(np.arange(place["first"], place["last"] + 1))
                yield pd.DataFrame({"rank": np.concatenate(ranks).view(np.int64), ROW_KEY: key, "start": np.concatenate(starts)})

    return read


def _merged(length: int):
    """``__row_key, spans``: ranges of starts as ranges of bytes, overlapping and touching ones in one."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, firsts, lasts in zip(batch[ROW_KEY], batch["firsts"], batch["lasts"], strict=True):
                order = np.argsort(firsts, kind="stable")
                first, end = firsts[order], np.maximum.accumulate(lasts[order] + length)
                new = np.flatnonzero(np.append(True, first[1:] > end[:-1]))
                rows.append((key, [{"start": int(x), "end": int(y)} for x, y in zip(first[new], end[np.append(new[1:] - 1, len(end) - 1)], strict=True)]))
            yield pd.DataFrame(rows, columns=[ROW_KEY, "spans"])

    return read


@F.pandas_udf(BinaryType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The bytes of a text outside its spans."""
    kept = []
    for text, own in zip(texts, spans, strict=True):
        data, at, parts = text.encode("utf-8", "surrogatepass"), 0, []
        for span in own:
            parts.append(data[at:span["start"]])
            at = span["end"]
        kept.append(b"".join([*parts, data[at:]]))
    return pd.Series(kept, dtype=object)


def _sent_along(rows: DataFrame, row_bytes: int) -> DataFrame:
    """``rows`` to be broadcast if they are few enough; else they are joined by a shuffle."""
    return F.broadcast(rows) if rows.count() * row_bytes <= BROADCAST_BYTES else rows


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """``__row_key, spans`` for the rows of ``texts`` (``__row_key, text``) with a repeated passage.

    ``spans`` are the byte ranges covered by strings of ``length`` bytes that
    also start elsewhere, in the same text or another, in ascending order.
    ``length`` is a multiple of four.
    """
    scratch = Scratch(texts.sparkSession, "repeated-bytes")
    anchor, block = Window.partitionBy("anchor"), Window.partitionBy("anchor", "block")
    anchors = texts.mapInPandas(_anchors(length), f"anchor long, block long, {ROW_KEY} long, first int, last int")
    ranked = scratch.save(
        anchors.withColumn("anchors", F.count(F.lit(1)).over(anchor)).filter("anchors > 1")
        .withColumn("blocks", F.count(F.lit(1)).over(block)).withColumn("fewest", F.min("blocks").over(anchor)))
    # Where some block is unique, its positions are held against one copy of every other block.
    unsettled = ranked.filter("fewest = 1").groupBy("anchor", "block").agg(
        F.min(F.struct(ROW_KEY, "first", "last")).alias("place"))
    places = scratch.save(unsettled.select("place.*").groupBy(ROW_KEY).agg(F.collect_list(F.struct("first", "last")).alias("places")))
    positions = (texts.join(_sent_along(places, 200), ROW_KEY).select(ROW_KEY, "text", "places")
                 .mapInPandas(_position_ranks(length), f"rank long, {ROW_KEY} long, start int"))
    again = positions.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("rank"))).filter("times > 1")
    starts = (ranked.filter("blocks > 1").select(ROW_KEY, "first", "last")
              .union(again.select(ROW_KEY, "start", "start")))
    return scratch.save(starts.groupBy(ROW_KEY).agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
                        .mapInPandas(_merged(length), f"{ROW_KEY} long, spans array<struct<start:int,end:int>>"))


def remove_repeated_passages(documents: DataFrame, length: int = 200) -> DataFrame:
    """Every document without the bytes that a repeated string of ``length`` bytes covers.

    One row per row of ``documents``: ``doc_id, n_bytes, spans`` (what was
    removed) and ``kept``, the remaining bytes, which can start or end within a
    character.  All copies of a passage go, also those in one text and in equal
    rows.  A NULL text is empty.
    """
    texts = with_row_key(documents.select("doc_id", "text")).withColumn("text", text_or_empty("text"))
    spans = repeated_spans(texts.select(ROW_KEY, "text"), length)
    cut = texts.join(_sent_along(spans, 200), ROW_KEY).withColumn("kept", _without("text", "spans"))
    whole = (texts.join(_sent_along(spans.select(ROW_KEY), 50), ROW_KEY, "left_anti")
             .withColumn("spans", F.array().cast(spans.schema["spans"].dataType)).withColumn("kept", F.col("text").cast("binary")))
    columns = ["doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "spans", "kept"]
    return cut.select(*columns).union(whole.select(*columns))
