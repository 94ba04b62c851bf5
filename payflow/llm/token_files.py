"""Token ids of documents as Parquet files that can be read in part.

Documents lie in the order of their ids, each with its ids as one list.  Token
ids are dictionary-encoded, which packs a vocabulary of 50,000 into two bytes an
id; numbers that count upwards are delta-encoded.  Row groups and pages are kept
small and have an index, so a reader fetches only the pages of the documents it
filters for, and never touches tokens when it only asks for counts.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TEXTS = 500  # that are tokenized at a time
SCHEMA = "doc_id long, start_in_file long, n_tokens long, tokens array<int>"
#: Bytes that byte-level vocabularies write as the character of the same number; the others follow from 256 on.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in SHOWN} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)}.difference(SHOWN)))}
#: How byte-level tokenizers cut a text before they look for tokens.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_SPACE = re.compile(r"\s{5000}")
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where there is no dictionary
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "500",
}


class Encoder:
    """Token ids of whole texts for a byte-level tokenizer.

    A faster library reads the same vocabulary and gives the same ids; only long
    runs of white space, which it cannot take, go to the tokenizer itself.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(BYTE_OF.__getitem__, token)): number for token, number in vocabulary.items()}
        self.fast = tiktoken.Encoding("texts", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


@functools.cache
def _encoder(path: str) -> Encoder:
    """One for each Python worker, which keeps it from task to task."""
    return Encoder(path)


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Tokenize every document, add ``end_id`` and write the ids under the new folder ``path``.

    A NULL text is only its end id.  Documents lie in ascending order of
    ``doc_id``, NULL first, those with equal ids in that of their text's hash.
    """
    end = np.array([end_id], np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = _encoder(tokenizer), 0
        for batch in (part.slice(at, TEXTS) for part in batches for at in range(0, part.num_rows, TEXTS)):
            tokens = [np.concatenate([encoder.ids(text or ""), end]) for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, tokens)])
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(tokens).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(start + ends[:-1]), pa.array(np.diff(ends)), lists],
                                             ["doc_id", "start_in_file", "n_tokens", "tokens"])
            start += int(ends[-1])

    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, SCHEMA).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of every document; ``start`` counts the ids of all documents before it.

    Columns that are not selected are not read, and a filter on ``doc_id`` reads only the pages it needs.
    """
    rows = spark.read.schema(SCHEMA).parquet(path).select("*", F.col("_metadata.file_path").alias("file"))
    first = F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first")
    earlier = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = (rows.groupBy("file").agg(first, F.sum("n_tokens").alias("in_file"))
             .select("file", F.coalesce(F.sum("in_file").over(earlier), F.lit(0)).alias("before")))
    return (rows.join(F.broadcast(files), "file")  # as many rows as files, which every scan lists on the driver anyway
            .select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "tokens"))
