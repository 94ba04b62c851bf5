"""Each operator over the whole tables of a data folder, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from payflow.llm import (
    jaccard_join, language_id, license_scan, line_dedup, mixing, packing, repeated_bytes, token_files, vector_dedup,
    vector_search, warc,
)
from payflow.sources.scratch import Scratch


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with the held-out fold marked."""
    return language_id.language_predictions(spark.read.parquet(f"{data_dir}/documents.parquet"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    taken = mixing.mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)


def boilerplate_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that spread over many sources."""
    cleaned = line_dedup.remove_spread_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", F.col("__removed_lines").alias("removed_lines"), "text")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan.scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and describe every capture."""
    path = Scratch(spark, "archives").new_path()
    warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, with_payload=False))
    return captures.select("page_id", "response.payload_bytes", "response.payload_digest", "response.record_type",
                           F.col("original_page_id").alias("refers_to"), F.col("request.uri").alias("url"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    groups = jaccard_join.similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that repeat anywhere."""
    kept = repeated_bytes.remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_search.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine similarity of 0.95 or more."""
    return vector_dedup.similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


@F.pandas_udf(LongType())
def _ids_crc32(tokens: pd.Series) -> pd.Series:
    return pd.Series([zlib.crc32(ids.astype("<u4").tobytes()) for ids in tokens], dtype="int64")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as files, read them back and describe every document's."""
    path = Scratch(spark, "tokens").new_path()
    token_files.write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", _ids_crc32("tokens").alias("ids_crc32"))
