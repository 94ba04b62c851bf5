"""Keys for rows that have no reliable key of their own, and text columns that may be NULL."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.sources.scratch import Scratch

ROW_KEY = "__row_key"


def from_files(rows: DataFrame) -> DataFrame:
    """``rows`` if they come straight from files; else they are written to the shared scratch folder first."""
    try:
        rows.select("_metadata.row_index")
        return rows
    except AnalysisException:
        return Scratch(rows.sparkSession, "rows").save(rows)


def with_row_key(rows: DataFrame) -> DataFrame:
    """``rows`` with a long ``__row_key``: a hash of the row's file and its position there.

    Repeated ids and wholly equal rows thus stay apart.  To join two results on
    the key, take both from the same ``from_files``.
    """
    return from_files(rows).select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(ROW_KEY))


def text_or_empty(column: str) -> Column:
    """The text, empty where it is NULL."""
    return F.coalesce(F.col(column), F.lit(""))
