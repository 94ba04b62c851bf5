"""Cleaning of landed transaction lines, batch by batch.

A batch is one landed file.  Deduplication and the per-user frequency rule are
scoped to a batch, so every frame here is partitioned on ``batch_file`` once;
the later per-batch windows reuse that partitioning instead of shuffling
again.  Queries hash-partition; jobs that write day partitions ask for range
partitioning instead (``ordered=True``): file names embed their arrival time,
so each task then holds a contiguous stretch of arrival time and writes few
files per day, at the cost of one sampling pass over ``batch_file``.  A batch
is small, so no partition is hot even when one user or merchant carries a
large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payflow.functions.columns import (
    parse_event_timestamp,
    parse_flag,
    parse_settlement_date,
    unparseable_timestamp,
)
from payflow.schemas import BUSINESS_COLUMNS, CLEAN_COLUMNS

#: Internal flag: the kept line's timestamp text cannot be parsed.
BAD_TIMESTAMP = "_bad_timestamp"

LOWER_CASED = ["status", "payment_method", "category", "device_type"]
UPPER_CASED = ["currency", "country"]


ROWS_PER_TASK = 500_000


def dealt_by(rows: DataFrame, key: str, ordered: bool = False) -> DataFrame:
    """Partition ``rows`` on ``key`` (by range when ``ordered``), with more tasks the more rows there are.

    Landed lines compress so well that tasks of a usual size in bytes would sort many millions of them.
    """
    count = rows.count()
    tasks = [] if count <= ROWS_PER_TASK else [max(-(-count // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)]
    return rows.repartitionByRange(*tasks, key) if ordered else rows.repartition(*tasks, key)


def by_batch(raw: DataFrame, ordered: bool = False) -> DataFrame:
    """Partition lines on ``batch_file`` (by range when ``ordered``) for one shared shuffle."""
    return dealt_by(raw, "batch_file", ordered)


def dedup_keep_first(raw: DataFrame, with_copies: bool = False,
                     ordered: bool = False) -> DataFrame:
    """Keep the first line (smallest ``line_no``) per ``(batch_file, transaction_id)``.

    All NULL ids of a batch form one group.  Identical repeated lines (same
    file and line) collapse to one.  With ``with_copies`` a ``copies`` column
    counts the distinct lines of each group.
    """
    # Ids first: all file names begin alike, which makes sorting by them slow.
    group = Window.partitionBy("transaction_id", "batch_file")
    first = by_batch(raw, ordered).withColumn(
        "_rn", F.row_number().over(group.orderBy("line_no")))
    if with_copies:
        # Distinct lines of the group: the highest dense rank of line_no.
        first = first.withColumn(
            "copies", F.max(F.dense_rank().over(group.orderBy("line_no")))
            .over(group).cast("long"))
    return first.filter(F.col("_rn") == 1).drop("_rn")


def clean_lines(raw: DataFrame, ordered: bool = False) -> DataFrame:
    """Kept lines of every batch with cleaned values and a ``_bad_timestamp`` flag.

    Steps, in order: keep the first line per id within its batch; fill a NULL
    ``ip_address`` with 'Unknown'; parse ``timestamp`` strictly (blank is NULL,
    other unparseable text sets the flag) and ``settlement_date`` leniently;
    parse the two flags (unknown text: 3-D Secure false, international true);
    lower-case or upper-case the code columns without trimming; make ``amount``
    non-negative with NaN as NULL.  Other columns pass through unchanged.
    """
    kept = dedup_keep_first(raw, ordered=ordered)
    ts = F.col("timestamp")
    amount = F.col("amount")
    cleaned = {
        "ip_address": F.coalesce(F.col("ip_address"), F.lit("Unknown")),
        "timestamp": parse_event_timestamp(ts),
        "settlement_date": parse_settlement_date(F.col("settlement_date")),
        "three_ds_verified": parse_flag("three_ds_verified", default=False),
        "is_international": parse_flag("is_international", default=True),
        "amount": F.when(~F.isnan(amount), F.abs(amount)),
        BAD_TIMESTAMP: unparseable_timestamp(ts),
    }
    cleaned.update({c: F.lower(c) for c in LOWER_CASED})
    cleaned.update({c: F.upper(c) for c in UPPER_CASED})
    return kept.select(
        *[cleaned.get(c, F.col(c)).alias(c) for c in BUSINESS_COLUMNS],
        "batch_file", "line_no", cleaned[BAD_TIMESTAMP].alias(BAD_TIMESTAMP))


def clean_transactions(raw: DataFrame, ordered: bool = False) -> DataFrame:
    """Cleaned rows: kept lines whose timestamp is NULL or parses (others are quarantined)."""
    return clean_lines(raw, ordered).filter(~F.col(BAD_TIMESTAMP)).select(*CLEAN_COLUMNS)
