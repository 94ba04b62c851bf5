"""Erase users who ask for it from everything stored, while books and reports stay right.

Master data of an erased user goes.  Transactions stay, but name a substitute: a
random negative number, one per user and the same everywhere, so that counts per
user, batch and day do not change.  The table that links users to substitutes is
removed with the job, so nobody can follow it back.

Everything is written into a new store, replaced output and quarantines included.
The old store is not touched: a stop at any point loses nothing, and its owner
removes it once all readers have moved on.  Checkpoint folders of the jobs that
made the old store hold copies of its rows too and go with it, and so does a
stream's velocity folder, which is not part of a store.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from payflow.operators.star import broadcast_if_small
from payflow.operators.warehouse import EARLIER, LOADED_BATCHES, REJECTED_FACTS, STAR_DDL, table_location
from payflow.plans.zones import DAY, ZONES, Lake, stored_rows
from payflow.sources.scratch import Scratch

MASTER_TABLES = ("app_users", "payment_instruments")


@dataclass(frozen=True)
class Store:
    """All that a deployment keeps: landed lines and master data, zones and warehouse."""

    root: str

    def table(self, name: str) -> str:
        return os.path.join(self.root, "tables", name)

    @property
    def lake(self) -> Lake:
        return Lake(os.path.join(self.root, "lake"))

    @property
    def warehouse(self) -> str:
        return os.path.join(self.root, "warehouse")


def _without_traces(rows: DataFrame, address: str | None) -> dict[str, Column]:
    """What replaces the columns of ``rows``, joined to the substitutes, that lead to a user."""
    erased = F.col("substitute").isNotNull()
    values = {"user_id": F.coalesce("substitute", "user_id"),
              "user_agent": F.when(~erased, F.col("user_agent")),
              "ip_address": F.when(erased, F.lit(address)).otherwise(F.col("ip_address")),
              # An alert's message is a JSON object; a quote inside its texts is escaped.
              "value": F.when(erased, F.regexp_replace("value", F.lit('"user_id":-?[0-9]+'),
                                                       F.concat(F.lit('"user_id":'), F.col("substitute").cast("string"))))
              .otherwise(F.col("value"))}
    return {name: value for name, value in values.items() if name in rows.columns}


def erase_users(spark: SparkSession, users: DataFrame, source: Store, target: Store) -> DataFrame:
    """Write ``source`` without the ``users`` (rows with a ``user_id``) into the new store ``target``.

    One row per table that names users: its rows, how many now name a
    substitute, and how many were removed.  Users whom nothing names change
    nothing, so erasing someone twice does no harm.  Tables that were never
    written are left out; the job fails where ``target`` has a table already.
    """
    scratch, found = Scratch(spark, "erasure"), []
    random = F.shiftrightunsigned(F.xxhash64(F.expr("uuid()")), 1)
    known = scratch.save(users.select("user_id").filter("user_id is not null").distinct().withColumn("substitute", -1 - random))
    known = broadcast_if_small(known)

    def rewrite(name: str, old: str, new: str, address: str | None = None, partition_by: tuple[str, ...] = ()) -> None:
        rows = stored_rows(spark, old)
        if rows is None:
            return
        columns = rows.columns
        if name == "alerts":
            rows = rows.withColumn("user_id", F.get_json_object("value", "$.user_id").cast("long"))
        if "user_id" not in rows.columns:
            rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(new)
            return
        seen = Observation(f"erase_{name}")
        rows = (rows.join(known, "user_id", "left")
                .observe(seen, F.count(F.lit(1)).alias("rows"), F.count("substitute").alias("erased")))
        if name in MASTER_TABLES:
            rows = rows.filter("substitute is null")
        else:
            rows = rows.withColumns(_without_traces(rows, address))
        rows.select(*columns).write.mode("errorifexists").partitionBy(*partition_by).parquet(new)
        removed = name in MASTER_TABLES
        erased = seen.get["erased"]
        found.append((name, seen.get["rows"], 0 if removed else erased, erased if removed else 0))

    try:
        for name in ("raw_transactions", *MASTER_TABLES):
            rewrite(name, source.table(name), target.table(name))
        for name in (*ZONES, "alerts", "minute_partials"):
            rewrite(name, source.lake.zone(name), target.lake.zone(name), "Unknown", (DAY,))
        for name in [*STAR_DDL, *(table + EARLIER for table in STAR_DDL), REJECTED_FACTS, LOADED_BATCHES]:
            rewrite(name, table_location(source.warehouse, name), table_location(target.warehouse, name))
    finally:
        scratch.close()
    return spark.createDataFrame(found, "table_name string, stored_rows long, changed_rows long, removed_rows long")
