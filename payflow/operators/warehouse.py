"""Idempotent warehouse loading: insert only absent keys, dimensions before facts.

The warehouse is a folder holding one Parquet table per star-schema table.
Loading appends; it never updates or deletes.  A rerun over the same input
finds every key present and appends nothing.  There is one writer at a time.

Batches may be loaded in any order.  Every stored row remembers the landed line it
was taken from.  When a load brings an earlier line of a known key, that line's
row goes to a second, usually tiny table beside the first, under the same
surrogate key, and readers see it instead.  So all orders end in the same rows.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from payflow.operators import star
from payflow.operators.cleaning import dealt_by
from payflow.sources.scratch import saved


def table_location(warehouse: str, name: str) -> str:
    return os.path.join(warehouse, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_warehouse_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    """The stored table, or None when it has never been written."""
    if name in star.TABLE_COLUMNS:
        rows = first_seen_rows(spark, warehouse, name)
        return None if rows is None else rows.select(*star.TABLE_COLUMNS[name])
    path = table_location(warehouse, name)
    return spark.read.parquet(path) if path_exists(spark, path) else None


#: The landed line that a stored row was taken from.
PLACE = ["first_batch", "first_line"]
PLACE_DDL = "first_batch string, first_line int"
PLACE_OF = {"batch_file": "first_batch", "line_no": "first_line"}
#: Suffix of the table with rows of known keys that were taken from an earlier line.
EARLIER = "_earlier"


def first_seen_rows(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    """A star-schema table with its rows' ``PLACE``, each key as its earliest line has it; None if never written."""
    path, earlier_path = table_location(warehouse, name), table_location(warehouse, name + EARLIER)
    if not path_exists(spark, path):
        return None
    reader = spark.read.schema(f"{STAR_DDL[name]}, {PLACE_DDL}")
    rows = reader.parquet(path)
    if not path_exists(spark, earlier_path):
        return rows
    keys = star.NATURAL_KEYS[name]
    values = [c for c in rows.columns if c not in keys]
    first = (reader.parquet(earlier_path).groupBy(*keys)
             .agg(F.min_by(F.struct(*values), F.struct(*PLACE)).alias("first")).select(*keys, "first.*"))
    return insert_if_absent(rows, first, keys, null_safe=True).unionByName(first)


def seen_earlier(found: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """Those of ``found`` (with ``PLACE``) that were landed before their key's stored row, with its surrogate key."""
    keys, surrogate = star.NATURAL_KEYS[name], star.SURROGATE_KEYS.get(name)
    known = stored.select(*[F.col(k).alias(f"_{k}") for k in keys], F.struct(*PLACE).alias("_place"),
                          *([surrogate] if surrogate else [])).filter("_place.first_batch is not null")
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return found.join(known, same & (F.struct(*PLACE) < F.col("_place")))


def insert_if_absent(rows: DataFrame, target: DataFrame | None, keys: list[str],
                     null_safe: bool = False, first_by: list[str] | None = None) -> DataFrame:
    """Rows of ``rows`` whose key is absent from ``target``.

    ``rows`` holds one row per key, as the dimension and fact builders return;
    for rows with repeated keys, ``first_by`` names the columns whose order
    decides which one is inserted.  Keys compare NULL-safely when asked; else
    rows with a NULL in their key equal no other and are all inserted.
    """
    if first_by:
        unequal = F.lit(False) if null_safe else reduce(Column.__or__, [F.col(k).isNull() for k in keys])
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*first_by))
        first = rows.filter(~unequal).withColumn("__place", place).filter("__place = 1").drop("__place")
        rows = first.unionByName(rows.filter(unequal))
    if target is None:
        return rows
    return rows.join(target.select(*keys), star.key_match(rows, target, keys, null_safe),
                     "left_anti")


LOOKUP_ROWS = 1_000_000  # keys of one load that every task may hold
LOOKUP_RANGES = 32


def near_keys(candidates: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The ``stored`` rows that have the ``key`` of a candidate.

    A load's keys lie in a few ranges, which the stored files' own statistics
    (they are written in order of their key) turn into a few row groups to read.
    Up to ``LOOKUP_ROWS`` candidates travel to those rows, so the history is
    neither shuffled nor read in full; a larger first load joins both sides.
    """
    keys = candidates.select(key)
    part = F.spark_partition_id().alias("part")
    ranges = (keys.repartitionByRange(LOOKUP_RANGES, key).groupBy(part)
              .agg(F.min(key), F.max(key), F.count(F.lit(1))).collect())
    if not ranges:
        return stored.limit(0)
    near = reduce(Column.__or__, [F.col(key).between(low, high) for _, low, high, _ in ranges])
    few = sum(count for *_, count in ranges) <= LOOKUP_ROWS
    return stored.filter(near).join(F.broadcast(keys) if few else keys, key, "left_semi")


#: Spark types of the five star-schema tables (money as NUMERIC(10,2), keys as bigint).
STAR_DDL = {
    "dim_time": "time_key int, full_timestamp timestamp_ntz, date date, year int, quarter int, "
                "month int, day int, hour int, day_of_week int",
    "dim_users": "user_key bigint, user_id bigint, country string, device_type string",
    "dim_merchants": "merchant_key bigint, merchant_id bigint, merchant_name string, "
                     "category string",
    "dim_payment_methods": "payment_method_key bigint, payment_method string, "
                           "payment_provider string",
    "fact_transactions": "transaction_id string, time_key int, user_key bigint, "
                         "merchant_key bigint, payment_method_key bigint, "
                         "amount decimal(10,2), transaction_fee decimal(10,2), "
                         "net_amount decimal(10,2), installments int, processing_time_ms int, "
                         "attempt_number int, status string, response_code string, "
                         "response_message string, is_international boolean",
}


def create_star_schema(spark: SparkSession, warehouse: str) -> None:
    """Create the five typed, empty tables; existing tables are kept.  To start anew, name a new folder."""
    for name, ddl in STAR_DDL.items():
        if read_warehouse_table(spark, warehouse, name) is None:
            spark.createDataFrame([], f"{ddl}, {PLACE_DDL}").write.parquet(table_location(warehouse, name))


def append(df: DataFrame, warehouse: str, name: str, suffix: str = "", ordered: bool = False) -> int:
    """Append ``df`` (with ``PLACE``) to table ``name``; returns the rows written, counted during the write.

    ``ordered`` says that facts already come in ranges of their id.
    """
    seen = Observation(f"append_{name}")
    rows = df.select(*star.TABLE_COLUMNS[name], *PLACE)
    if name == "fact_transactions" and not ordered:  # so that a later load finds ids by the files' statistics
        rows = rows.repartitionByRange("transaction_id").sortWithinPartitions("transaction_id")
    (rows.observe(seen, F.count(F.lit(1)).alias("rows"))
     .write.mode("append").parquet(table_location(warehouse, name + suffix)))
    return int(seen.get["rows"])


def load_dimension(spark: SparkSession, normal: DataFrame, warehouse: str, name: str) -> int:
    """Append the members of ``normal`` rows that dimension ``name`` lacks, and note earlier lines of known ones."""
    stored = first_seen_rows(spark, warehouse, name)
    members = star.MEMBER_BUILDERS[name](normal)
    if stored is not None:
        members = saved(members, "members")
        placed = members.select("*", F.col("_first.batch_file").alias("first_batch"), F.col("_first.line_no").alias("first_line"))
        earlier = saved(seen_earlier(placed, stored, name), "earlier")
        if not earlier.isEmpty():
            append(earlier, warehouse, name, EARLIER)
    new = star.new_members(spark, name, members, stored)
    return append(new.select("*", F.col("_first.batch_file").alias("first_batch"), F.col("_first.line_no").alias("first_line")),
                  warehouse, name)


def first_facts(normal: DataFrame, dims: list[DataFrame]) -> DataFrame:
    """All facts of ``normal`` rows with their ``PLACE``, in ranges of their id.

    Keys are resolved first, so that one shuffle serves both the choice of each
    id's first row and the stored order.
    """
    passing = normal.select(*star.FACT_SOURCE).filter(star.load_violation(normal).isNull())
    facts = star.resolve_fact(passing, *dims, keep=list(PLACE_OF))
    return star.first_per_transaction(dealt_by(facts, "transaction_id", ordered=True)).withColumnsRenamed(PLACE_OF)


def load_normal_rows(spark: SparkSession, normal: DataFrame, warehouse: str,
                     materialize: bool = False) -> dict[str, int]:
    """Load normal rows into the warehouse folder; returns rows appended per table.

    Dimensions are written first and read back before the fact resolves its
    keys, so a crash never leaves facts pointing at missing members and a
    rerun completes the load.  Every dimension takes its members from all
    normal rows, including rows the fact later drops.  Each table reads
    ``normal``; pass ``materialize`` when it is an expensive computed frame
    rather than a zone scan, and it is checkpointed once.
    """
    appended: dict[str, int] = {}
    if materialize:
        normal = saved(normal.select(*star.SOURCE_COLUMNS))
    for name in star.DIMENSIONS:
        appended[name] = load_dimension(spark, normal, warehouse, name)
    appended["rejected_facts"] = set_aside_failing(spark, normal, warehouse)
    dims = [read_warehouse_table(spark, warehouse, n) for n in ("dim_users", "dim_merchants", "dim_payment_methods")]
    stored = first_seen_rows(spark, warehouse, "fact_transactions")
    if stored is None or stored.isEmpty():
        appended["fact_transactions"] = append(first_facts(normal, dims), warehouse, "fact_transactions", ordered=True)
        return appended
    candidates = saved(star.fact_candidates(normal.select(*star.FACT_SOURCE)).withColumnsRenamed(PLACE_OF), "candidates")
    known = saved(near_keys(candidates, stored, "transaction_id").select("transaction_id", *PLACE), "known")
    earlier = saved(seen_earlier(candidates, known, "fact_transactions").select(*candidates.columns), "earlier")
    if not earlier.isEmpty():
        append(star.resolve_fact(earlier, *dims, keep=PLACE), warehouse, "fact_transactions", EARLIER)
    candidates = insert_if_absent(candidates, known, ["transaction_id"])
    appended["fact_transactions"] = append(star.resolve_fact(candidates, *dims, keep=PLACE), warehouse, "fact_transactions")
    return appended


#: Batches that were loaded, and the ingest run whose rows they had then.
LOADED_BATCHES = "loaded_batches"

#: Quarantine of normal rows the fact table cannot take, with the first failed check.
REJECTED_FACTS = "rejected_facts"
REJECTED_FACT_COLUMNS = ["batch_file", "line_no", "transaction_id", "stage", "reason"]


def set_aside_failing(spark: SparkSession, normal: DataFrame, warehouse: str) -> int:
    """Append normal rows failing a fact check to the quarantine, once per line."""
    failing = (normal.select("batch_file", "line_no", "transaction_id",
                             F.lit("load").alias("stage"),
                             star.load_violation(normal).alias("reason"))
               .filter(F.col("reason").isNotNull()))
    existing = read_warehouse_table(spark, warehouse, REJECTED_FACTS)
    new = insert_if_absent(failing, existing, ["batch_file", "line_no"])
    seen = Observation("rejected_facts")
    (new.select(*REJECTED_FACT_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows"))
     .write.mode("append").parquet(table_location(warehouse, REJECTED_FACTS)))
    return int(seen.get["rows"])


def row_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """``table_name, row_count`` for the five tables as stored."""
    parts = []
    for name in star.DIMENSIONS + ["fact_transactions"]:
        t = read_warehouse_table(spark, warehouse, name)
        count = F.lit(0).cast("long") if t is None else None
        if t is None:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                               count.alias("row_count")))
        else:
            parts.append(t.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows per table, and fact rows whose surrogate keys did not resolve."""
    counts = row_counts(spark, warehouse).select(
        "table_name", F.lit("rows").alias("metric"), F.col("row_count").alias("value"))
    fact = read_warehouse_table(spark, warehouse, "fact_transactions")
    keys = ["time_key", "user_key", "merchant_key", "payment_method_key"]
    nulls = fact.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
    stacked = nulls.select(F.explode(F.array(*[
        F.struct(F.lit(f"null_{k}").alias("metric"), F.col(k).alias("value")) for k in keys
    ])).alias("m")).select(F.lit("fact_transactions").alias("table_name"), "m.metric",
                           F.col("m.value").cast("long").alias("value"))
    return counts.unionByName(stacked)


def audit_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """Repeated keys, and facts whose keys have no member, in any stored warehouse.

    One row ``table_name, constraint_name, violations`` per constraint.  A
    repeated key counts its rows beyond the first; a NULL is a value like any
    other.  Facts are counted per key before they meet a dimension, so a key
    that most facts share is no problem.  Nothing is written; a table that was
    never written counts as empty.
    """
    tables = {name: read_warehouse_table(spark, warehouse, name) for name in STAR_DDL}
    tables = {name: spark.createDataFrame([], STAR_DDL[name]) if t is None else t for name, t in tables.items()}

    def result(name: str, constraint: str, counts: DataFrame, violations: Column) -> DataFrame:
        return counts.agg(F.coalesce(F.sum(violations), F.lit(0)).alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit(constraint).alias("constraint_name"), "violations")

    found = []
    for name, table in tables.items():
        natural = star.NATURAL_KEYS[name]
        primary = [star.SURROGATE_KEYS[name]] if name in star.SURROGATE_KEYS else natural
        for constraint, keys in {"primary_key": primary, "unique": natural}.items():
            if constraint == "primary_key" or keys != primary:
                found.append(result(name, constraint, table.groupBy(*keys).count(), F.col("count") - 1))
    for name in star.DIMENSIONS:
        key = star.SURROGATE_KEYS.get(name, "time_key")
        used = tables["fact_transactions"].filter(F.col(key).isNotNull()).groupBy(key).count()
        found.append(result("fact_transactions", key, used.join(tables[name].select(key), key, "left_anti"), F.col("count")))
    return reduce(DataFrame.unionByName, found)
