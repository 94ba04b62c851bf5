"""Star schema built from normal (unflagged) transactions of all batches.

Arrival order -- ``batch_file``, then ``line_no`` -- decides every "first seen"
value.  All first-seen picks are aggregations (``min_by`` over the arrival
position), so hot users, merchants or hours are pre-aggregated on the map side
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payflow.functions.columns import cents, time_key
from payflow.sources.scratch import saved
from payflow.schemas import (
    DIM_MERCHANTS_COLUMNS,
    DIM_PAYMENT_METHODS_COLUMNS,
    DIM_TIME_COLUMNS,
    DIM_USERS_COLUMNS,
    FACT_COLUMNS,
    MONEY_LIMIT,
)

def arrival() -> Column:
    """Arrival position of a row; structs compare field by field."""
    return F.struct(F.col("batch_file"), F.col("line_no"))

#: Natural keys of the four dimensions.
NATURAL_KEYS = {
    "dim_time": ["time_key"],
    "dim_users": ["user_id"],
    "dim_merchants": ["merchant_id"],
    "dim_payment_methods": ["payment_method", "payment_provider"],
    "fact_transactions": ["transaction_id"],
}
SURROGATE_KEYS = {
    "dim_users": "user_key",
    "dim_merchants": "merchant_key",
    "dim_payment_methods": "payment_method_key",
}
#: Dimensions whose key columns are compared NULL-safely (a NULL provider is one value).
NULL_SAFE_KEYS = {"dim_payment_methods"}
TABLE_COLUMNS = {
    "dim_time": DIM_TIME_COLUMNS,
    "dim_users": DIM_USERS_COLUMNS,
    "dim_merchants": DIM_MERCHANTS_COLUMNS,
    "dim_payment_methods": DIM_PAYMENT_METHODS_COLUMNS,
    "fact_transactions": FACT_COLUMNS,
}
#: What facts take from a normal row, and what all tables take.
FACT_SOURCE = ["transaction_id", "timestamp", "user_id", "merchant_id", "payment_method", "payment_provider", "amount",
               "transaction_fee", "net_amount", "installments", "processing_time_ms", "attempt_number", "status",
               "response_code", "response_message", "is_international", "batch_file", "line_no"]
SOURCE_COLUMNS = [*FACT_SOURCE, "country", "device_type", "category"]
DIMENSIONS = ["dim_time", "dim_users", "dim_merchants", "dim_payment_methods"]


# --------------------------------------------------------------------------- members

def time_members(normal: DataFrame) -> DataFrame:
    """One row per hour holding a normal row: time_key and the first-seen timestamp."""
    first = (normal.filter(F.col("timestamp").isNotNull())
             .groupBy(time_key("timestamp").alias("time_key"))
             .agg(F.min_by("timestamp", arrival()).alias("full_timestamp"), F.min(arrival()).alias("_first")))
    ts = F.col("full_timestamp")
    return first.select(
        "time_key", "full_timestamp",
        F.to_date(ts).alias("date"),
        F.year(ts).alias("year"),
        F.quarter(ts).alias("quarter"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.weekday(ts).alias("day_of_week"), "_first")


def _first_seen(normal: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """First-seen attributes per key, all from the same row, plus its arrival position."""
    grouped = normal.groupBy(*keys)
    aggs = [F.min(arrival()).alias("_first")]
    if attrs:
        aggs.append(F.min_by(F.struct(*attrs), arrival()).alias("_attrs"))
    out = grouped.agg(*aggs)
    return out.select(*keys, *[F.col(f"_attrs.{a}").alias(a) for a in attrs], "_first")


def user_members(normal: DataFrame) -> DataFrame:
    """Per non-NULL user: first-seen country and device, and when it was first seen."""
    return _first_seen(normal.filter(F.col("user_id").isNotNull()),
                       ["user_id"], ["country", "device_type"])


def merchant_members(normal: DataFrame) -> DataFrame:
    """Per non-NULL merchant: first-seen category and when it was first seen."""
    m = _first_seen(normal.filter(F.col("merchant_id").isNotNull()),
                    ["merchant_id"], ["category"])
    return m.select("merchant_id", F.lit(None).cast("string").alias("merchant_name"),
                    "category", "_first")


def payment_method_members(normal: DataFrame) -> DataFrame:
    """Distinct (method, provider) pairs with a non-NULL method; NULL provider is one value."""
    return _first_seen(normal.filter(F.col("payment_method").isNotNull()),
                       ["payment_method", "payment_provider"], [])


MEMBER_BUILDERS = {
    "dim_time": time_members,
    "dim_users": user_members,
    "dim_merchants": merchant_members,
    "dim_payment_methods": payment_method_members,
}


# --------------------------------------------------------------------------- keys

def key_match(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    """Join condition on ``keys``; NULL equals NULL when ``null_safe``."""
    conds = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def assign_surrogate_keys(spark: SparkSession, members: DataFrame, key: str,
                          order: str = "_first", start: int = 0) -> DataFrame:
    """Give ``members`` dense keys ``start+1, start+2, ...`` in ``order``.

    Distributed two-level numbering: members are range-partitioned and sorted
    on ``order`` and checkpointed, which fixes each partition's rows and their
    order; one small job counts rows per partition (one number per partition,
    so the driver holds at most ``spark.sql.shuffle.partitions`` values); each
    row's key is its partition's offset plus its position in the partition.
    """
    ordered = (members.repartitionByRange(F.col(order))
               .sortWithinPartitions(F.col(order))
               .checkpoint(eager=True))
    pid = F.spark_partition_id()
    counts = sorted((r[0], r[1]) for r in
                    ordered.groupBy(pid.alias("p")).count().collect())
    offsets, total = [], start
    for p, n in counts:
        offsets.append((p, total))
        total += n
    if not offsets:
        return ordered.withColumn(key, F.lit(None).cast("long"))
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    base = spark.createDataFrame(offsets, "_pid int, _base long")
    # Row position inside the partition: the low 33 bits of the monotonically increasing id.
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = ordered.withColumn("_pid", pid).withColumn("_pos", position)
    return (placed.join(F.broadcast(base), "_pid")
            .withColumn(key, (F.col("_base") + F.col("_pos") + F.lit(1)).cast("long"))
            .drop("_pid", "_pos", "_base"))


def new_members(spark: SparkSession, name: str, members: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Those ``members`` of dimension ``name`` that are not in ``existing``, with keys after its maximum.

    Keys of existing members are never touched; new members are numbered in first-seen order.
    """
    keys = NATURAL_KEYS[name]
    if existing is not None:
        members = members.join(existing.select(*keys),
                               key_match(members, existing, keys, name in NULL_SAFE_KEYS),
                               "left_anti")
    surrogate = SURROGATE_KEYS.get(name)
    if surrogate is None:
        return members
    start = 0
    if existing is not None:
        start = existing.agg(F.max(surrogate)).first()[0] or 0
    return assign_surrogate_keys(spark, members, surrogate, start=start)


def build_dimension(spark: SparkSession, name: str, normal: DataFrame) -> DataFrame:
    """The whole dimension ``name`` of the ``normal`` rows."""
    return new_members(spark, name, MEMBER_BUILDERS[name](normal)).select(*TABLE_COLUMNS[name])


# --------------------------------------------------------------------------- fact

def load_violation(normal: DataFrame) -> Column:
    """First load check a normal row fails, or NULL; money must fit NUMERIC(10,2)."""
    amount = cents("amount")
    return (F.when(F.col("transaction_id").isNull(), F.lit("null_transaction_id"))
            .when(F.col("amount").isNull() | F.isnan("amount"), F.lit("null_amount"))
            .when(amount.isNull() | (F.abs(amount) >= MONEY_LIMIT),
                  F.lit("amount_out_of_range"))
            .when((F.length("transaction_id") > 50) | (F.length("status") > 50) | (F.length("response_code") > 10)
                  | (F.length("response_message") > 255), F.lit("text_too_long")))


def first_per_transaction(rows: DataFrame) -> DataFrame:
    """The first row per non-NULL transaction_id across batches, in arrival order.

    NULL ids are kept apart from the window so they never pile into one task.
    """
    w = Window.partitionBy("transaction_id").orderBy("batch_file", "line_no")
    with_id = rows.filter(F.col("transaction_id").isNotNull())
    return (with_id.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def first_per_transaction_keep_nulls(rows: DataFrame) -> DataFrame:
    """As ``first_per_transaction``, with every NULL-id row kept as it is.

    One window pass: a NULL id's row is keyed by its own arrival position, so
    each is a group of one and NULL ids spread over all tasks.
    """
    spread = F.when(F.col("transaction_id").isNull(), arrival())
    w = Window.partitionBy("transaction_id", spread).orderBy("batch_file", "line_no")
    return (rows.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def fact_candidates(normal: DataFrame) -> DataFrame:
    """Normal rows that pass the load checks, first row per transaction_id."""
    passing = normal.filter(load_violation(normal).isNull())
    return first_per_transaction(passing)


#: Members of a dimension whose two keys, 16 bytes, every task may hold.
KEY_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def resolve_fact(candidates: DataFrame, dim_users: DataFrame, dim_merchants: DataFrame,
                 dim_payment_methods: DataFrame, time_join: str = "hour",
                 dim_time: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Project fact rows, with the further columns ``keep``, and resolve their surrogate keys by left joins.

    ``time_key`` is the row's own hour, which ``dim_time`` holds by
    construction.  ``time_join="exact"`` instead looks the key up by the
    exact first-seen timestamp of ``dim_time``, so later rows of an hour get
    NULL -- the lookup some legacy loaders perform, kept for comparison.
    Users' and merchants' keys travel to the rows if there are at most
    ``KEY_ROWS`` of them; else these are shuffle joins (adaptive execution splits
    a hot key).  The payment-method pairs are broadcast after a size check.
    """
    if time_join == "exact":
        exact = broadcast_if_small(dim_time.select(
            F.col("full_timestamp").alias("_ts"), F.col("time_key").alias("_exact_key")))
        candidates = candidates.join(exact, candidates["timestamp"] == exact["_ts"], "left")
        hour_key = F.col("_exact_key")
    else:
        hour_key = time_key("timestamp")
    f = candidates.select(
        "transaction_id", hour_key.alias("time_key"), "user_id", "merchant_id",
        "payment_method", "payment_provider",
        cents("amount").cast("decimal(10,2)").alias("amount"),
        F.col("transaction_fee").try_cast("decimal(10,2)").alias("transaction_fee"),
        F.col("net_amount").try_cast("decimal(10,2)").alias("net_amount"),
        "installments", "processing_time_ms", "attempt_number", "status", "response_code",
        "response_message", "is_international", *keep)
    f = f.join(broadcast_if_small(dim_users.select("user_id", "user_key"), KEY_ROWS), "user_id", "left")
    f = f.join(broadcast_if_small(dim_merchants.select("merchant_id", "merchant_key"), KEY_ROWS), "merchant_id", "left")
    pm = broadcast_if_small(dim_payment_methods.select(
        F.col("payment_method").alias("_pm"), F.col("payment_provider").alias("_pp"),
        "payment_method_key"))
    f = f.join(pm, F.col("payment_method").eqNullSafe(F.col("_pm"))
               & F.col("payment_provider").eqNullSafe(F.col("_pp")), "left")
    return f.select(*FACT_COLUMNS, *keep)


def exact_time_keys(candidates: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Per fact row: the hour key and the key found by matching the exact timestamp."""
    exact = broadcast_if_small(dim_time.select(
        F.col("full_timestamp").alias("timestamp"), F.col("time_key").alias("time_key_exact")))
    return (candidates.select("transaction_id", "timestamp",
                              time_key("timestamp").alias("time_key_hour"))
            .join(exact, "timestamp", "left")
            .select("transaction_id", "time_key_hour", "time_key_exact"))


def build_star(spark: SparkSession, normal: DataFrame) -> dict[str, DataFrame]:
    """The five tables of a fresh warehouse built from ``normal`` rows, without writing it.

    The normal rows are checkpointed once, since every table reads them.
    """
    normal = saved(normal.select(*SOURCE_COLUMNS))
    tables = {name: build_dimension(spark, name, normal) for name in DIMENSIONS}
    tables["fact_transactions"] = resolve_fact(
        fact_candidates(normal), tables["dim_users"], tables["dim_merchants"],
        tables["dim_payment_methods"])
    return tables


def check_constraints(normal: DataFrame) -> DataFrame:
    """Violations of the warehouse's constraints among normal rows bound for it.

    Every normal row is checked as a fact candidate, and its dimension values
    against the dimension columns' limits.  One aggregation pass counts all
    constraints; the repeated-key count comes from one grouping on the id.
    """
    def over(c, n):
        return F.count_if(F.length(c) > n)

    amount = cents("amount")
    counts = normal.agg(
        (F.count("transaction_id") - F.count_distinct("transaction_id")).alias("pk_repeat"),
        F.count_if(F.col("transaction_id").isNull()).alias("transaction_id_not_null"),
        over("transaction_id", 50).alias("transaction_id_length"),
        F.count_if(F.col("amount").isNull() | F.isnan("amount")).alias("amount_not_null"),
        F.count_if(F.col("amount").isNotNull() & ~F.isnan("amount")
                   & (amount.isNull() | (F.abs(amount) >= MONEY_LIMIT))).alias("amount_range"),
        over("status", 50).alias("status_length"),
        over("response_code", 10).alias("response_code_length"),
        over("response_message", 255).alias("response_message_length"),
        over("country", 5).alias("country_length"),
        over("device_type", 50).alias("device_type_length"),
        over("category", 100).alias("category_length"),
        F.count_if(F.col("payment_method").isNull()).alias("payment_method_not_null"),
        over("payment_method", 100).alias("payment_method_length"),
        over("payment_provider", 100).alias("payment_provider_length"))
    spec = [
        ("fact_transactions", "pk_repeat"),
        ("fact_transactions", "transaction_id_not_null"),
        ("fact_transactions", "transaction_id_length"),
        ("fact_transactions", "amount_not_null"),
        ("fact_transactions", "amount_range"),
        ("fact_transactions", "status_length"),
        ("fact_transactions", "response_code_length"),
        ("fact_transactions", "response_message_length"),
        ("dim_users", "country_length"),
        ("dim_users", "device_type_length"),
        ("dim_merchants", "category_length"),
        ("dim_payment_methods", "payment_method_not_null"),
        ("dim_payment_methods", "payment_method_length"),
        ("dim_payment_methods", "payment_provider_length"),
    ]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("constraint_name"),
                 F.col(c).cast("long").alias("violations")) for t, c in spec
    ])).alias("_c")).select("_c.*")
