"""Profiling and screening reports over raw, cleaned and screened transactions.

Each report is one aggregation pass; wide "one row per column" reports build a
single ``agg`` over all columns and unpivot the one-row result, so the data is
scanned once whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payflow.functions.columns import MONEY_TYPE, money_sum, percent
from payflow.functions.rules import DEFAULT_RULES, REASONS, RULE_CODES, FraudRules
from payflow.operators.cleaning import BAD_TIMESTAMP, dedup_keep_first
from payflow.schemas import BUSINESS_COLUMNS


def _unpivot_one_row(row_df: DataFrame, items: list[tuple[str, ...]], names: list[str],
                     types: list[str]) -> DataFrame:
    """Turn a one-row frame into one row per item; ``items`` hold literals and column names."""
    structs = []
    for item in items:
        fields = []
        for value, name, typ in zip(item, names, types):
            col = F.col(value[1:]) if value.startswith("@") else F.lit(value)
            fields.append(col.cast(typ).alias(name))
        structs.append(F.struct(*fields))
    return row_df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Spark type, row count and non-NULL count of every column of every table."""
    out = None
    for table_name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [F.count(F.col(f"`{f.name}`")).alias(f"_nn_{i}")
                 for i, f in enumerate(df.schema.fields)]
        one = df.agg(*aggs)
        items = [(table_name, f.name, f.dataType.simpleString(), "@_rows", f"@_nn_{i}")
                 for i, f in enumerate(df.schema.fields)]
        part = _unpivot_one_row(
            one, items, ["table_name", "column_name", "data_type", "rows", "non_null"],
            ["string", "string", "string", "bigint", "bigint"])
        out = part if out is None else out.unionByName(part)
    return out


def _missing(df: DataFrame, name: str):
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_report(raw: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in a double) per raw column that has any, most first."""
    cols = BUSINESS_COLUMNS + ["batch_file", "line_no"]
    one = raw.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(_missing(raw, c)).alias(f"_m_{i}") for i, c in enumerate(cols)])
    long = _unpivot_one_row(one, [(c, f"@_m_{i}", "@_rows") for i, c in enumerate(cols)],
                            ["column_name", "null_count", "_rows"],
                            ["string", "bigint", "bigint"])
    rank = Window.orderBy(F.col("null_count").desc(), F.col("column_name"))
    # At most 27 rows reach this window: one per column.
    return (long.filter(F.col("null_count") > 0)
            .select("column_name", "null_count",
                    percent("null_count", "_rows").alias("null_pct"),
                    F.row_number().over(rank).alias("rank")))


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Lines per batch before and after per-batch keep-first deduplication."""
    before = raw.groupBy("batch_file").agg(F.count(F.lit(1)).alias("rows_before"))
    after = dedup_keep_first(raw).groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("rows_after"))
    return (before.join(after, "batch_file", "left")
            .select("batch_file", "rows_before",
                    F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"))
            .withColumn("removed", F.col("rows_before") - F.col("rows_after")))


def preview_rows(raw: DataFrame, cleaned: DataFrame, suspicious: DataFrame,
                 n: int = 5) -> DataFrame:
    """First ``n`` rows of each stage in arrival order (a top-n per stage, by design)."""
    def top(df, stage):
        w = Window.orderBy("batch_file", "line_no")
        return (df.select("batch_file", "line_no", "transaction_id")
                .orderBy("batch_file", "line_no").limit(n)
                .select(F.lit(stage).alias("stage"),
                        F.row_number().over(w).cast("int").alias("position"),
                        "batch_file", "line_no", "transaction_id"))
    return top(raw, "raw").unionByName(top(cleaned, "clean")).unionByName(
        top(suspicious, "suspicious"))


def profile_before_after(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Type and non-NULL count of each business column before and after cleaning."""
    r = raw.agg(F.count(F.lit(1)).alias("_rows"),
                *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(BUSINESS_COLUMNS)])
    c = cleaned.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(x)).alias(f"_nn_{i}")
                      for i, x in enumerate(BUSINESS_COLUMNS)])
    names = ["column_name", "raw_type", "clean_type", "rows", "non_null"]
    types = ["string", "string", "string", "bigint", "bigint"]
    items = [(x, raw.schema[x].dataType.simpleString(), cleaned.schema[x].dataType.simpleString(),
              "@_rows", f"@_nn_{i}") for i, x in enumerate(BUSINESS_COLUMNS)]
    rl = _unpivot_one_row(r, items, names, types).withColumnsRenamed(
        {"rows": "raw_rows", "non_null": "raw_non_null"})
    cl = _unpivot_one_row(c, items, names, types).select(
        "column_name", F.col("rows").alias("clean_rows"),
        F.col("non_null").alias("clean_non_null"))
    return rl.join(cl, "column_name").select(
        "column_name", "raw_type", "clean_type", "raw_rows", "raw_non_null",
        "clean_rows", "clean_non_null")


def high_frequency_users(cleaned: DataFrame, threshold: int = 5) -> DataFrame:
    """(batch, user) pairs with more than ``threshold`` cleaned rows."""
    return (cleaned.filter(F.col("user_id").isNotNull())
            .groupBy("batch_file", "user_id").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > threshold))


def fraud_rule_totals(screened: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Rows and money per winning rule and for normal rows; every outcome listed."""
    reason_to_code = F.create_map(*[x for code in RULE_CODES
                                    for x in (F.lit(REASONS[code]), F.lit(code))])
    outcome = F.coalesce(F.try_element_at(reason_to_code, F.col("suspicion_reason")),
                         F.lit("normal"))
    totals = (screened.groupBy(outcome.alias("outcome"))
              .agg(F.count(F.lit(1)).alias("rows"), money_sum("amount").alias("amount_total")))
    spark = screened.sparkSession
    outcomes = spark.createDataFrame(
        [(c, REASONS[c]) for c in RULE_CODES] + [("normal", None)],
        "outcome string, suspicion_reason string")
    return (outcomes.join(totals, "outcome", "left")
            .select("outcome", "suspicion_reason",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("amount_total", F.lit(0)).cast(MONEY_TYPE).alias("amount_total")))


def suspicious_rate(screened: DataFrame) -> DataFrame:
    """Cleaned rows, flagged rows and the flagged percentage."""
    return (screened.agg(F.count(F.lit(1)).alias("total"),
                         F.count("suspicion_reason").alias("flagged"))
            .withColumn("pct", percent("flagged", "total")))


def reason_breakdown(screened: DataFrame) -> DataFrame:
    """Flagged rows per reason, ranked most first (ties by reason)."""
    counts = (screened.filter(F.col("suspicion_reason").isNotNull())
              .groupBy("suspicion_reason").agg(F.count(F.lit(1)).alias("rows")))
    # One row per reason (five at most) reaches the ranking window.
    w = Window.orderBy(F.col("rows").desc(), F.col("suspicion_reason"))
    return counts.withColumn("rank", F.row_number().over(w))


def rule_overlap(flags: DataFrame) -> DataFrame:
    """Rows and money per combination of independently fired rules."""
    return (flags.groupBy("r1", "r2", "r3", "r4", "r5")
            .agg(F.count(F.lit(1)).alias("rows"), money_sum("amount").alias("amount_total")))


def review_sample(screened: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """A seeded uniform sample of up to ``k`` flagged rows per reason.

    Each row gets a pseudo-random priority from a hash of (seed, batch, line),
    so the sample does not depend on partitioning; the ``k`` smallest
    priorities per reason are kept.  The window's group limit keeps only ``k``
    candidates per reason and partition before the shuffle, so a reason
    holding most rows never gathers them in one task.
    """
    flagged = screened.filter(F.col("suspicion_reason").isNotNull())
    priority = F.xxhash64(F.lit(seed), F.col("batch_file"), F.col("line_no"))
    w = Window.partitionBy("suspicion_reason").orderBy(
        priority, F.col("batch_file"), F.col("line_no"))
    return (flagged.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= k)
            .select("suspicion_reason", "batch_file", "line_no", "transaction_id", "amount"))


def value_frequencies(instruments: DataFrame,
                      columns: tuple[str, ...] = ("payment_type", "status", "country")
                      ) -> DataFrame:
    """Instances per non-NULL value of each listed column, in one pass."""
    stacked = instruments.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_v")).select("_v.*")
    return (stacked.filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def provider_frequencies(instruments: DataFrame) -> DataFrame:
    """Providers per payment type with counts and rank (ties by provider, NULL last)."""
    counts = instruments.groupBy("payment_type", "provider").agg(
        F.count(F.lit(1)).alias("rows"))
    # Pairs are few per type; the rank window is keyed on the type.
    w = Window.partitionBy("payment_type").orderBy(
        F.col("rows").desc(), F.col("provider").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w))


def instrument_totals(instruments: DataFrame) -> DataFrame:
    """Instrument count, defaults, mean usage and total money processed."""
    return instruments.agg(
        F.count(F.lit(1)).alias("instruments"),
        F.count_if(F.col("is_default")).alias("default_instruments"),
        F.avg("transactions_count").cast("double").alias("mean_transactions"),
        money_sum("total_amount_processed").alias("total_amount_processed"))


def batch_metrics_from_tags(raw: DataFrame, tagged: DataFrame) -> DataFrame:
    """Per-batch counts from raw lines and the tagged kept lines of ``tag_lines``."""
    loaded = raw.groupBy("batch_file").agg(F.count(F.lit(1)).alias("loaded"))
    bad = F.col(BAD_TIMESTAMP)
    kept = tagged.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(bad).alias("rejected"),
        F.count_if(F.col("suspicion_reason").isNotNull()).alias("suspicious"))
    z = F.lit(0).cast("long")
    return (loaded.join(kept, "batch_file", "left")
            .select("batch_file", "loaded",
                    F.coalesce("deduplicated", z).alias("deduplicated"),
                    F.coalesce("rejected", z).alias("rejected"),
                    (F.coalesce("deduplicated", z) - F.coalesce("rejected", z)).alias("cleaned"),
                    F.coalesce("suspicious", z).alias("suspicious"))
            .withColumn("normal", F.col("cleaned") - F.col("suspicious")))
