"""Business-rule checks and enrichment: currency, fees, settlement, KYC, merchants, masking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.functions.columns import arrival_time
from payflow.operators.cleaning import dealt_by, dedup_keep_first

#: Local currency of each country served (ISO 3166 alpha-2 -> ISO 4217); others pay USD.
LOCAL_CURRENCY = {"MX": "MXN", "BR": "BRL", "CO": "COP", "AR": "ARS", "CL": "CLP", "PE": "PEN"}

#: Daily-limit band of each KYC level, inclusive.
KYC_LIMIT_BANDS = {
    "advanced": (50000, 99999),
    "intermediate": (10000, 49999),
    "basic": (1000, 9999),
    "none": (500, 500),
}

#: Commission-rate band (percent) of each company size, inclusive.
COMMISSION_BANDS = {
    "large": (1.5, 2.5),
    "medium": (2.5, 3.5),
    "small": (3.5, 5.0),
    "micro": (3.5, 5.0),
}

EXACT = "decimal(38,10)"


def derive_currency(cleaned: DataFrame) -> DataFrame:
    """Local currency from the country, and whether currency and international flag agree."""
    local = F.coalesce(F.try_element_at(
        F.create_map(*[x for k, v in LOCAL_CURRENCY.items() for x in (F.lit(k), F.lit(v))]),
        F.col("country")), F.lit("USD"))
    cur = F.col("currency")
    expected_intl = F.when(cur.isNotNull(), (cur == "USD") & ~F.coalesce(
        F.col("country") == "US", F.lit(False)))
    return cleaned.select(
        "batch_file", "line_no", local.alias("local_currency"),
        F.when(cur.isNotNull(), (cur == local) | (cur == "USD")).alias("currency_ok"),
        expected_intl.alias("international_expected"),
        (F.col("is_international") == expected_intl).alias("international_ok"))


def fee_consistency(raw: DataFrame) -> DataFrame:
    """Kept lines whose stored fee or net amount disagrees with the fee rule by over a cent."""
    kept = dedup_keep_first(raw).filter(
        F.col("amount").isNotNull() & ~F.isnan("amount"))
    approved = F.lower(F.col("status")) == "approved"
    amount = F.col("amount").try_cast(EXACT)
    fee = F.round(amount * F.col("fee_percentage").try_cast(EXACT) / F.lit(100), 2)
    expected_fee = F.when(approved, fee).otherwise(F.lit(0)).cast("decimal(22,2)")
    expected_net = F.when(approved, amount - expected_fee).otherwise(F.lit(0)).cast(
        "decimal(22,2)")

    def off(stored, expected):
        s = F.col(stored)
        # A NULL expectation (no usable fee rate) contradicts nothing.
        return (s.isNull() | F.isnan(s)
                | (expected.isNotNull() & s.try_cast(EXACT).isNull())
                | (F.abs(s.try_cast(EXACT) - expected) > F.lit(0.01).cast(EXACT)))

    out = kept.select("batch_file", "line_no", "transaction_id", "status", "amount",
                      "fee_percentage", "transaction_fee",
                      expected_fee.alias("expected_fee"), "net_amount",
                      expected_net.alias("expected_net"))
    return out.filter(F.coalesce(off("transaction_fee", F.col("expected_fee"))
                                 | off("net_amount", F.col("expected_net")), F.lit(False)))


def settlement_date_check(cleaned: DataFrame) -> DataFrame:
    """Rows whose settlement date is missing, unexpected or not one or two days after the event."""
    approved = F.coalesce(F.col("status") == "approved", F.lit(False))
    event_date = F.to_date("timestamp")
    sd = F.col("settlement_date")
    lag = F.datediff(sd, event_date)
    problem = (F.when(approved & sd.isNull(), F.lit("missing"))
               .when(~approved & sd.isNotNull(), F.lit("unexpected"))
               .when(approved & event_date.isNotNull() & ~lag.isin(1, 2),
                     F.lit("out_of_range")))
    return (cleaned.select("batch_file", "line_no", "transaction_id", "status",
                           event_date.alias("event_date"), "settlement_date",
                           problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def kyc_limit_check(users: DataFrame) -> DataFrame:
    """Users whose daily limit is outside their KYC band or whose verified flag contradicts it."""
    level = F.col("kyc_level")
    limit = F.col("transaction_limit_daily")
    limit_ok = None
    for name, (lo, hi) in KYC_LIMIT_BANDS.items():
        cond = level == name
        val = limit.between(lo, hi)
        limit_ok = F.when(cond, val) if limit_ok is None else limit_ok.when(cond, val)
    verified_ok = F.col("kyc_verified") == (level != "none")
    out = users.select("user_id", "kyc_level", "transaction_limit_daily", "kyc_verified",
                       limit_ok.alias("limit_ok"), verified_ok.alias("verified_ok"))
    return out.filter(~F.coalesce(F.col("limit_ok"), F.lit(False))
                      | ~F.coalesce(F.col("verified_ok"), F.lit(False)))


def merchant_metrics_check(merchants: DataFrame) -> DataFrame:
    """Commission within the size band; average ticket equals volume over count for active ones."""
    size = F.col("company_size")
    rate = F.col("commission_rate")
    commission_ok = None
    for name, (lo, hi) in COMMISSION_BANDS.items():
        val = rate.between(lo, hi)
        commission_ok = (F.when(size == name, val) if commission_ok is None
                         else commission_ok.when(size == name, val))
    count = F.col("monthly_transactions")
    implied = F.when(count == 0, F.lit(0)).otherwise(
        F.round(F.col("monthly_volume").try_cast(EXACT) / count.cast(EXACT), 2)
    ).cast("decimal(22,2)")
    ticket_ok = F.when(F.col("merchant_status") == "active",
                       F.abs(F.col("average_ticket").try_cast(EXACT) - F.col("implied_ticket"))
                       <= F.lit(0.01).cast(EXACT))
    return (merchants.select("merchant_id", "company_size", "merchant_status",
                             commission_ok.alias("commission_ok"), "average_ticket",
                             implied.alias("implied_ticket"))
            .withColumn("ticket_ok", ticket_ok)
            .select("merchant_id", "company_size", "merchant_status", "commission_ok",
                    "implied_ticket", "ticket_ok"))


def mask_payment_details(instruments: DataFrame) -> DataFrame:
    """Masked display text per instrument and whether the stored value matches it."""
    stored = F.col("masked_details")
    expected = F.when(F.col("payment_type") == "ewallet",
                      F.when(stored.contains("@"), stored)).otherwise(
        F.concat(F.lit("****"), F.col("last_four_digits")))
    return instruments.select("payment_method_id", "payment_type",
                              expected.alias("expected_masked"),
                              stored.eqNullSafe(expected).alias("masked_ok"))


def instrument_activity_check(instruments: DataFrame, as_of: str, idle_days: int = 60) -> DataFrame:
    """Instruments whose status contradicts their use.

    Active ones that were never used, have not been for ``idle_days`` before
    ``as_of``, or do not say when; blocked ones without a failed attempt.
    """
    unused = F.date_diff(F.to_date(F.lit(as_of)), F.to_date("last_used"))
    active = F.col("status") == "active"
    finding = (F.when(active & F.col("last_used").isNull() & (F.col("transactions_count") == 0), "never_used")
               .when(active & F.col("last_used").isNull(), "last_use_unknown")
               .when(active & (unused > idle_days), "long_unused")
               .when((F.col("status") == "blocked") & (F.col("failed_attempts") == 0), "no_failed_attempts"))
    return (instruments.select("payment_method_id", "user_id", "status", finding.alias("finding"),
                               unused.alias("unused_days"), "transactions_count", "failed_attempts")
            .filter(F.col("finding").isNotNull()))


def merchant_name_enrichment(dim_merchants: DataFrame, merchants: DataFrame) -> DataFrame:
    """Fill the dimension's merchant name from master data and compare categories."""
    master = merchants.select("merchant_id", F.col("company_name").alias("merchant_name"),
                              F.col("category").alias("master_category"))
    d = dim_merchants.select("merchant_id", "category")
    def norm(c):
        return F.lower(F.trim(F.col(c)))

    return (d.join(master, "merchant_id", "left")
            .select("merchant_id", "merchant_name", "category", "master_category",
                    (norm("category") == norm("master_category")).alias("category_matches")))


def orphan_references(raw: DataFrame, users: DataFrame, merchants: DataFrame,
                      instruments: DataFrame) -> DataFrame:
    """Ids used by transactions or instruments that have no master row."""
    def from_lines(id_col, master, master_id, ref_type):
        lines = raw.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), "batch_file", "line_no")
        orphans = lines.join(master.select(F.col(master_id).alias("id")), "id", "left_anti")
        return orphans.distinct().groupBy("id").agg(
            F.count(F.lit(1)).alias("rows"), F.min("batch_file").alias("first_seen")
        ).select(F.lit(ref_type).alias("ref_type"), "id", "rows", "first_seen")

    inst = (instruments.filter(F.col("user_id").isNotNull())
            .select(F.col("user_id").alias("id"), "payment_method_id")
            .join(users.select(F.col("user_id").alias("id")), "id", "left_anti")
            .groupBy("id").agg(F.count_distinct("payment_method_id").alias("rows"))
            .select(F.lit("instrument_user").alias("ref_type"), "id", "rows",
                    F.lit(None).cast("string").alias("first_seen")))
    return (from_lines("user_id", users, "user_id", "transaction_user")
            .unionByName(from_lines("merchant_id", merchants, "merchant_id",
                                    "transaction_merchant"))
            .unionByName(inst))


def cross_batch_duplicates(raw: DataFrame) -> DataFrame:
    """Transaction ids landed in two or more batch files.

    Only the lines of such ids, usually few, are compared with each other.
    """
    lines = raw.filter(F.col("transaction_id").isNotNull()).select("transaction_id", "batch_file", "line_no", "amount")
    lines = dealt_by(lines, "transaction_id")
    repeated = (lines.groupBy("transaction_id").agg(F.min("batch_file").alias("first"), F.max("batch_file").alias("last"))
                .filter("first < last").select("transaction_id"))
    lines = (lines.join(repeated, "transaction_id", "left_semi")
             .dropDuplicates(["transaction_id", "batch_file", "line_no"]))
    real_amount = F.when(~F.isnan("amount"), F.col("amount"))
    return (lines.groupBy("transaction_id").agg(
        F.count_distinct("batch_file").alias("batches"),
        F.count(F.lit(1)).alias("lines"),
        F.min("batch_file").alias("first_batch_file"),
        F.max("batch_file").alias("last_batch_file"),
        F.count_distinct(real_amount).alias("distinct_amounts"))
        .filter(F.col("batches") >= 2))


def late_arrivals(cleaned: DataFrame) -> DataFrame:
    """Per arrival day: rows and how many landed over an hour, a day or a week late."""
    rows = cleaned.filter(F.col("timestamp").isNotNull()).select(
        arrival_time().alias("_arrival"), "timestamp")
    # Both times are wall-clock (no zone), so the difference needs no session zone.
    lag = F.timestamp_diff("SECOND", F.col("timestamp"), F.col("_arrival"))
    return (rows.withColumn("_lag", lag)
            .groupBy(F.to_date("_arrival").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_lag") > 3600).alias("late_1h"),
                 F.count_if(F.col("_lag") > 86400).alias("late_1d"),
                 F.count_if(F.col("_lag") > 604800).alias("late_7d"),
                 F.max("_lag").alias("max_lag_seconds")))
