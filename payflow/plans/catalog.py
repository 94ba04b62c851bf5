"""Named queries over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds
``raw_transactions.parquet``, ``app_users.parquet``, ``merchants.parquet``,
``payment_instruments.parquet`` and ``fx_rates.parquet``, and returns a
DataFrame.  Jobs that write (zones, CSV exports, warehouse loads) write under a
new folder inside the session's checkpoint folder and return what they read
back, so the result always reflects the files actually written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.functions.rules import DEFAULT_RULES, FraudRules, Rule, RuleList
from payflow.operators import analytics, blanking, checks, graph, models, reports, restatement, star, warehouse
from payflow.operators.cleaning import clean_lines
from payflow.operators.cleaning import clean_transactions as _clean
from payflow.operators.cleaning import dedup_keep_first as _dedup
from payflow.operators.screening import label_suspicion as _label
from payflow.operators.screening import fired_reasons, normal_rows, rule_flags, screen, tag_lines
from payflow.plans import compaction, erasure, reconcile
from payflow.plans.zones import Lake, load_new_batches, read_side, read_zone, write_split, zone_assignments
from payflow.plans.zones import screen_batches as _screen_job
from payflow.schemas import CLEAN_COLUMNS
from payflow.session import scratch_dir
from payflow.sources import lake as lake_io
from payflow.sources.scratch import saved

#: Batches whose file name sorts before this make up the first of two incremental loads.
EARLY_BATCHES_BEFORE = "transactions_20260815"


# --------------------------------------------------------------------------- inputs

def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines of ``raw_transactions`` with the declared schema."""
    return lake_io.read_raw_batches(spark, lake_io.table_path(data_dir, "raw_transactions"))


def cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of every batch (unparseable timestamps left out)."""
    return _clean(raw_lines(spark, data_dir))


def screened_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with their winning fraud reason."""
    return screen(cleaned_rows(spark, data_dir), DEFAULT_RULES)


def normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows no rule flags: the rows bound for the warehouse."""
    return normal_rows(screened_rows(spark, data_dir))


def _table(spark, data_dir, name):
    return lake_io.read_table(spark, data_dir, name)


# --------------------------------------------------------------------------- ingest

def read_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with the declared schema and their lineage."""
    return raw_lines(spark, data_dir)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of every batch."""
    return cleaned_rows(spark, data_dir)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First line per (batch, transaction id) and how many distinct lines it stood for."""
    return _dedup(raw_lines(spark, data_dir), with_copies=True).select(
        "batch_file", "line_no", "transaction_id", "amount", "copies")


def label_suspicion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning fraud reason per cleaned row."""
    return _label(cleaned_rows(spark, data_dir), DEFAULT_RULES)


def split_suspicious(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normal and suspicious sides, then read both back tagged by side."""
    lake = Lake(scratch_dir(spark, "split"))
    # Range order on batch_file keeps each task to a few arrival days when writing.
    screened = screen(_clean(raw_lines(spark, data_dir), ordered=True), DEFAULT_RULES)
    write_split(screened, lake)
    normal_side = read_side(spark, lake, "processed").select(
        *CLEAN_COLUMNS, F.lit("normal").alias("side"),
        F.lit(None).cast("string").alias("suspicion_reason"))
    suspicious_side = read_side(spark, lake, "suspicious").select(
        *CLEAN_COLUMNS, F.lit("suspicious").alias("side"), "suspicion_reason")
    return normal_side.unionByName(suspicious_side)


def screen_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job into a new lake folder and report each kept line's zone."""
    lake = Lake(scratch_dir(spark, "lake"))
    _screen_job(raw_lines(spark, data_dir), lake, DEFAULT_RULES)
    return zone_assignments(spark, lake)


def rules_with_three_ds() -> RuleList:
    """The usual rules, with one for high amounts without 3-D Secure in the middle."""
    *first, international, frequency = DEFAULT_RULES.as_list().rules
    unsecured = Rule("Monto alto sin 3-D Secure", ~F.col("three_ds_verified") & (F.col("amount") > 500))
    return RuleList([*first, unsecured, international, frequency])


def screen_with_own_rules(spark: SparkSession, data_dir: str, rules: RuleList | None = None) -> DataFrame:
    """Screen all batches into a new lake by a caller's own ordered rules; per row, all reasons and the winner's."""
    rules = rules or rules_with_three_ds()
    lake = Lake(scratch_dir(spark, "lake"))
    _screen_job(raw_lines(spark, data_dir), lake, rules)
    stored = read_zone(spark, lake, "processed").withColumn("suspicion_reason", F.lit(None).cast("string"))
    return fired_reasons(stored.unionByName(read_zone(spark, lake, "suspicious")), rules)


def compact_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all batches twice, compact the zones into a new lake and report its batches, rows and files."""
    lake, compacted = Lake(scratch_dir(spark, "lake")), Lake(scratch_dir(spark, "compacted"))
    for _ in range(2):
        _screen_job(raw_lines(spark, data_dir), lake, DEFAULT_RULES)
    compaction.compact_zones(spark, lake, compacted)
    return compaction.stored_files(spark, compacted)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, screen and load all batches, then erase inactive users everywhere and count their rows."""
    store, erased = erasure.Store(scratch_dir(spark, "store")), erasure.Store(scratch_dir(spark, "erased"))
    raw_lines(spark, data_dir).write.parquet(store.table("raw_transactions"))
    for name in erasure.MASTER_TABLES:
        _table(spark, data_dir, name).write.parquet(store.table(name))
    _screen_job(raw_lines(spark, data_dir), store.lake, DEFAULT_RULES)
    load_new_batches(spark, store.lake, store.warehouse)
    leaving = _table(spark, data_dir, "app_users").filter("account_status = 'inactive'")
    found = erasure.erase_users(spark, leaving, store, erased)
    return found.filter(~F.col("table_name").isin("rejected", "alerts"))


def inject_nulls(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """All landed lines with currencies and addresses blanked in a set share, to test their cleaning."""
    return blanking.inject_nulls(raw_lines(spark, data_dir), {"currency": 0.005, "ip_address": 0.01}, seed)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, set aside what the warehouse cannot take, and read back both quarantines."""
    lake = Lake(scratch_dir(spark, "lake"))
    _screen_job(raw_lines(spark, data_dir), lake, DEFAULT_RULES)
    wh = scratch_dir(spark, "warehouse")
    warehouse.set_aside_failing(spark, read_zone(spark, lake, "processed"), wh)
    cols = ["batch_file", "line_no", "transaction_id", "stage", "reason"]
    return read_zone(spark, lake, "rejected").select(*cols).unionByName(
        warehouse.read_warehouse_table(spark, wh, warehouse.REJECTED_FACTS).select(*cols))


def write_csv_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every batch as headed CSV in its own folder and read the export back."""
    out = scratch_dir(spark, "csv-batches")
    lake_io.write_csv_batches(raw_lines(spark, data_dir), out)
    return lake_io.read_csv_batches(spark, out)


# --------------------------------------------------------------------------- reports

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark type, rows and non-NULL values of every column of the five source tables."""
    names = ["raw_transactions", "app_users", "merchants", "payment_instruments", "fx_rates"]
    return reports.column_profile({n: _table(spark, data_dir, n) for n in names})


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw transaction column (NULL, or NaN in doubles), most first."""
    return reports.null_report(raw_lines(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per batch before and after keep-first deduplication on transaction id."""
    return reports.duplicate_report(raw_lines(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five raw, cleaned and flagged rows in arrival order."""
    s = screened_rows(spark, data_dir)
    return reports.preview_rows(raw_lines(spark, data_dir), cleaned_rows(spark, data_dir),
                                s.filter(F.col("suspicion_reason").isNotNull()))


def profile_before_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-NULL count of each business column before and after cleaning."""
    return reports.profile_before_after(raw_lines(spark, data_dir),
                                        cleaned_rows(spark, data_dir))


def high_frequency_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more cleaned rows in one batch than the frequency threshold."""
    return reports.high_frequency_users(cleaned_rows(spark, data_dir),
                                        DEFAULT_RULES.frequency_threshold)


def fraud_rule_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and money won by each fraud rule, next to the normal rows."""
    return reports.fraud_rule_totals(screened_rows(spark, data_dir))


def suspicious_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows, flagged rows and the flagged percentage."""
    return reports.suspicious_rate(screened_rows(spark, data_dir))


def reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rows per winning reason, ranked."""
    return reports.reason_breakdown(screened_rows(spark, data_dir))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: loaded, deduplicated, rejected, cleaned, suspicious and normal lines."""
    raw = raw_lines(spark, data_dir)
    return reports.batch_metrics_from_tags(raw, tag_lines(clean_lines(raw), DEFAULT_RULES))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and money per combination of rules fired independently, to tune thresholds."""
    return reports.rule_overlap(rule_flags(cleaned_rows(spark, data_dir), DEFAULT_RULES))


def review_sample_per_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of up to twenty flagged rows per reason for manual review."""
    return reports.review_sample(screened_rows(spark, data_dir), k=20)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments per payment type, status and country value."""
    return reports.value_frequencies(_table(spark, data_dir, "payment_instruments"))


def provider_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers per payment type, counted and ranked."""
    return reports.provider_frequencies(_table(spark, data_dir, "payment_instruments"))


def instrument_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument count, defaults, mean usage and money processed."""
    return reports.instrument_totals(_table(spark, data_dir, "payment_instruments"))


# --------------------------------------------------------------------------- checks

def derive_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local currency per cleaned row and whether currency and international flag agree."""
    return checks.derive_currency(cleaned_rows(spark, data_dir))


def fee_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines whose stored fee or net amount breaks the fee rule."""
    return checks.fee_consistency(raw_lines(spark, data_dir))


def settlement_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose settlement date is missing, unexpected or out of range."""
    return checks.settlement_date_check(cleaned_rows(spark, data_dir))


def kyc_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose daily limit or verified flag contradicts their KYC level."""
    return checks.kyc_limit_check(_table(spark, data_dir, "app_users"))


def merchant_metrics_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant commission band and average-ticket consistency."""
    return checks.merchant_metrics_check(_table(spark, data_dir, "merchants"))


def mask_payment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected masked display text per instrument and whether the stored one matches."""
    return checks.mask_payment_details(_table(spark, data_dir, "payment_instruments"))


def merchant_name_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant dimension members named from master data, with category agreement."""
    dim = star.build_dimension(spark, "dim_merchants", normal(spark, data_dir))
    return checks.merchant_name_enrichment(dim, _table(spark, data_dir, "merchants"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and merchant ids used without a master-data row."""
    return checks.orphan_references(
        raw_lines(spark, data_dir), _table(spark, data_dir, "app_users"),
        _table(spark, data_dir, "merchants"), _table(spark, data_dir, "payment_instruments"))


def cross_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids landed in more than one batch file."""
    return checks.cross_batch_duplicates(raw_lines(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, how late transactions land after their event time."""
    return checks.late_arrivals(cleaned_rows(spark, data_dir))


# --------------------------------------------------------------------------- star schema

def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour dimension of the normal rows with each hour's first-seen timestamp."""
    return star.build_dimension(spark, "dim_time", normal(spark, data_dir))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension: first-seen country and device, dense keys in first-seen order."""
    return star.build_dimension(spark, "dim_users", normal(spark, data_dir))


def dim_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant dimension: first-seen category, empty name, dense keys."""
    return star.build_dimension(spark, "dim_merchants", normal(spark, data_dir))


def dim_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (method, provider) pairs of normal rows, NULL provider as one value."""
    return star.build_dimension(spark, "dim_payment_methods", normal(spark, data_dir))


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table: first passing normal row per transaction id with resolved keys."""
    return star.build_star(spark, normal(spark, data_dir))["fact_transactions"]


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each warehouse constraint among normal rows bound for it."""
    return star.check_constraints(normal(spark, data_dir))


def resolve_time_key_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour key next to the key an exact-timestamp lookup would find, per fact."""
    n = saved(normal(spark, data_dir).select("transaction_id", "timestamp", "amount", "status", "response_code",
                                             "response_message", "batch_file", "line_no"))
    return star.exact_time_keys(star.fact_candidates(n), star.build_dimension(
        spark, "dim_time", n))


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the processed zone of a fresh ingest run into a new warehouse folder."""
    _, wh = screened_and_loaded(spark, data_dir)
    return warehouse.row_counts(spark, wh)


def screened_and_loaded(spark: SparkSession, data_dir: str) -> tuple[Lake, str]:
    """A new lake and warehouse folder holding all batches."""
    lake, wh = Lake(scratch_dir(spark, "lake")), scratch_dir(spark, "warehouse")
    _screen_job(raw_lines(spark, data_dir), lake, DEFAULT_RULES)
    load_new_batches(spark, lake, wh)
    return lake, wh


def lake_to_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, what became of every landed line on its way to the warehouse."""
    return reconcile.reconciliation(spark, raw_lines(spark, data_dir), *screened_and_loaded(spark, data_dir))


def reprocess_with_new_rules(spark: SparkSession, data_dir: str,
                             rules: FraudRules = FraudRules(attempt_threshold=2, amount_column="amount_usd")) -> DataFrame:
    """Lines that other fraud rules move: all batches screened again and the warehouse rebuilt."""
    lake, wh = screened_and_loaded(spark, data_dir)
    return reconcile.reprocess(spark, raw_lines(spark, data_dir), lake, wh, scratch_dir(spark, "warehouse"), rules,
                               _table(spark, data_dir, "fx_rates"))


def _loaded_warehouse(spark, data_dir):
    wh = scratch_dir(spark, "warehouse")
    warehouse.load_normal_rows(spark, normal(spark, data_dir), wh, materialize=True)
    return {n: warehouse.read_warehouse_table(spark, wh, n)
            for n in star.DIMENSIONS + ["fact_transactions"]}, wh


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per warehouse table and facts whose keys did not resolve, after a load."""
    _, wh = _loaded_warehouse(spark, data_dir)
    return warehouse.warehouse_metrics(spark, wh)


def incremental_warehouse_load(spark: SparkSession, data_dir: str,
                               early_before: str = EARLY_BATCHES_BEFORE) -> DataFrame:
    """Two loads, batches named before ``early_before`` then all; each user's keys after both."""
    rows = normal(spark, data_dir)
    wh = scratch_dir(spark, "warehouse")
    rows = saved(rows.select(*star.SOURCE_COLUMNS))
    warehouse.load_normal_rows(spark, rows.filter(F.col("batch_file") < early_before), wh)
    run1 = saved(warehouse.read_warehouse_table(spark, wh, "dim_users"))
    warehouse.load_normal_rows(spark, rows, wh)
    run2 = warehouse.read_warehouse_table(spark, wh, "dim_users")
    return (run2.join(run1.select("user_id", F.col("user_key").alias("key_run1")),
                      "user_id", "left")
            .select("user_id", "key_run1", F.col("user_key").alias("key_run2"),
                    "country", "device_type"))


def insert_if_absent(spark: SparkSession, data_dir: str,
                     early_before: str = EARLY_BATCHES_BEFORE) -> DataFrame:
    """Insert new users' first rows into a target holding the early batches' users."""
    rows = normal(spark, data_dir).filter(F.col("user_id").isNotNull())
    target = star.user_members(rows.filter(F.col("batch_file") < early_before)).select(
        "user_id", "country", "device_type").checkpoint(eager=True)
    new = star.user_members(rows).select("user_id", "country", "device_type")
    inserted = warehouse.insert_if_absent(new, target, ["user_id"], null_safe=True)
    return (target.withColumn("origin", F.lit("existing"))
            .unionByName(inserted.withColumn("origin", F.lit("inserted"))))


def fee_revenue_by_merchant_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved volume, fees and net per merchant and month from a loaded warehouse."""
    t, _ = _loaded_warehouse(spark, data_dir)
    return analytics.fee_revenue_by_merchant_month(t["fact_transactions"], t["dim_merchants"])


def hourly_volume_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and money per date, hour and payment method from a loaded warehouse."""
    t, _ = _loaded_warehouse(spark, data_dir)
    return analytics.hourly_volume_star(t["fact_transactions"], t["dim_time"],
                                        t["dim_payment_methods"])


def country_device_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, facts and money per first-seen country and device from a loaded warehouse."""
    t, _ = _loaded_warehouse(spark, data_dir)
    return analytics.country_device_mix(t["fact_transactions"], t["dim_users"])


def settlement_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net amount due per merchant and settlement date from rows loaded as facts."""
    return analytics.settlement_payouts(star.fact_candidates(normal(spark, data_dir)))


# --------------------------------------------------------------------------- analytics

def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, flagged rows, flagged money and flagged share per event date."""
    return analytics.daily_fraud_trend(screened_rows(spark, data_dir))


def merchant_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty merchants by flagged money, with their flagged share."""
    return analytics.merchant_fraud_ranking(screened_rows(spark, data_dir), k=20)


def approval_rates_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval and decline rates per payment method and provider."""
    return analytics.approval_rates_by_provider(cleaned_rows(spark, data_dir))


def daily_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-days whose approved spending exceeds the user's daily limit."""
    return analytics.daily_limit_breaches(cleaned_rows(spark, data_dir),
                                          _table(spark, data_dir, "app_users"))


def amounts_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned amount in US dollars at the latest rate on or before its day."""
    return analytics.amounts_in_usd(cleaned_rows(spark, data_dir),
                                    _table(spark, data_dir, "fx_rates"))


def decline_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declined rows per response code, flagged ones and each code's share."""
    return analytics.decline_code_breakdown(screened_rows(spark, data_dir))


def fx_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One FX rate per date and currency, later corrections winning."""
    return analytics.fx_latest_rates(_table(spark, data_dir, "fx_rates"))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and event day: rows, outcomes, money, merchants and addresses."""
    return analytics.user_daily_activity(cleaned_rows(spark, data_dir))


def merchant_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and event day: rows, outcomes, flags, money and fees."""
    return analytics.merchant_daily_summary(screened_rows(spark, data_dir))


def payment_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each payment method among a country's transactions."""
    return analytics.payment_mix_by_country(cleaned_rows(spark, data_dir))


def user_instrument_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: instruments, active ones, defaults and several defaults."""
    return analytics.user_instrument_summary(_table(spark, data_dir, "app_users"),
                                             _table(spark, data_dir, "payment_instruments"))


def user_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than five transactions in a ten-minute sliding window."""
    return analytics.user_velocity_windows(cleaned_rows(spark, data_dir))


def processing_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank processing-time percentiles per method and provider."""
    return analytics.processing_time_percentiles(cleaned_rows(spark, data_dir))


def user_spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose amount lies over four standard deviations from the user's mean."""
    return analytics.user_spend_outliers(cleaned_rows(spark, data_dir))


def approx_distinct_users_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct paying users per merchant and day."""
    return analytics.approx_distinct_users_per_merchant(cleaned_rows(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per currency."""
    return analytics.approx_amount_quantiles(cleaned_rows(spark, data_dir))


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants holding more than one percent of all cleaned rows, in one pass."""
    return analytics.approx_heavy_merchants(cleaned_rows(spark, data_dir))


def shared_ip_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of users connected through shared client addresses."""
    return graph.shared_ip_user_groups(cleaned_rows(spark, data_dir))


def transaction_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score of the last week's transactions against what was usual for their user and merchant before."""
    return models.transaction_anomaly_model(cleaned_rows(spark, data_dir), _table(spark, data_dir, "app_users"),
                                            _table(spark, data_dir, "merchants"))


def merchant_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of merchant behaviour with far-from-centre outliers flagged."""
    return models.merchant_behaviour_clusters(screened_rows(spark, data_dir),
                                              _table(spark, data_dir, "merchants"))


def merchant_daily_volume_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved volume per merchant and day converted to US dollars."""
    return analytics.merchant_daily_volume_usd(cleaned_rows(spark, data_dir),
                                               _table(spark, data_dir, "fx_rates"))


def user_country_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal rows from countries other than the user's first-seen country."""
    n = saved(normal(spark, data_dir).select("batch_file", "line_no", "user_id", "country", "device_type"))
    return analytics.user_country_drift(n, star.build_dimension(spark, "dim_users", n))


def merchant_chargeback_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants ranked by the chargeback loss to expect from flagged but approved payments."""
    return analytics.merchant_chargeback_exposure(screened_rows(spark, data_dir), _table(spark, data_dir, "merchants"),
                                                  _table(spark, data_dir, "fx_rates"))


def merchant_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a merchant sold over ten times its usual day."""
    return analytics.merchant_volume_spikes(cleaned_rows(spark, data_dir), _table(spark, data_dir, "fx_rates"))


def restated_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved volume per event day as each later day's report knew it."""
    return restatement.restated_daily_volume(cleaned_rows(spark, data_dir), _table(spark, data_dir, "fx_rates"))


def repeated_decline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users declined several times in a row, and whether a payment then went through."""
    return analytics.repeated_decline_runs(cleaned_rows(spark, data_dir))


def instrument_activity_check(spark: SparkSession, data_dir: str, as_of: str = "2026-09-30") -> DataFrame:
    """Stored instruments whose status contradicts their use as of a day."""
    return checks.instrument_activity_check(_table(spark, data_dir, "payment_instruments"), as_of)
