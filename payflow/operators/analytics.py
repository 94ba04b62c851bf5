"""Analytical queries over screened transactions, master data, FX rates and the star schema.

Aggregations group on business keys with partial (map-side) aggregation, so a
merchant or user holding a large share of rows is reduced before the shuffle.
Joins to small, bounded tables (FX lookup, outcome lists) broadcast only after
a size check; joins between large tables are shuffle joins whose hot keys are
split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payflow.functions.columns import MONEY_TYPE, money_sum, percent
from payflow.operators.running import running_total
from payflow.operators.star import (
    broadcast_if_small,
    first_per_transaction,
    first_per_transaction_keep_nulls,
)
from payflow.sources.scratch import saved

def _approved():
    return F.coalesce(F.col("status") == "approved", F.lit(False))


def _declined():
    return F.coalesce(F.col("status") == "declined", F.lit(False))


def _flagged():
    return F.col("suspicion_reason").isNotNull()


def _event_date():
    return F.to_date("timestamp")


def daily_fraud_trend(screened: DataFrame) -> DataFrame:
    """Per event date: rows, flagged rows, flagged money and flagged share."""
    flagged_amount = F.when(_flagged(), F.col("amount"))
    return (screened.filter(F.col("timestamp").isNotNull())
            .groupBy(_event_date().alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(_flagged()).alias("flagged"),
                 money_sum(flagged_amount).alias("flagged_amount"))
            .withColumn("flagged_pct", percent("flagged", "rows")))


def merchant_fraud_ranking(screened: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` merchants by flagged money (a top-k report), with their flagged share."""
    per = (screened.filter(F.col("merchant_id").isNotNull())
           .groupBy("merchant_id")
           .agg(F.count(F.lit(1)).alias("total_rows"),
                F.count_if(_flagged()).alias("flagged_rows"),
                money_sum(F.when(_flagged(), F.col("amount"))).alias("flagged_amount"))
           .filter(F.col("flagged_rows") > 0))
    top = per.orderBy(F.col("flagged_amount").desc(), F.col("merchant_id")).limit(k)
    w = Window.orderBy(F.col("flagged_amount").desc(), F.col("merchant_id"))
    return top.select(F.row_number().over(w).alias("rank"), "merchant_id", "total_rows",
                      "flagged_rows", "flagged_amount",
                      (F.col("flagged_rows") / F.col("total_rows")).alias("flagged_share"))


def approval_rates_by_provider(cleaned: DataFrame) -> DataFrame:
    """Rows, approvals, declines and approval percentage per method and provider."""
    return (cleaned.groupBy("payment_method", "payment_provider")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(_approved()).alias("approved"),
                 F.count_if(_declined()).alias("declined"))
            .withColumn("approval_pct", percent("approved", "rows")))


def decline_code_breakdown(screened: DataFrame) -> DataFrame:
    """Declined rows per response code, how many were flagged, and each code's share."""
    per = (screened.filter(_declined()).groupBy("response_code")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_if(_flagged()).alias("flagged")))
    # One row per response code reaches this window.
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return per.withColumn("share_pct", percent(F.col("rows"), total))


def payment_mix_by_country(cleaned: DataFrame) -> DataFrame:
    """Share of each payment method among a country's transactions."""
    per = cleaned.groupBy("country", "payment_method").agg(F.count(F.lit(1)).alias("rows"))
    # Aggregated rows: a handful of methods per country.
    total = F.sum("rows").over(Window.partitionBy("country"))
    return per.withColumn("share_pct", percent(F.col("rows"), total))


def user_daily_activity(cleaned: DataFrame) -> DataFrame:
    """Per user and event day: rows, outcomes, money, merchants and addresses."""
    firsts = first_per_transaction_keep_nulls(cleaned)
    return (firsts.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("user_id", _event_date().alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(_approved()).alias("approved"),
                 F.count_if(_declined()).alias("declined"),
                 money_sum("amount").alias("amount_total"),
                 F.count_distinct("merchant_id").alias("merchants"),
                 F.count_distinct("ip_address").alias("ip_addresses")))


def merchant_daily_summary(screened: DataFrame) -> DataFrame:
    """Per merchant and event day: rows, outcomes, flags, money and fees."""
    return (screened.filter(F.col("merchant_id").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("merchant_id", _event_date().alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(_approved()).alias("approved"),
                 F.count_if(_declined()).alias("declined"), F.count_if(_flagged()).alias("flagged"),
                 money_sum("amount").alias("amount_total"),
                 money_sum("transaction_fee").alias("fee_total")))


def user_instrument_summary(users: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per user: instruments, active ones, defaults and whether several are default."""
    per = instruments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("instruments"),
        F.count_if(F.col("status") == "active").alias("active"),
        F.count_if(F.col("is_default")).alias("defaults"))
    z = F.lit(0).cast("long")
    return (users.select("user_id", F.col("payment_methods_count").alias("declared_count"))
            .join(per, "user_id", "left")
            .select("user_id", F.coalesce("instruments", z).alias("instruments"),
                    F.coalesce("active", z).alias("active"),
                    F.coalesce("defaults", z).alias("defaults"),
                    (F.coalesce("defaults", z) > 1).alias("multiple_defaults"),
                    "declared_count"))


def fx_latest_rates(fx: DataFrame) -> DataFrame:
    """One rate per (date, currency): the latest publication (ties: the greater rate)."""
    order = F.struct("published_at", "usd_per_unit")
    best = F.max_by(F.struct("usd_per_unit", "source", "published_at"), order)
    return (fx.groupBy("rate_date", "currency")
            .agg(best.alias("_b"), F.count(F.lit(1)).alias("versions"))
            .select("rate_date", "currency", "_b.usd_per_unit", "_b.source", "_b.published_at",
                    "versions"))


def fx_lookup(fx: DataFrame, max_age_days: int = 7) -> DataFrame:
    """As-of lookup table: per (currency, day) the latest rate at most ``max_age_days`` old.

    Each resolved rate is expanded to the days it can serve, and the newest one
    wins per day.  The table grows with the FX feed only, never with the
    transactions, so it is safe to broadcast.
    """
    latest = fx_latest_rates(fx)
    served = latest.select(
        "currency", "rate_date", "usd_per_unit",
        F.explode(F.sequence(F.col("rate_date"),
                             F.date_add(F.col("rate_date"), max_age_days))).alias("day"))
    return (served.groupBy("currency", "day")
            .agg(F.max_by(F.struct("rate_date", "usd_per_unit"), F.col("rate_date")).alias("r"))
            .select("currency", "day", "r.rate_date", "r.usd_per_unit"))


def with_usd(rows: DataFrame, fx: DataFrame) -> DataFrame:
    """``rows`` with ``rate_date``, ``usd_per_unit`` and ``amount_usd`` at the latest rate on or before their day."""
    lookup = broadcast_if_small(fx_lookup(fx).toDF("_currency", "_day", "_rate_date", "_rate"))
    joined = rows.join(lookup, (F.col("currency") == F.col("_currency"))
                       & (_event_date() == F.col("_day")), "left")
    is_usd = F.coalesce(F.col("currency") == "USD", F.lit(False))
    rate = F.when(is_usd, F.lit(1.0)).otherwise(F.col("_rate"))
    return joined.select(*rows.columns, F.when(~is_usd, F.col("_rate_date")).alias("rate_date"),
                         rate.alias("usd_per_unit"), (F.col("amount") * rate).alias("amount_usd"))


def amounts_in_usd(cleaned: DataFrame, fx: DataFrame) -> DataFrame:
    """Each cleaned amount in US dollars at the latest rate on or before its event date."""
    return with_usd(cleaned, fx).select("batch_file", "line_no", "currency", "rate_date",
                                        "usd_per_unit", "amount_usd")


def daily_limit_breaches(cleaned: DataFrame, users: DataFrame) -> DataFrame:
    """User-days whose approved spending exceeds the user's daily limit."""
    cleaned = saved(cleaned.select("transaction_id", "batch_file", "line_no", "status", "user_id", "timestamp", "amount"))
    with_id = first_per_transaction(cleaned)
    no_id = cleaned.filter(F.col("transaction_id").isNull())
    # All NULL ids form one group: its first row in arrival order, by aggregation.
    first_no_id = (no_id.agg(F.min_by(F.struct(*cleaned.columns),
                                      F.struct("batch_file", "line_no")).alias("r"))
                   .filter(F.col("r").isNotNull()).select("r.*"))
    rows = with_id.unionByName(first_no_id)
    spend = (rows.filter(_approved() & F.col("user_id").isNotNull()
                         & F.col("timestamp").isNotNull() & F.col("amount").isNotNull())
             .groupBy("user_id", _event_date().alias("event_date"))
             .agg(F.count(F.lit(1)).alias("approved_rows"),
                  money_sum("amount").alias("approved_amount")))
    limits = users.select("user_id", "transaction_limit_daily").filter(
        F.col("transaction_limit_daily").isNotNull())
    return (spend.join(limits, "user_id")
            .filter(F.col("approved_amount") > F.col("transaction_limit_daily"))
            .withColumn("excess", (F.col("approved_amount") - F.col("transaction_limit_daily"))
                        .cast(MONEY_TYPE)))


def settlement_payouts(fact_rows: DataFrame) -> DataFrame:
    """Net amount due per merchant and settlement date from rows loaded as facts."""
    return (fact_rows.filter(_approved() & F.col("merchant_id").isNotNull()
                             & F.col("settlement_date").isNotNull())
            .groupBy("merchant_id", "settlement_date")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 money_sum("net_amount").alias("payout")))


def fee_revenue_by_merchant_month(fact: DataFrame, dim_merchants: DataFrame) -> DataFrame:
    """Approved volume, fees and net per merchant and month from the star schema."""
    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_TYPE)

    # time_key is yyyyMMddHH.  Summing by key first leaves one row per merchant and month to join.
    months = (fact.filter(_approved() & F.col("time_key").isNotNull() & F.col("merchant_key").isNotNull())
              .groupBy("merchant_key", F.expr("time_key div 10000").cast("int").alias("year_month"))
              .agg(F.count(F.lit(1)).alias("approved_facts"), total("amount").alias("amount_total"),
                   total("transaction_fee").alias("fee_total"), total("net_amount").alias("net_total")))
    return (months.join(dim_merchants.select("merchant_key", "merchant_id"), "merchant_key")
            .select("merchant_id", "year_month", "approved_facts", "amount_total", "fee_total", "net_total"))


def hourly_volume_star(fact: DataFrame, dim_time: DataFrame,
                       dim_payment_methods: DataFrame) -> DataFrame:
    """Facts and money per date, hour and payment method from the star schema."""
    t = broadcast_if_small(dim_time.select("time_key", "date", "hour"))
    pm = broadcast_if_small(dim_payment_methods.select("payment_method_key", "payment_method"))
    return (fact.filter(F.col("time_key").isNotNull() & F.col("payment_method_key").isNotNull())
            .join(t, "time_key").join(pm, "payment_method_key")
            .groupBy("date", "hour", "payment_method")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TYPE).alias("amount_total")))


def country_device_mix(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Users, facts and money per first-seen country and device."""
    u = dim_users.select("user_key", "country", "device_type")
    per_user = (fact.filter(F.col("user_key").isNotNull()).groupBy("user_key")
                .agg(F.count(F.lit(1)).alias("facts"), F.sum("amount").alias("amount")))
    return (per_user.join(u, "user_key").groupBy("country", "device_type")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("facts").alias("facts"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TYPE).alias("amount_total")))


def user_velocity_windows(cleaned: DataFrame, threshold: int = 5,
                          length: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Users with more than ``threshold`` transactions in a sliding event-time window."""
    firsts = first_per_transaction_keep_nulls(cleaned)
    rows = firsts.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return (rows.groupBy("user_id", F.window("timestamp", length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("rows"), money_sum("amount").alias("amount_total"))
            .filter(F.col("rows") > threshold)
            .select("user_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "rows", "amount_total"))


def processing_time_percentiles(cleaned: DataFrame,
                                percentiles: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of processing time per method and provider.

    Instead of gathering each group's values in one task, the rows are first
    reduced to a histogram (group, value, count) with map-side aggregation; the
    running count over the histogram gives each percentile exactly.  The work
    per group is bounded by its number of distinct millisecond values.
    """
    keys = ["payment_method", "payment_provider"]
    hist = (cleaned.filter(F.col("processing_time_ms").isNotNull())
            .groupBy(*keys, "processing_time_ms").agg(F.count(F.lit(1)).alias("n")))
    g = Window.partitionBy(*keys)
    running = g.orderBy("processing_time_ms").rowsBetween(Window.unboundedPreceding, 0)
    hist = (hist.withColumn("_cum", F.sum("n").over(running))
            .withColumn("_total", F.sum("n").over(g)))
    aggs = [F.first("_total").alias("rows")]
    for p in percentiles:
        reached = F.col("_cum") * 100 >= F.col("_total") * p
        aggs.append(F.min(F.when(reached, F.col("processing_time_ms"))).alias(f"p{p}"))
    aggs.append(F.max("processing_time_ms").alias("max_ms"))
    return hist.groupBy(*keys).agg(*aggs)


def user_spend_outliers(cleaned: DataFrame, min_rows: int = 10,
                        z_limit: float = 4.0) -> DataFrame:
    """Rows whose amount lies over ``z_limit`` standard deviations from the user's mean."""
    rows = cleaned.filter(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
    stats = (rows.groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("amount").alias("user_mean"),
                  F.stddev_pop("amount").alias("user_std"))
             .filter((F.col("_n") >= min_rows) & (F.col("user_std") > 0)))
    z = (F.col("amount") - F.col("user_mean")) / F.col("user_std")
    return (rows.select("batch_file", "line_no", "user_id", "amount")
            .join(stats.drop("_n"), "user_id")
            .withColumn("z", z)
            .filter(F.abs(F.col("z")) > z_limit)
            .select("batch_file", "line_no", "user_id", "amount", "user_mean", "user_std", "z"))


def approx_distinct_users_per_merchant(cleaned: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct users per merchant and day.

    The sketch of a group with few users stays small and nearly exact.
    """
    rows = cleaned.filter(F.col("merchant_id").isNotNull() & F.col("timestamp").isNotNull())
    return (rows.groupBy("merchant_id", _event_date().alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_buckets)).alias("_est"))
            .select("merchant_id", "event_date", "rows",
                    F.least(F.col("_est"), F.col("rows")).alias("users_estimate")))


def approx_amount_quantiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per currency (GK sketch)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (cleaned.filter(F.col("amount").isNotNull()).groupBy("currency")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("currency", "rows", F.col("_q")[0].alias("q50"),
                    F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")))


def approx_heavy_merchants(cleaned: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants carrying more than ``share`` of all rows, in one pass over the data.

    Counts per merchant come from one map-side-combined aggregation, which is
    checkpointed; the grand total is summed from those counts, so the input is
    read once.  The counts are exact, well inside the allowed error.
    """
    counts = (cleaned.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
              .checkpoint(eager=True))
    total = counts.agg(F.sum("rows_estimate")).first()[0] or 0
    return counts.filter(F.col("merchant_id").isNotNull()
                         & (F.col("rows_estimate") > F.lit(total * share)))


def merchant_daily_volume_usd(cleaned: DataFrame, fx: DataFrame) -> DataFrame:
    """Approved volume per merchant and event day in US dollars, with rows left unconverted.

    Every other money total mixes currencies; this one converts each approved
    amount at the as-of rate of ``amounts_in_usd`` before summing.
    """
    rows = with_usd(cleaned.filter(_approved() & F.col("merchant_id").isNotNull()
                                   & F.col("timestamp").isNotNull()), fx)
    return (rows.groupBy("merchant_id", _event_date().alias("event_date"))
            .agg(F.count(F.lit(1)).alias("approved_rows"),
                 F.count_if(F.col("amount_usd").isNull()).alias("unconverted_rows"),
                 money_sum("amount_usd").alias("approved_usd")))


def user_country_drift(normal: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Users whose normal rows come from countries other than their first-seen one.

    One row per (user, other country): rows from that country and when it was
    first seen, next to the country the user dimension holds.
    """
    def known(country):  # a padded code is the same country; an unknown one is no other country
        return F.when(F.upper(F.trim(country)) != "UNKNOWN", F.trim(country))

    dim = dim_users.select("user_id", known("country").alias("first_country"))
    per_country = (normal.filter(F.col("user_id").isNotNull()).groupBy("user_id", known("country").alias("country"))
                   .agg(F.count(F.lit(1)).alias("rows"), F.min("batch_file").alias("first_batch_file")))
    return (per_country.join(dim, "user_id").filter(F.col("country") != F.col("first_country"))
            .select("user_id", "first_country", "country", "rows", "first_batch_file"))


def _trimmed_approved():
    return F.coalesce(F.trim("status") == "approved", F.lit(False))


def merchant_chargeback_exposure(screened: DataFrame, merchants: DataFrame, fx: DataFrame) -> DataFrame:
    """Merchants ranked by expected loss: flagged but approved US dollars times their chargeback rate.

    Equal losses share a rank.  A merchant without a rate has no loss and no
    rank; one with several master rows counts with its lowest rate.
    """
    exposed = first_per_transaction_keep_nulls(screened.filter(
        _trimmed_approved() & _flagged() & F.col("merchant_id").isNotNull()))
    rates = merchants.groupBy("merchant_id").agg(F.min("chargeback_rate").alias("chargeback_rate"))
    losses = saved(with_usd(exposed, fx).groupBy("merchant_id")
                   .agg(F.count(F.lit(1)).alias("exposed_rows"),
                        F.count_if(F.col("amount_usd").isNull()).alias("unconverted_rows"),
                        F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("exposed_usd"))
                   .join(rates, "merchant_id", "left")
                   .withColumn("expected_loss_usd", F.col("exposed_usd") * F.col("chargeback_rate") / 100))
    # Bands of similar losses, greatest first, so that no task ranks all merchants.
    band = -F.floor(F.log1p(F.greatest("expected_loss_usd", F.lit(0.0))) * 64)
    sizes = (losses.filter(F.col("expected_loss_usd").isNotNull()).groupBy("expected_loss_usd")
             .agg(F.count(F.lit(1)).alias("_merchants")).withColumn("_band", band))
    ranks = running_total(sizes, [], "_band", [F.desc("expected_loss_usd")], F.col("_merchants"), "_greater")
    return (losses.join(ranks, "expected_loss_usd", "left")
            .select("merchant_id", "exposed_rows", "unconverted_rows", "exposed_usd", "chargeback_rate",
                    "expected_loss_usd", (F.col("_greater") + 1).cast("int").alias("loss_rank")))


def merchant_volume_spikes(cleaned: DataFrame, fx: DataFrame, days: int = 28, min_active_days: int = 7,
                           factor: float = 10.0) -> DataFrame:
    """Days on which a merchant's approved US dollars exceed ``factor`` times its usual day.

    The usual day is the mean of its active days among the ``days`` before, of
    which there must be ``min_active_days``.  The window sees one row per
    merchant and day.
    """
    counted = first_per_transaction_keep_nulls(cleaned).filter(
        _trimmed_approved() & F.col("merchant_id").isNotNull() & F.col("timestamp").isNotNull())
    daily = (with_usd(counted, fx).filter(F.col("amount_usd").isNotNull())
             .groupBy("merchant_id", _event_date().alias("event_date")).agg(F.sum("amount_usd").alias("volume_usd")))
    before = Window.partitionBy("merchant_id").orderBy(F.unix_date("event_date")).rangeBetween(-days, -1)
    return (daily.withColumn("active_days", F.count(F.lit(1)).over(before).cast("int"))
            .withColumn("usual_usd", F.avg("volume_usd").over(before))
            .filter((F.col("active_days") >= min_active_days) & (F.col("volume_usd") > factor * F.col("usual_usd"))))


def repeated_decline_runs(cleaned: DataFrame, min_declines: int = 2, max_gap: str = "24 hours") -> DataFrame:
    """Series of a user's consecutive declined payments, and the payment that followed in time.

    Counting the other payments before each row puts every series, with the
    payment that ends it, in a group of its own; a user with a large share of
    all rows is thus worked on in many tasks.
    """
    rows = (first_per_transaction_keep_nulls(cleaned)
            .filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("user_id", "merchant_id", "batch_file", "line_no", "timestamp", "amount",
                    F.trim("status").alias("status"), _event_date().alias("_day")))
    order = ["timestamp", "batch_file", "line_no"]
    declined = F.coalesce(F.col("status") == "declined", F.lit(False))
    gap = F.expr(f"interval {max_gap}")
    rows = running_total(saved(rows), ["user_id"], "_day", order, F.when(declined, 0).otherwise(1), "_others")
    series = Window.partitionBy("user_id", "_others").orderBy(*order)
    starts = F.coalesce(F.col("timestamp") > F.lag("timestamp").over(series) + gap, F.lit(True))
    following = F.struct(F.lead("timestamp").over(series).alias("timestamp"), F.lead("status").over(series).alias("status"),
                         F.lead("amount").over(series).alias("amount"))
    runs = (rows.withColumn("_starts", starts.cast("int")).withColumn("_next", following)
            .withColumn("_run", F.sum("_starts").over(series)).filter(declined)
            .groupBy("user_id", "_others", "_run")
            .agg(F.min(F.struct(*order)).alias("_first"), F.max("timestamp").alias("last_declined"),
                 F.count(F.lit(1)).alias("declines"), F.count_distinct("merchant_id").alias("merchants"),
                 F.max_by("_next", F.struct(*order)).alias("_next")))
    soon = F.col("_next.timestamp") <= F.col("last_declined") + gap
    return (runs.filter(F.col("declines") >= min_declines)
            .select("user_id", "_first.batch_file", "_first.line_no", F.col("_first.timestamp").alias("first_declined"),
                    "last_declined", "declines", "merchants", F.when(soon, F.col("_next.status")).alias("next_status"),
                    F.when(soon, F.col("_next.amount")).alias("next_amount")))
