"""How each day's approved volume in US dollars, once reported, changes afterwards.

Late transactions add to a day that was reported before, and late or corrected
exchange rates revalue it.  The rows are first summed per event day, currency and
landing day, which leaves a table that grows with days, not with transactions.
Everything after that is worked out from this table and the rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payflow.functions.columns import arrival_date
from payflow.operators.star import first_per_transaction_keep_nulls
from payflow.sources.scratch import saved


def known_rates(fx: DataFrame, max_age_days: int = 7) -> DataFrame:
    """``event_date, currency, report_date, rate``: the rate for an event day from each day on which one was published.

    The latest rate date at most ``max_age_days`` before the event wins, then its latest publication.
    """
    published = (fx.withColumn("event_date", F.explode(F.sequence("rate_date", F.date_add("rate_date", max_age_days))))
                 .groupBy("event_date", "currency", F.to_date("published_at").alias("report_date"))
                 .agg(F.max(F.struct("rate_date", "published_at", "usd_per_unit")).alias("best")))
    so_far = Window.partitionBy("event_date", "currency").orderBy("report_date")
    return published.select("event_date", "currency", "report_date", F.max("best").over(so_far)["usd_per_unit"].alias("rate"))


def restated_daily_volume(cleaned: DataFrame, fx: DataFrame) -> DataFrame:
    """Per event day and day of report, the volume known then, what landed and what was revalued.

    There is a row for each day on which a transaction of the event day landed
    or the rate of an earlier one changed.  Transactions count once, at their
    first line; those without an amount or a known rate are ``unconverted_rows``.
    """
    sold = first_per_transaction_keep_nulls(
        cleaned.select("transaction_id", "batch_file", "line_no", "timestamp", "status", "currency", "amount")
    ).filter(F.col("timestamp").isNotNull() & (F.trim("status") == "approved"))
    landed = saved(sold.groupBy(F.to_date("timestamp").alias("event_date"), F.coalesce("currency", F.lit("")).alias("currency"),
                                arrival_date("batch_file").alias("report_date"))
                   .agg(F.count(F.lit(1)).alias("new"), F.count("amount").alias("valued"), F.sum("amount").alias("amount")), "landed")
    pairs = landed.select("event_date", "currency").distinct()
    rates = known_rates(fx.filter("currency <> 'USD'")).join(pairs, ["event_date", "currency"], "left_semi")
    events = saved(landed.join(rates, ["event_date", "currency", "report_date"], "full"), "events")

    # Every currency of an event day gets a row for each of its report days.
    days = events.select("event_date", "report_date").distinct().join(pairs, "event_date")
    timeline = Window.partitionBy("event_date", "currency").orderBy("report_date")
    so_far = timeline.rowsBetween(Window.unboundedPreceding, 0)
    known = (days.join(events, ["event_date", "currency", "report_date"], "left")
             .withColumn("rate", F.when(F.col("currency") == "USD", 1.0).otherwise(F.last("rate", ignorenulls=True).over(so_far)))
             .withColumn("new", F.coalesce("new", F.lit(0)))
             .withColumn("total", F.sum("new").over(so_far))
             .withColumn("valued", F.coalesce(F.sum("valued").over(so_far), F.lit(0)))
             .withColumn("usd", F.sum("amount").over(so_far) * F.col("rate"))
             .withColumn("revalued", F.when(~F.col("rate").eqNullSafe(F.lag("rate").over(timeline)), F.col("total") - F.col("new"))))
    return (known.groupBy("event_date", "report_date")
            .agg(F.sum("new").alias("new_rows"), F.coalesce(F.sum("revalued"), F.lit(0)).alias("revalued_rows"),
                 F.sum("total").alias("total_rows"),
                 F.sum(F.col("total") - F.when(F.col("rate").isNotNull(), F.col("valued")).otherwise(0)).alias("unconverted_rows"),
                 F.coalesce(F.sum("usd"), F.lit(0.0)).alias("total_usd"))
            .filter("new_rows > 0 or revalued_rows > 0"))
