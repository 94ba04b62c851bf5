"""Analytics on hand-computed cases: percentiles, windows, limits and FX as-of lookups."""

import datetime as dt

from payflow.operators import analytics
from payflow.operators.cleaning import clean_transactions
from rows import raw_frame


def test_nearest_rank_percentiles(spark):
    times = [100, 200, 300, 400, 500, 600, 700, 800, 900, 1000, 1000]
    rows = [{"processing_time_ms": t, "user_id": i} for i, t in enumerate(times)]
    rows.append({"processing_time_ms": None, "user_id": 99})
    r = analytics.processing_time_percentiles(clean_transactions(raw_frame(spark, rows))).first()
    # 11 values: p50 needs 5.5 -> 6th value; p95 needs 10.45 -> 11th; p99 -> 11th.
    assert (r.rows, r.p50, r.p95, r.p99, r.max_ms) == (11, 600, 1000, 1000, 1000)


def test_sliding_windows_and_repeats(spark):
    stamps = ["10:01:00", "10:02:00", "10:03:00", "10:04:00", "10:06:00", "10:09:59"]
    rows = [{"user_id": 1, "timestamp": f"2024-01-01 {t}", "transaction_id": f"T{i}",
             "batch_file": "transactions_20240101_120000_n000.csv", "line_no": i + 1}
            for i, t in enumerate(stamps)]
    # The same id landed again later: counted once, from its first file.
    rows.append({"user_id": 1, "timestamp": "2024-01-01 10:05:00", "transaction_id": "T0",
                 "batch_file": "transactions_20240102_120000_n000.csv", "line_no": 1})
    out = analytics.user_velocity_windows(
        clean_transactions(raw_frame(spark, rows))).collect()
    assert [(r.window_start.time(), r.window_end.time(), r.rows) for r in out] == [
        (dt.time(10, 0), dt.time(10, 10), 6)]


def test_daily_limit_breaches(spark):
    users = spark.createDataFrame([(1, 100), (2, None)],
                                  "user_id long, transaction_limit_daily int")
    rows = [{"user_id": 1, "amount": 60.0, "transaction_id": "A"},
            {"user_id": 1, "amount": 50.0, "transaction_id": "B"},
            {"user_id": 1, "amount": 70.0, "transaction_id": "C", "status": "declined"},
            {"user_id": 1, "amount": 30.0, "transaction_id": None, "line_no": 10},
            {"user_id": 1, "amount": 30.0, "transaction_id": None, "line_no": 11},
            {"user_id": 2, "amount": 900.0, "transaction_id": "D"}]
    out = analytics.daily_limit_breaches(
        clean_transactions(raw_frame(spark, rows)), users).collect()
    # Per-batch dedup keeps one NULL-id line; A + B + that line = 140 over a limit of 100.
    assert [(r.user_id, r.approved_rows, str(r.approved_amount), str(r.excess)) for r in out] == [
        (1, 3, "140.00", "40.00")]


def test_fx_as_of_lookup(spark):
    fx = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "MXN", 0.05, "feed_primary", dt.datetime(2024, 1, 1, 18)),
         (dt.date(2024, 1, 1), "MXN", 0.06, "feed_correction", dt.datetime(2024, 1, 2, 9)),
         (dt.date(2024, 1, 5), "MXN", 0.07, "feed_primary", dt.datetime(2024, 1, 5, 18))],
        "rate_date date, currency string, usd_per_unit double, source string, "
        "published_at timestamp_ntz")
    stamps = ["2024-01-01 08:00:00", "2024-01-04 08:00:00", "2024-01-06 08:00:00",
              "2024-01-20 08:00:00", "2023-12-31 08:00:00"]
    rows = [{"currency": "MXN", "amount": 100.0, "timestamp": t} for t in stamps]
    rows.append({"currency": "USD", "amount": 5.0})
    out = analytics.amounts_in_usd(clean_transactions(raw_frame(spark, rows)), fx).orderBy(
        "line_no").collect()
    assert [(r.rate_date, r.usd_per_unit) for r in out] == [
        (dt.date(2024, 1, 1), 0.06), (dt.date(2024, 1, 1), 0.06), (dt.date(2024, 1, 5), 0.07),
        (None, None), (None, None), (None, 1.0)]
    assert out[0].amount_usd == 6.0 and out[5].amount_usd == 5.0
