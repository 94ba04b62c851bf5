"""Cleaning of dirty landed lines, case by case."""

import datetime as dt

from pyspark.sql import functions as F

from payflow.operators import cleaning
from payflow.operators.cleaning import clean_lines, clean_transactions, dedup_keep_first
from rows import raw_frame

B1 = "transactions_20240101_120000_n000.csv"
B2 = "transactions_20240102_120000_n000.csv"


def test_keep_first_line_per_id_within_a_batch(spark):
    rows = [{"transaction_id": "T1", "amount": 5.0}, {"transaction_id": "T1", "amount": 9.0}]
    out = clean_transactions(raw_frame(spark, rows)).collect()
    assert [(r.transaction_id, r.amount) for r in out] == [("T1", 5.0)]


def test_same_id_in_two_batches_survives_cleaning(spark):
    rows = [{"transaction_id": "T1", "batch_file": B1}, {"transaction_id": "T1", "batch_file": B2}]
    assert clean_transactions(raw_frame(spark, rows)).count() == 2


def test_null_ids_form_one_group_and_repeated_lines_count_once(spark):
    rows = [{"transaction_id": None, "line_no": 1}, {"transaction_id": None, "line_no": 2},
            {"transaction_id": "T9", "line_no": 3}, {"transaction_id": "T9", "line_no": 3}]
    out = dedup_keep_first(raw_frame(spark, rows), with_copies=True).orderBy("line_no").collect()
    assert [(r.line_no, r.copies) for r in out] == [(1, 2), (3, 1)]


def test_values_are_normalised(spark):
    rows = [{"amount": -1500.0, "net_amount": -1455.0, "status": " DECLINED", "country": "mx",
             "currency": "usd", "payment_method": "DEBIT_CARD", "device_type": "Desktop",
             "category": "TECH", "three_ds_verified": None, "ip_address": None,
             "is_international": None}]
    r = clean_transactions(raw_frame(spark, rows)).first()
    assert r.amount == 1500.0 and r.net_amount == -1455.0
    assert r.status == " declined"
    assert (r.country, r.currency, r.payment_method) == ("MX", "USD", "debit_card")
    assert (r.device_type, r.category) == ("desktop", "tech")
    assert r.three_ds_verified is False and r.is_international is True
    assert r.ip_address == "Unknown"


def test_flags_parse_text_forms(spark):
    forms = ["True", "true", "1", " TRUE ", "False", "false", "0", "yes", None]
    rows = [{"three_ds_verified": f, "is_international": f} for f in forms]
    out = clean_transactions(raw_frame(spark, rows)).orderBy("line_no").collect()
    assert [r.three_ds_verified for r in out] == [True] * 4 + [False] * 5
    assert [r.is_international for r in out] == [True] * 4 + [False] * 3 + [True] * 2


def test_timestamps_parse_strictly(spark):
    texts = ["2026-07-01 10:00:00", "2026-07-01T10:00:00", None, "", "  ", "not-a-date",
             "2026-02-30 10:00:00", "07/15/2026 10:00", "NaT"]
    rows = [{"timestamp": t} for t in texts]
    out = clean_lines(raw_frame(spark, rows)).orderBy("line_no").collect()
    assert [r._bad_timestamp for r in out] == [False] * 5 + [True] * 4
    assert out[0].timestamp == dt.datetime(2026, 7, 1, 10, 0)
    assert out[1].timestamp == dt.datetime(2026, 7, 1, 10, 0)
    assert clean_transactions(raw_frame(spark, rows)).count() == 5


def test_settlement_dates_parse_leniently(spark):
    texts = ["2024-01-02", "not-a-date", "31/12/2026", "2026-02-30", None]
    rows = [{"settlement_date": t} for t in texts]
    out = clean_transactions(raw_frame(spark, rows)).orderBy("line_no").collect()
    assert [r.settlement_date for r in out] == [dt.date(2024, 1, 2), None, None, None, None]
    assert len(out) == 5


def test_nan_amount_becomes_null(spark):
    r = clean_transactions(raw_frame(spark, [{"amount": float("nan")}])).first()
    assert r.amount is None


def test_cleaning_does_not_depend_on_partitioning(spark):
    rows = [{"transaction_id": f"T{i % 7}", "amount": float(i), "user_id": i % 3,
             "batch_file": f"transactions_2024010{i % 3}_120000_n000.csv"} for i in range(60)]
    raw = raw_frame(spark, rows)
    a = sorted(clean_transactions(raw).collect())
    b = sorted(clean_transactions(raw.repartition(7)).collect())
    assert a == b


def test_more_rows_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 50)
    rows = spark.range(5000).selectExpr("id % 700 as batch_file")
    for ordered in (False, True):
        dealt = cleaning.dealt_by(rows, "batch_file", ordered)
        assert 80 <= dealt.rdd.getNumPartitions() <= 100 and dealt.count() == 5000
        assert dealt.select("batch_file", F.spark_partition_id()).distinct().count() == 700  # a batch is never split
