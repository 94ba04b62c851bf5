"""Business-rule checks on hand-computed cases."""

import datetime as dt
import re

from payflow.operators import checks
from payflow.operators.cleaning import clean_transactions
from rows import raw_frame


def test_derive_currency_cases(spark):
    rows = [{"country": "MX", "currency": "MXN", "is_international": "False"},
            {"country": "MX", "currency": "USD", "is_international": "True"},
            {"country": "MX ", "currency": "MXN", "is_international": "False"},
            {"country": "US", "currency": "USD", "is_international": "False"},
            {"country": "BR", "currency": None, "is_international": "True"}]
    out = checks.derive_currency(clean_transactions(raw_frame(spark, rows))).orderBy(
        "line_no").collect()
    assert [(r.local_currency, r.currency_ok, r.international_expected, r.international_ok)
            for r in out] == [
        ("MXN", True, False, True), ("MXN", True, True, True), ("USD", False, False, True),
        ("USD", True, False, True), ("BRL", None, None, None)]


def test_fee_consistency_cases(spark):
    rows = [{"amount": 100.0, "fee_percentage": 3.0, "transaction_fee": 3.0, "net_amount": 97.0},
            {"amount": 100.0, "fee_percentage": 3.0, "transaction_fee": 3.02, "net_amount": 96.98},
            {"amount": -100.0, "fee_percentage": 3.0, "transaction_fee": -3.0,
             "net_amount": -97.0},
            {"amount": 100.0, "status": "declined", "transaction_fee": 0.0, "net_amount": 0.0},
            {"amount": 100.0, "status": " approved", "transaction_fee": 3.0, "net_amount": 97.0},
            {"amount": float("nan"), "transaction_fee": None},
            {"amount": 100.0, "fee_percentage": 3.0, "transaction_fee": None, "net_amount": 97.0}]
    out = {r.line_no: (str(r.expected_fee), str(r.expected_net)) for r in
           checks.fee_consistency(raw_frame(spark, rows)).collect()}
    # Line 2 is off by two cents; line 5's padded status is not approved; line 7 lacks a fee.
    assert out == {2: ("3.00", "97.00"), 5: ("0.00", "0.00"), 7: ("3.00", "97.00")}


def test_settlement_date_problems(spark):
    rows = [{"timestamp": "2024-01-01 10:00:00", "settlement_date": "2024-01-02"},
            {"timestamp": "2024-01-01 10:00:00", "settlement_date": "2024-01-04"},
            {"timestamp": "2024-01-01 10:00:00", "settlement_date": "not-a-date"},
            {"status": "declined", "settlement_date": "2024-01-02"},
            {"status": "declined", "settlement_date": None},
            {"timestamp": None, "settlement_date": "2024-01-02"}]
    out = {r.line_no: r.problem for r in
           checks.settlement_date_check(clean_transactions(raw_frame(spark, rows))).collect()}
    assert out == {2: "out_of_range", 3: "missing", 4: "unexpected"}


def test_kyc_and_merchant_bands(spark):
    users = spark.createDataFrame(
        [(1, "basic", 1000, True), (2, "basic", 10000, True), (3, "none", 500, True),
         (4, "none", 500, False), (5, "gold", 1000, True), (6, "advanced", None, True)],
        "user_id long, kyc_level string, transaction_limit_daily int, kyc_verified boolean")
    out = {r.user_id: (r.limit_ok, r.verified_ok) for r in
           checks.kyc_limit_check(users).collect()}
    assert out == {2: (False, True), 3: (True, False), 5: (None, True), 6: (None, True)}
    merchants = spark.createDataFrame(
        [(1, "large", "active", 2.5, 1000.0, 10, 100.0),
         (2, "small", "active", 3.0, 1000.0, 3, 333.34),
         (3, "micro", "inactive", 4.0, 100.0, 1, 1000.0),
         (4, "medium", "active", 3.0, 50.0, 0, 0.0)],
        "merchant_id long, company_size string, merchant_status string, commission_rate double, "
        "monthly_volume double, monthly_transactions int, average_ticket double")
    out = {r.merchant_id: (r.commission_ok, str(r.implied_ticket), r.ticket_ok) for r in
           checks.merchant_metrics_check(merchants).collect()}
    assert out == {1: (True, "100.00", True), 2: (False, "333.33", True),
                   3: (True, "100.00", None), 4: (True, "0.00", True)}


def test_masking_flags_exposed_numbers(spark):
    inst = spark.createDataFrame(
        [(1, "credit_card", "1234", "****1234"), (2, "credit_card", "1234", "4111111111111234"),
         (3, "ewallet", None, "someone@example.com"), (4, "ewallet", None, None),
         (5, "debit_card", None, None)],
        "payment_method_id long, payment_type string, last_four_digits string, "
        "masked_details string")
    out = {r.payment_method_id: (r.expected_masked, r.masked_ok) for r in
           checks.mask_payment_details(inst).collect()}
    assert out == {1: ("****1234", True), 2: ("****1234", False),
                   3: ("someone@example.com", True), 4: (None, True), 5: (None, True)}
    assert not any(e and re.search(r"\d{5}", e) for e, _ in out.values())


def test_late_arrivals_lag(spark):
    rows = [{"batch_file": "transactions_20240110_120000_n000.csv",
             "timestamp": "2024-01-10 11:30:00"},
            {"batch_file": "transactions_20240110_120000_n000.csv",
             "timestamp": "2024-01-01 12:00:00"},
            {"batch_file": "transactions_20240110_120000_n000.csv",
             "timestamp": "2024-01-10 12:30:00"}]
    r = checks.late_arrivals(clean_transactions(raw_frame(spark, rows))).first()
    assert (r.arrival_date, r.rows, r.late_1h, r.late_1d, r.late_7d, r.max_lag_seconds) == (
        dt.date(2024, 1, 10), 3, 1, 1, 1, 9 * 86400)


def test_fees_without_a_rate_contradict_nothing(spark):
    rows = [{"amount": 100.0, "fee_percentage": None, "transaction_fee": 3.0, "net_amount": 97.0, "status": "approved"},
            {"amount": 100.0, "fee_percentage": 3.0, "transaction_fee": 5.0, "net_amount": 95.0, "status": "approved"}]
    assert [r.line_no for r in checks.fee_consistency(raw_frame(spark, rows)).collect()] == [2]
