"""Fraud rules on hand-derived cases: thresholds, NULLs and precedence."""

from pyspark.sql import functions as F

from payflow.functions.rules import REASONS, FraudRules
from payflow.operators.cleaning import clean_transactions
from payflow.operators.screening import label_suspicion, rule_flags, screen, split_suspicious
from rows import raw_frame

# (copies, user_id, amount, status, attempt_number, response_message, is_international, outcome)
CASES = [
    (1, 1, 1000.00, "approved", 1, "ok", "False", None),
    (1, 2, 1000.01, "approved", 1, "ok", "False", "R1"),
    (1, 3, 10.00, "declined", 3, "Expired card", "False", None),
    (1, 4, 2000.00, "approved", 4, "ok", "False", "R2"),
    (1, 5, 2000.00, "declined", 4, "SECURITY violation", "False", "R3"),
    (1, 6, 10.00, "approved", 1, "fraud review passed", "False", None),
    (1, 7, 10.00, "declined", 1, None, "False", None),
    (1, 8, 2000.00, "declined", 4, "stolen card", "True", "R4"),
    (1, 9, 1000.00, "approved", 1, "ok", "True", None),
    (1, 10, None, "approved", 1, "ok", "True", None),
    (5, 11, 10.00, "approved", 1, "ok", "False", None),
    (6, 12, 2000.00, "declined", 4, "lost card", "True", "R5"),
    (6, None, 10.00, "approved", 1, "ok", "False", None),
]


def _case_rows():
    rows, expected = [], []
    for copies, user, amount, status, attempts, msg, intl, outcome in CASES:
        for _ in range(copies):
            rows.append({"user_id": user, "amount": amount, "status": status,
                         "attempt_number": attempts, "response_message": msg,
                         "is_international": intl})
            expected.append(REASONS.get(outcome))
    return rows, expected


def test_rules_follow_precedence_and_thresholds(spark):
    rows, expected = _case_rows()
    got = (label_suspicion(clean_transactions(raw_frame(spark, rows)))
           .orderBy("line_no").select("suspicion_reason").collect())
    assert [r[0] for r in got] == expected


def test_split_is_disjoint_and_complete(spark):
    rows, expected = _case_rows()
    screened = screen(clean_transactions(raw_frame(spark, rows)))
    normal, suspicious = split_suspicious(screened)
    assert "suspicion_reason" not in normal.columns
    assert normal.count() == sum(e is None for e in expected)
    assert suspicious.count() == sum(e is not None for e in expected)
    keys = normal.select("line_no").union(suspicious.select("line_no"))
    assert keys.distinct().count() == len(expected)


def test_rule_flags_are_independent(spark):
    rows, _ = _case_rows()
    flags = rule_flags(clean_transactions(raw_frame(spark, rows)))
    # The international high-value case fires R1 and R2 as well as R4.
    r = flags.filter(F.col("user_id") == 8).first()
    assert (r.r1, r.r2, r.r3, r.r4, r.r5) == (True, True, True, True, False)
    assert flags.filter(F.col("r4") & ~F.col("r1")).count() == 0


def test_thresholds_are_parameters(spark):
    rows = [{"amount": 600.0}, {"amount": 400.0}]
    strict = FraudRules(amount_threshold=500)
    got = label_suspicion(clean_transactions(raw_frame(spark, rows)), strict).orderBy(
        "line_no").collect()
    assert [r.suspicion_reason for r in got] == [REASONS["R1"], None]


def test_frequency_rule_counts_cleaned_rows_only(spark):
    # Six rows for one user, two of them sharing an id: five survive, R5 does not fire.
    rows = [{"user_id": 5, "transaction_id": f"T{i}"} for i in range(5)]
    rows.append({"user_id": 5, "transaction_id": "T0"})
    out = label_suspicion(clean_transactions(raw_frame(spark, rows))).collect()
    assert len(out) == 5
    assert all(r.suspicion_reason is None for r in out)


def test_review_sample_laws(spark):
    from payflow.operators.reports import review_sample
    rows = [{"user_id": i, "amount": 5000.0 if i % 3 else 10.0, "attempt_number": 1 + (i % 5),
             "transaction_id": f"T{i}", "line_no": i + 1} for i in range(120)]
    screened = screen(clean_transactions(raw_frame(spark, rows)))
    a = review_sample(screened, k=7, seed=3).collect()
    b = review_sample(screened.repartition(5), k=7, seed=3).collect()
    assert sorted(a) == sorted(b)
    reasons = {r.line_no: r.suspicion_reason for r in screened.collect()}
    per_reason = {}
    for r in a:
        assert reasons[r.line_no] == r.suspicion_reason
        per_reason.setdefault(r.suspicion_reason, []).append(r.line_no)
    for reason, lines in per_reason.items():
        available = sum(1 for v in reasons.values() if v == reason)
        assert len(lines) == len(set(lines)) == min(7, available)
    c = review_sample(screened, k=7, seed=4).collect()
    assert sorted(a) != sorted(c)
