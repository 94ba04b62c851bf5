"""Own ordered rules, exact draws of values to blank, and compaction of zones, on made-up rows."""

import itertools

import pytest
from pyspark.sql import functions as F
from rows import raw_frame

from payflow.functions.rules import DEFAULT_RULES, USER_BATCH_ROWS, Rule, RuleList
from payflow.operators import blanking
from payflow.operators.cleaning import clean_transactions
from payflow.operators.screening import label_suspicion, screen
from payflow.operators.warehouse import load_normal_rows, read_warehouse_table
from payflow.plans.zones import  screen_batches


def test_the_last_rule_that_fires_wins_in_any_order(spark):
    cleaned = clean_transactions(raw_frame(spark, [{"amount": 2000.0, "user_id": 1}, {"amount": 20.0, "user_id": 1}, {"amount": None}]))
    rules = [Rule("large", F.col("amount") > 100), Rule("often", F.col(USER_BATCH_ROWS) > 1), Rule("known", F.col("amount") > F.lit(None))]
    for order in itertools.permutations(rules):
        expected = {1: [r.reason for r in order if r.reason != "known"][-1], 2: "often", 3: None}
        assert {r.line_no: r.suspicion_reason for r in screen(cleaned, RuleList(order)).collect()} == expected
    assert {r.suspicion_reason for r in screen(cleaned, RuleList([])).collect()} == {None}
    assert sorted(label_suspicion(cleaned, DEFAULT_RULES.as_list()).collect()) == sorted(label_suspicion(cleaned).collect())


@pytest.mark.parametrize("compared", [10_000, 3])
def test_exactly_the_wanted_share_is_blanked(spark, monkeypatch, compared):
    monkeypatch.setattr(blanking, "COMPARED", compared)
    rows = raw_frame(spark, [{"currency": None if k % 3 else "MXN", "line_no": k // 2} for k in range(700)])
    shares = {"currency": 0.29, "ip_address": 0.01, "status": 0, "category": 1}
    found = blanking.inject_nulls(rows, shares, seed=3)
    total = {c: found.filter(f"{c}_drawn").count() for c in shares}
    assert total == {"currency": 203, "ip_address": 7, "status": 0, "category": 700}
    assert found.filter("currency_drawn and currency is not null or category is not null").count() == 0
    assert found.filter("not ip_address_drawn and ip_address is null").count() == 0
    again = blanking.inject_nulls(rows.repartition(5).sort(F.desc("transaction_id")), shares, seed=3)
    lines = ["batch_file", "line_no", "currency_drawn", "ip_address_drawn"]
    assert sorted(again.select(lines).collect()) == sorted(found.select(lines).collect())
    other = blanking.inject_nulls(rows, shares, seed=4)
    assert sorted(other.select(lines).collect()) != sorted(found.select(lines).collect())


def test_too_long_ids_are_set_aside(spark, workdir):
    normal = clean_transactions(raw_frame(spark, [{"transaction_id": "T" * 60}, {"transaction_id": "T" * 50}]))
    load_normal_rows(spark, normal, workdir)
    assert [r.reason for r in read_warehouse_table(spark, workdir, "rejected_facts").collect()] == ["text_too_long"]
    assert [len(r.transaction_id) for r in read_warehouse_table(spark, workdir, "fact_transactions").collect()] == [50]
