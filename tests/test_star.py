"""Star schema: first-seen members, stable keys, fact resolution and idempotent loads."""

import datetime as dt

from pyspark.sql import functions as F

from payflow.operators import star, warehouse
from payflow.operators.cleaning import clean_transactions
from payflow.operators.screening import normal_rows, screen
from rows import raw_frame

B1 = "transactions_20240101_120000_n000.csv"
B2 = "transactions_20240102_120000_n000.csv"


def normal_of(spark, rows):
    return normal_rows(screen(clean_transactions(raw_frame(spark, rows))))


def test_dim_time_keeps_first_seen_timestamp_of_the_hour(spark):
    rows = [{"timestamp": "2024-01-01 10:45:00"}, {"timestamp": "2024-01-01 10:05:00"}]
    n = normal_of(spark, rows)
    d = star.build_dimension(spark, "dim_time", n).collect()
    assert len(d) == 1
    r = d[0]
    assert r.time_key == 2024010110 and r.full_timestamp == dt.datetime(2024, 1, 1, 10, 45)
    assert (r.day_of_week, r.quarter, r.hour, r.date) == (0, 1, 10, dt.date(2024, 1, 1))
    exact = star.exact_time_keys(star.fact_candidates(n), star.build_dimension(
        spark, "dim_time", n)).orderBy("transaction_id").collect()
    assert [(e.time_key_hour, e.time_key_exact) for e in exact] == [
        (2024010110, 2024010110), (2024010110, None)]


def test_dim_users_keeps_first_seen_country(spark):
    rows = [{"user_id": 1, "country": "MX", "batch_file": B1},
            {"user_id": 1, "country": "BR", "batch_file": B2},
            {"user_id": None, "country": "CO"}]
    d = star.build_dimension(spark, "dim_users", normal_of(spark, rows)).collect()
    assert [(r.user_id, r.country, r.user_key) for r in d] == [(1, "MX", 1)]


def test_null_provider_is_one_member_across_loads(spark, workdir):
    rows = [{"payment_provider": None, "transaction_id": "A"},
            {"payment_provider": None, "transaction_id": "B"}]
    n = normal_of(spark, rows)
    warehouse.load_normal_rows(spark, n, workdir)
    warehouse.load_normal_rows(spark, n, workdir)
    pm = warehouse.read_warehouse_table(spark, workdir, "dim_payment_methods").collect()
    assert len(pm) == 1
    fact = warehouse.read_warehouse_table(spark, workdir, "fact_transactions").collect()
    assert sorted(f.payment_method_key for f in fact) == [pm[0].payment_method_key] * 2


def test_fact_rejects_rows_failing_load_checks(spark):
    rows = [{"amount": None, "transaction_id": "A"},
            {"amount": 100_000_000.0, "transaction_id": "B"},
            {"amount": 99_999_999.99, "transaction_id": "C"}, {"transaction_id": None},
            {"response_code": "X" * 11, "transaction_id": "D"}]
    # Large amounts are flagged suspicious, so lift the amount threshold for this check.
    from payflow.functions.rules import FraudRules
    n = normal_rows(screen(clean_transactions(raw_frame(spark, rows)),
                           FraudRules(amount_threshold=1e12)))
    reasons = {r.transaction_id: r.reason for r in n.select(
        "transaction_id", star.load_violation(n).alias("reason")).collect()}
    assert reasons == {"A": "null_amount", "B": "amount_out_of_range", "C": None,
                       None: "null_transaction_id", "D": "text_too_long"}
    fact = star.build_star(spark, n)["fact_transactions"].collect()
    assert [(f.transaction_id, str(f.amount)) for f in fact] == [("C", "99999999.99")]


def test_fact_keeps_first_row_per_id_across_batches(spark):
    rows = [{"transaction_id": "T", "amount": 5.0, "batch_file": B2},
            {"transaction_id": "T", "amount": 7.0, "batch_file": B1}]
    fact = star.build_star(spark, normal_of(spark, rows))["fact_transactions"].collect()
    assert [str(f.amount) for f in fact] == ["7.00"]


def _rows_three_batches():
    rows = []
    for b in range(3):
        for i in range(6):
            rows.append({"transaction_id": f"T{b}{i}", "user_id": 10 * b + i % 4,
                         "merchant_id": i, "country": ["MX", "BR"][b % 2],
                         "timestamp": f"2024-01-0{b + 1} 1{i}:00:00",
                         "batch_file": f"transactions_2024010{b + 1}_120000_n000.csv",
                         "line_no": i + 1})
    return rows


def test_rerun_adds_nothing_and_keys_never_change(spark, workdir):
    n = normal_of(spark, _rows_three_batches())
    early = n.filter(F.col("batch_file") < "transactions_20240103")
    first = warehouse.load_normal_rows(spark, early, workdir)
    keys1 = {r.user_id: r.user_key for r in
             warehouse.read_warehouse_table(spark, workdir, "dim_users").collect()}
    warehouse.load_normal_rows(spark, n, workdir)
    again = warehouse.load_normal_rows(spark, n, workdir)
    assert first["fact_transactions"] == 12
    assert set(again.values()) == {0}
    users = warehouse.read_warehouse_table(spark, workdir, "dim_users").collect()
    keys2 = {r.user_id: r.user_key for r in users}
    assert all(keys2[u] == k for u, k in keys1.items())
    assert len(set(keys2.values())) == len(keys2) and min(keys2.values()) >= 1


def test_two_runs_end_with_the_same_rows_as_one(spark, workdir):
    import os
    n = normal_of(spark, _rows_three_batches())
    one, two = os.path.join(workdir, "one"), os.path.join(workdir, "two")
    warehouse.load_normal_rows(spark, n, one)
    warehouse.load_normal_rows(spark, n.filter(F.col("batch_file") < "transactions_20240102"), two)
    warehouse.load_normal_rows(spark, n, two)
    for name in ["dim_time", "dim_users", "dim_merchants", "dim_payment_methods"]:
        cols = [c for c in star.TABLE_COLUMNS[name] if not c.endswith("_key") or c == "time_key"]
        a = sorted(warehouse.read_warehouse_table(spark, one, name).select(*cols).collect())
        b = sorted(warehouse.read_warehouse_table(spark, two, name).select(*cols).collect())
        assert a == b, name
    fa = warehouse.read_warehouse_table(spark, one, "fact_transactions").count()
    fb = warehouse.read_warehouse_table(spark, two, "fact_transactions").count()
    assert fa == fb == 18


def test_surrogate_keys_are_dense_in_first_seen_order(spark):
    rows = [{"merchant_id": m, "transaction_id": f"T{i}", "line_no": i + 1, "user_id": i}
            for i, m in enumerate([30, 10, 30, 20, 10, 40])]
    d = star.build_dimension(spark, "dim_merchants", normal_of(spark, rows))
    got = sorted((r.merchant_key, r.merchant_id) for r in d.collect())
    assert got == [(1, 30), (2, 10), (3, 20), (4, 40)]
    assert all(r.merchant_name is None for r in d.collect())


def test_exact_time_join_leaves_later_rows_of_an_hour_without_key(spark):
    rows = [{"timestamp": "2024-01-01 10:45:00"}, {"timestamp": "2024-01-01 10:05:00"}]
    n = normal_of(spark, rows)
    t = star.build_star(spark, n)
    exact = star.resolve_fact(star.fact_candidates(n), t["dim_users"], t["dim_merchants"],
                              t["dim_payment_methods"], time_join="exact",
                              dim_time=t["dim_time"])
    got = sorted((r.transaction_id, r.time_key) for r in exact.collect())
    assert got == [("TXN00000001", 2024010110), ("TXN00000002", None)]


def test_create_star_schema_makes_empty_typed_tables(spark, workdir):
    warehouse.create_star_schema(spark, workdir)
    fact = warehouse.read_warehouse_table(spark, workdir, "fact_transactions")
    assert fact.count() == 0
    assert fact.schema["amount"].dataType.simpleString() == "decimal(10,2)"
    n = normal_of(spark, [{}])
    warehouse.load_normal_rows(spark, n, workdir)
    warehouse.create_star_schema(spark, workdir)
    assert warehouse.read_warehouse_table(spark, workdir, "fact_transactions").count() == 1


def test_surrogate_keys_are_dense_across_many_partitions(spark):
    rows = [{"merchant_id": (i * 37) % 101, "user_id": i, "transaction_id": f"T{i}",
             "batch_file": f"transactions_2024010{1 + i % 5}_120000_n000.csv", "line_no": i + 1}
            for i in range(400)]
    n = normal_of(spark, rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed = star.build_dimension(spark, "dim_merchants", n)
        parts = star.assign_surrogate_keys(
            spark, star.merchant_members(n), "k").rdd.getNumPartitions()
        got = {r.merchant_id: r.merchant_key for r in keyed.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    firsts = {}
    for r in sorted(rows, key=lambda r: (r["batch_file"], r["line_no"])):
        firsts.setdefault(r["merchant_id"], len(firsts) + 1)
    assert parts > 1
    assert got == firsts


def test_audit_is_clean_after_a_load_and_finds_a_doubled_one(spark, workdir):
    rows = normal_of(spark, _rows_three_batches())
    warehouse.load_normal_rows(spark, rows, workdir)
    assert not [r for r in warehouse.audit_warehouse(spark, workdir).collect() if r.violations]
    facts = warehouse.read_warehouse_table(spark, workdir, "fact_transactions")
    facts.limit(1).union(facts.limit(1).withColumn("user_key", F.lit(999).cast("long"))).checkpoint().write.mode(
        "append").parquet(warehouse.table_location(workdir, "fact_transactions"))
    found = {(r.table_name, r.constraint_name): r.violations
             for r in warehouse.audit_warehouse(spark, workdir).collect() if r.violations}
    assert found == {("fact_transactions", "primary_key"): 2, ("fact_transactions", "user_key"): 1}


def test_of_repeated_new_keys_the_first_is_inserted(spark):
    from payflow.operators.warehouse import insert_if_absent
    rows = spark.createDataFrame([(1, 2, "late"), (1, 1, "early"), (2, 1, "known"), (None, 1, "x"), (None, 2, "y")],
                                 "id int, place int, what string")
    target = spark.createDataFrame([(2,)], "id int")
    for null_safe, expected in ((False, ["early", "x", "y"]), (True, ["early", "x"])):
        found = insert_if_absent(rows, target, ["id"], null_safe, first_by=["place"]).collect()
        assert sorted(r.what for r in found) == expected
