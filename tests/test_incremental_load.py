"""Loads that touch only new batches and only the stored ids near the new ones, on made-up rows."""

from rows import raw_frame

from payflow.operators import warehouse
from payflow.operators.cleaning import clean_transactions
from payflow.plans.zones import Lake, load_new_batches, read_zone, screen_batches


def batch(day, ids):
    return [{"transaction_id": f"TXN{i:08d}", "batch_file": f"transactions_202607{day:02d}_120000_n000.csv", "user_id": i} for i in ids]


def test_a_load_takes_new_batches_and_known_ids_once(spark, workdir):
    lake, folder = Lake(f"{workdir}/lake"), f"{workdir}/warehouse"
    assert load_new_batches(spark, lake, folder) == {}
    first, second = batch(1, range(50)), batch(2, [3, *range(60, 80)])
    screen_batches(raw_frame(spark, first), lake)
    assert load_new_batches(spark, lake, folder)["fact_transactions"] == 50
    assert load_new_batches(spark, lake, folder) == {}
    screen_batches(raw_frame(spark, second), lake)
    added = load_new_batches(spark, lake, folder)
    assert added["fact_transactions"] == 20 and added["dim_users"] == 20
    screen_batches(raw_frame(spark, first + batch(1, [90])), lake)  # the batch lands again with one line more
    assert load_new_batches(spark, lake, folder)["fact_transactions"] == 1
    assert warehouse.read_warehouse_table(spark, folder, "fact_transactions").count() == 71


def test_id_lookup_reads_ranges_and_does_not_shuffle_the_history(spark, workdir, monkeypatch):
    facts = f"{workdir}/facts"
    ids = spark.range(20_000).selectExpr("format_string('TXN%08d', id) as transaction_id")
    ids.write.parquet(facts)
    new = spark.range(19_990, 20_010).selectExpr("format_string('TXN%08d', id) as transaction_id")
    absent = warehouse.insert_if_absent(new, warehouse.near_keys(new, spark.read.parquet(facts), "transaction_id"), ["transaction_id"])
    assert sorted(r.transaction_id for r in absent.collect()) == [f"TXN{i:08d}" for i in range(20_000, 20_010)]
    plan = absent._jdf.queryExecution().optimizedPlan().toString()
    assert "TXN00019990" in plan and "strategy=broadcast" in plan
    monkeypatch.setattr(warehouse, "LOOKUP_ROWS", 5)
    assert warehouse.near_keys(new, spark.read.parquet(facts), "transaction_id").count() == 10


def test_batches_loaded_in_any_order_end_in_the_same_rows(spark, workdir):
    rows = [{"batch_file": f"transactions_202607{day:02d}_120000_n000.csv", "user_id": user, "merchant_id": user + 7,
             "transaction_id": txn, "country": country, "category": f"c{day}", "amount": float(10 * day + user),
             "timestamp": f"2026-07-01 10:{59 - day}:00", "payment_provider": None if day == 2 else "Visa", "line_no": line}
            for day, country in ((1, "MX"), (2, "BR"), (3, "CO"))
            for line, (user, txn) in enumerate([(1, "A"), (2, f"B{day}"), (day, f"C{day}"), (3, "D"), (4, None)], 1)]
    natural = {"dim_time": "*", "dim_users": "user_id, country, device_type", "dim_merchants": "merchant_id, category",
               "dim_payment_methods": "payment_method, payment_provider"}
    found, keys = [], {}
    for order in ([[1, 2, 3]], [[3], [1], [2]], [[2], [3], [1], [2]]):
        lake, folder = Lake(f"{workdir}/lake{len(found)}"), f"{workdir}/warehouse{len(found)}"
        for days in order:
            screen_batches(raw_frame(spark, [r for r in rows if int(r["batch_file"][19:21]) in days]), lake)
            load_new_batches(spark, lake, folder)
            users = {r.user_id: r.user_key for r in warehouse.read_warehouse_table(spark, folder, "dim_users").collect()}
            assert len(set(users.values())) == len(users) and users.items() >= keys.items()
            keys = users
        keys = {}
        tables = {name: warehouse.read_warehouse_table(spark, folder, name) for name in [*natural, "fact_transactions"]}
        facts = (tables["fact_transactions"].join(tables["dim_users"].select("user_key", "user_id"), "user_key")
                 .select("transaction_id", "time_key", "user_id", "amount"))
        found.append([sorted(map(str, tables[name].selectExpr(*columns.split(", ")).collect())) for name, columns in natural.items()]
                     + [sorted(map(str, facts.collect()))])
    assert len(found[0][-1]) == 8
    assert found[1] == found[0] and found[2] == found[0]


def test_a_first_load_shuffles_facts_once(spark, workdir):
    lines = [{"transaction_id": t, "user_id": u, "line_no": n} for n, (t, u) in enumerate([("B", 1), ("A", 2), ("B", 3), (None, 4)], 1)]
    normal = clean_transactions(raw_frame(spark, lines)).localCheckpoint()
    warehouse.load_normal_rows(spark, normal, workdir)
    dims = [warehouse.read_warehouse_table(spark, workdir, n) for n in ("dim_users", "dim_merchants", "dim_payment_methods")]
    facts = warehouse.first_facts(normal, dims)
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
    users = {r.user_key: r.user_id for r in dims[0].collect()}
    stored = warehouse.read_warehouse_table(spark, workdir, "fact_transactions").collect()
    assert sorted((r.transaction_id, users[r.user_key]) for r in stored) == [("A", 2), ("B", 1)]


def test_whole_runs_are_read_without_matching_their_batches(spark, workdir):
    lake = Lake(workdir)
    for days in ((1, 2), (1, 2), (2,)):  # all batches twice, then one of them once more
        screen_batches(raw_frame(spark, [row for day in days for row in batch(day, [day, 10 + len(days)])]), lake)
        rows = read_zone(spark, lake, "processed")
        joined = "Join" in rows._jdf.queryExecution().optimizedPlan().toString()
        assert joined == (days == (2,))
    assert sorted(r.user_id for r in rows.collect()) == [1, 2, 11, 12]
