"""Components against a brute-force union-find, and learned signals on held-out data."""

import random

from pyspark.sql import functions as F

from payflow.operators import analytics, graph
from payflow.operators.cleaning import clean_transactions
from rows import raw_frame


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = {}
    for user, ip in pairs:
        find(user)
        by_ip.setdefault(ip, []).append(user)
    for users in by_ip.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), set()).add(u)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for u in members:
                out[u] = (min(members), len(members))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(1, 40), f"10.0.0.{rng.randint(1, 30)}") for _ in range(60)]
    pairs += [(100 + i, "proxy") for i in range(12)]  # one address shared by many users
    pairs += [(200, "10.9.9.9"), (201, "10.9.9.9"), (201, "10.9.9.8"), (202, "10.9.9.8")]
    rows = [{"user_id": u, "ip_address": ip, "transaction_id": f"T{i}", "line_no": i + 1}
            for i, (u, ip) in enumerate(pairs)]
    rows += [{"user_id": 300, "ip_address": "Unknown", "line_no": 500},
             {"user_id": 301, "ip_address": None, "line_no": 501}]
    got = {r.user_id: (r.group_id, r.group_size) for r in
           graph.shared_ip_user_groups(clean_transactions(raw_frame(spark, rows))).collect()}
    expected = _union_find_groups(pairs)
    assert got == expected
    assert got[202] == (200, 3)


def test_approximate_queries_stay_within_their_error(spark):
    rng = random.Random(9)
    rows = [{"merchant_id": rng.choice([1, 1, 1, 2, 3, 4]), "user_id": rng.randint(1, 300),
             "amount": float(rng.randint(1, 1000)), "transaction_id": f"T{i}",
             "line_no": i + 1, "batch_file": f"transactions_20240101_{i // 90:06d}_n000.csv"}
            for i in range(900)]
    cleaned = clean_transactions(raw_frame(spark, rows))
    est = analytics.approx_distinct_users_per_merchant(cleaned).collect()
    exact = {(r.merchant_id, r.event_date): r.n for r in cleaned.groupBy(
        "merchant_id", F.to_date("timestamp").alias("event_date")).agg(
        F.count_distinct("user_id").alias("n")).collect()}
    for r in est:
        e = exact[(r.merchant_id, r.event_date)]
        assert abs(r.users_estimate - e) <= max(2, 0.05 * e) and r.users_estimate <= r.rows
    heavy = {r.merchant_id for r in analytics.approx_heavy_merchants(cleaned, 0.2).collect()}
    assert heavy == {1}
    q = analytics.approx_amount_quantiles(cleaned).first()
    amounts = sorted(r.amount for r in cleaned.collect())
    rank = amounts.index(q.q50)
    assert abs(rank - 0.5 * len(amounts)) <= 0.01 * len(amounts) + 1


def test_a_long_chain_of_links_is_one_component(spark):
    from payflow.operators.graph import connected_components
    chain = [(i, i + 1) for i in range(1, 1000)] + [(5000, 5001), (7, 7), (None, 3), (9000, 9000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(1, 1001), 1) | {5000: 5000, 5001: 5000, 9000: 9000}


def test_running_totals_cross_parts(spark):
    from payflow.operators.running import running_total
    rows = spark.createDataFrame([(g, i // 3, i, i) for g in "ab" for i in range(10)], "g string, part int, i int, v int")
    found = running_total(rows, ["g"], "part", ["i"], F.col("v"), "before").collect()
    assert all(r.before == sum(range(r.i)) for r in found) and len(found) == 20
