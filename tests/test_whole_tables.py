"""Whole-table checks on the odd tables for queries without exact SQL."""

import os

import duckdb

from payflow.plans import catalog


def _cleaned_sql():
    from payflow.operators.sql.reference_sql import query_sql
    return query_sql("clean_transactions")


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in ["raw_transactions", "app_users", "merchants", "payment_instruments", "fx_rates"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    return con.execute(sql).fetchall()


def test_shared_ip_groups_match_union_find(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    edges = _duck(data_dir, "SELECT DISTINCT user_id, ip_address FROM (" + _cleaned_sql()
                  + ") WHERE user_id IS NOT NULL AND ip_address <> 'Unknown'")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for user, ip in edges:
        find(user)
        if ip in owner:
            a, b = find(owner[ip]), find(user)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[ip] = user
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    expected = {u: (min(m), len(m)) for m in groups.values() if len(m) > 1 for u in m}
    got = {r.user_id: (r.group_id, r.group_size)
           for r in catalog.shared_ip_user_groups(spark, data_dir).collect()}
    assert got == expected


def test_approximate_distinct_users_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    exact = {(m, d): n for m, d, n in _duck(
        data_dir, "SELECT merchant_id, CAST(\"timestamp\" AS DATE), count(DISTINCT user_id) FROM ("
        + _cleaned_sql() + ") WHERE merchant_id IS NOT NULL AND \"timestamp\" IS NOT NULL "
        "GROUP BY 1, 2")}
    rows = catalog.approx_distinct_users_per_merchant(spark, data_dir).collect()
    assert len(rows) == len(exact)
    within = 0
    for r in rows:
        e = exact[(r.merchant_id, r.event_date)]
        ok = abs(r.users_estimate - e) <= max(2, 0.05 * e)
        assert ok or e >= 100
        within += ok
        assert 0 <= r.users_estimate <= r.rows
    assert within >= 0.95 * len(rows)


def test_approximate_quantiles_and_heavy_merchants_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    cleaned = _cleaned_sql()
    amounts = {}
    for cur, amount in _duck(data_dir, f"SELECT currency, amount FROM ({cleaned}) "
                                       "WHERE amount IS NOT NULL"):
        amounts.setdefault(cur, []).append(amount)
    for r in catalog.approx_amount_quantiles(spark, data_dir).collect():
        values = sorted(amounts[r.currency])
        assert r.rows == len(values)
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert q in values
            lo, hi = values.index(q), len(values) - 1 - values[::-1].index(q)
            target = p * len(values)
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= 0.01 * len(values) + 1
    counts = dict(_duck(data_dir, f"SELECT merchant_id, count(*) FROM ({cleaned}) GROUP BY 1"))
    n = sum(counts.values())
    got = {r.merchant_id: r.rows_estimate
           for r in catalog.approx_heavy_merchants(spark, data_dir).collect()}
    for m, c in counts.items():
        if m is not None and c > 0.01 * n:
            assert m in got
        if m in got:
            assert c > 0.009 * n and abs(got[m] - c) <= 0.001 * n
