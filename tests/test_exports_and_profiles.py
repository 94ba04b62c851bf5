"""Whole-table checks on the odd tables: CSV export round trip and column profiles."""

import math
import os

import duckdb

from payflow.plans import catalog
from payflow.schemas import BUSINESS_COLUMNS


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple("NaN" if isinstance(v, float) and math.isnan(v)
                         else (None if v == "" else v) for v in r))
    return sorted(out, key=repr)


def test_csv_export_reads_back_every_line(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    back = catalog.write_csv_batches(spark, data_dir)
    cols = BUSINESS_COLUMNS + ["batch_file", "line_no"]
    raw = catalog.read_raw_batches(spark, data_dir).select(*cols)
    assert _norm(back.select(*cols).collect()) == _norm(raw.collect())


def test_column_profile_counts_match_duckdb(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    prof = {(r.table_name, r.column_name): r for r in
            catalog.column_profile(spark, data_dir).collect()}
    con = duckdb.connect()
    for table in ["raw_transactions", "app_users", "merchants", "payment_instruments",
                  "fx_rates"]:
        path = os.path.join(data_dir, f"{table}.parquet")
        cols = [d[0] for d in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
        counts = con.execute(
            "SELECT count(*), " + ", ".join(f'count("{c}")' for c in cols)
            + f" FROM '{path}'").fetchone()
        for c, n in zip(cols, counts[1:]):
            r = prof[(table, c)]
            assert (r.rows, r.non_null) == (counts[0], n), (table, c)
    assert prof[("raw_transactions", "timestamp")].data_type == "string"
    assert prof[("fx_rates", "published_at")].data_type == "timestamp_ntz"


def test_profile_before_after_cleaning_types(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    prof = {r.column_name: r for r in
            catalog.profile_before_after_cleaning(spark, data_dir).collect()}
    assert set(prof) == set(BUSINESS_COLUMNS)
    assert (prof["timestamp"].raw_type, prof["timestamp"].clean_type) == (
        "string", "timestamp_ntz")
    assert prof["settlement_date"].clean_type == "date"
    assert prof["is_international"].clean_type == "boolean"
    assert prof["ip_address"].clean_non_null == prof["ip_address"].clean_rows
    assert prof["amount"].clean_non_null <= prof["amount"].raw_non_null
