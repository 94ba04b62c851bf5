"""Builders of small raw-transaction frames for tests."""
# Rows here are made up for the tests.

from __future__ import annotations

from payflow.schemas import RAW_SCHEMA

DEFAULTS = {
    "transaction_id": None, "user_id": 100, "merchant_id": 7, "amount": 10.0,
    "currency": "MXN", "status": "approved", "timestamp": "2024-01-01 10:00:00",
    "payment_method": "credit_card", "payment_provider": "Visa", "country": "MX",
    "response_code": "00", "response_message": "ok", "fee_percentage": 3.0,
    "transaction_fee": 0.3, "net_amount": 9.7, "device_type": "mobile",
    "ip_address": "10.0.0.1", "user_agent": "Agent/1.0", "attempt_number": 1,
    "processing_time_ms": 200, "three_ds_verified": "True", "installments": 1,
    "category": "retail", "is_international": "False", "settlement_date": "2024-01-02",
    "batch_file": "transactions_20240101_120000_n000.csv", "line_no": 1,
}


def raw_frame(spark, rows: list[dict]):
    """A raw frame from partial rows; ids and line numbers are filled in order when absent."""
    full = []
    for i, r in enumerate(rows, start=1):
        row = dict(DEFAULTS)
        row["transaction_id"] = f"TXN{i:08d}"
        row["line_no"] = i
        row.update(r)
        full.append(tuple(row[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_SCHEMA)
