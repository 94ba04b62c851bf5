"""Declared schemas of the landed transaction lines and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

#: The 25 business columns of a landed transaction line, in file order.
BUSINESS_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_id", T.StringType()),
    ("user_id", T.LongType()),
    ("merchant_id", T.LongType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("status", T.StringType()),
    ("timestamp", T.StringType()),
    ("payment_method", T.StringType()),
    ("payment_provider", T.StringType()),
    ("country", T.StringType()),
    ("response_code", T.StringType()),
    ("response_message", T.StringType()),
    ("fee_percentage", T.DoubleType()),
    ("transaction_fee", T.DoubleType()),
    ("net_amount", T.DoubleType()),
    ("device_type", T.StringType()),
    ("ip_address", T.StringType()),
    ("user_agent", T.StringType()),
    ("attempt_number", T.IntegerType()),
    ("processing_time_ms", T.IntegerType()),
    ("three_ds_verified", T.StringType()),
    ("installments", T.IntegerType()),
    ("category", T.StringType()),
    ("is_international", T.StringType()),
    ("settlement_date", T.StringType()),
]

BUSINESS_COLUMNS: list[str] = [name for name, _ in BUSINESS_FIELDS]

#: Lineage columns: the landed file and the 1-based line within it.
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("batch_file", T.StringType()),
    ("line_no", T.IntegerType()),
]
LINEAGE_COLUMNS = [name for name, _ in LINEAGE_FIELDS]

#: Arrival order of lines: files sort by the arrival time in their name, then line.
ARRIVAL_ORDER = ["batch_file", "line_no"]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Business columns only: the header of a landed CSV file.
BUSINESS_SCHEMA = _struct(BUSINESS_FIELDS)

#: A raw line as read: business columns as landed plus lineage.
RAW_SCHEMA = _struct(BUSINESS_FIELDS + LINEAGE_FIELDS)

#: Types that cleaning gives to the columns it parses.
CLEAN_TYPES: dict[str, T.DataType] = {
    "timestamp": T.TimestampNTZType(),
    "three_ds_verified": T.BooleanType(),
    "is_international": T.BooleanType(),
    "settlement_date": T.DateType(),
}

CLEAN_FIELDS = [(n, CLEAN_TYPES.get(n, t)) for n, t in BUSINESS_FIELDS] + LINEAGE_FIELDS
CLEAN_SCHEMA = _struct(CLEAN_FIELDS)
CLEAN_COLUMNS = [n for n, _ in CLEAN_FIELDS]

#: Column order of the five star-schema tables.
DIM_TIME_COLUMNS = ["time_key", "full_timestamp", "date", "year", "quarter", "month", "day",
                    "hour", "day_of_week"]
DIM_USERS_COLUMNS = ["user_key", "user_id", "country", "device_type"]
DIM_MERCHANTS_COLUMNS = ["merchant_key", "merchant_id", "merchant_name", "category"]
DIM_PAYMENT_METHODS_COLUMNS = ["payment_method_key", "payment_method", "payment_provider"]
FACT_COLUMNS = ["transaction_id", "time_key", "user_key", "merchant_key", "payment_method_key",
                "amount", "transaction_fee", "net_amount", "installments",
                "processing_time_ms", "attempt_number", "status", "response_code",
                "response_message", "is_international"]

#: Money columns of the fact table are NUMERIC(10,2): absolute values must stay below 10^8.
MONEY_LIMIT = 100_000_000
