"""Column expressions shared by the operators; all are built-in Spark functions."""

from payflow.functions.columns import (
    blank_to_null,
    cents,
    money_sum,
    parse_event_timestamp,
    parse_flag,
    parse_settlement_date,
    percent,
    time_key,
    unparseable_timestamp,
)
from payflow.functions.rules import DEFAULT_RULES, FraudRules

__all__ = [
    "DEFAULT_RULES", "FraudRules", "blank_to_null", "cents", "money_sum",
    "parse_event_timestamp", "parse_flag", "parse_settlement_date", "percent", "time_key",
    "unparseable_timestamp",
]
