"""Fraud screening of cleaned transactions and the normal/suspicious split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payflow.functions.rules import DEFAULT_RULES, USER_BATCH_ROWS, FraudRules, RuleList
from payflow.schemas import CLEAN_COLUMNS


def with_user_batch_rows(cleaned: DataFrame) -> DataFrame:
    """Add the number of cleaned rows of each row's user in its batch (NULL users count 0).

    The window is keyed on ``(batch_file, user_id)``; frames coming from
    ``clean_lines`` are already hash-partitioned on ``batch_file``, so Spark
    plans no extra shuffle.
    """
    per_user = Window.partitionBy("batch_file", "user_id")
    return cleaned.withColumn(USER_BATCH_ROWS, F.count("user_id").over(per_user))


def screen(cleaned: DataFrame, rules: FraudRules | RuleList = DEFAULT_RULES) -> DataFrame:
    """Every cleaned column plus ``suspicion_reason`` (NULL when no rule fires)."""
    return (with_user_batch_rows(cleaned)
            .withColumn("suspicion_reason", rules.reason())
            .drop(USER_BATCH_ROWS))


def fired_reasons(screened: DataFrame, rules: RuleList) -> DataFrame:
    """``batch_file, line_no``, the reasons of all rules that fire and the winner's, per screened row."""
    return with_user_batch_rows(screened).select("batch_file", "line_no", rules.fired().alias("fired_reasons"), "suspicion_reason")


def rule_flags(cleaned: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Every cleaned column plus booleans ``r1``..``r5``, each rule judged on its own."""
    flagged = with_user_batch_rows(cleaned)
    preds = rules.predicates()
    return flagged.select(*CLEAN_COLUMNS,
                          *[preds[c].alias(c.lower()) for c in sorted(preds)])


def label_suspicion(cleaned: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """One row per cleaned row with its winning reason (NULL if none)."""
    return screen(cleaned, rules).select(
        "batch_file", "line_no", "transaction_id", "user_id", "amount", "suspicion_reason")


def normal_rows(screened: DataFrame) -> DataFrame:
    """Unflagged rows, without the reason column."""
    return screened.filter(F.col("suspicion_reason").isNull()).drop("suspicion_reason")


def suspicious_rows(screened: DataFrame) -> DataFrame:
    """Flagged rows, with their reason."""
    return screened.filter(F.col("suspicion_reason").isNotNull())


def split_suspicious(screened: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete split into (normal without reason, suspicious with reason)."""
    return normal_rows(screened), suspicious_rows(screened)


def tag_lines(lines: DataFrame, rules: FraudRules | RuleList = DEFAULT_RULES) -> DataFrame:
    """Kept lines with their reason, where lines rejected for their timestamp never count.

    ``lines`` come from ``clean_lines`` (with the ``_bad_timestamp`` flag).
    Rejected lines get no reason and are left out of the per-user count, so
    the non-rejected rows carry exactly the reasons ``screen`` would give the
    cleaned rows; both per-batch windows run once for all zones.
    """
    from payflow.operators.cleaning import BAD_TIMESTAMP

    per_user = Window.partitionBy("batch_file", "user_id")
    bad = F.col(BAD_TIMESTAMP)
    counted = lines.withColumn(
        USER_BATCH_ROWS, F.count(F.when(~bad, F.col("user_id"))).over(per_user))
    return (counted.withColumn("suspicion_reason", F.when(~bad, rules.reason()))
            .drop(USER_BATCH_ROWS))
