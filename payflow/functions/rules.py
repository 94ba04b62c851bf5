"""The five fraud-screening rules and their precedence.

A rule is a boolean ``Column`` over a cleaned transaction plus the number of
cleaned rows its user has in the same batch.  A NULL input never fires a rule:
each predicate is wrapped in ``coalesce(..., false)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Column holding the count of cleaned rows of the row's user in its batch.
USER_BATCH_ROWS = "_user_batch_rows"

#: Reason texts written to the suspicious zone, one per rule R1..R5 (output data; exact).
REASON_HIGH_AMOUNT = "Monto inusualmente alto"
REASON_REPEATED_ATTEMPTS = "Múltiples intentos fallidos"
REASON_SECURITY_DECLINE = "Declinada por violación de seguridad"
REASON_INTERNATIONAL_HIGH_VALUE = "Internacional de alto valor"
REASON_HIGH_FREQUENCY = "Patrón anómalo (alta frecuencia de usuario)"

#: Rule codes in precedence order: a later rule overrides an earlier one.
RULE_CODES = ["R1", "R2", "R3", "R4", "R5"]
REASONS = {
    "R1": REASON_HIGH_AMOUNT,
    "R2": REASON_REPEATED_ATTEMPTS,
    "R3": REASON_SECURITY_DECLINE,
    "R4": REASON_INTERNATIONAL_HIGH_VALUE,
    "R5": REASON_HIGH_FREQUENCY,
}


@dataclass(frozen=True)
class Rule:
    """A reason for suspicion and the condition on a cleaned row that gives it.

    The condition may also use ``USER_BATCH_ROWS``.  NULL counts as false.
    """

    reason: str
    condition: Column


class RuleList:
    """A caller's own rules in order: of those that fire, the last one wins."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)

    def reason(self) -> Column:
        """The reason of the last rule that fires, else NULL."""
        if not self.rules:
            return F.lit(None).cast("string")
        last, *earlier = reversed(self.rules)
        return reduce(lambda found, rule: found.when(rule.condition, F.lit(rule.reason)), earlier, F.when(last.condition, F.lit(last.reason)))

    def fired(self) -> Column:
        """The reasons of all rules that fire, in order."""
        reasons = [F.when(rule.condition, F.lit(rule.reason)) for rule in self.rules]
        return F.filter(F.array(*reasons).cast("array<string>"), lambda reason: reason.isNotNull())


@dataclass(frozen=True)
class FraudRules:
    """Thresholds of the screening rules. All comparisons are strict."""

    amount_threshold: float = 1000
    attempt_threshold: int = 3
    frequency_threshold: int = 5
    #: Column that ``amount_threshold`` applies to, ``amount`` or ``amount_usd``.
    amount_column: str = "amount"
    #: Substrings of a decline message that signal a security decline, any case.
    keywords: tuple[str, ...] = field(
        default=("security", "fraud", "stolen", "lost card"))

    def predicates(self) -> dict[str, Column]:
        """Rule code -> non-NULL boolean Column, each judged on its own."""
        high_amount = F.col(self.amount_column) > F.lit(self.amount_threshold)
        message = F.lower(F.col("response_message"))
        mentions = reduce(lambda a, b: a | b,
                          [message.contains(k.lower()) for k in self.keywords])
        raw = {
            "R1": high_amount,
            "R2": F.col("attempt_number") > F.lit(self.attempt_threshold),
            "R3": (F.col("status") == F.lit("declined")) & mentions,
            "R4": F.col("is_international") & high_amount,
            "R5": F.col(USER_BATCH_ROWS) > F.lit(self.frequency_threshold),
        }
        return {code: F.coalesce(p, F.lit(False)) for code, p in raw.items()}

    def as_list(self) -> RuleList:
        """The five rules in order, to add others to or to change their order."""
        conditions = self.predicates()
        return RuleList([Rule(REASONS[code], conditions[code]) for code in RULE_CODES])

    def reason(self) -> Column:
        """The winning reason text: the last firing rule in R1..R5 order, else NULL."""
        return self.as_list().reason()


DEFAULT_RULES = FraudRules()
