"""Scalar column expressions: strict parsing of landed text, money and percentages.

Every function returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Event timestamps are landed as ``yyyy-MM-dd HH:mm:ss``; a ``T`` may replace the space.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
#: Settlement dates are landed as ``yyyy-MM-dd``.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

#: Money is summed as an exact decimal of values rounded half-up to cents.
MONEY_TYPE = "decimal(22,2)"
#: Percentages with two decimals.
PERCENT_TYPE = "decimal(5,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL for NULL, empty or all-blank text; the text unchanged otherwise."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def parse_event_timestamp(c) -> Column:
    """Strictly parse an event timestamp to ``timestamp_ntz``.

    Only ``yyyy-MM-dd HH:mm:ss`` (or with ``T``) naming a real instant parses;
    anything else, including impossible dates, gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def unparseable_timestamp(c) -> Column:
    """True when the text is present and not blank but does not parse."""
    c = _col(c)
    return F.coalesce(
        (F.trim(c) != "") & parse_event_timestamp(c).isNull(), F.lit(False))


def parse_settlement_date(c) -> Column:
    """Leniently parse ``yyyy-MM-dd`` naming a real date; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_flag(c, default: bool) -> Column:
    """Parse a landed boolean: 'true'/'1' and 'false'/'0', ignoring case and outer spaces.

    Anything else, NULL included, becomes ``default``.
    """
    v = F.lower(F.trim(_col(c)))
    return (F.when(v.isin("true", "1"), F.lit(True))
            .when(v.isin("false", "0"), F.lit(False))
            .otherwise(F.lit(default)))


def cents(c) -> Column:
    """A double rounded half-up to cents as an exact decimal; NULL for NULL, NaN or overflow."""
    return _col(c).try_cast(MONEY_TYPE)


def money_sum(c) -> Column:
    """Exact sum of a money column, 0 when every value is NULL."""
    return F.coalesce(F.sum(cents(c)), F.lit(0)).cast(MONEY_TYPE)


def percent(part, whole) -> Column:
    """``100 * part / whole`` rounded half-up to 2 places; NULL when ``whole`` is 0 or NULL."""
    part, whole = _col(part), _col(whole)
    ratio = part.cast("decimal(20,0)") * F.lit(100) / whole.cast("decimal(20,0)")
    return F.when(whole > 0, F.round(ratio, 2)).cast(PERCENT_TYPE)


def time_key(ts) -> Column:
    """Hour key ``yyyyMMddHH`` of a timestamp as an integer."""
    ts = _col(ts)
    return (F.year(ts) * 1000000 + F.month(ts) * 10000 + F.dayofmonth(ts) * 100
            + F.hour(ts)).cast("int")


def arrival_time(batch_file="batch_file") -> Column:
    """Arrival time embedded in a landed file name: ``transactions_yyyyMMdd_HHmmss...``.

    NULL when the name carries no such stamp.
    """
    stamp = F.regexp_extract(_col(batch_file), r"transactions_(\d{8}_\d{6})", 1)
    return F.to_timestamp_ntz(F.when(stamp != "", stamp), F.lit("yyyyMMdd_HHmmss"))


def arrival_date(batch_file="batch_file") -> Column:
    """Arrival day of a landed file, the partition key of the lake zones."""
    return F.to_date(arrival_time(batch_file))
