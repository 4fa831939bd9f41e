"""Column expressions: keys from dates, exact rounding, safe ratios, text rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

__all__ = [
    "col_or", "date_key", "month_key", "month_start_key", "utc_date", "trimmed",
    "canonical_choice", "encounter_type_text", "claim_status_text", "gender_code",
    "credential_text", "poa_code", "ratio", "percent", "decimal_mean", "seconds_between",
    "ENCOUNTER_TYPES", "CLAIM_STATUSES", "GENDER_CODES", "POA_CODES", "UNKNOWN_KEY",
]

# Surrogate key and natural id of every dimension's unknown member.
UNKNOWN_KEY = -1

# Encounter types the warehouse knows, spelled as stored.
ENCOUNTER_TYPES = ("Inpatient", "Outpatient", "ER", "Telehealth")
# Claim statuses of the billing system, spelled as stored.
CLAIM_STATUSES = ("Paid", "Pending", "Denied", "Processing")
# Gender codes: male, female, other; anything else is U (unknown).
GENDER_CODES = ("M", "F", "O")
# Present-on-admission codes: yes, no, unknown, clinically undetermined.
POA_CODES = ("Y", "N", "U", "W")


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """``yyyyMMdd`` as an integer for a date or timestamp; NULL stays NULL."""
    c = col_or(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast(T.IntegerType())


def month_key(c) -> Column:
    """``yyyyMM`` as an integer: the partition key of the fact."""
    c = col_or(c)
    return (F.year(c) * 100 + F.month(c)).cast(T.IntegerType())


def month_start_key(c) -> Column:
    """``yyyyMM01``: the date key of the first day of the month."""
    c = col_or(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + 1).cast(T.IntegerType())


def utc_date(c) -> Column:
    """Calendar date in UTC of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_or(c)) / F.lit(86_400_000_000)).cast("int"))


def trimmed(c) -> Column:
    """Text without white space at either end; NULL stays NULL."""
    return F.regexp_replace(col_or(c), r"^\s+|\s+$", "")


def canonical_choice(c, choices, other: Column | None = None) -> Column:
    """Trimmed text matched case-insensitively to ``choices``, spelled as listed.

    Anything else becomes ``other``; with ``other`` None it keeps its trimmed
    text, and NULL stays NULL.
    """
    t = trimmed(c)
    expr = None
    for choice in choices:
        cond = F.upper(t) == F.lit(choice.upper())
        expr = F.when(cond, F.lit(choice)) if expr is None else expr.when(cond, F.lit(choice))
    return expr.otherwise(t if other is None else other)


def encounter_type_text(c) -> Column:
    return canonical_choice(c, ENCOUNTER_TYPES, F.lit("Unknown"))


def claim_status_text(c) -> Column:
    return canonical_choice(c, CLAIM_STATUSES)


def gender_code(c) -> Column:
    t = F.upper(trimmed(c))
    return F.when(t.isin(*GENDER_CODES), t).otherwise(F.lit("U"))


def credential_text(c) -> Column:
    return F.upper(trimmed(F.regexp_replace(col_or(c), r"\.", "")))


def poa_code(c) -> Column:
    t = F.upper(trimmed(c))
    return F.when(t.isin(*POA_CODES), t)


def _exact(c) -> Column:
    # decimal(24,4) holds every count and money total here; dividing two of them
    # keeps 14 decimal places, so rounding the quotient to 2 places is exact.
    return col_or(c).cast(T.DecimalType(24, 4))


def ratio(num, den, scale: int = 2, precision: int = 12, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero, as ``decimal(precision, scale)``.

    The quotient is computed in decimals with 14 places before the single
    rounding step, so halves are rounded exactly; a zero or NULL divisor gives
    NULL instead of an error.
    """
    q = F.try_divide(_exact(num), _exact(den))
    if factor != 1:
        q = q * F.lit(factor).cast(T.DecimalType(len(str(abs(factor))), 0))
    return F.round(q, scale).cast(T.DecimalType(precision, scale))


def percent(num, den, scale: int = 2, precision: int = 5) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL on a zero divisor."""
    return ratio(num, den, scale, precision, factor=100)


def decimal_mean(total, count, scale: int = 2, precision: int = 12) -> Column:
    """A decimal mean from a sum and a count, rounded half away from zero."""
    return ratio(total, count, scale, precision)


def _second_of_day(c: Column) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` on wall-clock timestamps.

    Counted as whole calendar days plus the difference in seconds of the day,
    so no time zone (and no daylight-saving shift) enters the result.
    """
    s, e = col_or(start), col_or(end)
    return (F.datediff(F.to_date(e), F.to_date(s)).cast("long") * 86400
            + _second_of_day(e) - _second_of_day(s)).cast("long")
