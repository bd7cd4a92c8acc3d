"""Column expressions: cleaning, outcome mapping, guarded arithmetic, rounding.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: ASCII controls \t-\r and
# \x1c-\x1f, NEL, and every Unicode separator (no-break, ideographic, ...).
UNICODE_SPACE = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]"

# Outcomes as stored; the comparison is exact (case and padding matter).
POSITIVE_OUTCOMES = ("Pass", "Distinction")
NEGATIVE_OUTCOMES = ("Fail", "Withdrawn")

# Sentinels that mean "missing" after stripping.
MISSING_SENTINELS = ("", "?")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def clean_category(c: str | Column) -> Column:
    """Strip outer white space, then turn ``""`` and ``"?"`` into NULL."""
    s = strip_unicode(c)
    return F.when(s.isin(*MISSING_SENTINELS), F.lit(None).cast("string")).otherwise(s)


def outcome_label(
    c: str | Column,
    positive: Iterable[str] = POSITIVE_OUTCOMES,
    negative: Iterable[str] = NEGATIVE_OUTCOMES,
) -> Column:
    """1 for a positive outcome, 0 for a negative one, NULL for anything else."""
    c = col(c)
    return (
        F.when(c.isin(*positive), F.lit(1))
        .when(c.isin(*negative), F.lit(0))
        .otherwise(F.lit(None))
        .cast("int")
    )


def outcome_flag(c: str | Column, positive: Iterable[str] = POSITIVE_OUTCOMES) -> Column:
    """1 for a positive outcome, 0 otherwise (unknown and NULL included)."""
    return F.when(col(c).isin(*positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def ratio(num: str | Column, den: str | Column, when_zero: float | None = 0.0) -> Column:
    """``num / den`` as double; ``when_zero`` when the denominator is 0 or NULL."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    fallback = F.lit(when_zero).cast("double")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(n / d)


def round_half_even(c: str | Column, places: int) -> Column:
    """Round half to even, as Python's ``round`` does for reports."""
    return F.bround(col(c).cast("double"), places)


def classify(score: str | Column, threshold: float | Column) -> Column:
    """1 when ``score >= threshold`` (inclusive), else 0; NULL score gives NULL."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(col(score).isNull(), F.lit(None)).otherwise((col(score) >= t).cast("int")).cast("int")


def signed_fixed(c: str | Column, places: int = 4) -> Column:
    """Text with an explicit sign and fixed places, e.g. ``+0.0012``."""
    return F.format_string(f"%+.{places}f", col(c).cast("double"))


def fixed(c: str | Column, places: int = 4) -> Column:
    return F.format_string(f"%.{places}f", col(c).cast("double"))
