"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import CROSS_BORDER_TYPE, HIGH_RISK_LOCATIONS

# A clock time HH:mm:ss with hour 00-23 and minute and second 00-59.
VALID_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blank(c) -> Column:
    """Remove leading and trailing spaces and tabs (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+\z", "")


def valid_time_text(c) -> Column:
    """The trimmed time text when it is a valid ``HH:mm:ss`` clock time, else null."""
    t = trim_blank(c)
    return F.when(t.rlike(VALID_TIME_PATTERN), t)


def time_part(c, index: int) -> Column:
    """Hour (0), minute (1) or second (2) of a valid time text, else null."""
    t = valid_time_text(c)
    return F.substring(t, 1 + 3 * index, 2).cast("int")


def weekday_monday1(date_col) -> Column:
    """Day of week with Monday 1 and Sunday 7."""
    return F.weekday(_col(date_col)) + 1


def weekday_monday0(date_col) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(date_col))


def flag(cond: Column) -> Column:
    """A 0/1 tinyint flag; a null condition gives 0."""
    return F.coalesce(cond, F.lit(False)).cast("tinyint")


def currency_mismatch(pay_ccy="Payment_currency", recv_ccy="Received_currency") -> Column:
    return flag(_col(pay_ccy) != _col(recv_ccy))


def cross_border(payment_type="Payment_type") -> Column:
    """Cross-border by payment type; bank locations are not compared."""
    return flag(_col(payment_type) == F.lit(CROSS_BORDER_TYPE))


def high_risk(location) -> Column:
    """1 when the raw bank location is one of the high-risk countries."""
    return flag(_col(location).isin(HIGH_RISK_LOCATIONS))


def safe_ratio(num, den, default: float = 0.0, positive_only: bool = False) -> Column:
    """num / den, or ``default`` when the divisor is null, 0 (or not positive)."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    bad = d.isNull() | ((d <= 0) if positive_only else (d == 0))
    return F.when(bad, F.lit(default)).otherwise(n / d)


def exact_sum(c) -> Column:
    """Sum of a double column added up in decimal and rounded once to double.

    Float addition depends on the order in which rows meet, which changes
    with partitioning and task timing; a decimal sum does not, so the figure
    is the same on every run and cluster size. Values are kept to 10 decimal
    places and sums up to 10^28.
    """
    return F.sum(_col(c).cast("decimal(38,10)")).cast("double")


def log1p_or_null(c) -> Column:
    """ln(1 + x); null when x <= -1 (where the logarithm is undefined)."""
    x = _col(c).cast("double")
    return F.when(x > -1, F.log1p(x))


def arrow_pair(a, b) -> Column:
    """``a → b``; null when either side is null (unlike ``concat_ws``)."""
    return F.concat(_col(a), F.lit(" → "), _col(b))


# Whole-word spellings that all mean the United Kingdom, after lower-casing.
UK_ALIASES_PATTERN = (
    r"\b(u\.?k\.?|gb|gbr|great britain|england|scotland|wales|northern ireland)\b")


def normalize_location(c) -> Column:
    """Clean a bank location: collapse white space, unify UK names, title-case.

    ``' great  britain '`` gives ``United Kingdom``; ``UAE`` gives ``Uae``;
    ``u.k.`` keeps its final dot as ``United Kingdom.`` because the alias
    match ends at a word boundary.
    """
    s = F.regexp_replace(_col(c), r"\s+", " ")
    s = F.regexp_replace(s, r"^ | $", "")
    s = F.lower(s)
    s = F.regexp_replace(s, UK_ALIASES_PATTERN, "united kingdom")
    return title_words(s)


def title_words(c) -> Column:
    """Upper-case the first letter of each space-separated word, lower the rest."""
    words = F.split(_col(c), " ")
    titled = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                                   F.lower(F.substring(w, 2, 1 << 20))))
    return F.when(_col(c).isNotNull(), F.array_join(titled, " "))


def md5_bucket(c, buckets) -> Column:
    """MD5 of the value's text as an unsigned 128-bit big-endian integer, mod ``buckets``.

    The digest is folded 32 bits at a time with ``pmod`` so the arithmetic
    stays exact in 64-bit integers for any bucket count below 2**31.
    A null value gives bucket 0.
    """
    digest = F.md5(_col(c).cast("string"))
    b = _col(buckets).cast("long") if not isinstance(buckets, int) else F.lit(buckets).cast("long")
    acc = F.lit(0).cast("long")
    for i in range(4):
        chunk = F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(1 << 32) % b + chunk, b)
    return F.when(_col(c).isNull(), F.lit(0).cast("long")).otherwise(acc)
