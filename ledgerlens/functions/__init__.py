"""Column-level helpers."""

from ledgerlens.functions.columns import (
    arrow_pair, cross_border, currency_mismatch, flag, high_risk, log1p_or_null,
    md5_bucket, normalize_location, safe_ratio, time_part, title_words, trim_blank,
    valid_time_text, weekday_monday0, weekday_monday1,
)

__all__ = [
    "arrow_pair", "cross_border", "currency_mismatch", "flag", "high_risk",
    "log1p_or_null", "md5_bucket", "normalize_location", "safe_ratio", "time_part",
    "title_words", "trim_blank", "valid_time_text", "weekday_monday0", "weekday_monday1",
]
