"""Column functions: lenient parsing, text clean-up, dates, money and tiers.

All of them build JVM-side expressions from ``pyspark.sql.functions``, so
they stay inside whole-stage code generation.
"""

from emporia.functions.scalar import (
    audit_stamp,
    convert_currency,
    date_of,
    day_diff,
    null_default,
    round_measure,
    safe_number,
    safe_timestamp,
    safe_whole_number,
    threshold_tier,
    title_case,
    variant_field,
)

__all__ = [
    "audit_stamp",
    "convert_currency",
    "date_of",
    "day_diff",
    "null_default",
    "round_measure",
    "safe_number",
    "safe_timestamp",
    "safe_whole_number",
    "threshold_tier",
    "title_case",
    "variant_field",
]
