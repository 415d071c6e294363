"""Column expressions: parsing, money, ids, itemset text and report text."""

from tillroll.functions.columns import (
    canonical_id,
    count_text,
    exact_sum,
    is_missing,
    itemset_text,
    lift_weight,
    line_revenue,
    money,
    normalize_name,
    normalize_name_col,
    null_if_nan,
    parse_itemset,
    parse_local_time,
    pounds_text,
    quintile,
    rule_label,
    safe_ratio,
    starts_with,
    strip_text,
    to_number,
    whole_days,
)

__all__ = [
    "canonical_id",
    "count_text",
    "exact_sum",
    "is_missing",
    "itemset_text",
    "lift_weight",
    "line_revenue",
    "money",
    "normalize_name",
    "normalize_name_col",
    "null_if_nan",
    "parse_itemset",
    "parse_local_time",
    "pounds_text",
    "quintile",
    "rule_label",
    "safe_ratio",
    "starts_with",
    "strip_text",
    "to_number",
    "whole_days",
]
