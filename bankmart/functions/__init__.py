"""Column expressions shared by the jobs: text cleaning, time parsing,
money arithmetic and the classification rules.  All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from bankmart.functions.money import exact_ratio, money, ratio_pct, sum_if, to_money
from bankmart.functions.rules import (
    age_band,
    asset_class,
    attention_flag,
    bad_reason,
    relationship_tier,
)
from bankmart.functions.text import blank_to, delivery_date, space_trim, upper_trim
from bankmart.functions.timeparse import parse_txn_date, parse_txn_ts

__all__ = [
    "age_band", "asset_class", "attention_flag", "bad_reason", "blank_to", "delivery_date",
    "exact_ratio", "money", "parse_txn_date", "parse_txn_ts", "ratio_pct", "relationship_tier",
    "space_trim", "sum_if", "to_money", "upper_trim",
]
