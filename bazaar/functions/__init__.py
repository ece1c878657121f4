"""Column-level helpers: parsing, exact rounding, text folding, geometry and dates."""

from bazaar.functions.parse import (
    MONEY,
    money_fails,
    parse_money,
    parse_timestamp,
    timestamp_fails,
)
from bazaar.functions.rounding import half_up_mean, half_up_ratio, round_money
from bazaar.functions.dates import year_month

__all__ = [
    "MONEY",
    "parse_money",
    "parse_timestamp",
    "money_fails",
    "timestamp_fails",
    "half_up_ratio",
    "half_up_mean",
    "round_money",
    "year_month",
]
