"""Reusable DataFrame operators. None of them knows the loyalty programme's column names."""

from feedwright.operators.latest import latest_per_key, merge_latest
from feedwright.operators.lookup import standardize
from feedwright.operators.merge import (
    after_watermark,
    conform,
    upsert,
    watermark,
)
from feedwright.operators.numbering import number_consecutively
from feedwright.operators.rules import Rule, RuleSet
from feedwright.operators.skew import hot_keys, join_dimension

__all__ = [
    "Rule",
    "RuleSet",
    "after_watermark",
    "conform",
    "hot_keys",
    "join_dimension",
    "latest_per_key",
    "merge_latest",
    "number_consecutively",
    "standardize",
    "upsert",
    "watermark",
]
