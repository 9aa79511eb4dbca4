"""Evaluate named rules in priority order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_rule(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true, or null if none match."""
    (first_name, first_condition), *remaining_rules = conditions.items()
    case_expr = F.when(first_condition, first_name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr
