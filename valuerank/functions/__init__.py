"""Column expressions used by the operators and jobs."""
from valuerank.functions.names import (
    ascii_fold,
    fold_to_ascii_text,
    name_key,
    strip_name_suffix,
    trim_ascii_space,
)
from valuerank.functions.numbers import (
    NUMBER_PATTERN,
    guarded_divide,
    parse_currency,
    per_cost_ratio,
    round_half_even,
    to_number,
    two_point_pct,
)

__all__ = [
    "NUMBER_PATTERN", "ascii_fold", "fold_to_ascii_text",
    "guarded_divide", "name_key",
    "parse_currency", "per_cost_ratio",
    "round_half_even", "strip_name_suffix", "to_number", "trim_ascii_space", "two_point_pct",
]
