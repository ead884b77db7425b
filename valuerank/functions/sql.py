"""DuckDB fragments for the reference SQL that states what queries return.

Each job keeps, beside its code, a SQL statement over the same tables
(registered as views under their names) that computes its result another
way. These helpers write the pieces that recur: name keys, guarded division,
mid-ranks and NumPy-style rounding.
"""

from __future__ import annotations

from valuerank.functions.names import name_key_sql

__all__ = ["name_key_sql", "divide_sql", "mid_rank_sql", "round_sql",
           "currency_sql", "percentile_sql", "percentile_label_sql", "rank_label_sql"]


def divide_sql(num: str, den: str) -> str:
    """``num / den``; ``x / 0`` is infinity by sign; ``0 / 0``, nulls and NaN are null."""
    raw = (f"CASE WHEN ({den}) = 0 THEN CASE WHEN ({num}) > 0 THEN 'inf'::DOUBLE "
           f"WHEN ({num}) < 0 THEN '-inf'::DOUBLE END "
           f"ELSE ({num})::DOUBLE / ({den})::DOUBLE END")
    return f"(CASE WHEN isnan({raw}) THEN NULL ELSE {raw} END)"


def _ordered(score: str) -> str:
    # -0.0 and 0.0 tie.
    return f"(CASE WHEN ({score}) = 0 THEN 0.0 ELSE ({score}) END)"


def mid_rank_sql(score: str, partition: str, descending: bool = True) -> str:
    """Mid-rank: ties over positions lo..hi get floor((lo + hi) / 2); null score, null rank."""
    direction = "DESC" if descending else "ASC"
    w = f"(PARTITION BY {partition} ORDER BY {_ordered(score)} {direction} NULLS LAST)"
    return (f"(CASE WHEN ({score}) IS NULL THEN NULL ELSE "
            f"((rank() OVER {w}) + (count(*) OVER {w})) // 2 END)::INTEGER")


def round_sql(x: str, places: int) -> str:
    """NumPy rounding: rint(x * 10^d) / 10^d, half to even."""
    scale = 10 ** places
    return (f"(CASE WHEN isinf({x}) THEN ({x}) "
            f"ELSE round_even(({x}) * {scale}.0, 0) / {scale}.0 END)")


def currency_sql(x: str) -> str:
    """``$1,234,568``: whole dollars, half to even, comma thousands."""
    return f"('$' || format('{{:,.0f}}', round_even(({x})::DOUBLE, 0)))"


def rank_label_sql(rank: str, n: str) -> str:
    return f"(CASE WHEN ({rank}) IS NULL THEN NULL ELSE ({rank})::BIGINT || ' of ' || ({n})::BIGINT END)"


def percentile_sql(rank: str, n: str) -> str:
    """(1 - (rank - 1) / n) * 100 to one place, half to even, from its shortest decimal text."""
    raw = f"((1.0 - (({rank}) - 1.0) / ({n})::DOUBLE) * 100.0)"
    return f"(round_even(({raw})::VARCHAR::DECIMAL(38, 18), 1))::DOUBLE"


def percentile_label_sql(p: str) -> str:
    return f"(CASE WHEN ({p}) IS NULL THEN NULL ELSE 'Top ' || printf('%.1f', {p}) || '%' END)"
