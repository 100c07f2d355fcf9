"""Aggregates and ratios with consistent result types across audits and reports."""

MONEY = "decimal(22,2)"


def to_money(amount: str) -> str:
    """Cast an amount to the ``MONEY`` type, treating null as 0."""
    return f"CAST(coalesce({amount}, 0) AS {MONEY})"


def money_sum(amount: str) -> str:
    return to_money(f"sum({amount})")


def distinct_sketch(value: str) -> str:
    """Build a mergeable HyperLogLog sketch of the distinct values (at most 16 KB, standard error under 1%)."""
    return f"hll_sketch_agg({value}, 14)"


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"
