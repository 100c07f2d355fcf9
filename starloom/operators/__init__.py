"""Reusable DataFrame operators. All are domain-agnostic and tolerate skewed keys."""
