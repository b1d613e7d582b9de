"""Exact decimal arithmetic for money and weights. Ties round away from zero (HALF_UP)."""

from decimal import Decimal

from voyagemart.functions.sql import literal


def round_or_zero(value: str) -> str:
    """Round to two decimal places, replacing null with 0."""
    return f"coalesce(round({value}, 2), 0)"


def usd_to_eur(amount: str, rate: Decimal) -> str:
    """Convert USD to EUR and round to the nearest cent, replacing null with 0."""
    return round_or_zero(f"({amount}) * {literal(rate)}")


def to_cents(amount: str) -> str:
    """Convert a scale-2 amount to integer cents, which Spark sums exactly and much faster than wide decimals."""
    return f"bigint({amount} * 100)"


def from_cents(cents: str, data_type: str = "decimal(18,2)") -> str:
    """Convert integer cents back to a decimal amount."""
    return f"CAST({cents} * 0.01 AS {data_type})"


def sum_in_cents(amount: str) -> str:
    """Sum a scale-2 amount via integer cents, returning null for no values. The total must fit decimal(18,2)."""
    return from_cents(f"sum({to_cents(amount)})")


def widen_decimal(amount: str) -> str:
    """Cast a scale-2 amount to a decimal type wide enough to sum without overflow."""
    return f"CAST({amount} AS decimal(20,2))"


def amount_total(value: str) -> str:
    """Sum an amount over a group, returning 0 if there are no non-null values."""
    return f"CAST(coalesce(sum({value}), 0) AS decimal(28,2))"


def count_total(value: str) -> str:
    """Sum an integer over a group, returning 0 if there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles without rounding, returning null if the denominator is null or 0."""
    return f"try_divide(double({numerator}), double({denominator}))"
