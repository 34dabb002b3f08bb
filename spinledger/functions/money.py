"""Helpers for monetary amounts, which are doubles in messages and decimals in the ledger."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinledger.schema import MONEY, MONEY_TOTAL

# Floating-point sums vary slightly with row order, so reports round them.
REPORTED_DECIMALS = 6


def is_finite(amount: Column | str) -> Column:
    """Check that an amount is neither NaN nor infinite. Return null for null input."""
    return F.abs(amount) < float("inf")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinities in the named column with null, as JSON cannot represent them."""
    return F.when(is_finite(name), F.col(name))


def in_cents(amount: Column) -> Column:
    """Cast a double to the ledger's decimal type, returning null if it can't be represented.

    Rounds half away from zero, so 1.005 becomes 1.01.
    """
    return amount.try_cast(MONEY)


def round_net() -> Column:
    """Return the player's net gain for a round: payout minus bet.

    The payout includes the jackpot, and the bet is subtracted even for free spins.
    """
    return F.col("net_win") - F.col("bet_amount")


def exact_sum(amount: Column | str) -> Column:
    """Return an aggregate expression for the exact sum of decimal amounts."""
    return F.sum(amount).cast(MONEY_TOTAL)


def round_for_report(amount: Column | str) -> Column:
    """Round a total to the precision used in reports."""
    return F.round(amount, REPORTED_DECIMALS)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
