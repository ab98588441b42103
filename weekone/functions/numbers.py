"""Exact money arithmetic and other numeric expressions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, log1p, signum, when

from weekone.schemas import MONEY, MONEY_TOTAL


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def sum_money(amounts: Column | str) -> Column:
    """Sum amounts with :func:`total` and cast the result to ``MONEY_TOTAL``."""
    return total(amounts).cast(MONEY_TOTAL)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, which Spark sums much faster than decimals.

    A sum of cents can reach nine times a feature column's maximum amount without overflowing.
    """
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a ``MONEY`` amount."""
    return (cents * Decimal("0.01")).cast(MONEY)


def multiply_amount(amount: Column, factor: Column) -> Column:
    """Return ``amount * factor`` for summing, or null if the factor is 0.

    The common factors 0 and 1 skip the slow decimal multiplication.
    """
    return when(factor == 1, amount).when(factor != 0, amount * factor)


def percent_of_limit(amount: Column, limit: Column) -> Column:
    """Return an amount as a percentage of a credit limit, or 0 without a positive limit.

    Rounds half to even. Dividing before scaling keeps twenty decimal places, so a near-tie is not
    rounded as an exact tie.
    """
    ratio = bround(amount / limit, 4)
    return when(limit > 0, ratio * 100).otherwise(0).cast(MONEY)


def signed_log(value: Column) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, which compresses outliers and preserves order and sign."""
    number = value.cast("double")
    return signum(number) * log1p(F.abs(number))
