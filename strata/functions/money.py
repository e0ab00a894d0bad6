"""Exact money arithmetic.

Amounts are stored as doubles, whose sums depend on the order of addition and therefore on
partitioning. They are converted to integer cents before any arithmetic and back to a double only
at the end.

No decimal type covers the full range of a double, so *money* is a struct of two components that are
summed separately: exact `cents` for ordinary amounts, and `vast` for those too large to have cents.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_TYPE = "decimal(30,0)"

# Below this limit, a two-decimal amount has a floating-point error of far less than half a cent.
_SAFE_SCALING_LIMIT = 1e12
# Doubles this large are always integers. A sum of 10**14 smaller amounts in cents fits in 32 digits.
_LARGE_AMOUNT_THRESHOLD = 1e16
# Large amounts are scaled down by this factor so that partial sums cannot overflow.
_LARGE_AMOUNT_UNIT = 2.0**64


def is_finite(amount: Column) -> Column:
    """Check that `amount` is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(amount) < float("inf")


def to_cents(amount: Column) -> Column:
    """Convert `amount` to cents, rounding half away from zero; null unless it is below 1e28."""
    scaled = F.rint(amount * 100)
    is_whole_cents = (F.abs(amount) < _SAFE_SCALING_LIMIT) & (scaled / 100 == amount)
    # Casting a double to decimal goes through a string, so typical amounts take a fast path.
    return F.when(is_whole_cents, scaled.cast("bigint").cast(CENTS_TYPE)).otherwise(
        (amount.try_cast("decimal(30,2)") * 100).cast(CENTS_TYPE)
    )


def from_cents(cents: Column) -> Column:
    """Convert an exact number of cents to the nearest double amount."""
    return (cents.cast("decimal(34,0)") / 100).cast("double")


def sum_or_zero(value: Column) -> Column:
    """Sum `value` across rows, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def to_money(amount: Column) -> Column:
    """Convert an amount to a money struct, returning null if it is not finite."""
    cents = to_cents(
        F.when(F.abs(amount) < _LARGE_AMOUNT_THRESHOLD, amount).otherwise(0.0)
    )
    large_part = F.when(F.abs(amount) < _LARGE_AMOUNT_THRESHOLD, 0.0).otherwise(
        amount / _LARGE_AMOUNT_UNIT
    )
    return F.when(
        is_finite(amount), F.struct(cents.alias("cents"), large_part.alias("vast"))
    )


def to_amount(money: Column) -> Column:
    """Convert a money struct back to a double."""
    return from_cents(money["cents"]) + money["vast"] * _LARGE_AMOUNT_UNIT


def apply_componentwise(operation: Callable[..., Column], *operands: Column) -> Column:
    """Apply a linear `operation` to each component of the operands and return a money struct."""
    return F.struct(
        *(
            operation(*(money[part] for money in operands)).alias(part)
            for part in ("cents", "vast")
        )
    )


def money_sort_key(money: Column) -> Column:
    """Return a key that sorts money correctly even where doubles lose cent precision."""
    return F.struct(to_amount(money).alias("amount"), money["cents"].alias("cents"))


def round_to_cents(amount: Column) -> Column:
    """Round a finite amount to cents, rounding half away from zero."""
    return F.when(
        F.abs(amount) < _LARGE_AMOUNT_THRESHOLD, from_cents(to_cents(amount))
    ).otherwise(amount)


def sum_money(money: Column) -> Column:
    """Sum money across rows as a money struct, returning 0 if there are no values."""
    return apply_componentwise(sum_or_zero, money)


def total_amount(money: Column) -> Column:
    """Sum money across rows as a double amount, returning 0 if there are no values."""
    return to_amount(sum_money(money))


def divide_money(total: Column, count: Column) -> Column:
    """Divide money by a count, returning an amount rounded to cents, or null if the count is 0."""
    large_part = F.try_divide(total["vast"], count) * _LARGE_AMOUNT_UNIT
    return from_cents(rounded_quotient(total["cents"], count)) + large_part


def mean_amount(money: Column) -> Column:
    """Average money across rows as an amount rounded to cents, or null if there are no values."""
    return divide_money(sum_money(money), F.count(money))


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide an integer by a count and round to the nearest integer, half away from zero.

    Returns null if the count is 0. Rounding is based on the remainder to avoid double rounding.
    """
    decimal_dividend = dividend.cast("decimal(32,0)")
    count = F.nullif(divisor, F.lit(0))
    remainder = decimal_dividend % count
    adjustment = (
        F.when(remainder * 2 >= count, 1).when(remainder * -2 >= count, -1).otherwise(0)
    )
    return ((decimal_dividend - remainder) / count).cast("decimal(32,0)") + adjustment


def divide_to_two_decimals(dividend: Column, divisor: Column) -> Column:
    """Divide an integer by a count, rounding exactly to two decimals; null if the count is 0."""
    return from_cents(rounded_quotient(dividend.cast("decimal(20,0)") * 100, divisor))


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change between two counts to two decimals, or null if `before` is 0."""
    return divide_to_two_decimals((after - before) * 100, before)
