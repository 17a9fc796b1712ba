"""Exact money arithmetic.

Amounts arrive as doubles. Summing doubles gives a result that depends on the order of additions, so
on how the data happens to be partitioned. Every money sum here goes through a decimal with six
fractional digits: the cast takes the double's shortest decimal text (``95.07`` stays ``95.07``),
the sum is exact, and one final cast returns the correctly rounded double. Means are that exact sum
over the count of amounts. Amounts below a billion that have such a decimal are summed as two whole numbers first,
which is as exact and costs less. Amounts outside the decimal are summed as doubles beside it, so that none is
left out: a group with a NaN or an infinite amount has that as its sum. So are amounts of ``LARGEST`` or more,
which leaves the decimal room for a trillion of the others.

Reports in cents need every digit, so they sum with eighteen fractional digits and round once. A group with an
amount that doesn't fit (NaN, infinite, or of 1e20 or more) has NULL there, as has a result beyond its column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_MONEY = "decimal(38,6)"
LARGEST = 1e20
FINE_MONEY = "decimal(38,18)"


def exact_money(amount: Column) -> Column:
    """An amount as an exact decimal; NULL (or NaN, or out of range) gives NULL."""
    return F.when(F.abs(amount) < LARGEST, amount.try_cast(EXACT_MONEY))


def inexact_money(amount: Column) -> Column:
    """An amount that the decimal can't hold as it is: NaN, infinite, too large or with finer digits than six."""
    return F.when(~F.coalesce(exact_money(amount).cast("double") == amount, F.lit(False)), amount)


def money_units(amount: Column) -> tuple[Column, Column]:
    """An amount below a billion with at most six fractional digits as two whole numbers, its floor and the millionths
    above that; NULLs for any other. Both can be summed over billions of rows without an overflow."""
    # So far below 2**53 millionths, every double is the nearest to one such number at most.
    millionths = F.rint(amount * 1e6)
    usual = (F.abs(amount) < 1e9) & (millionths / 1e6 == amount)
    return F.when(usual, F.floor(amount)), F.when(usual, (millionths - F.floor(amount) * 1e6).cast("long"))


def fine_sum(amount: Column) -> Column:
    """Aggregate: the sum of all amounts with every digit, or NULL if one of them or the sum doesn't fit."""
    fine = amount.try_cast(FINE_MONEY)
    return F.when(F.count(fine) == F.count(amount), F.try_sum(fine))


def round_money(total: Column, precision: int = 18) -> Column:
    """Round an exact amount half up to cents, as ``decimal(precision, 2)``; NULL if it doesn't fit."""
    return F.round(total, 2).try_cast(f"decimal({precision},2)")


def round_mean(total: Column, count: Column, precision: int = 10) -> Column:
    """``total`` over ``count`` rounded half up to cents, once: from whole quotients and remainders, since a
    decimal quotient is itself rounded. NULL for a count of 0."""
    n = F.when(count > 0, count.cast("decimal(12,0)"))
    whole = lambda a, b: (a - a % b) / b
    rest = F.abs(total) % n
    cents = whole(rest * 200 + n, n * 2)
    return (F.signum(total).cast("int") * (whole(F.abs(total), n) + cents / 100)).try_cast(f"decimal({precision},2)")
