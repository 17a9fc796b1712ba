"""Rental measures defined once, as mergeable partial aggregates and their final values.

Every KPI table is a choice of grain, measures and labels. A measure is computed in two steps:

* partials, which are sums, counts, maxima and minima and therefore merge by summing, maxing and
  minning again; and
* finals, plain expressions over the merged partials (for example a mean is a sum over a count).

Because partials merge, a KPI whose grain lives in a large dimension (vehicle type, brand) can first
aggregate the fact by the dimension key, join the much smaller result to the dimension and merge the
partials again: each dimension row that matches repeats its key's partials exactly as it would have
repeated every rental. The join then moves one row per key instead of one row per rental.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions import EXACT_MONEY, exact_money, inexact_money, money_units
from .prepare import DURATION_SECONDS


def _money() -> Column:
    """The exact sum of amounts: usual ones as whole numbers, which costs a fraction of a decimal sum, others as decimals."""
    amount = F.col("total_amount")
    whole, millionths = (F.sum(units).cast("decimal(20,0)") for units in money_units(amount))
    rest = F.sum(_unusual(F.when(inexact_money(amount).isNull(), exact_money(amount))))
    usual = (whole + millionths * F.lit(Decimal("0.000001"))).cast(EXACT_MONEY)
    return F.coalesce((usual + rest).cast(EXACT_MONEY), usual, rest)


def _unusual(value: Column) -> Column:
    return F.when(money_units(F.col("total_amount"))[0].isNull(), value)


def _revenue() -> Column:
    """The exact sum as a double, plus the amounts summed outside it if there are any."""
    exact, other = p("money").cast("double"), p("money_other")
    return F.when(other.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + other)


# name -> (partial aggregate over prepared rentals, merge aggregate over partial rows)
_PARTIALS: dict[str, tuple] = {
    "rows": (lambda: F.count(F.lit(1)), lambda c: F.sum(c)),
    "ids": (lambda: F.count("rental_id"), lambda c: F.sum(c)),
    "money": (lambda: _money(), lambda c: F.sum(c)),
    "money_other": (lambda: F.sum(_unusual(inexact_money(F.col("total_amount")))), lambda c: F.sum(c)),
    "amounts": (lambda: F.count("total_amount"), lambda c: F.sum(c)),
    "amount_max": (lambda: F.max("total_amount"), lambda c: F.max(c)),
    "amount_min": (lambda: F.min("total_amount"), lambda c: F.min(c)),
    "seconds": (lambda: F.sum(DURATION_SECONDS), lambda c: F.sum(c)),
    "durations": (lambda: F.count(DURATION_SECONDS), lambda c: F.sum(c)),
    "seconds_max": (lambda: F.max(DURATION_SECONDS), lambda c: F.max(c)),
    "seconds_min": (lambda: F.min(DURATION_SECONDS), lambda c: F.min(c)),
}

PARTIAL_PREFIX = "p_"


def partial_name(name: str) -> str:
    return PARTIAL_PREFIX + name


def partials(*names: str) -> list[Column]:
    """Partial aggregates over prepared rentals, one named column each."""
    return [_PARTIALS[n][0]().alias(partial_name(n)) for n in names]


def merged(*names: str) -> list[Column]:
    """Aggregates that merge partial columns of the same names."""
    return [_PARTIALS[n][1](F.col(partial_name(n))).alias(partial_name(n)) for n in names]


def p(name: str) -> Column:
    return F.col(partial_name(name))


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator, denominator)


# Final measures: name -> (partials it needs, expression over them).
FINALS: dict[str, tuple[tuple[str, ...], object]] = {
    "row_count": (("rows",), lambda: p("rows").cast("long")),
    "id_count": (("ids",), lambda: F.coalesce(p("ids"), F.lit(0)).cast("long")),
    "revenue": (("money", "money_other"), _revenue),
    "mean_amount": (("money", "money_other", "amounts"), lambda: _ratio(_revenue(), p("amounts"))),
    "max_amount": (("amount_max",), lambda: p("amount_max")),
    "min_amount": (("amount_min",), lambda: p("amount_min")),
    "total_hours": (("seconds",), lambda: p("seconds") / F.lit(3600.0)),
    "mean_hours": (("seconds", "durations"),
                   lambda: _ratio(p("seconds").cast("double"), p("durations")) / F.lit(3600.0)),
    "mean_seconds": (("seconds", "durations"), lambda: _ratio(p("seconds").cast("double"), p("durations"))),
    "max_hours": (("seconds_max",), lambda: p("seconds_max") / F.lit(3600.0)),
    "min_hours": (("seconds_min",), lambda: p("seconds_min") / F.lit(3600.0)),
}


def needed_partials(spec: dict[str, str]) -> list[str]:
    """Partial names needed by an output spec {output column: final measure}."""
    seen: list[str] = []
    for measure in spec.values():
        for name in FINALS[measure][0]:
            if name not in seen:
                seen.append(name)
    return seen


def finals(spec: dict[str, str]) -> list[Column]:
    """Final measure columns for an output spec {output column: final measure}, in spec order."""
    return [FINALS[measure][1]().alias(out) for out, measure in spec.items()]
