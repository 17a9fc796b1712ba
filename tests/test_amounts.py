"""Exact medians and suspect amounts on made-up rows."""

import random
import statistics

import pytest

from hirelens.operators.prepare import prepare
from hirelens.plans import amounts
from hirelens.session import pin_utc
from hirelens.sources.schemas import RENTAL_TRANSACTIONS


def test_medians_equal_those_of_sorted_lists(spark):
    draw = random.Random(3)
    groups = {"one": [5.0], "two": [1.0, 1e6], "equal": [2.0] * 9, "odd": [1e-300, 3.0, 1e300],
              "frequent": [draw.lognormvariate(0, 2) for _ in range(3000)], "close": [1 + i / 1e6 for i in range(100)]}
    df = spark.createDataFrame([(k, x) for k, values in groups.items() for x in values], "k string, x double").repartition(5)
    assert {r.k: r.median for r in amounts.exact_medians(df, "k", "x").collect()} == {
        k: pytest.approx(statistics.median(values), rel=1e-15) for k, values in groups.items()}


def test_suspect_amounts_are_far_from_the_cars_usual_price(spark):
    pin_utc(spark)
    start, end = "2024-01-01 08:00:00", "2024-01-01 10:00:00"

    def rental(name, amount, car="v1", end=end):
        return name, "u1", car, start, end, 1, 1, amount

    usual = [rental(f"r{i}", 20.0) for i in range(5)]
    odd = [rental("free", 0.0), rental("refund", -900.0), rental("none", None), rental("nan", float("nan")), rental("endless", float("inf")),
           rental("no time", 900.0, end=start), rental("bad time", 900.0, end="soon"), rental("no car", 900.0, car=None)]
    edge = [rental("ten times", 200.0), rental("a tenth", 2.0), rental("only one", 900.0, car="v2")]
    far = [rental("high", 200.5), rental("high", 200.5), rental("low", 1.5)]
    df = prepare(spark.createDataFrame(usual + odd + edge + far, RENTAL_TRANSACTIONS))
    assert sorted(tuple(r) for r in amounts.suspect_amounts(df).collect()) == [
        ("high", "v1", 200.5, 2.0, 100.25, 10.0), ("high", "v1", 200.5, 2.0, 100.25, 10.0), ("low", "v1", 1.5, 2.0, 0.75, 10.0)]
    assert amounts.suspect_amounts(df.limit(0)).count() == 0
