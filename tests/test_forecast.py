"""Order forecasts against plain likelihoods, numeric integrals and simulated customers."""

from __future__ import annotations

import datetime as dt
from math import exp, lgamma, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import forecast

AS_OF = dt.date(2017, 2, 28)
TRUE = forecast.RepeatModel(0.8, 40.0, 1.3, 6.0)


def log_likelihood(model, x, last, age):
    r, alpha, a, b = model
    common = lgamma(r + x) - lgamma(r) + r * log(alpha)
    active = lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x) - (r + x) * log(alpha + age)
    if not x:
        return common + active
    stopped = (lgamma(a + b) + lgamma(a + 1) + lgamma(b + x - 1) - lgamma(a) - lgamma(b) - lgamma(a + b + x)
               - (r + x) * log(alpha + last))
    return common + np.logaddexp(active, stopped)


@pytest.fixture(scope="module")
def simulated():
    """Made-up histories of customers who behave as the model says, in whole days."""
    rng = np.random.default_rng(3)
    histories = []
    for age in rng.integers(1, 700, 4000):
        rate, stop = rng.gamma(TRUE.r, 1 / TRUE.alpha), rng.beta(TRUE.a, TRUE.b)
        at, days = 0.0, {0}
        while (at := at + rng.exponential(1 / rate)) < age:
            days.add(int(at))
            if rng.random() < stop:
                break
        histories.append((len(days) - 1, max(days), int(age)))
    return histories


def test_fit_is_the_likeliest_model(spark, simulated):
    rows = spark.createDataFrame(simulated, "repeat_orders long, recency_days int, age_days int")
    model = forecast.fit_repeat_model(rows)
    assert np.abs(np.log(np.array(model) / np.array(TRUE))).max() < 0.5

    def mean(candidate):
        return np.mean([log_likelihood(candidate, *h) for h in simulated])

    best, step = mean(model), 1e-3
    for i in range(4):
        near = [mean([v * exp(sign * step) if i == j else v for j, v in enumerate(model)]) for sign in (-1, 1)]
        assert max(near) < best and abs(near[1] - near[0]) / (2 * step) < 1e-6


@pytest.mark.parametrize("model", [TRUE, forecast.RepeatModel(0.2, 3.0, 1.0, 1.0), forecast.RepeatModel(2.0, 90.0, 4.0, 300.0)])
def test_expected_orders_equal_the_integral(spark, model):
    histories = [(0, 0, 0), (0, 0, 700), (1, 5, 30), (7, 200, 210), (300, 690, 700)]
    rows = spark.createDataFrame(histories, "repeat_orders long, recency_days int, age_days int")
    found = rows.select("*", forecast.orders_if_active(model, 180).alias("orders"), forecast.probability_active(model).alias("active"))
    edges = np.linspace(0, 1, 400_001)
    p = (edges[1:] + edges[:-1]) / 2
    for row in found.collect():
        x, last, age = row[:3]
        density = (model.a - 1) * np.log(p) + (model.b + x - 1) * np.log1p(-p)
        density = np.exp(density - density.max())
        orders = (1 - (1 + p * 180 / (model.alpha + age)) ** -(model.r + x)) / p
        assert row.orders == pytest.approx(orders @ density / density.sum(), rel=1e-4)
        still = 1.0 if x == 0 else 1 / (1 + model.a / (model.b + x - 1) * ((model.alpha + age) / (model.alpha + last)) ** (model.r + x))
        assert row.active == pytest.approx(still)


def test_history_counts_days_of_successful_orders(spark):
    day = dt.date(2017, 1, 1)
    orders = [("a", day, 0), ("a", day, 0), ("a", dt.date(2017, 1, 11), 0), ("a", dt.date(2017, 3, 5), 0), ("a", dt.date(2016, 1, 1), 1),
              ("b", AS_OF, 0), ("c", day, 1), ("d", None, 0), ("e", dt.date(2017, 3, 1), 0)]
    usable = spark.createDataFrame(orders, "customer_id string, order_date date, is_failed int")
    rows = {r[0]: r for r in forecast.expected_orders(usable, AS_OF).collect()}
    assert {k: tuple(r)[1:4] for k, r in rows.items()} == {"a": (1, 10, 58), "b": (0, 0, 0)}
    assert rows["b"].probability_active == 1 and all(r.expected_orders >= 0 for r in rows.values())
    assert forecast.expected_orders(usable.where(F.lit(False)), AS_OF).count() == 0
