"""How many orders each customer will place, from when they ordered so far.

The BG/NBD model (Fader, Hardie and Lee, 2005): an active customer orders at
random at a constant rate and, after each repeat order, stops for good with a
constant chance. Rates are gamma distributed (``r``, ``alpha``) and chances
beta distributed (``a``, ``b``) across customers.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.schema import DEFAULT_AS_OF
from churnlens.session import reliable_checkpoint

# The logarithm of every parameter stays within these bounds; where customers are too
# few or too alike for a finite maximum, the fit ends there.
LOG_BOUND = 15.0
MAX_STEPS = 100
# Points at which the expectation over the chance of stopping is summed.
NODES = 64


class RepeatModel(NamedTuple):
    """Parameters of the ordering rates (``r``, ``alpha``) and of the chances of stopping (``a``, ``b``)."""

    r: float
    alpha: float
    a: float
    b: float


def repeat_history(usable: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Repeat orders, days from the first to the last order and days since the first, per customer.

    Successful orders up to ``as_of`` count, those of one day as one.
    """
    counted = (F.col("is_failed") == 0) & (F.col("order_date") <= F.lit(as_of))
    days = usable.where(counted).select("customer_id", "order_date").distinct()
    first = F.min("order_date")
    return days.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("repeat_orders"), F.datediff(F.max("order_date"), first).alias("recency_days"),
        F.datediff(F.lit(as_of), first).alias("age_days"))


def _kept_on(model: RepeatModel) -> Column:
    """``b`` and the repeat orders before the last one, after which the customer kept on."""
    return F.lit(model.b) + F.greatest(F.col("repeat_orders") - 1, F.lit(0))


def _stopped_odds(model: RepeatModel) -> Column:
    """Logarithm of the odds that a customer with repeat orders has stopped."""
    waited = F.log((model.alpha + F.col("age_days")) / (model.alpha + F.col("recency_days")))
    return F.log(model.a / _kept_on(model)) + (model.r + F.col("repeat_orders")) * waited


def probability_active(model: RepeatModel) -> Column:
    """Chance that a customer is still active; 1 without a repeat order."""
    return F.when(F.col("repeat_orders") == 0, F.lit(1.0)).otherwise(1 / (1 + F.exp(_stopped_odds(model))))


def _history_terms(histories: DataFrame, model: RepeatModel) -> tuple[float, np.ndarray, np.ndarray]:
    """The part of the log-likelihood that depends on all three values, with its first and second derivatives.

    One aggregation over distinct histories. A history is a mixture of "still
    active" and "stopped", so its derivatives are those of both, weighted by
    the chance of either, and the spread between them.
    """
    r, alpha, a = map(F.lit, model[:3])
    x, kept_on, zero = F.col("repeat_orders"), _kept_on(model), F.lit(0.0)
    until_now, until_last = alpha + F.col("age_days"), alpha + F.col("recency_days")
    active = [-F.log(until_now), -(r + x) / until_now, zero, zero]
    stopped = [-F.log(until_last), -(r + x) / until_last, 1 / a, -1 / kept_on]
    active_2 = {(0, 1): -1 / until_now, (1, 1): (r + x) / until_now ** 2}
    stopped_2 = {(0, 1): -1 / until_last, (1, 1): (r + x) / until_last ** 2, (2, 2): -1 / a ** 2, (3, 3): 1 / kept_on ** 2}
    p, q, odds = F.col("p"), 1 - F.col("p"), F.col("odds")
    repeated = x > 0

    def mixed(one: Column, other: Column) -> Column:
        return F.when(repeated, p * one + q * other).otherwise(one)

    pairs = [(i, j) for i in range(4) for j in range(i, 4)]
    log_sum = F.when(repeated, F.greatest(odds, zero) + F.log1p(F.exp(-F.abs(odds)))).otherwise(zero)
    terms = [-(r + x) * F.log(until_now) + log_sum, *map(mixed, active, stopped)]
    for i, j in pairs:
        spread = F.when(repeated, p * q * (active[i] - stopped[i]) * (active[j] - stopped[j])).otherwise(zero)
        terms.append(mixed(active_2.get((i, j), zero), stopped_2.get((i, j), zero)) + spread)
    weighed = histories.withColumn("odds", _stopped_odds(model)).withColumn("p", probability_active(model))
    sums = np.array(weighed.agg(*[F.sum(t * F.col("customers")).alias(f"t{k}") for k, t in enumerate(terms)]).first())
    second = np.zeros((4, 4))
    for (i, j), value in zip(pairs, sums[5:]):
        second[i, j] = second[j, i] = value
    return sums[0], sums[1:5], second


def _count_terms(more_than: np.ndarray, customers: int, model: RepeatModel) -> tuple[float, np.ndarray, np.ndarray]:
    """The part that depends on the repeat orders alone; ``more_than[k]`` customers have more than k."""
    r, alpha, a, b = model
    k = np.arange(len(more_than))
    value = more_than @ (np.log(r + k) + np.log((b + k) / (a + b + k))) + customers * r * np.log(alpha)
    both, both_2 = more_than @ (1 / (a + b + k)), more_than @ (a + b + k) ** -2.0
    first = np.array([more_than @ (1 / (r + k)) + customers * np.log(alpha), customers * r / alpha, -both,
                      more_than @ (1 / (b + k)) - both])
    second = np.zeros((4, 4))
    second[0, 0], second[1, 1] = -(more_than @ (r + k) ** -2.0), -customers * r / alpha ** 2
    second[0, 1] = second[1, 0] = customers / alpha
    second[2:, 2:] = both_2
    second[3, 3] -= more_than @ (b + k) ** -2.0
    return value, first, second


def fit_repeat_model(history: DataFrame) -> RepeatModel | None:
    """The parameters that make all customers' histories likeliest; None without customers.

    Newton's method on the logarithms of the parameters. Customers with the
    same three values are counted once and for all, and every step is one
    aggregation over these counts. Only the number of customers for each
    number of repeat orders, at most one per day, reaches the driver.
    """
    histories = reliable_checkpoint(history.groupBy("repeat_orders", "recency_days", "age_days")
                                    .agg(F.count(F.lit(1)).alias("customers")))
    by_count = np.array(histories.groupBy("repeat_orders").agg(F.sum("customers")).collect(), dtype=np.int64).reshape(-1, 2)
    if not len(by_count):
        return None
    counts = np.bincount(by_count[:, 0], weights=by_count[:, 1])
    customers, more_than = int(counts.sum()), counts[::-1].cumsum()[::-1][1:]

    def likelihood(logs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean log-likelihood with its derivatives by the logarithms of the parameters."""
        at = np.exp(logs)
        model = RepeatModel(*map(float, at))
        value, first, second = (u + v for u, v in zip(_history_terms(histories, model), _count_terms(more_than, customers, model)))
        return value / customers, at * first / customers, (np.outer(at, at) * second + np.diag(at * first)) / customers

    logs = np.log([1.0, 30.0, 1.0, 1.0 + more_than.sum() / customers])
    value, first, second = likelihood(logs)
    for _ in range(MAX_STEPS):
        curves, axes = np.linalg.eigh(second)
        step = axes @ ((axes.T @ first) / np.maximum(np.abs(curves), 1e-9))
        step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
        step = np.clip(logs + step, -LOG_BOUND, LOG_BOUND) - logs
        if first @ step < 1e-13:
            break
        while True:
            found = likelihood(logs + step)
            if found[0] >= value or np.abs(step).max() < 1e-9:
                break
            step /= 4
        if found[0] < value:
            break
        logs, (value, first, second) = logs + step, found
    return RepeatModel(*map(float, np.exp(logs)))


@lru_cache(maxsize=4096)
def _stopping_chances(a: float, b: float) -> tuple[np.ndarray, np.ndarray]:
    """Gauss-Jacobi points and weights of a beta distribution."""
    k, s = np.arange(1, NODES), a + b - 2
    middle = np.append((a - b) / (a + b), (a - b) * s / ((2 * k + s) * (2 * k + s + 2)))
    beside = 4 * k * (k + b - 1) * (k + a - 1) / ((2 * k + s) ** 2 * (2 * k + s + 1))
    beside[1:] *= (k[1:] + s) / (2 * k[1:] + s - 1)
    points, vectors = np.linalg.eigh(np.diag(middle) + np.diag(np.sqrt(beside), 1) + np.diag(np.sqrt(beside), -1))
    return np.clip((1 + points) / 2, 1e-300, 1), vectors[0] ** 2


def orders_if_active(model: RepeatModel, days: int) -> Column:
    """Orders expected in the next ``days`` of a customer who is active now."""

    @F.pandas_udf("double")
    def expected(repeat_orders: pd.Series, age_days: pd.Series) -> pd.Series:
        found = np.empty(len(repeat_orders))
        for x in repeat_orders.unique():
            rows = (repeat_orders == x).to_numpy()
            chances, weights = _stopping_chances(model.a, model.b + float(x))
            pace = days / (model.alpha + age_days.to_numpy()[rows])
            still = np.expm1(-(model.r + x) * np.log1p(pace[:, None] * chances))
            found[rows] = (-still / chances) @ weights
        return pd.Series(found)

    return expected("repeat_orders", "age_days")


def expected_orders(usable: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    """Chance of still being active and orders expected in the ``days`` after ``as_of``, per customer."""
    history = reliable_checkpoint(repeat_history(usable, as_of))
    model = fit_repeat_model(history)
    if model is None:
        return history.select("*", F.lit(0.0).alias("probability_active"), F.lit(0.0).alias("expected_orders"))
    return history.withColumn("probability_active", probability_active(model)).withColumn(
        "expected_orders", F.col("probability_active") * orders_if_active(model, days))
