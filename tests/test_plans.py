"""Plan shape of the feature jobs: filters reach the scan, only needed
columns are read, and no Python runs in the hot path."""

from __future__ import annotations

import datetime as dt

import pytest

from churnlens.operators import profile as prof
from churnlens.operators import quality as qual
from churnlens.plans import jobs
from churnlens.sources.order_log import load_orders, usable_orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_is_jvm_only_and_pushes_filters(spark, sf001):
    plan = _plan(jobs.customer_features(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(customer_id)" in plan


def test_report_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.hour_of_day_profile(spark, sf001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("loaded_at" not in s and "restaurant_id" not in s for s in scans)


def _below_last_exchange(df) -> str:
    return _plan(df).rsplit("Exchange", 1)[1]


def test_dedup_keeps_no_rows_in_memory_before_sending_them(spark, sf001):
    assert "HashAggregate" not in _below_last_exchange(qual.order_dedup(load_orders(spark, sf001, nan_as_null=False)))


def test_profiles_as_of_dates_send_orders_and_not_their_values(spark, sf001):
    """A row for each value of an order would be six times as many."""
    dates = [dt.date(2016, 8, 31), dt.date(2017, 2, 28)]
    assert "inline" not in _plan(prof.profiles_as_of(usable_orders(load_orders(spark, sf001)), dt.date(2015, 3, 1), dates))


def test_busy_customers_have_the_same_profiles(spark, sf0001, monkeypatch):
    usable = usable_orders(load_orders(spark, sf0001))

    def profiles() -> list:
        return sorted(map(tuple, prof.status_profile(usable, dt.date(2015, 3, 1)).collect()), key=lambda r: r[:2])

    ordinary = profiles()
    monkeypatch.setattr(prof, "MANY_ORDERS", 3)
    busy = profiles()
    assert len(busy) == len(ordinary)
    for one, other in zip(busy, ordinary):  # sums of money differ in their last digits with the order of the rows
        assert all(a == pytest.approx(b, rel=1e-6, abs=1e-6) if isinstance(b, float) else a == b for a, b in zip(one, other))
