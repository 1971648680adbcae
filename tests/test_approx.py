"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import pandas as pd

from churnlens.plans import jobs
from tests.compare import duck

USABLE = ("(SELECT * FROM order_log WHERE customer_id IS NOT NULL AND is_failed IN (0, 1)) u")


def test_distinct_estimates_within_five_percent(spark, sf001):
    got = jobs.approx_monthly_active_customers(spark, sf001).toPandas()
    exact = duck(f"SELECT date_trunc('month', order_date)::DATE AS year_month, is_failed, "
                 f"count(DISTINCT customer_id) AS n FROM {USABLE} WHERE order_date IS NOT NULL GROUP BY 1, 2",
                 sf001)
    got["year_month"] = got["year_month"].astype(str)
    exact["year_month"] = exact["year_month"].astype(str)
    m = got.merge(exact, on=["year_month", "is_failed"])
    assert len(m) == len(exact) == len(got)
    assert ((m.active_customers - m.n).abs() <= 0.05 * m.n).all()


def test_reach_and_per_customer_estimates(spark, sf001):
    reach = jobs.approx_restaurant_reach(spark, sf001).toPandas()
    exact = duck(f"SELECT restaurant_id, count(DISTINCT customer_id) AS n FROM {USABLE} "
                 "WHERE is_failed = 0 AND restaurant_id IS NOT NULL GROUP BY 1", sf001)
    m = reach.merge(exact, on="restaurant_id")
    assert len(m) == len(exact) and ((m.reach - m.n).abs() <= 0.05 * m.n).all()
    per = jobs.approx_distinct_restaurants(spark, sf001).toPandas()
    exact = duck(f"SELECT customer_id, is_failed, count(DISTINCT restaurant_id) AS n FROM {USABLE} GROUP BY 1, 2",
                 sf001)
    m = per.merge(exact, on=["customer_id", "is_failed"])
    assert len(m) == len(exact) and ((m.restaurants - m.n).abs() <= 0.05 * m.n).all()


def test_quantiles_and_heavy_hitters(spark, sf001):
    q = jobs.approx_spend_quantiles(spark, sf001).toPandas()
    rows = duck(f"SELECT city_id, amount_paid FROM {USABLE} WHERE is_failed = 0 AND amount_paid IS NOT NULL "
                "AND NOT isnan(amount_paid)", sf001)
    for _, r in q.iterrows():
        vals = rows[rows.city_id.isna()] if pd.isna(r.city_id) else rows[rows.city_id == r.city_id]
        s = sorted(vals.amount_paid)
        assert len(s) == r.orders
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            k = 0
            while k < len(s) - 1 and (k + 1) < p * len(s):
                k += 1
            assert abs(r[col] - s[k]) <= 0.05 * abs(s[k]) + 1e-9, (r.city_id, col)
    heavy = jobs.approx_heavy_restaurants(spark, sf001).toPandas()
    counts = duck(f"SELECT restaurant_id, count(*) AS n FROM {USABLE} WHERE is_failed = 0 "
                  "AND restaurant_id IS NOT NULL GROUP BY 1", sf001)
    total = counts.n.sum()
    must = set(counts[counts.n >= 0.01 * total].restaurant_id)
    never = set(counts[counts.n < 0.009 * total].restaurant_id)
    assert must <= set(heavy.restaurant_id) and not (never & set(heavy.restaurant_id))
