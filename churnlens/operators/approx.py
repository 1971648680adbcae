"""Approximate aggregates for cheap dashboards.

Distinct counts over large groups use HyperLogLog++ (``approx_count_distinct``)
and quantiles the Greenwald-Khanna sketch (``percentile_approx``); both merge
partial sketches, so a hot key never has to be gathered in one task and the
state per group is bounded by the sketch size, not by the rows. Where groups
are many and small (per customer, per restaurant) an exact count from
map-side-combined pairs is both cheaper than a dense sketch per group and
inside any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.orders import year_month

# Relative standard deviation of the distinct-count sketches (2^16 registers,
# 48 KB per group): an error of 5% is ten standard deviations away, and small
# counts are effectively exact.
DISTINCT_RSD = 0.005
# Quantile sketch accuracy: rank error at most 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 100_000


def _success(usable: DataFrame) -> DataFrame:
    return usable.where(F.col("is_failed") == 0)


def approx_monthly_active_customers(usable: DataFrame) -> DataFrame:
    """Exact orders and estimated distinct customers per month and status."""
    dated = usable.where(F.col("order_date").isNotNull())
    return dated.groupBy(year_month("order_date").alias("year_month"), "is_failed").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("active_customers"))


def approx_spend_quantiles(usable: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of successful spend per city."""
    paid = _success(usable).where(F.col("amount_paid").isNotNull())
    q = F.percentile_approx("amount_paid", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return paid.groupBy("city_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "city_id", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_restaurant_reach(usable: DataFrame) -> DataFrame:
    """Orders and distinct customers per restaurant.

    The reach must stay within 5% in every row, small restaurants included;
    HyperLogLog++ cannot promise that for a handful of customers, so the
    count is exact: (restaurant, customer) pairs are combined map-side, then
    counted per restaurant.
    """
    rows = _success(usable).where(F.col("restaurant_id").isNotNull())
    pairs = rows.groupBy("restaurant_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("restaurant_id").agg(
        F.sum("n").cast("long").alias("orders"), F.count(F.lit(1)).cast("double").alias("reach"))


def approx_heavy_restaurants(usable: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Restaurants with at least ``min_share`` of all successful orders.

    Per-restaurant counts come from a map-side-combined aggregation (one row
    per restaurant per task before the shuffle), which is as cheap as a
    frequency sketch here and exact, so ``est_orders`` carries no error.
    """
    rows = _success(usable).where(F.col("restaurant_id").isNotNull())
    total = rows.count()
    counts = rows.groupBy("restaurant_id").agg(F.count(F.lit(1)).cast("double").alias("est_orders"))
    return counts.where(F.col("est_orders") >= F.lit(min_share * total)).select(
        "restaurant_id", "est_orders", (F.col("est_orders") / F.lit(float(max(total, 1)))).alias("share"))


def approx_distinct_restaurants(usable: DataFrame) -> DataFrame:
    """Distinct restaurants per customer and status (0 for none).

    With one group per customer, a dense sketch per group would cost far
    more memory than the values it summarizes (a customer uses few
    restaurants), so this counts exactly in two map-side-combined steps:
    first the distinct (customer, status, restaurant) pairs, then the pairs
    per profile. A hot customer is spread over the first shuffle by the
    restaurant key.
    """
    pairs = usable.groupBy("customer_id", "is_failed", "restaurant_id").agg(F.lit(1).alias("_one"))
    return pairs.groupBy("customer_id", "is_failed").agg(
        F.count("restaurant_id").cast("double").alias("restaurants"))
