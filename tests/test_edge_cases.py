"""Hand-made orders covering the rules that are easy to get wrong: the
shared calendar origin, a skipped month, missing vouchers and fees, ties of
favourites, an unknown customer and an unknown status."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.operators import customers as cust
from churnlens.operators import profile as prof
from churnlens.schema import ABSENT_SENTINEL
from churnlens.sources.order_log import OrderSchemaError, conform_orders, usable_orders

# Orders made up for the test.
ROWS = [
    ("a", "2016-12-01", 5, 0, 0.0, 0.0, 10.0, 7, 1, 1, 1),
    ("a", "2016-12-11", 11, 0, 2.0, 1.0, 20.0, 7, 2, 1, 1),
    ("a", "2017-02-09", 22, 0, 0.0, 2.0, 60.0, 9, 3, 1, 2),
    ("a", "2017-01-15", 23, 1, 0.0, 1.0, 8.0, 9, 1, 1, 1),
    ("b", "2017-01-20", 4, 0, 0.0, 0.0, 12.0, 5, 1, 2, 1),
    ("c", "2016-11-05", 10, 1, 1.0, 0.0, 6.0, 3, 1, 3, 1),
    ("d", "2017-02-20", 16, 0, None, None, 5.0, 8, 2, 4, 1),
    ("d", "2017-02-10", 17, 0, None, None, 7.0, 4, 2, 4, 1),
    (None, "2017-01-01", 12, 0, 0.0, 0.0, 9.0, 1, 1, 1, 1),
    ("e", "2017-01-02", 12, 2, 0.0, 0.0, 9.0, 1, 1, 1, 1),
]
SCHEMA = ("customer_id STRING, order_date STRING, order_hour INT, is_failed INT, voucher_amount DOUBLE, "
          "delivery_fee DOUBLE, amount_paid DOUBLE, restaurant_id BIGINT, payment_id BIGINT, city_id BIGINT, "
          "platform_id BIGINT")


@pytest.fixture()
def orders(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("order_date", F.to_date("order_date")) \
        .withColumn("loaded_at", F.lit(None).cast("timestamp"))
    return conform_orders(df)


@pytest.fixture()
def profile(orders):
    origin = prof.calendar_origin(orders)
    assert origin == dt.date(2016, 11, 1)
    rows = prof.status_profile(usable_orders(orders), origin).collect()
    return {(r["customer_id"], r["is_failed"]): r for r in rows}


EXPECTED = {
    # (customer, status): (orders, hour mean, hour median, hour sd, mean gap, free, promo,
    #   breakfast, lunch, dinner, supper, voucher mean, voucher sum, distinct restaurants,
    #   favourite restaurant, favourite payment, order slope, order intercept,
    #   spend slope, spend intercept, recency, span)
    ("a", 0): (3, 12.666667, 11, 8.621678, 35, 1, 1, 1, 1, 1, 0, 0.666667, 2, 2, 7, 1, -0.5, 3, 15, 0, 19, 70),
    ("a", 1): (1, 23, 23, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 9, 1, 0.166667, 0.5, 1.333333, 4, 44, 0),
    ("b", 0): (1, 4, 4, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 1, 5, 1, 0.166667, 0.5, 2, 6, 39, 0),
    ("c", 1): (1, 10, 10, 0, 0, 1, 1, 1, 0, 0, 0, 1, 1, 1, 3, 1, 0.5, 0.5, 3, 3, 115, 0),
    ("d", 0): (2, 16.5, 16.5, 0.707107, 10, 0, 2, 0, 1, 1, 0, 0, 0, 2, 4, 2, 0.25, 1, 1.5, 6, 8, 10),
}
COLUMNS = ["number_of_order", "avg_order_hour", "median_order_hour", "stddev_order_hour",
           "avg_days_between_order", "total_free_delivery_order", "total_promo_order",
           "total_breakfast_order", "total_lunch_order", "total_dinner_order", "total_supper_order",
           "avg_voucher_amount", "total_voucher_amount", "number_distinct_restaurant_id",
           "most_favourite_restaurant_id", "most_favourite_payment_id", "slope_order", "intercept_order",
           "slope_amount_paid", "intercept_amount_paid", "days_since_last_order",
           "days_between_first_last_order"]


def test_profiles_match_hand_computed_values(profile):
    assert set(profile) == set(EXPECTED)
    for key, values in EXPECTED.items():
        for col, want in zip(COLUMNS, values):
            assert profile[key][col] == pytest.approx(want, abs=1e-6), (key, col)


def test_customer_table_fills_absent_status(orders):
    table = cust.build_customer_features(usable_orders(orders), prof.calendar_origin(orders))
    rows = {r["customer_id"]: r for r in table.collect()}
    assert sorted(rows) == ["a", "b", "c", "d"]
    assert len(table.columns) == 81
    b = rows["b"]
    assert b["days_since_last_failed_order"] == ABSENT_SENTINEL
    assert b["days_days_between_first_last_failed_order"] == ABSENT_SENTINEL
    assert b["first_failed_order"] is None and b["number_of_failed_order"] == 0
    assert rows["c"]["days_since_last_success_order"] == ABSENT_SENTINEL
    assert rows["c"]["slope_success_order"] == 0


def test_supper_never_matches_unless_wrapped(spark, orders):
    from churnlens.operators.orders import daypart_flags
    plain = daypart_flags(usable_orders(orders)).agg(F.sum("is_supper_order")).first()[0]
    wrapped = daypart_flags(usable_orders(orders), wrap_supper=True) \
        .where(F.col("customer_id") == "a").where(F.col("is_failed") == 1).first()["is_supper_order"]
    assert plain == 0 and wrapped == 1


def test_flat_single_month(orders):
    activity = prof.monthly_activity(usable_orders(orders), prof.calendar_origin(orders))
    flat = {(r["customer_id"], r["is_failed"]): r for r in prof.monthly_trends(activity, "flat").collect()}
    assert flat[("b", 0)]["slope_order"] == 0 and flat[("b", 0)]["intercept_amount_paid"] == 12


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("x", 1)], "customer_id STRING, is_failed INT")
    with pytest.raises(OrderSchemaError, match="order_date"):
        conform_orders(df)


def test_nan_money_becomes_null(spark, orders):
    df = orders.withColumn("amount_paid", F.lit(float("nan")))
    assert conform_orders(df).where(F.col("amount_paid").isNull()).count() == len(ROWS)
