"""Business reports over the order log and the labels.

Distinct-customer counts are written as two aggregations (first per group and
customer, then per group), so a customer holding a large share of the rows is
collapsed map-side before any shuffle. Per-customer sequences (cohort months,
gaps) are reduced to one row per customer and day or month before a window
sees them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.orders import is_free_delivery, is_promo, year_month
from churnlens.operators.customers import USABLE_ORDERS_CTE
from churnlens.schema import DEFAULT_AS_OF, LABEL_COLUMN


def _success(usable: DataFrame) -> DataFrame:
    return usable.where(F.col("is_failed") == 0)


def labelled_population(usable: DataFrame, clean_labels: DataFrame) -> DataFrame:
    """Order customers with one consistent label: ``customer_id``, label."""
    customers = usable.select("customer_id").distinct()
    return customers.join(clean_labels.select("customer_id", LABEL_COLUMN), "customer_id", "inner")


def _return_rate(per_customer: DataFrame, band: str) -> DataFrame:
    label = F.col(LABEL_COLUMN)
    return (per_customer.groupBy(band)
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum(label).cast("long").alias("returning"))
            .withColumn("return_rate", F.col("returning") / F.col("customers")))


def monthly_cohort_retention(usable: DataFrame) -> DataFrame:
    """Share of each first-order month's cohort ordering successfully again
    k months later."""
    months = (_success(usable).where(F.col("order_date").isNotNull())
              .select("customer_id", year_month("order_date").alias("month")).distinct())
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(cohorts, "customer_id")
    offset = (F.months_between("month", "cohort_month")).cast("int")
    counts = active.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "customers", "cohort_size",
                    (F.col("customers") / F.col("cohort_size")).alias("retention")))


def _two_level(rows: DataFrame, keys: list[str], sums: dict, counts: dict) -> DataFrame:
    """Aggregate per (keys, customer) first, then per keys, adding a distinct
    customer count; ``sums`` and ``counts`` map output names to row-level
    columns (summed, nulls ignored) and 0/1 indicators (counted)."""
    inner = [F.count(F.lit(1)).alias("_rows")]
    inner += [F.sum(c).alias(n) for n, c in sums.items()]
    inner += [F.sum(c).alias(n) for n, c in counts.items()]
    per_customer = rows.groupBy(*keys, "customer_id").agg(*inner)
    outer = [F.sum("_rows").cast("long").alias("orders"),
             F.count(F.lit(1)).cast("long").alias("customers")]
    outer += [F.coalesce(F.sum(n), F.lit(0.0)).alias(n) for n in sums]
    outer += [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in counts]
    return per_customer.groupBy(*keys).agg(*outer)


def monthly_order_summary(usable: DataFrame) -> DataFrame:
    """Orders, customers, spend and promo use per month and status."""
    dated = usable.where(F.col("order_date").isNotNull()).withColumn("year_month", year_month("order_date"))
    out = _two_level(dated, ["year_month", "is_failed"],
                     {"amount_paid": F.col("amount_paid"), "voucher_amount": F.col("voucher_amount")},
                     {"promo_orders": is_promo(), "free_delivery_orders": is_free_delivery()})
    return out.select("year_month", "is_failed", "orders", "customers", "amount_paid",
                      "voucher_amount", "promo_orders", "free_delivery_orders")


def failure_rate_by_platform(usable: DataFrame) -> DataFrame:
    """Order failure rate per platform and payment method (null ids group)."""
    out = _two_level(usable, ["platform_id", "payment_id"], {},
                     {"failed_orders": (F.col("is_failed") == 1).cast("int")})
    return out.select("platform_id", "payment_id", "orders", "failed_orders",
                      (F.col("failed_orders") / F.col("orders")).alias("failure_rate"), "customers")


def hour_of_day_profile(usable: DataFrame) -> DataFrame:
    """Orders, customers and spend per hour of day and status."""
    out = _two_level(usable, ["order_hour", "is_failed"], {"amount_paid": F.col("amount_paid")}, {})
    return out.select("order_hour", "is_failed", "orders", "customers", "amount_paid")


def city_daypart_mix(usable: DataFrame) -> DataFrame:
    """Successful orders per city by daypart, supper wrapping past midnight
    (breakfast 5-10, lunch 11-16, dinner 17-22, supper 23 and 0-4)."""
    h = F.col("order_hour")

    def count_if(cond):
        return F.sum(F.coalesce(cond.cast("int"), F.lit(0))).cast("long")

    return _success(usable).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("orders"),
        count_if(h.between(5, 10)).alias("breakfast"),
        count_if(h.between(11, 16)).alias("lunch"),
        count_if(h.between(17, 22)).alias("dinner"),
        count_if((h == 23) | h.between(0, 4)).alias("supper"),
        count_if(h.isNull()).alias("unknown_hour"))


def restaurant_loyalty(usable: DataFrame) -> DataFrame:
    """Per restaurant: successful orders, distinct customers and how many
    customers have it as their favourite (most orders, smallest id on ties)."""
    pairs = (_success(usable).where(F.col("restaurant_id").isNotNull())
             .groupBy("customer_id", "restaurant_id").agg(F.count(F.lit(1)).alias("n")))
    favourite = pairs.groupBy("customer_id").agg(
        F.max_by("restaurant_id", F.struct(F.col("n"), -F.col("restaurant_id"))).alias("restaurant_id"))
    fav_counts = favourite.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("favourite_of"))
    per_restaurant = pairs.groupBy("restaurant_id").agg(
        F.sum("n").cast("long").alias("orders"), F.count(F.lit(1)).alias("customers"))
    return (per_restaurant.join(fav_counts, "restaurant_id", "left")
            .select("restaurant_id", "orders", "customers",
                    F.coalesce("favourite_of", F.lit(0)).cast("long").alias("favourite_of")))


def promo_return_rate(usable: DataFrame, clean_labels: DataFrame) -> DataFrame:
    """Return rate by how many of a customer's successful orders used a promo:
    none, some or all ('none' band: no successful order)."""
    success = F.col("is_failed") == 0
    per_customer = usable.groupBy("customer_id").agg(
        F.sum(success.cast("int")).alias("success_rows"),
        F.sum(F.when(success, is_promo()).otherwise(0)).alias("promo_rows"))
    band = (F.when(F.col("success_rows") == 0, "none")
            .when(F.col("promo_rows") == 0, "no_promo")
            .when(F.col("promo_rows") == F.col("success_rows"), "all_promo")
            .otherwise("some_promo"))
    rows = per_customer.join(clean_labels.select("customer_id", LABEL_COLUMN), "customer_id")
    return _return_rate(rows.withColumn("promo_band", band), "promo_band") \
        .select("promo_band", "customers", "returning", "return_rate")


def return_rate_by_order_count(usable: DataFrame, clean_labels: DataFrame) -> DataFrame:
    """Return rate by the number of dated successful orders (0 included)."""
    dated_success = (F.col("is_failed") == 0) & F.col("order_date").isNotNull()
    per_customer = usable.groupBy("customer_id").agg(
        F.sum(dated_success.cast("long")).alias("success_orders"))
    rows = per_customer.join(clean_labels.select("customer_id", LABEL_COLUMN), "customer_id")
    return _return_rate(rows, "success_orders").select("success_orders", "customers", "returning",
                                                       "return_rate")


def recency_return_rate(usable: DataFrame, clean_labels: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Return rate by days since the last successful order, in 30-day bands
    (NULL band: no dated successful order)."""
    last = usable.groupBy("customer_id").agg(
        F.max(F.when(F.col("is_failed") == 0, F.col("order_date"))).alias("last_success"))
    recency = F.datediff(F.lit(as_of), F.col("last_success"))
    band = (F.floor(recency / 30) * 30).cast("int")
    rows = last.join(clean_labels.select("customer_id", LABEL_COLUMN), "customer_id")
    return _return_rate(rows.withColumn("recency_band", band), "recency_band") \
        .select("recency_band", "customers", "returning", "return_rate")


def top_customers_by_spend(usable: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest successful spend.

    ``orderBy`` + ``limit`` plans as a distributed top-k (each task keeps its
    best ``n``), so only ``n`` rows per task travel; the rank is numbered
    over those ``n`` rows.
    """
    spend = _success(usable).groupBy("customer_id").agg(
        F.coalesce(F.sum("amount_paid"), F.lit(0.0)).alias("total_amount_paid"),
        F.count(F.lit(1)).alias("orders"))
    order = [F.col("total_amount_paid").desc(), F.col("customer_id").asc()]
    top = spend.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "total_amount_paid", "orders")


def recovery_after_failure(usable: DataFrame) -> DataFrame:
    """Customers whose first order day had a failure and no success, with the
    first later success (if any) and the days it took."""
    dated = usable.where(F.col("order_date").isNotNull())
    failed, success = F.col("is_failed") == 1, F.col("is_failed") == 0
    per = dated.groupBy("customer_id").agg(
        F.min("order_date").alias("first_date"),
        F.min(F.when(failed, F.col("order_date"))).alias("first_failed_date"),
        F.min(F.when(success, F.col("order_date"))).alias("first_success_date"))
    qualifies = (F.col("first_failed_date") == F.col("first_date")) & (
        F.col("first_success_date").isNull() | (F.col("first_success_date") > F.col("first_date")))
    return per.where(qualifies).select(
        "customer_id", "first_failed_date", "first_success_date",
        F.datediff("first_success_date", "first_failed_date").cast("int").alias("days_to_recover"))


def inter_order_gap_histogram(usable: DataFrame) -> DataFrame:
    """Distribution of days between consecutive successful orders.

    A day with c orders holds c - 1 same-day pairs (gap 0) and, except for a
    customer's first day, one pair with the previous order day; so the window
    only runs over one row per customer and day.
    """
    days = (_success(usable).where(F.col("order_date").isNotNull())
            .groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("c")))
    prev = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    days = days.withColumn("gap", F.datediff("order_date", prev))
    pairs = F.array(F.struct(F.lit(0).alias("gap_days"), (F.col("c") - 1).alias("pairs")),
                    F.struct(F.col("gap").alias("gap_days"),
                             F.when(F.col("gap").isNotNull(), 1).otherwise(0).cast("long").alias("pairs")))
    exploded = days.select("customer_id", F.inline(pairs)).where(F.col("pairs") > 0)
    per_customer = exploded.groupBy("gap_days", "customer_id").agg(F.sum("pairs").alias("pairs"))
    return per_customer.groupBy("gap_days").agg(
        F.sum("pairs").cast("long").alias("pairs"), F.count(F.lit(1)).alias("customers")) \
        .select(F.col("gap_days").cast("int").alias("gap_days"), "pairs", "customers")


# --------------------------------------------------------------------------
# Plain-SQL statements of the results (DuckDB)

CLEAN_LABELS_CTE = """
clean AS (
  SELECT customer_id, min(is_returning_customer) AS is_returning_customer
  FROM returning_labels
  GROUP BY customer_id
  HAVING min(is_returning_customer) = max(is_returning_customer)
     AND count(*) FILTER (WHERE is_returning_customer IS NULL
                          OR is_returning_customer NOT IN (0, 1)) = 0
)"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH {USABLE_ORDERS_CTE},
m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
      FROM usable WHERE is_failed = 0 AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
       CAST(count(*) AS BIGINT) AS customers, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       count(*) / s.cohort_size AS retention
FROM m JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, month_offset, s.cohort_size
"""

MONTHLY_ORDER_SUMMARY_SQL = f"""
WITH {USABLE_ORDERS_CTE}
SELECT date_trunc('month', order_date)::DATE AS year_month, is_failed,
       CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       coalesce(sum(amount_paid), 0) AS amount_paid, coalesce(sum(voucher_amount), 0) AS voucher_amount,
       CAST(count(*) FILTER (WHERE voucher_amount IS NULL OR voucher_amount <> 0) AS BIGINT) AS promo_orders,
       CAST(count(*) FILTER (WHERE delivery_fee = 0) AS BIGINT) AS free_delivery_orders
FROM usable WHERE order_date IS NOT NULL
GROUP BY 1, 2
"""

FAILURE_RATE_BY_PLATFORM_SQL = f"""
WITH {USABLE_ORDERS_CTE}
SELECT platform_id, payment_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE is_failed = 1) AS BIGINT) AS failed_orders,
       count(*) FILTER (WHERE is_failed = 1) / count(*) AS failure_rate,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM usable GROUP BY platform_id, payment_id
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {USABLE_ORDERS_CTE}
SELECT order_hour, is_failed, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       coalesce(sum(amount_paid), 0) AS amount_paid
FROM usable GROUP BY order_hour, is_failed
"""

CITY_DAYPART_MIX_SQL = f"""
WITH {USABLE_ORDERS_CTE}
SELECT city_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE order_hour BETWEEN 5 AND 10) AS BIGINT) AS breakfast,
       CAST(count(*) FILTER (WHERE order_hour BETWEEN 11 AND 16) AS BIGINT) AS lunch,
       CAST(count(*) FILTER (WHERE order_hour BETWEEN 17 AND 22) AS BIGINT) AS dinner,
       CAST(count(*) FILTER (WHERE order_hour = 23 OR order_hour BETWEEN 0 AND 4) AS BIGINT) AS supper,
       CAST(count(*) FILTER (WHERE order_hour IS NULL) AS BIGINT) AS unknown_hour
FROM usable WHERE is_failed = 0 GROUP BY city_id
"""

RESTAURANT_LOYALTY_SQL = f"""
WITH {USABLE_ORDERS_CTE},
p AS (SELECT customer_id, restaurant_id, count(*) AS n FROM usable
      WHERE is_failed = 0 AND restaurant_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT restaurant_id, count(*) AS favourite_of FROM (
        SELECT restaurant_id, row_number() OVER (PARTITION BY customer_id
                                                 ORDER BY n DESC, restaurant_id) AS rn FROM p)
      WHERE rn = 1 GROUP BY 1)
SELECT p.restaurant_id, CAST(sum(n) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS customers,
       CAST(coalesce(max(f.favourite_of), 0) AS BIGINT) AS favourite_of
FROM p LEFT JOIN f USING (restaurant_id) GROUP BY p.restaurant_id
"""

PROMO_RETURN_RATE_SQL = f"""
WITH {USABLE_ORDERS_CTE}, {CLEAN_LABELS_CTE},
c AS (SELECT customer_id,
             count(*) FILTER (WHERE is_failed = 0) AS s,
             count(*) FILTER (WHERE is_failed = 0 AND (voucher_amount IS NULL OR voucher_amount <> 0)) AS p
      FROM usable GROUP BY customer_id)
SELECT CASE WHEN s = 0 THEN 'none' WHEN p = 0 THEN 'no_promo' WHEN p = s THEN 'all_promo'
            ELSE 'some_promo' END AS promo_band,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(is_returning_customer) AS BIGINT) AS returning,
       sum(is_returning_customer) / count(*) AS return_rate
FROM c JOIN clean USING (customer_id) GROUP BY 1
"""

RETURN_RATE_BY_ORDER_COUNT_SQL = f"""
WITH {USABLE_ORDERS_CTE}, {CLEAN_LABELS_CTE},
c AS (SELECT customer_id, count(order_date) FILTER (WHERE is_failed = 0) AS success_orders
      FROM usable GROUP BY customer_id)
SELECT CAST(success_orders AS BIGINT) AS success_orders, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(is_returning_customer) AS BIGINT) AS returning,
       sum(is_returning_customer) / count(*) AS return_rate
FROM c JOIN clean USING (customer_id) GROUP BY 1
"""

RECENCY_RETURN_RATE_SQL = f"""
WITH {USABLE_ORDERS_CTE}, {CLEAN_LABELS_CTE},
c AS (SELECT customer_id, DATE '2017-02-28' - max(order_date) FILTER (WHERE is_failed = 0) AS recency
      FROM usable GROUP BY customer_id)
SELECT CAST(floor(recency / 30) * 30 AS INTEGER) AS recency_band,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(is_returning_customer) AS BIGINT) AS returning,
       sum(is_returning_customer) / count(*) AS return_rate
FROM c JOIN clean USING (customer_id) GROUP BY 1
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {USABLE_ORDERS_CTE},
s AS (SELECT customer_id, coalesce(sum(amount_paid), 0) AS total_amount_paid,
             CAST(count(*) AS BIGINT) AS orders
      FROM usable WHERE is_failed = 0 GROUP BY customer_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_amount_paid DESC, customer_id) AS INTEGER) AS rank,
         customer_id, total_amount_paid, orders FROM s)
WHERE rank <= 100
"""

RECOVERY_AFTER_FAILURE_SQL = f"""
WITH {USABLE_ORDERS_CTE},
c AS (SELECT customer_id, min(order_date) AS first_date,
             min(order_date) FILTER (WHERE is_failed = 1) AS first_failed_date,
             min(order_date) FILTER (WHERE is_failed = 0) AS first_success_date
      FROM usable WHERE order_date IS NOT NULL GROUP BY customer_id)
SELECT customer_id, first_failed_date, first_success_date,
       CAST(first_success_date - first_failed_date AS INTEGER) AS days_to_recover
FROM c WHERE first_failed_date = first_date
  AND (first_success_date IS NULL OR first_success_date > first_date)
"""

INTER_ORDER_GAP_HISTOGRAM_SQL = f"""
WITH {USABLE_ORDERS_CTE},
g AS (SELECT customer_id,
             order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM usable WHERE is_failed = 0 AND order_date IS NOT NULL)
SELECT CAST(gap AS INTEGER) AS gap_days, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM g WHERE gap IS NOT NULL GROUP BY gap
"""
