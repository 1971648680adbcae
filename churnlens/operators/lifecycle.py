"""How customers come, stay, pause and leave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.orders import month_index
from churnlens.operators.profile import calendar_origin, month_calendar
from churnlens.schema import DEFAULT_AS_OF, LABEL_COLUMN

# Months in one word of a customer's bitmap.
WORD = 60


def _dated_successes(usable: DataFrame) -> DataFrame:
    return usable.where((F.col("is_failed") == 0) & F.col("order_date").isNotNull())


def monthly_customer_flow(usable: DataFrame) -> DataFrame:
    """New, retained, reactivated and lost customers of every month between the first and last successful order.

    The months in which a customer ordered are the bits of a few whole numbers,
    so one aggregation with one small row per customer finds all four.
    """
    orders = _dated_successes(usable)
    months = month_calendar(orders)
    origin = calendar_origin(orders)
    if origin is None:
        return months.select("year_month", *[F.lit(0).cast("long").alias(c)
                                             for c in ("active", "new", "retained", "reactivated", "lost")])
    month = month_index("order_date", origin)
    words = range(months.count() // WORD + 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), month % WORD)
    bits = [F.coalesce(F.bit_or(F.when(F.floor(month / WORD) == w, bit)), F.lit(0).cast("long")) for w in words]
    customers = orders.groupBy("customer_id").agg(F.array(*bits).alias("bits"), F.min(month).alias("first"),
                                                  F.max(month).alias("last"))

    def active_in(x):
        return F.call_function("shiftright", F.get("bits", F.floor(x / WORD).cast("int")), x % WORD).bitwiseAND(1) == 1

    x = F.col("x")
    counts = (customers.select("bits", "first", F.explode(F.filter(F.sequence("first", "last"), active_in)).alias("x"))
              .groupBy("x").agg(F.count(F.lit(1)).alias("active"), F.count_if(x == F.col("first")).alias("new"),
                                F.count_if((x > F.col("first")) & active_in(x - 1)).alias("retained")))
    counted = months.join(F.broadcast(counts), "x", "left").na.fill(0)
    before = F.lag("active", 1, 0).over(Window.orderBy("x"))  # one row per month
    return counted.select("year_month", "active", "new", "retained",
                          (F.col("active") - F.col("new") - F.col("retained")).alias("reactivated"),
                          (before - F.col("retained")).alias("lost"))


def reorder_survival(usable: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of orders still without a follow-up after each number of days (Kaplan-Meier).

    Each day with successful orders starts a wait, which ends on the customer's
    next such day. The last wait is cut off at ``as_of``: until then it counts
    among those at risk.
    """
    days = _dated_successes(usable).where(F.col("order_date") <= F.lit(as_of)).select("customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = days.select("order_date", following.alias("next")).groupBy(
        F.datediff(F.coalesce("next", F.lit(as_of)), "order_date").alias("days")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("next").alias("reorders"))
    longer = Window.orderBy(F.desc("days"))  # one row per length
    at_risk = waits.withColumn("at_risk", F.sum("waits").over(longer)).where(F.col("reorders") > 0)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.product(1 - F.col("reorders") / F.col("at_risk")).over(so_far)
    return at_risk.select("days", "at_risk", "reorders", share.alias("waiting_share"))


def label_drift(usable: DataFrame, clean_labels: DataFrame) -> DataFrame:
    """Share of returning customers by month of the first successful order, null for those without any."""
    first = F.trunc(F.min(F.when(F.col("is_failed") == 0, F.col("order_date"))), "month")
    cohorts = usable.groupBy("customer_id").agg(first.alias("cohort_month")).join(clean_labels, "customer_id")
    returning = F.count_if(F.col(LABEL_COLUMN) == 1)
    return cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"), returning.alias("returning"),
                                               (returning / F.count(F.lit(1))).alias("return_rate"))


MONTHLY_CUSTOMER_FLOW_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM order_log
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND is_failed = 0),
p AS (SELECT m, lag(m) OVER (PARTITION BY customer_id ORDER BY m) AS before FROM a),
c AS (SELECT m, count(*) AS active, count(*) FILTER (before IS NULL) AS new,
             count(*) FILTER (before = m - INTERVAL 1 MONTH) AS retained FROM p GROUP BY m),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM a), (SELECT max(m) FROM a), INTERVAL 1 MONTH)) AS m),
f AS (SELECT m, coalesce(active, 0) AS active, coalesce(new, 0) AS new, coalesce(retained, 0) AS retained
      FROM months LEFT JOIN c USING (m))
SELECT CAST(m AS DATE) AS year_month, active, new, retained, active - new - retained AS reactivated,
       coalesce(lag(active) OVER (ORDER BY m), 0) - retained AS lost FROM f
"""

REORDER_SURVIVAL_SQL = """
WITH d AS (SELECT DISTINCT customer_id, order_date FROM order_log WHERE customer_id IS NOT NULL AND is_failed = 0
             AND order_date <= DATE '2017-02-28'),
w AS (SELECT order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next FROM d),
l AS (SELECT CAST(coalesce(next, DATE '2017-02-28') - order_date AS INTEGER) AS days, next IS NOT NULL AS ended FROM w),
r AS (SELECT days, count(*) AS n, count(*) FILTER (ended) AS reorders FROM l GROUP BY days),
k AS (SELECT days, CAST(sum(n) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk, reorders FROM r)
SELECT days, at_risk, reorders,
       CASE WHEN min(at_risk - reorders) OVER s = 0 THEN 0
            ELSE exp(sum(CASE WHEN at_risk > reorders THEN ln(1 - reorders / at_risk) END) OVER s) END AS waiting_share
FROM k WHERE reorders > 0 WINDOW s AS (ORDER BY days)
"""

LABEL_DRIFT_SQL = """
WITH l AS (SELECT customer_id, min(is_returning_customer) AS y FROM returning_labels GROUP BY customer_id
           HAVING min(is_returning_customer) = max(is_returning_customer) AND min(is_returning_customer) IN (0, 1)),
c AS (SELECT customer_id, CAST(date_trunc('month', min(order_date) FILTER (is_failed = 0)) AS DATE) AS cohort_month
      FROM order_log WHERE customer_id IS NOT NULL AND is_failed IN (0, 1) GROUP BY customer_id)
SELECT cohort_month, count(*) AS customers, CAST(sum(y) AS BIGINT) AS returning, sum(y) / count(*) AS return_rate
FROM c JOIN l USING (customer_id) GROUP BY cohort_month
"""
