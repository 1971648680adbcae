"""Per-order derivations: status selection, flags, dayparts, dates, month
numbers and gaps between a customer's orders.

All are narrow transformations (no shuffle) except the gaps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.orders import (
    daypart_flags as daypart_columns, epoch_seconds, is_free_delivery, is_promo, month_index, year_month,
)
from churnlens.operators.row_order import with_previous
from churnlens.schema import ORDER_COLUMNS


def status_filter(orders: DataFrame, status: int = 0) -> DataFrame:
    """Usable orders of one status (0 success, 1 failed), all columns kept."""
    if status not in (0, 1):
        raise ValueError("status must be 0 (success) or 1 (failed)")
    return orders.where(F.col("customer_id").isNotNull() & (F.col("is_failed") == status)) \
                 .select(*ORDER_COLUMNS)


def order_flags(usable: DataFrame) -> DataFrame:
    """Free-delivery and promo flags, as the profile totals count them."""
    return usable.select("customer_id", "is_failed", "order_date", "loaded_at",
                         "delivery_fee", "voucher_amount",
                         is_free_delivery().alias("is_free_delivery"),
                         is_promo().alias("is_promo"))


def daypart_flags(usable: DataFrame, wrap_supper: bool = False) -> DataFrame:
    """Daypart flags of each order; see ``functions.orders.daypart_flags``."""
    flags = daypart_columns("order_hour", wrap_supper=wrap_supper)
    return usable.select("customer_id", "is_failed", "order_date", "order_hour", "loaded_at",
                         *[c.alias(n) for n, c in flags.items()])


def order_dates(usable: DataFrame) -> DataFrame:
    """Epoch seconds (time-zone independent) and calendar month of each order."""
    return usable.select("customer_id", "is_failed", "order_date", "loaded_at",
                         epoch_seconds("order_date").alias("order_date_timestamp"),
                         year_month("order_date").alias("year_month"))


def month_indexed_orders(usable: DataFrame, origin_month: dt.date | None) -> DataFrame:
    """Each order with its month and the gap-free month number of the log.

    The number is ``month_index`` from the log's first month, an expression
    rather than a join with the calendar table.
    """
    x = (month_index("order_date", origin_month) if origin_month is not None
         else F.lit(None).cast("int"))
    return usable.select("customer_id", "is_failed", "order_date", "loaded_at",
                         "voucher_amount", "delivery_fee", "amount_paid",
                         year_month("order_date").alias("year_month"), x.alias("x"))


def order_gaps(usable: DataFrame) -> DataFrame:
    """Days since the previous dated order of the same customer and status.

    Dated rows are ordered by order date, then landing time; the first row of
    a profile and rows without a date get NULL, and undated rows are no one's
    predecessor.

    Only the first landing of a day can follow a different day; every later
    row of that day is a same-day repeat with gap 0. So the rows are first
    collapsed to ``(profile, date, loaded_at) -> copies`` (a shuffle keyed by
    the timestamp, which spreads a hot customer), the window that finds the
    previous date runs over one row per customer and day, and the rows are
    expanded back from their copy counts.
    """
    key = ["customer_id", "is_failed"]
    dated = usable.where(F.col("order_date").isNotNull())
    per_ts = dated.groupBy(*key, "order_date", "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    first_of_day = F.min(F.struct(F.col("loaded_at").isNotNull().alias("known"),
                                  F.col("loaded_at").alias("ts")))
    per_day = per_ts.groupBy(*key, "order_date").agg(first_of_day.alias("first"))
    per_day = per_day.withColumn(
        "prev_date", F.lag("order_date").over(Window.partitionBy(*key).orderBy("order_date")))
    joined = per_ts.join(per_day, [*key, "order_date"])
    gap = F.datediff("order_date", "prev_date").cast("int")
    zeros = F.array_repeat(F.lit(0), (F.col("copies") - 1).cast("int"))
    is_first = F.col("loaded_at").eqNullSafe(F.col("first.ts"))
    gaps = F.when(is_first, F.concat(F.array(gap), zeros)).otherwise(
        F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    dated_out = joined.select(*key, "order_date", "loaded_at",
                              F.explode(gaps).alias("diff_order_date"))
    undated_out = usable.where(F.col("order_date").isNull()).select(
        *key, "order_date", "loaded_at", F.lit(None).cast("int").alias("diff_order_date"))
    return dated_out.unionByName(undated_out)


def gaps_in_row_order(usable: DataFrame, order_by: str = "loaded_at") -> DataFrame:
    """Days since the customer's order just before in the order of a column, by default as orders landed.

    Ties go by date, undated orders first. A gap is negative after an order of
    a later date, and null for the first row or where either date is missing.
    Copies of a row are carried as a count until the end, so neither a hot
    customer nor a row repeated many times lands in one task.
    """
    key = ["customer_id", "is_failed"]
    order = list(dict.fromkeys([order_by, "order_date"]))
    kept = list(dict.fromkeys([*key, "order_date", "loaded_at", order_by]))
    distinct = usable.groupBy(*kept).agg(F.count(F.lit(1)).alias("copies"))
    found = with_previous(distinct, key, order, {"order_date": "previous_date"})
    later_copies = F.array_repeat(F.datediff("order_date", "order_date"), (F.col("copies") - 1).cast("int"))
    gaps = F.concat(F.array(F.datediff("order_date", "previous_date")), later_copies)
    return found.select(*kept, F.explode(gaps).alias("diff_order_date"))


LANDING_ORDER_GAPS_SQL = """
SELECT customer_id, is_failed, order_date, loaded_at,
       CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id, is_failed
                                               ORDER BY loaded_at, order_date NULLS FIRST) AS INTEGER) AS diff_order_date
FROM order_log WHERE customer_id IS NOT NULL AND is_failed IN (0, 1)
"""

ORDER_GAPS_SQL = """
SELECT customer_id, is_failed, order_date, loaded_at,
       CAST(CASE WHEN order_date IS NOT NULL THEN
         order_date - lag(order_date) OVER (PARTITION BY customer_id, is_failed, order_date IS NULL
                                            ORDER BY order_date, loaded_at) END AS INTEGER)
         AS diff_order_date
FROM order_log WHERE customer_id IS NOT NULL AND is_failed IN (0, 1)
"""

STATUS_FILTER_SQL = """
SELECT * FROM order_log WHERE customer_id IS NOT NULL AND is_failed = 0
"""

ORDER_FLAGS_SQL = """
SELECT customer_id, is_failed, order_date, loaded_at, delivery_fee, voucher_amount,
       CAST(coalesce(delivery_fee = 0, false) AS INTEGER) AS is_free_delivery,
       CAST(NOT coalesce(voucher_amount = 0, false) AS INTEGER) AS is_promo
FROM (SELECT * REPLACE (CASE WHEN isnan(voucher_amount) THEN NULL ELSE voucher_amount END AS voucher_amount,
                        CASE WHEN isnan(delivery_fee) THEN NULL ELSE delivery_fee END AS delivery_fee)
      FROM order_log)
WHERE customer_id IS NOT NULL AND is_failed IN (0, 1)
"""


def _daypart_sql(supper: str) -> str:
    return f"""
SELECT customer_id, is_failed, order_date, order_hour, loaded_at,
       CAST(coalesce(order_hour > 4 AND order_hour < 11, false) AS INTEGER) AS is_breakfast_order,
       CAST(coalesce(order_hour > 10 AND order_hour < 17, false) AS INTEGER) AS is_lunch_order,
       CAST(coalesce(order_hour > 16 AND order_hour < 23, false) AS INTEGER) AS is_dinner_order,
       CAST(coalesce({supper}, false) AS INTEGER) AS is_supper_order
FROM order_log WHERE customer_id IS NOT NULL AND is_failed IN (0, 1)
"""


DAYPART_FLAGS_SQL = _daypart_sql("order_hour > 22 AND order_hour < 5")
DAYPART_FLAGS_WRAPPED_SQL = _daypart_sql("order_hour > 22 OR order_hour < 5")

ORDER_DATES_SQL = """
SELECT customer_id, is_failed, order_date, loaded_at,
       CAST(order_date - DATE '1970-01-01' AS BIGINT) * 86400 AS order_date_timestamp,
       CAST(date_trunc('month', order_date) AS DATE) AS year_month
FROM order_log WHERE customer_id IS NOT NULL AND is_failed IN (0, 1)
"""

MONTH_CALENDAR_SQL = """
WITH b AS (SELECT date_trunc('month', min(order_date)) AS lo, date_trunc('month', max(order_date)) AS hi
           FROM order_log)
SELECT CAST(m AS DATE) AS year_month, CAST(date_diff('month', b.lo, m) + 1 AS INTEGER) AS x
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) g(m)
"""

MONTH_INDEXED_ORDERS_SQL = """
WITH b AS (SELECT date_trunc('month', min(order_date)) AS lo FROM order_log)
SELECT customer_id, is_failed, order_date, loaded_at,
       CASE WHEN isnan(voucher_amount) THEN NULL ELSE voucher_amount END AS voucher_amount,
       CASE WHEN isnan(delivery_fee) THEN NULL ELSE delivery_fee END AS delivery_fee,
       CASE WHEN isnan(amount_paid) THEN NULL ELSE amount_paid END AS amount_paid,
       CAST(date_trunc('month', order_date) AS DATE) AS year_month,
       CAST(date_diff('month', b.lo, date_trunc('month', order_date)) + 1 AS INTEGER) AS x
FROM order_log, b WHERE customer_id IS NOT NULL AND is_failed IN (0, 1)
"""
