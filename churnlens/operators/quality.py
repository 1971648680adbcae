"""Data-quality checks on the landed order log and the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.orders import is_usable, utc_date
from churnlens.operators.customers import USABLE_ORDERS_CTE
from churnlens.operators.reports import CLEAN_LABELS_CTE
from churnlens.operators.row_order import dealt_by_key
from churnlens.schema import LABEL_COLUMN, ORDER_COLUMNS


def order_column_profile(raw_orders: DataFrame) -> DataFrame:
    """Null and NaN counts of every column of the landed log (NaN is not
    counted as null). One pass computes all counts; a ``stack`` turns the
    single result row into one row per column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    names = raw_orders.columns
    for i, f in enumerate(raw_orders.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.sum(c.isNull().cast("long")).alias(f"n{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.sum(F.isnan(c).cast("long")).alias(f"nan{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"nan{i}"))
    one = raw_orders.agg(*aggs)
    parts = ", ".join(f"'{n}', n{i}, nan{i}" for i, n in enumerate(names))
    stacked = one.selectExpr("rows", f"stack({len(names)}, {parts}) AS (column_name, null_rows, nan_rows)")
    return stacked.select("column_name", F.col("rows").cast("long").alias("rows"),
                          F.coalesce("null_rows", F.lit(0)).cast("long").alias("null_rows"),
                          F.coalesce("nan_rows", F.lit(0)).cast("long").alias("nan_rows"))


def order_log_quarantine(raw_orders: DataFrame) -> DataFrame:
    """Rows no feature can use (unknown customer, or a status other than 0 and
    1), with the reason; the twelve columns are passed through unchanged."""
    reason = F.when(F.col("customer_id").isNull(), "null_customer").otherwise("bad_status")
    return raw_orders.where(~F.coalesce(is_usable(), F.lit(False))).select(
        *ORDER_COLUMNS, reason.alias("reason"))


def order_dedup(raw_orders: DataFrame) -> DataFrame:
    """One row per distinct row over all twelve columns (NULL equals NULL,
    NaN equals NaN), with the number of copies; later replays differ in
    ``loaded_at`` and stay separate."""
    return dealt_by_key(raw_orders, ["customer_id", "order_date", "order_hour", "loaded_at"]).groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def late_arrivals(raw_orders: DataFrame) -> DataFrame:
    """How late rows land, per UTC landing day."""
    load_date = utc_date("loaded_at")
    lateness = F.datediff(load_date, F.col("order_date"))
    return (raw_orders.select(load_date.alias("load_date"), lateness.alias("lateness_days"),
                              F.col("order_date"))
            .groupBy("load_date").agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum((F.col("lateness_days") > 1).cast("long")).alias("late_rows"),
                F.sum(F.col("order_date").isNull().cast("long")).alias("undated_rows"),
                F.max("lateness_days").cast("int").alias("max_lateness_days"))
            .select("load_date", "rows", F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
                    F.col("undated_rows").cast("long"), "max_lateness_days"))


def label_coverage(usable: DataFrame, labels: DataFrame) -> DataFrame:
    """How order customers and label customers overlap, in five counts.

    Everything is summed from one full outer join of the distinct order
    customers with a per-label-customer summary, so a single aggregation
    yields all five numbers.
    """
    label = F.col(LABEL_COLUMN)
    order_customers = usable.select("customer_id").distinct().withColumn("has_orders", F.lit(True))
    per_label_customer = labels.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        ((F.count_if(label == 0) > 0) & (F.count_if(label == 1) > 0)).alias("conflicting"),
        (F.count(F.lit(1)) - F.size(F.collect_set(label))
         - F.max(label.isNull().cast("int"))).alias("repeated"),
    ).withColumn("has_label", F.lit(True))
    both = order_customers.join(per_label_customer, "customer_id", "full")
    has_o = F.coalesce(F.col("has_orders"), F.lit(False))
    has_l = F.coalesce(F.col("has_label"), F.lit(False))
    counts = both.agg(
        F.sum((has_o & has_l).cast("long")).alias("labelled"),
        F.sum((has_o & ~has_l).cast("long")).alias("unlabelled"),
        F.sum((~has_o & has_l).cast("long")).alias("orphan_label"),
        F.sum(F.coalesce(F.col("conflicting"), F.lit(False)).cast("long")).alias("conflicting_label"),
        F.sum(F.coalesce(F.col("repeated"), F.lit(0))).cast("long").alias("repeated_label_rows"))
    return counts.selectExpr(
        "stack(5, 'labelled', labelled, 'unlabelled', unlabelled, 'orphan_label', orphan_label, "
        "'conflicting_label', conflicting_label, 'repeated_label_rows', repeated_label_rows) AS (category, n)"
    ).select("category", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def label_balance(population: DataFrame) -> DataFrame:
    """Class sizes of the labelled population and their shares (the window
    runs over one row per class)."""
    counts = population.groupBy(LABEL_COLUMN).agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select(LABEL_COLUMN, "customers", (F.col("customers") / total).alias("share"))


# --------------------------------------------------------------------------
# Plain-SQL statements of the results (DuckDB)

ORDER_LOG_QUARANTINE_SQL = """
SELECT *, CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'bad_status' END AS reason
FROM order_log
WHERE NOT coalesce(customer_id IS NOT NULL AND is_failed IN (0, 1), false)
"""

ORDER_DEDUP_SQL = """
SELECT customer_id, order_date, order_hour, is_failed, voucher_amount, delivery_fee, amount_paid,
       restaurant_id, payment_id, city_id, platform_id, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM order_log
GROUP BY ALL
"""

LATE_ARRIVALS_SQL = """
WITH t AS (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, order_date FROM order_log)
SELECT load_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE load_date - order_date > 1) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS undated_rows,
       CAST(max(load_date - order_date) AS INTEGER) AS max_lateness_days
FROM t GROUP BY load_date
"""

LABEL_COVERAGE_SQL = f"""
WITH {USABLE_ORDERS_CTE},
o AS (SELECT DISTINCT customer_id FROM usable),
l AS (SELECT customer_id, bool_or(is_returning_customer = 0) AND bool_or(is_returning_customer = 1) AS conflicting
      FROM returning_labels GROUP BY customer_id),
r AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM returning_labels)) AS n
      FROM returning_labels)
SELECT 'labelled' AS category, CAST(count(*) AS BIGINT) AS n FROM o JOIN l USING (customer_id)
UNION ALL SELECT 'unlabelled', CAST(count(*) AS BIGINT) FROM o ANTI JOIN l USING (customer_id)
UNION ALL SELECT 'orphan_label', CAST(count(*) AS BIGINT) FROM l ANTI JOIN o USING (customer_id)
UNION ALL SELECT 'conflicting_label', CAST(count(*) FILTER (WHERE conflicting) AS BIGINT) FROM l
UNION ALL SELECT 'repeated_label_rows', CAST(n AS BIGINT) FROM r
"""

LABEL_BALANCE_SQL = f"""
WITH {USABLE_ORDERS_CTE}, {CLEAN_LABELS_CTE},
p AS (SELECT DISTINCT u.customer_id, c.is_returning_customer
      FROM usable u JOIN clean c USING (customer_id))
SELECT is_returning_customer, CAST(count(*) AS BIGINT) AS customers,
       count(*) / (SELECT count(*) FROM p) AS share
FROM p GROUP BY 1
"""

ORDER_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    + (f"CAST(count(*) FILTER (WHERE isnan({c})) AS BIGINT)" if c in ("voucher_amount", "delivery_fee", "amount_paid")
       else "CAST(0 AS BIGINT)")
    + " AS nan_rows FROM order_log"
    for c in ORDER_COLUMNS)
