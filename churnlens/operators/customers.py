"""Customer-level features: the per-status statistics, recency, the
81-column customer table and its join with the labels.

Each function takes the usable orders (see ``sources.order_log.usable_orders``)
and returns one row per profile or customer. The ``*_SQL`` constants state the
same results in plain SQL over the ``order_log`` / ``returning_labels`` tables;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.profile import (
    FEW_VALUED, K, PROFILE_COLUMNS, base_aggregates, restaurant_statistics, status_profile, value_statistics,
)
from churnlens.schema import (
    ABSENT_SENTINEL, DATE_TEMPLATES, DEFAULT_AS_OF, ID_COLUMNS, LABEL_COLUMN,
    PROFILE_FEATURE_TEMPLATES, SENTINEL_TEMPLATES, STATUSES, customer_feature_columns,
    model_feature_columns,
)


def _id_statistics(usable: DataFrame, kind: str) -> DataFrame:
    """One statistic of all four ids, 0 where a profile has no such id."""
    few = value_statistics(usable, [f"{kind}_{m}" for m in FEW_VALUED])
    return few.join(restaurant_statistics(usable), K, "left").select(
        *K, *[F.coalesce(f"{kind}_{m}", F.lit(0)).alias(f"{kind}_{m}") for m in ID_COLUMNS])


def order_frequency(usable: DataFrame) -> DataFrame:
    """Dated-order count and first / last order date per profile."""
    return base_aggregates(usable).select(*K, "number_of_order", "first_order", "last_order")


def timestamp_stats(usable: DataFrame) -> DataFrame:
    """Mean, sample deviation and exact median of the order dates as epoch
    seconds per profile; 0 where undefined."""
    base = base_aggregates(usable).select(*K, "avg_order_timestamp", "stddev_order_timestamp")
    return base.join(value_statistics(usable, ["median_order_timestamp"]), K)


def hour_stats(usable: DataFrame) -> DataFrame:
    """Plain (not circular) mean, sample deviation and exact median of the
    order hour per profile; 0 where undefined."""
    base = base_aggregates(usable).select(*K, "avg_order_hour", "stddev_order_hour")
    return base.join(value_statistics(usable, ["median_order_hour"]), K)


def mean_order_gap(usable: DataFrame) -> DataFrame:
    """Mean days between consecutive dated orders per profile.

    In date order the gaps telescope to (last - first) / (n - 1), so no
    window over a customer's orders is needed; 0 for fewer than two dates.
    """
    return base_aggregates(usable).select(*K, "avg_days_between_order")


def flag_totals(usable: DataFrame) -> DataFrame:
    """Free-delivery, promo and daypart order counts per profile."""
    return base_aggregates(usable).select(
        *K, "total_free_delivery_order", "total_promo_order", "total_breakfast_order",
        "total_lunch_order", "total_dinner_order", "total_supper_order")


def money_stats(usable: DataFrame) -> DataFrame:
    """Mean and total voucher, delivery fee and amount paid per profile."""
    return base_aggregates(usable).select(
        *K, "avg_voucher_amount", "total_voucher_amount", "avg_delivery_fee",
        "total_delivery_fee", "avg_amount_paid", "total_amount_paid")


def distinct_counts(usable: DataFrame) -> DataFrame:
    """Exact number of distinct restaurants, payment methods, cities and
    platforms per profile."""
    return _id_statistics(usable, "number_distinct")


def favourites(usable: DataFrame) -> DataFrame:
    """Most used restaurant, payment method, city and platform per profile;
    the smallest id wins a tie and 0 stands for all-null."""
    return _id_statistics(usable, "most_favourite")


def recency_span(usable: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: days from the last order of each status to ``as_of`` and
    days between its first and last order, ABSENT_SENTINEL when the customer
    has no dated order of that status."""
    sentinel = F.lit(ABSENT_SENTINEL).cast("long")
    cols = []
    for code, word in STATUSES.items():
        mine = F.col("is_failed") == code
        first = F.min(F.when(mine, F.col("order_date")))
        last = F.max(F.when(mine, F.col("order_date")))
        cols += [F.coalesce(F.datediff(F.lit(as_of), last).cast("long"), sentinel)
                 .alias(f"days_since_last_{word}_order"),
                 F.coalesce(F.datediff(last, first).cast("long"), sentinel)
                 .alias(f"days_days_between_first_last_{word}_order")]
    return usable.groupBy("customer_id").agg(*cols)


def status_customer_counts(usable: DataFrame) -> DataFrame:
    """Customers with at least one usable order, per status (always both rows).

    Deduplicating (status, customer) first keeps the distinct count a plain
    two-stage aggregation whatever the skew of a single customer.
    """
    statuses = usable.sparkSession.createDataFrame([(0,), (1,)], "is_failed INT")
    counts = usable.select(*K).distinct().groupBy("is_failed").agg(F.count(F.lit(1)).alias("customers"))
    return (statuses.join(counts, "is_failed", "left")
            .select("is_failed", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")))


def status_block(profile: DataFrame, status: int) -> DataFrame:
    """The forty named features of one status, one row per customer having a
    usable order of that status."""
    word = STATUSES[status]
    return profile.where(F.col("is_failed") == status).select(
        "customer_id",
        *[F.col(c).alias(t.format(s=word)) for c, t in zip(PROFILE_COLUMNS, PROFILE_FEATURE_TEMPLATES)])


def customer_features(profile: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The 81-column customer table: key, success block and failed block.

    The two status profiles are pivoted with one conditional aggregate on the
    customer rather than built twice and outer-joined. For a status the
    customer never had, recency and span are ABSENT_SENTINEL, the two dates
    stay NULL and every other feature is 0. Columns named in ``by``, such as the
    date of the profile, are part of the key and come first.
    """
    cols = []
    for code, word in STATUSES.items():
        mine = F.col("is_failed") == code
        dates = {t.format(s=word) for t in DATE_TEMPLATES}
        sentinels = {t.format(s=word) for t in SENTINEL_TEMPLATES}
        for c, t in zip(PROFILE_COLUMNS, PROFILE_FEATURE_TEMPLATES):
            name = t.format(s=word)
            value = F.max(F.when(mine, F.col(c)))
            if name in sentinels:
                value = F.coalesce(value, F.lit(ABSENT_SENTINEL).cast("long"))
            elif name not in dates:
                value = F.coalesce(value, F.lit(0))
            cols.append(value.alias(name))
    return profile.groupBy(*by, "customer_id").agg(*cols).select(*by, *customer_feature_columns())


def build_customer_features(usable: DataFrame, origin_month: dt.date | None,
                            as_of: dt.date = DEFAULT_AS_OF,
                            single_month: str = "halved") -> DataFrame:
    """Usable orders -> the 81-column customer table."""
    return customer_features(status_profile(usable, origin_month, as_of, single_month))


def label_join(usable: DataFrame, clean_labels: DataFrame) -> DataFrame:
    """Each order customer with its clean label (NULL when it has none or its
    labels conflict); labels of customers without orders drop out."""
    customers = usable.select("customer_id").distinct()
    return customers.join(clean_labels, "customer_id", "left").select(
        "customer_id", F.col(LABEL_COLUMN).cast("int").alias(LABEL_COLUMN))


def training_table(features: DataFrame, clean_labels: DataFrame) -> DataFrame:
    """Customer table joined with exactly one clean label per customer.

    Only the key and the label are taken from the labels, so no other label
    column can leak into the features; customers without a clean label are
    left out, since the forest cannot train on them.
    """
    labels = clean_labels.select("customer_id", F.col(LABEL_COLUMN).cast("int").alias(LABEL_COLUMN))
    return features.join(labels, "customer_id", "inner")


def feature_matrix(training: DataFrame) -> DataFrame:
    """The 76 model inputs in fixed order, with the key and the label."""
    return training.select("customer_id", *model_feature_columns(), LABEL_COLUMN)


# --------------------------------------------------------------------------
# Plain-SQL statements of the exact per-profile results (DuckDB).

USABLE_ORDERS_CTE = """
usable AS (
  SELECT customer_id, order_date, order_hour, is_failed,
         CASE WHEN isnan(voucher_amount) THEN NULL ELSE voucher_amount END AS voucher_amount,
         CASE WHEN isnan(delivery_fee) THEN NULL ELSE delivery_fee END AS delivery_fee,
         CASE WHEN isnan(amount_paid) THEN NULL ELSE amount_paid END AS amount_paid,
         restaurant_id, payment_id, city_id, platform_id, loaded_at
  FROM order_log
  WHERE customer_id IS NOT NULL AND is_failed IN (0, 1)
)"""

ORDER_FREQUENCY_SQL = f"""
WITH {USABLE_ORDERS_CTE}
SELECT customer_id, is_failed, count(order_date) AS number_of_order,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM usable GROUP BY customer_id, is_failed
"""

TIMESTAMP_STATS_SQL = f"""
WITH {USABLE_ORDERS_CTE},
t AS (SELECT customer_id, is_failed,
             CAST(order_date - DATE '1970-01-01' AS BIGINT) * 86400 AS ts FROM usable)
SELECT customer_id, is_failed,
       coalesce(avg(ts), 0) AS avg_order_timestamp,
       coalesce(stddev_samp(ts), 0) AS stddev_order_timestamp,
       coalesce(median(ts), 0) AS median_order_timestamp
FROM t GROUP BY customer_id, is_failed
"""

HOUR_STATS_SQL = f"""
WITH {USABLE_ORDERS_CTE}
SELECT customer_id, is_failed,
       coalesce(avg(order_hour), 0) AS avg_order_hour,
       coalesce(stddev_samp(order_hour), 0) AS stddev_order_hour,
       coalesce(median(CAST(order_hour AS DOUBLE)), 0) AS median_order_hour
FROM usable GROUP BY customer_id, is_failed
"""

MEAN_ORDER_GAP_SQL = f"""
WITH {USABLE_ORDERS_CTE},
g AS (
  SELECT customer_id, is_failed,
         order_date - lag(order_date) OVER (PARTITION BY customer_id, is_failed
                                            ORDER BY order_date) AS gap
  FROM usable WHERE order_date IS NOT NULL
)
SELECT p.customer_id, p.is_failed, coalesce(avg(g.gap), 0) AS avg_days_between_order
FROM (SELECT DISTINCT customer_id, is_failed FROM usable) p
LEFT JOIN g ON g.customer_id = p.customer_id AND g.is_failed = p.is_failed
GROUP BY p.customer_id, p.is_failed
"""

FLAG_TOTALS_SQL = f"""
WITH {USABLE_ORDERS_CTE}
SELECT customer_id, is_failed,
       CAST(count(*) FILTER (WHERE delivery_fee = 0) AS BIGINT) AS total_free_delivery_order,
       CAST(count(*) FILTER (WHERE voucher_amount IS NULL OR voucher_amount <> 0) AS BIGINT)
         AS total_promo_order,
       CAST(count(*) FILTER (WHERE order_hour > 4 AND order_hour < 11) AS BIGINT) AS total_breakfast_order,
       CAST(count(*) FILTER (WHERE order_hour > 10 AND order_hour < 17) AS BIGINT) AS total_lunch_order,
       CAST(count(*) FILTER (WHERE order_hour > 16 AND order_hour < 23) AS BIGINT) AS total_dinner_order,
       CAST(count(*) FILTER (WHERE order_hour > 22 AND order_hour < 5) AS BIGINT) AS total_supper_order
FROM usable GROUP BY customer_id, is_failed
"""

MONEY_STATS_SQL = f"""
WITH {USABLE_ORDERS_CTE}
SELECT customer_id, is_failed,
       coalesce(avg(voucher_amount), 0) AS avg_voucher_amount,
       coalesce(sum(voucher_amount), 0) AS total_voucher_amount,
       coalesce(avg(delivery_fee), 0) AS avg_delivery_fee,
       coalesce(sum(delivery_fee), 0) AS total_delivery_fee,
       coalesce(avg(amount_paid), 0) AS avg_amount_paid,
       coalesce(sum(amount_paid), 0) AS total_amount_paid
FROM usable GROUP BY customer_id, is_failed
"""

DISTINCT_COUNTS_SQL = f"""
WITH {USABLE_ORDERS_CTE}
SELECT customer_id, is_failed,
       CAST(count(DISTINCT restaurant_id) AS BIGINT) AS number_distinct_restaurant_id,
       CAST(count(DISTINCT payment_id) AS BIGINT) AS number_distinct_payment_id,
       CAST(count(DISTINCT city_id) AS BIGINT) AS number_distinct_city_id,
       CAST(count(DISTINCT platform_id) AS BIGINT) AS number_distinct_platform_id
FROM usable GROUP BY customer_id, is_failed
"""


def _favourite_sql(id_col: str) -> str:
    return f"""
  fav_{id_col} AS (
    SELECT customer_id, is_failed, {id_col} AS v FROM (
      SELECT customer_id, is_failed, {id_col},
             row_number() OVER (PARTITION BY customer_id, is_failed
                                ORDER BY count(*) DESC, {id_col}) AS rn
      FROM usable WHERE {id_col} IS NOT NULL
      GROUP BY customer_id, is_failed, {id_col}) WHERE rn = 1)"""


FAVOURITES_SQL = (
    f"WITH {USABLE_ORDERS_CTE},\n  p AS (SELECT DISTINCT customer_id, is_failed FROM usable),"
    + ",".join(_favourite_sql(c) for c in ID_COLUMNS)
    + "\nSELECT p.customer_id, p.is_failed, "
    + ", ".join(f"coalesce(fav_{c}.v, 0) AS most_favourite_{c}" for c in ID_COLUMNS)
    + "\nFROM p "
    + " ".join(f"LEFT JOIN fav_{c} ON fav_{c}.customer_id = p.customer_id "
               f"AND fav_{c}.is_failed = p.is_failed" for c in ID_COLUMNS)
)

RECENCY_SPAN_SQL = f"""
WITH {USABLE_ORDERS_CTE}
SELECT customer_id,
  coalesce(CAST(DATE '2017-02-28' - max(order_date) FILTER (WHERE is_failed = 0) AS BIGINT), 999999999)
    AS days_since_last_success_order,
  coalesce(CAST(max(order_date) FILTER (WHERE is_failed = 0)
                - min(order_date) FILTER (WHERE is_failed = 0) AS BIGINT), 999999999)
    AS days_days_between_first_last_success_order,
  coalesce(CAST(DATE '2017-02-28' - max(order_date) FILTER (WHERE is_failed = 1) AS BIGINT), 999999999)
    AS days_since_last_failed_order,
  coalesce(CAST(max(order_date) FILTER (WHERE is_failed = 1)
                - min(order_date) FILTER (WHERE is_failed = 1) AS BIGINT), 999999999)
    AS days_days_between_first_last_failed_order
FROM usable GROUP BY customer_id
"""

STATUS_CUSTOMER_COUNTS_SQL = f"""
WITH {USABLE_ORDERS_CTE}
SELECT s.is_failed, CAST(count(DISTINCT u.customer_id) AS BIGINT) AS customers
FROM (VALUES (0), (1)) s(is_failed) LEFT JOIN usable u ON u.is_failed = s.is_failed
GROUP BY s.is_failed
"""

LABEL_JOIN_SQL = f"""
WITH {USABLE_ORDERS_CTE},
lab AS (
  SELECT customer_id, min(is_returning_customer) AS lo, max(is_returning_customer) AS hi,
         count(*) FILTER (WHERE is_returning_customer IS NULL
                          OR is_returning_customer NOT IN (0, 1)) AS bad
  FROM returning_labels GROUP BY customer_id
)
SELECT c.customer_id,
       CAST(CASE WHEN lab.lo = lab.hi AND lab.bad = 0 THEN lab.lo END AS INTEGER) AS is_returning_customer
FROM (SELECT DISTINCT customer_id FROM usable) c
LEFT JOIN lab ON lab.customer_id = c.customer_id
"""
