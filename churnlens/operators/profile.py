"""Per-customer, per-status order profiles.

Every statistic here is keyed by ``(customer_id, is_failed)``. A customer's
orders are added up in one task, unless they are very many, as those of a shared
account holding a large share of the log:

* counts, sums, means, deviations, minima and maxima come from sums that
  collapse a hot customer before the shuffle;
* exact medians, favourites and distinct counts of hours, days, payment
  methods, cities and platforms are aggregates whose state is one count per
  distinct value. Restaurants, of which a customer may use very many, are first
  counted by ``(customer, status, restaurant)``;
* monthly trend lines come from five running sums per customer, so the
  least-squares fit is a combinable aggregate rather than a per-group solver.

Profiles that are kept current are built from parts that add up: sums, value
counts and monthly sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.orders import (
    daypart_flags, epoch_days, is_free_delivery, is_promo, month_index,
)
from churnlens.schema import ABSENT_SENTINEL, DEFAULT_AS_OF, ID_COLUMNS, MONEY_COLUMNS, PROFILE_KEY

K = PROFILE_KEY

# Status-free names of the forty profile columns, in the order of
# churnlens.schema.PROFILE_FEATURE_TEMPLATES.
PROFILE_COLUMNS = [
    "number_of_order", "first_order", "last_order",
    "avg_order_timestamp", "stddev_order_timestamp", "median_order_timestamp",
    "avg_order_hour", "stddev_order_hour", "median_order_hour",
    "avg_days_between_order",
    "total_free_delivery_order", "total_promo_order", "total_breakfast_order",
    "total_lunch_order", "total_dinner_order", "total_supper_order",
    "avg_voucher_amount", "total_voucher_amount", "avg_delivery_fee",
    "total_delivery_fee", "avg_amount_paid", "total_amount_paid",
    "number_distinct_restaurant_id", "most_favourite_restaurant_id",
    "number_distinct_payment_id", "most_favourite_payment_id",
    "number_distinct_city_id", "most_favourite_city_id",
    "number_distinct_platform_id", "most_favourite_platform_id",
    "slope_order", "slope_voucher_amount", "slope_delivery_fee", "slope_amount_paid",
    "intercept_order", "intercept_voucher_amount", "intercept_delivery_fee", "intercept_amount_paid",
    "days_since_last_order", "days_between_first_last_order",
]
TREND_MEASURES = ["order", "voucher_amount", "delivery_fee", "amount_paid"]
TREND_COLUMNS = [f"slope_{m}" for m in TREND_MEASURES] + [f"intercept_{m}" for m in TREND_MEASURES]


def _zero(c: Column, kind: str = "double") -> Column:
    return F.coalesce(c, F.lit(0).cast(kind))


# --------------------------------------------------------------------------
# Sums and what follows from them

# Days are counted from 2016-01-01, so that their squares stay small and deviations exact.
DAY_ORIGIN = 16_801


def _order_sums() -> list[Column]:
    day = epoch_days("order_date") - DAY_ORIGIN
    hour = F.col("order_hour").cast("long")
    flags = daypart_flags("order_hour", wrap_supper=False)
    counted = {"free_delivery": is_free_delivery(), "promo": is_promo(), "breakfast": flags["is_breakfast_order"],
               "lunch": flags["is_lunch_order"], "dinner": flags["is_dinner_order"], "supper": flags["is_supper_order"]}
    return [
        F.count("order_date").alias("number_of_order"), F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        _zero(F.sum(day), "long").alias("days"), _zero(F.sum(day * day), "long").alias("days_squared"),
        F.count("order_hour").alias("timed"),
        _zero(F.sum(hour), "long").alias("hours"), _zero(F.sum(hour * hour), "long").alias("hours_squared"),
        *[F.sum(flag).cast("long").alias(f"total_{name}_order") for name, flag in counted.items()],
        *[F.count(m).alias(f"paid_{m}") for m in MONEY_COLUMNS],
        *[_zero(F.sum(m)).alias(f"total_{m}") for m in MONEY_COLUMNS],
    ]


def order_sums(usable: DataFrame, by: list[str] = K) -> DataFrame:
    """Counts, dates and sums of each group's orders; ``add_sums`` merges them."""
    return usable.groupBy(*by).agg(*_order_sums())


def add_sums(sums: DataFrame, by: list[str] = K) -> DataFrame:
    """One row per group from the ``order_sums`` of parts of its orders."""
    merge = {"first_order": F.min, "last_order": F.max}
    return sums.groupBy(*by).agg(*[merge.get(c, F.sum)(c).alias(c) for c in SUM_COLUMNS])


SUM_COLUMNS = [
    "number_of_order", "first_order", "last_order", "days", "days_squared", "timed", "hours", "hours_squared",
    *[f"total_{name}_order" for name in ("free_delivery", "promo", "breakfast", "lunch", "dinner", "supper")],
    *[f"paid_{m}" for m in MONEY_COLUMNS], *[f"total_{m}" for m in MONEY_COLUMNS],
]


def _deviation(n: str, total: str, squares: str) -> Column:
    """Sample deviation from sums, 0 below two values."""
    n, total, squares = (F.col(c).cast("double") for c in (n, total, squares))
    return F.when(n > 1, F.sqrt(F.greatest(n * squares - total * total, F.lit(0.0)) / (n * (n - 1)))).otherwise(0.0)


def _mean(total: Column, n: str) -> Column:
    return F.when(F.col(n) > 0, total / F.col(n)).otherwise(0.0)


def sum_statistics(sums: DataFrame, keep: list[str]) -> DataFrame:
    """Counts, dates, means, deviations, flag totals and money from ``order_sums``.

    Rows with a null date still belong to their profile; date statistics use
    the non-null dates only. Deviations are sample deviations, 0 for a single
    value, and every statistic over no value is 0.
    """
    gap = F.datediff("last_order", "first_order") / (F.col("number_of_order") - 1)
    return sums.select(
        *keep, "number_of_order", "first_order", "last_order",
        _mean((F.col("days") + F.col("number_of_order") * DAY_ORIGIN) * 86400.0, "number_of_order").alias("avg_order_timestamp"),
        (_deviation("number_of_order", "days", "days_squared") * 86400.0).alias("stddev_order_timestamp"),
        _mean(F.col("hours"), "timed").alias("avg_order_hour"),
        _deviation("timed", "hours", "hours_squared").alias("stddev_order_hour"),
        *[c for c in SUM_COLUMNS if c.startswith("total_")],
        *[_mean(F.col(f"total_{m}"), f"paid_{m}").alias(f"avg_{m}") for m in MONEY_COLUMNS],
        F.when(F.col("number_of_order") > 1, gap).otherwise(0.0).alias("avg_days_between_order"))


def base_aggregates(usable: DataFrame) -> DataFrame:
    """``sum_statistics`` of every profile."""
    return sum_statistics(order_sums(usable), K)


# --------------------------------------------------------------------------
# Medians, distinct counts and favourites

# Ids of which a customer has few; restaurants are counted in two steps.
FEW_VALUED = [m for m in ID_COLUMNS if m != "restaurant_id"]
VALUE_COLUMNS = ["median_order_timestamp", "median_order_hour",
                 *[f"{kind}_{m}" for m in FEW_VALUED for kind in ("number_distinct", "most_favourite")]]


def _value_aggregates() -> dict[str, Column]:
    found = {"median_order_timestamp": _zero(F.median(epoch_days("order_date")) * 86400.0),
             "median_order_hour": _zero(F.median("order_hour"))}
    for m in FEW_VALUED:
        found[f"number_distinct_{m}"] = F.size(F.collect_set(m)).cast("long")
        found[f"most_favourite_{m}"] = _zero(F.mode(m, True), "long")
    return found


# A customer with more orders has them worked on by several tasks.
MANY_ORDERS = 100_000


def _by_customer(usable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The orders of ordinary customers, each customer's in one partition, and those of the few with very many.

    A state with a count per value is much larger than an order. Orders are
    therefore sent once, to where all of a profile is added up; only a customer
    with very many has them spread by quarter.
    """
    busy = (usable.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") > MANY_ORDERS)
            .select("customer_id"))
    return (usable.join(F.broadcast(busy), "customer_id", "left_anti").repartition(*K),
            _near_each_other(usable.join(F.broadcast(busy), "customer_id", "left_semi")))


def _near_each_other(usable: DataFrame) -> DataFrame:
    """The orders of a customer's quarter in one partition, so that few states arise."""
    return usable.repartition(*K, F.trunc("order_date", "quarter"))


def value_statistics(usable: DataFrame, columns: list[str]) -> DataFrame:
    """The chosen ``VALUE_COLUMNS`` of every profile: exact medians and distinct
    counts, and the most frequent id, the smallest on ties; 0 over no value."""
    aggregates = _value_aggregates()
    return _near_each_other(usable).groupBy(*K).agg(*[aggregates[c].alias(c) for c in columns])


def restaurant_statistics(usable: DataFrame, by: list[str] = K) -> DataFrame:
    """Exact distinct count and favourite of the restaurants of every profile that names any."""
    visits = (usable.where(F.col("restaurant_id").isNotNull()).groupBy(*by, "restaurant_id")
              .agg(F.count(F.lit(1)).alias("n")))
    favourite = F.max_by("restaurant_id", F.struct(F.col("n"), -F.col("restaurant_id")))
    return visits.groupBy(*by).agg(F.count(F.lit(1)).alias("number_distinct_restaurant_id"),
                                   favourite.alias("most_favourite_restaurant_id"))


# --------------------------------------------------------------------------
# Value counts that add up

COUNTED = ["order_hour", "order_day", *ID_COLUMNS]


def value_counts(usable: DataFrame, by: list[str] = K) -> DataFrame:
    """How many of each group's rows carry each non-null value of the ``COUNTED`` measures."""
    values = {"order_hour": F.col("order_hour").cast("long"), "order_day": epoch_days("order_date")}
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), values.get(m, F.col(m)).alias("value")) for m in COUNTED])
    return (usable.select(*by, F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy(*by, "measure", "value").agg(F.count(F.lit(1)).alias("n")))


def counted_statistics(counts: DataFrame, by: list[str] = K) -> DataFrame:
    """The medians, distinct counts and favourites of each group from its ``value_counts``."""
    group = Window.partitionBy(*by, "measure")
    running = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("total", F.sum("n").over(group)).withColumn("reached", F.sum("n").over(running))
    found = ranked.groupBy(*by, "measure").agg(
        F.count("value").alias("distinct"),
        F.max_by("value", F.struct(F.col("n"), -F.col("value"))).alias("favourite"),
        ((F.min(F.when(F.col("reached") >= F.expr("(total + 1) div 2"), F.col("value")))
          + F.min(F.when(F.col("reached") >= F.expr("total div 2 + 1"), F.col("value")))) / 2.0).alias("median"))

    def of(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    ids = [of(m, column).alias(f"{name}_{m}") for m in ID_COLUMNS
           for name, column in (("number_distinct", "distinct"), ("most_favourite", "favourite"))]
    return found.groupBy(*by).agg((of("order_day", "median") * 86400.0).alias("median_order_timestamp"),
                                  of("order_hour", "median").alias("median_order_hour"), *ids)


# --------------------------------------------------------------------------
# Calendar and monthly trends


def calendar_origin(orders: DataFrame) -> dt.date | None:
    """First month of the whole log (every row, any status, non-null dates).

    Both statuses and every customer share this origin, and a trained model
    keeps it so that scoring numbers months the same way.
    """
    first = orders.agg(F.min("order_date").alias("d")).first()["d"]
    return None if first is None else first.replace(day=1)


def month_calendar(orders: DataFrame) -> DataFrame:
    """One row per month from the first to the last order month of the whole
    log, gaps included: ``year_month`` (first day) and ``x`` (1, 2, ...)."""
    bounds = orders.agg(F.trunc(F.min("order_date"), "month").alias("lo"),
                        F.trunc(F.max("order_date"), "month").alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.posexplode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("pos", "year_month"))
    return months.select("year_month", (F.col("pos") + 1).cast("int").alias("x"))


def monthly_activity(usable: DataFrame, origin_month: dt.date | None, by: list[str] = K) -> DataFrame:
    """Per profile and active month ``x``: orders and the money sums.

    Months without orders produce no row (they are left out of the trend
    fits, not counted as zero); rows with a null date have no month. A log
    without dates has no origin month and gives no row.
    """
    dated = usable.where(F.col("order_date").isNotNull())
    x = F.lit(None).cast("int") if origin_month is None else month_index("order_date", origin_month)
    return (dated.groupBy(*by, x.alias("x"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 *[_zero(F.sum(m)).alias(m) for m in MONEY_COLUMNS]))


def monthly_series(activity: DataFrame) -> DataFrame:
    """Each profile's active months collected in month order into one list.

    A list holds one element per active month, so its length is bounded by
    the calendar, not by the number of orders.
    """
    item = F.struct(F.col("x"), F.col("orders"), *[F.col(m) for m in MONEY_COLUMNS])
    return activity.groupBy(*K).agg(F.sort_array(F.collect_list(item)).alias("months"))


def monthly_trends(activity: DataFrame, single_month: str = "halved", by: list[str] = K) -> DataFrame:
    """Least-squares line of each monthly measure on the month number.

    With ``n`` active months, slope = (n Sxy - Sx Sy) / (n Sxx - Sx^2) and
    intercept = (Sy - slope Sx) / n, from sums that aggregate partially. A
    single active month (x, y) has no unique line: ``single_month="halved"``
    gives slope y / (2x) and intercept y / 2, half of y to each term (the
    minimum-norm least-squares answer once both columns are scaled to unit
    length, as common polynomial-fit routines return); ``"flat"`` gives
    slope 0 and intercept y.
    """
    if single_month not in ("halved", "flat"):
        raise ValueError("single_month must be 'halved' or 'flat'")
    measures = {"order": F.col("orders").cast("double"),
                **{m: F.col(m) for m in MONEY_COLUMNS}}
    x = F.col("x").cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"),
            F.first(x).alias("x1")]
    for name, y in measures.items():
        aggs += [F.sum(y).alias(f"sy_{name}"), F.sum(x * y).alias(f"sxy_{name}")]
    sums = activity.groupBy(*by).agg(*aggs)
    n, sx, sxx, x1 = F.col("n"), F.col("sx"), F.col("sxx"), F.col("x1")
    slopes, intercepts = [], []
    for name in measures:
        sy, sxy = F.col(f"sy_{name}"), F.col(f"sxy_{name}")
        denom = n * sxx - sx * sx
        fitted_slope = (n * sxy - sx * sy) / F.when(denom != 0, denom)
        fitted_intercept = (sy - fitted_slope * sx) / n
        if single_month == "halved":
            one_slope, one_intercept = sy / (2.0 * x1), sy / 2.0
        else:
            one_slope, one_intercept = F.lit(0.0), sy
        slopes.append(F.when(n == 1, one_slope).otherwise(fitted_slope).alias(f"slope_{name}"))
        intercepts.append(F.when(n == 1, one_intercept).otherwise(fitted_intercept)
                          .alias(f"intercept_{name}"))
    return sums.select(*by, *slopes, *intercepts)


# --------------------------------------------------------------------------
# The forty-column status profile


def _profile_columns(joined: DataFrame, as_of: Column, by: list[str]) -> DataFrame:
    recency = F.datediff(as_of, F.col("last_order")).cast("long")
    span = F.datediff("last_order", "first_order").cast("long")
    special = {"days_since_last_order": F.coalesce(recency, F.lit(ABSENT_SENTINEL).cast("long")),
               "days_between_first_last_order": F.coalesce(span, F.lit(ABSENT_SENTINEL).cast("long")),
               "first_order": F.col("first_order"), "last_order": F.col("last_order")}
    return joined.select(*by, *[special.get(c, F.coalesce(c, F.lit(0))).alias(c) for c in PROFILE_COLUMNS])


def status_profile(usable: DataFrame, origin_month: dt.date | None,
                   as_of: dt.date = DEFAULT_AS_OF, single_month: str = "halved") -> DataFrame:
    """All forty profile columns per ``(customer_id, is_failed)``.

    Statistics over no value are 0; recency and span are ABSENT_SENTINEL when
    the profile has no dated row. ``as_of`` cuts nothing: later orders give a
    negative recency, as the caller decides the history.
    """
    ordinary, busy = (_profiles(orders, origin_month, F.lit(as_of), K, single_month) for orders in _by_customer(usable))
    return ordinary.unionByName(busy)


def _profiles(orders: DataFrame, origin_month: dt.date | None, as_of: Column, by: list[str], single_month: str) -> DataFrame:
    """The profile columns per ``by`` from one part of ``_by_customer``."""
    aggregates = [c.alias(name) for name, c in _value_aggregates().items()]
    base = sum_statistics(orders.groupBy(*by).agg(*_order_sums(), *aggregates), [*by, *VALUE_COLUMNS])
    trends = monthly_trends(monthly_activity(orders, origin_month, by), single_month, by)
    joined = base.join(restaurant_statistics(orders, by), by, "left").join(trends, by, "left")
    return _profile_columns(joined, as_of, by)


def profile_from_parts(sums: DataFrame, counts: DataFrame, months: DataFrame, as_of: Column, by: list[str] = K,
                       single_month: str = "halved") -> DataFrame:
    """The profile columns from ``order_sums``, ``value_counts`` and ``monthly_activity``, one row per key each."""
    joined = (sum_statistics(sums, by).join(counted_statistics(counts, by), by, "left")
              .join(monthly_trends(months, single_month, by), by, "left"))
    return _profile_columns(joined, as_of, by)


def profiles_as_of(usable: DataFrame, origin_month: dt.date | None, dates: list[dt.date],
                   single_month: str = "halved") -> DataFrame:
    """The profile columns per ``as_of`` date, customer and status, from the orders up to that date.

    An order counts for every date from its own on. It is sent once and copied for
    these dates where it is added up. Orders without a date belong to none.
    """
    dates = F.array(*[F.lit(d) for d in sorted(set(dates))])

    def up_to_each_date(orders: DataFrame) -> DataFrame:
        return orders.withColumn("as_of", F.explode(F.filter(dates, lambda d: d >= F.col("order_date"))))

    ordinary, busy = (_profiles(up_to_each_date(orders), origin_month, F.col("as_of"), ["as_of", *K], single_month)
                      for orders in _by_customer(usable))
    return ordinary.unionByName(busy)


# --------------------------------------------------------------------------
# Plain-SQL statements of the results (DuckDB); the trend lines use DuckDB's own regression
# aggregates as an independent check of the closed form above.

MONTHLY_ACTIVITY_SQL = """
WITH b AS (SELECT date_trunc('month', min(order_date)) AS lo FROM order_log),
u AS (SELECT customer_id, is_failed, order_date,
             CASE WHEN isnan(voucher_amount) THEN NULL ELSE voucher_amount END AS voucher_amount,
             CASE WHEN isnan(delivery_fee) THEN NULL ELSE delivery_fee END AS delivery_fee,
             CASE WHEN isnan(amount_paid) THEN NULL ELSE amount_paid END AS amount_paid
      FROM order_log
      WHERE customer_id IS NOT NULL AND is_failed IN (0, 1) AND order_date IS NOT NULL)
SELECT customer_id, is_failed,
       CAST(date_diff('month', b.lo, date_trunc('month', order_date)) + 1 AS INTEGER) AS x,
       CAST(count(*) AS BIGINT) AS orders, coalesce(sum(voucher_amount), 0) AS voucher_amount,
       coalesce(sum(delivery_fee), 0) AS delivery_fee, coalesce(sum(amount_paid), 0) AS amount_paid
FROM u, b GROUP BY customer_id, is_failed, x
"""


def _trends_sql(single_month: str) -> str:
    measures = {"order": "orders", "voucher_amount": "voucher_amount",
                "delivery_fee": "delivery_fee", "amount_paid": "amount_paid"}
    if single_month == "halved":
        one_slope, one_intercept = "sum({y}) / (2.0 * sum(x))", "sum({y}) / 2.0"
    else:
        one_slope, one_intercept = "0.0", "sum({y}) * 1.0"
    slopes = ", ".join(
        f"CASE WHEN count(*) = 1 THEN {one_slope.format(y=y)} ELSE regr_slope({y}, x) END AS slope_{m}"
        for m, y in measures.items())
    intercepts = ", ".join(
        f"CASE WHEN count(*) = 1 THEN {one_intercept.format(y=y)} ELSE regr_intercept({y}, x) END"
        f" AS intercept_{m}" for m, y in measures.items())
    return (f"WITH a AS ({MONTHLY_ACTIVITY_SQL})\n"
            f"SELECT customer_id, is_failed, {slopes}, {intercepts}\n"
            "FROM a GROUP BY customer_id, is_failed")


MONTHLY_TRENDS_SQL = _trends_sql("halved")
MONTHLY_TRENDS_FLAT_SQL = _trends_sql("flat")
