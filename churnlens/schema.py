"""Fixed schemas, feature names and constants of the retention model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Columns of the landed order log, in output order, with their types.
ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("customer_id", T.StringType()),
    ("order_date", T.DateType()),
    ("order_hour", T.IntegerType()),
    ("is_failed", T.IntegerType()),
    ("voucher_amount", T.DoubleType()),
    ("delivery_fee", T.DoubleType()),
    ("amount_paid", T.DoubleType()),
    ("restaurant_id", T.LongType()),
    ("payment_id", T.LongType()),
    ("city_id", T.LongType()),
    ("platform_id", T.LongType()),
    ("loaded_at", T.TimestampType()),
]
ORDER_COLUMNS: list[str] = [name for name, _ in ORDER_FIELDS]
ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_FIELDS])

MONEY_COLUMNS = ["voucher_amount", "delivery_fee", "amount_paid"]
ID_COLUMNS = ["restaurant_id", "payment_id", "city_id", "platform_id"]

LABEL_COLUMN = "is_returning_customer"
LABEL_FIELDS: list[tuple[str, T.DataType]] = [
    ("customer_id", T.StringType()),
    (LABEL_COLUMN, T.IntegerType()),
]

# The per-customer key of every status profile.
PROFILE_KEY = ["customer_id", "is_failed"]

# Status codes and the word used for them in feature names.
STATUSES = {0: "success", 1: "failed"}

# Default as-of date for recency, and the value of recency / span for a
# customer with no order of a status.
DEFAULT_AS_OF = dt.date(2017, 2, 28)
ABSENT_SENTINEL = 999999999

# Feature-name templates of one status block, in column order; "{s}" is
# "success" or "failed". The names are part of the model's interface and are
# kept exactly, including "days_days_between" and "intercept_order_{s}_order".
PROFILE_FEATURE_TEMPLATES: list[str] = [
    "number_of_{s}_order",
    "first_{s}_order",
    "last_{s}_order",
    "avg_{s}_order_timestamp",
    "stddev_{s}_order_timestamp",
    "median_{s}_order_timestamp",
    "avg_{s}_order_hour",
    "stddev_{s}_order_hour",
    "median_{s}_order_hour",
    "avg_days_between_{s}_order",
    "total_free_delivery_{s}_order",
    "total_promo_{s}_order",
    "total_breakfast_{s}_order",
    "total_lunch_{s}_order",
    "total_dinner_{s}_order",
    "total_supper_{s}_order",
    "avg_voucher_amount_{s}_order",
    "total_voucher_amount_{s}_order",
    "avg_delivery_fee_{s}_order",
    "total_delivery_fee_{s}_order",
    "avg_amount_paid_{s}_order",
    "total_amount_paid_{s}_order",
    "number_distinct_restaurant_id_{s}_order",
    "most_favourite_restaurant_id_{s}_order",
    "number_distinct_payment_id_{s}_order",
    "most_favourite_payment_id_{s}_order",
    "number_distinct_city_id_{s}_order",
    "most_favourite_city_id_{s}_order",
    "number_distinct_platform_id_{s}_order",
    "most_favourite_platform_id_{s}_order",
    "slope_{s}_order",
    "slope_voucher_amount_{s}_order",
    "slope_delivery_fee_{s}_order",
    "slope_amount_paid_{s}_order",
    "intercept_order_{s}_order",
    "intercept_voucher_amount_{s}_order",
    "intercept_delivery_fee_{s}_order",
    "intercept_amount_paid_{s}_order",
    "days_since_last_{s}_order",
    "days_days_between_first_last_{s}_order",
]

# Date columns of a block: kept in the customer table, never model inputs.
DATE_TEMPLATES = ["first_{s}_order", "last_{s}_order"]
# Columns filled with ABSENT_SENTINEL, not 0, when a status is absent.
SENTINEL_TEMPLATES = ["days_since_last_{s}_order", "days_days_between_first_last_{s}_order"]


def block_columns(status_word: str) -> list[str]:
    """The forty column names of one status block, in order."""
    return [t.format(s=status_word) for t in PROFILE_FEATURE_TEMPLATES]


def customer_feature_columns() -> list[str]:
    """The 81 columns of the customer table: key, success block, failed block."""
    return ["customer_id"] + block_columns("success") + block_columns("failed")


def model_feature_columns() -> list[str]:
    """The 76 model inputs in their fixed order (the customer table without
    its key and four dates)."""
    dates = {t.format(s=s) for t in DATE_TEMPLATES for s in STATUSES.values()}
    return [c for c in customer_feature_columns()[1:] if c not in dates]


# Templates of the whole-number features; every other model input is DOUBLE.
LONG_TEMPLATES = {
    "number_of_{s}_order",
    "total_free_delivery_{s}_order", "total_promo_{s}_order", "total_breakfast_{s}_order",
    "total_lunch_{s}_order", "total_dinner_{s}_order", "total_supper_{s}_order",
    "number_distinct_restaurant_id_{s}_order", "most_favourite_restaurant_id_{s}_order",
    "number_distinct_payment_id_{s}_order", "most_favourite_payment_id_{s}_order",
    "number_distinct_city_id_{s}_order", "most_favourite_city_id_{s}_order",
    "number_distinct_platform_id_{s}_order", "most_favourite_platform_id_{s}_order",
    "days_since_last_{s}_order", "days_days_between_first_last_{s}_order",
}


def feature_type(name: str) -> T.DataType:
    """Spark type of a customer-table column."""
    for s in STATUSES.values():
        for t in PROFILE_FEATURE_TEMPLATES:
            if t.format(s=s) == name:
                if t in DATE_TEMPLATES:
                    return T.DateType()
                return T.LongType() if t in LONG_TEMPLATES else T.DoubleType()
    if name == "customer_id":
        return T.StringType()
    if name == LABEL_COLUMN:
        return T.IntegerType()
    raise KeyError(name)
