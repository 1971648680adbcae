"""The order log: reading it by column name into its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.orders import is_usable, nan_to_null
from churnlens.schema import MONEY_COLUMNS, ORDER_FIELDS
from churnlens.sources.tables import table_path

# Source types each order column may arrive as; anything else is rejected.
_ACCEPTED = {
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.DateType: (T.DateType,),
    T.IntegerType: (T.IntegerType,),
    T.LongType: (T.LongType,),
    T.DoubleType: (T.DoubleType,),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
}


class OrderSchemaError(ValueError):
    """The order input lacks a required column or has one of the wrong type."""


def conform_orders(df: DataFrame, require_loaded_at: bool = True, nan_as_null: bool = True) -> DataFrame:
    """Bind the order columns by name, check their types and fix the schema.

    Columns are looked up by name (never by position); other columns are
    dropped. NaN in the three money columns becomes NULL, every other value is
    kept. A missing column, or one whose type cannot hold the values, raises
    ``OrderSchemaError`` naming the column before any data is read.
    ``nan_as_null=False`` keeps NaN, for checks that report the landed values.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, want in ORDER_FIELDS:
        if name == "loaded_at" and not require_loaded_at and name not in fields:
            out.append(F.lit(None).cast(want).alias(name))
            continue
        if name not in fields:
            raise OrderSchemaError(f"order input has no column '{name}'")
        have = fields[name]
        if not isinstance(have, _ACCEPTED[type(want)]):
            raise OrderSchemaError(
                f"order column '{name}' has type {have.simpleString()}, expected {want.simpleString()}")
        c = F.col(name).cast(want)
        if name in MONEY_COLUMNS and nan_as_null:
            c = nan_to_null(c)
        out.append(c.alias(name))
    return df.select(*out)


def read_order_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an order log stored as Parquet (a file or a folder of files)."""
    return conform_orders(spark.read.parquet(path))


def read_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed (optionally gzipped) CSV order files.

    Every field is read as text and bound by its header name, then cast, so
    files whose columns come in another order still load correctly. Gzip is
    not splittable; for large inputs prefer Parquet or many smaller files.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    fields = {f.name for f in raw.schema.fields}
    casts = []
    for name, want in ORDER_FIELDS:
        if name not in fields:
            if name == "loaded_at":
                casts.append(F.lit(None).cast(want).alias(name))
                continue
            raise OrderSchemaError(f"order input has no column '{name}'")
        casts.append(F.col(name).cast(want).alias(name))
    return conform_orders(raw.select(*casts))


def load_orders(spark: SparkSession, tables_dir: str, nan_as_null: bool = True) -> DataFrame:
    """The ``order_log`` table of a data folder in its fixed schema."""
    raw = spark.read.parquet(table_path(tables_dir, "order_log"))
    return conform_orders(raw, nan_as_null=nan_as_null)


def usable_orders(orders: DataFrame) -> DataFrame:
    """Rows with a known customer and status 0 or 1; repeats are kept."""
    return orders.where(is_usable())


ORDER_SCAN_SQL = """
SELECT customer_id, order_date, order_hour, is_failed,
       CASE WHEN isnan(voucher_amount) THEN NULL ELSE voucher_amount END AS voucher_amount,
       CASE WHEN isnan(delivery_fee) THEN NULL ELSE delivery_fee END AS delivery_fee,
       CASE WHEN isnan(amount_paid) THEN NULL ELSE amount_paid END AS amount_paid,
       restaurant_id, payment_id, city_id, platform_id, loaded_at
FROM order_log
"""
