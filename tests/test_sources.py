"""Readers bind columns by name: a gzipped CSV order file with its columns in
another order reads back equal to the Parquet log; labels likewise."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from churnlens.schema import ORDER_COLUMNS
from churnlens.sources.labels import read_labels_csv
from churnlens.sources.order_log import load_orders, read_order_csv
from tests.conftest import data_root


def test_csv_orders_bind_by_header_name(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    orders = load_orders(spark, tables)
    shuffled = list(reversed(ORDER_COLUMNS))
    (orders.select(*shuffled).withColumn("loaded_at", F.date_format("loaded_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
     .write.option("header", True).option("compression", "gzip").csv(f"{scratch}/orders"))
    back = read_order_csv(spark, f"{scratch}/orders")
    assert back.columns == ORDER_COLUMNS
    key = [c for c in ORDER_COLUMNS if c != "loaded_at"]
    assert sorted(map(repr, back.select(*key).collect())) == sorted(map(repr, orders.select(*key).collect()))


def test_csv_labels_bind_by_header_name(spark, scratch):
    rows = [(1, "a"), (0, "b")]
    spark.createDataFrame(rows, "is_returning_customer INT, customer_id STRING") \
        .write.option("header", True).csv(f"{scratch}/labels")
    back = {r["customer_id"]: r["is_returning_customer"] for r in read_labels_csv(spark, f"{scratch}/labels").collect()}
    assert back == {"a": 1, "b": 0}
