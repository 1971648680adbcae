"""Returning-customer labels: reading and validating them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.schema import LABEL_COLUMN
from churnlens.sources.tables import table_path


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Labels stored as Parquet, bound by column name."""
    df = spark.read.parquet(path)
    missing = [c for c in ("customer_id", LABEL_COLUMN) if c not in df.columns]
    if missing:
        raise ValueError(f"label input has no column '{missing[0]}'")
    return df.select(F.col("customer_id").cast("string"), F.col(LABEL_COLUMN).cast("int"))


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed (optionally gzipped) label CSV, bound by column name."""
    df = spark.read.option("header", True).csv(path)
    return df.select(F.col("customer_id").cast("string"), F.col(LABEL_COLUMN).cast("int"))


def load_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_labels(spark, table_path(tables_dir, "returning_labels"))


def label_summary(labels: DataFrame) -> DataFrame:
    """Per customer: the distinct label values seen and whether they agree.

    Exact repeats collapse in the set; the set of one customer's values is at
    most {0, 1} plus invalid values, so it stays tiny.
    """
    valid = F.col(LABEL_COLUMN).isNotNull() & F.col(LABEL_COLUMN).isin(0, 1)
    return labels.groupBy("customer_id").agg(
        F.sort_array(F.collect_set(F.col(LABEL_COLUMN))).alias("values"),
        F.min(LABEL_COLUMN).alias("lo"),
        F.max(LABEL_COLUMN).alias("hi"),
        F.max((~F.coalesce(valid, F.lit(False))).cast("int")).alias("has_invalid"),
    ).withColumn("agrees", (F.col("lo") == F.col("hi")) & (F.col("has_invalid") == 0))


def clean_labels(labels: DataFrame) -> DataFrame:
    """One label per customer whose rows all carry the same value 0 or 1.

    Customer ids compare exactly (case and white space matter). Customers
    with conflicting or invalid values are left out; see
    ``label_quarantine``. Labels of customers without orders are kept here and
    drop out only when joined to order features.
    """
    s = label_summary(labels.where(F.col("customer_id").isNotNull()))
    return s.where("agrees").select("customer_id", F.col("lo").cast("int").alias(LABEL_COLUMN))


def label_quarantine(labels: DataFrame) -> DataFrame:
    """Customers left out of the clean labels, with the values they carry."""
    s = label_summary(labels)
    return s.where(~F.col("agrees") | F.col("customer_id").isNull()).select(
        "customer_id", F.col("values").alias("label_values"),
        F.when(F.col("has_invalid") == 1, F.lit("invalid_value"))
         .otherwise(F.lit("conflicting_values")).alias("reason"))


LABEL_INGEST_SQL = """
SELECT customer_id, CAST(min(is_returning_customer) AS INTEGER) AS is_returning_customer
FROM returning_labels
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING min(is_returning_customer) = max(is_returning_customer)
   AND count(*) FILTER (WHERE is_returning_customer IS NULL OR is_returning_customer NOT IN (0, 1)) = 0
"""
