"""Shuffle a corpus and deal it into shards, in two passes.

A seeded hash scatters the rows evenly over buckets that fit in memory, then
each bucket is put in random order by a seeded Fisher-Yates shuffle. The
buckets one after the other are one random order of the whole corpus; dealing
it out in turn gives shards whose row counts differ by at most one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


def permute(table: pa.Table, seed: int) -> pa.Table:
    """One bucket in random order; the same rows give the same order however they arrive."""
    bucket, start = table["__bucket"][0].as_py(), table["__start"][0].as_py()
    table = table.take(pc.sort_indices(table, [("__order", "ascending"), ("__tie", "ascending")]))
    order = np.random.default_rng((seed, bucket)).permutation(table.num_rows)
    place = np.empty(table.num_rows, np.int64)
    place[order] = np.arange(start, start + table.num_rows)
    return table.drop_columns(["__bucket", "__start", "__order", "__tie"]).append_column("__place", pa.array(place))


def deal(docs: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id", seed: int = 42,
         bucket_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Null texts and null or repeated identifiers are rows like any other; an
    empty table gives an empty result. Input columns named like a result are
    replaced. A bucket holds about ``bucket_bytes`` of text, or one longer text.
    """
    docs = docs.drop(*(name for name in ("shard", "slot") if name not in (text, doc_id)))
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 1
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(buckets))
    counts = docs.groupBy(bucket.alias("__bucket")).agg(F.count("*").alias("__rows"))
    # One short row per bucket, so a single running sum over them stays small.
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    scattered = (docs.withColumn("__bucket", bucket)
                 .withColumn("__order", F.xxhash64(F.lit(seed + 1), F.col(doc_id), F.col(text)))
                 .withColumn("__tie", F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")))
                 .join(starts, "__bucket"))
    schema = StructType([*docs.schema.fields]).add("__place", LongType())
    placed = scattered.groupBy("__bucket").applyInArrow(lambda table: permute(table, seed), schema)
    return (placed.withColumn("shard", (F.col("__place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("__place") / shards)).drop("__place"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write each shard to its own folder; ``slot`` holds the order within it."""
    dealt.write.partitionBy("shard").parquet(path)
