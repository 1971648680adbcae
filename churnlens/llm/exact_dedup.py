"""Exact deduplication by sorting content.

Normalised texts are range-partitioned at sampled splitters and sorted, so
equal texts lie next to each other; comparing neighbours in full gives the
groups, and the row with the smallest identifier stays. A text that holds a
large share of all rows would end in one range: such texts are found by a
count of digests first (partial sums leave each task, not rows), their rows
carry no text and are spread over all ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.frames import BLANKS

RESULTS = ("keep_id", "group_size", "kept", "text_sha256")


def normalise(text: Column) -> Column:
    """White space runs become one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def mark_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    frequent_share: float = 0.00001, frequent_rows: int = 1000) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row of each group of equal texts has ``kept`` true, also where
    identifiers repeat. Null identifiers come last; a group that has no other
    keeps a null. Input columns named like a result are replaced. A text counts
    as frequent above ``frequent_rows`` rows and ``frequent_share`` of all rows,
    so there are at most ``1 / frequent_share`` of them, which bounds the broadcast
    to about 15 MB.
    """
    docs = docs.drop(*(name for name in RESULTS if name not in (text, doc_id)))
    limit = max(frequent_rows, int(docs.count() * frequent_share))
    digest = F.sha2(normalise(F.col(text)), 256)
    frequent = (docs.groupBy(digest.alias("text_sha256"))
                .agg(F.count("*").alias("__rows"), F.min(doc_id).alias("__first"))
                .where(F.col("__rows") > limit))
    rows = (docs.withColumn("__text", normalise(F.col(text)))
            .withColumn("text_sha256", F.sha2("__text", 256))
            .join(F.broadcast(frequent), "text_sha256", "left")
            .withColumn("__text", F.when(F.col("__rows").isNull(), F.col("__text")))
            .withColumn("__spread", F.when(F.col("__rows").isNotNull(), F.xxhash64("text_sha256", doc_id))))
    # Splitters are sampled keys and pass through the driver, so they hold the
    # opening of a text and its digest instead of the whole text.
    rows = (rows.withColumn("__opening", F.substring("__text", 1, 16))
            .repartitionByRange("__opening", "text_sha256", "__spread"))
    group = Window.partitionBy("__opening", "text_sha256", "__spread", "__text").orderBy(F.col(doc_id).asc_nulls_last())
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    leads = F.row_number().over(group) == 1
    return (rows.withColumns({"__leads": leads, "__least": F.min(doc_id).over(whole), "__size": F.count("*").over(whole)})
            .withColumn("keep_id", F.when(F.col("__rows").isNull(), F.col("__least")).otherwise(F.col("__first")))
            .withColumn("group_size", F.coalesce("__rows", "__size"))
            .withColumn("kept", F.col("__leads") & F.col(doc_id).eqNullSafe(F.col("keep_id")))
            .select(*docs.columns, *RESULTS))
