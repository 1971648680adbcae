"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before left, and the folder of the tables; all but the last return
documents with the columns of the input. ``run`` stores every step's result as
Parquet in the shared checkpoint folder and reads it again for the next one, so
a lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bpe, exact_dedup, packing, passages, quality_rules, simhash
from churnlens.llm.frames import arrow_rows, cut_lineage
from churnlens.session import scratch_dir
from churnlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, by themselves and by their source.

    The measures are stored first, as the sources and their documents both need them.
    """
    with arrow_rows(spark, 500):
        measured = cut_lineage(quality_rules.measure(docs))
    return quality_rules.judge(measured).where("kept").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.mark_duplicates(docs).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: 4-word shingles, up to 4 differing bits."""
    return simhash.keep_one_per_group(docs, words=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go."""
    cut = passages.remove_repeats(docs.drop("n_chars"), as_text=True).where("n_removed = 0 or n_removed < n_bytes")
    cut = cut.withColumn("text", F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept")))
    return cut.withColumn("n_chars", F.char_length("text")).select(
        *(F.col(field.name).cast(field.dataType) for field in docs.schema))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    return packing.pack(docs, bpe.default_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``tables_dir``."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
