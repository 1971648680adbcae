"""The corpus operators applied to whole tables of a folder.

Every function takes the session and the folder that holds the Parquet tables,
and returns a digest of what its operator makes: identifiers, sizes and hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    bpe, exact_dedup, hard_negatives, html_text, lexical_search, line_quality, packing, passages, quality_rules, sharding,
    simhash, toxicity, url_filter,
)
from churnlens.llm.frames import cut_lineage
from churnlens.sources.tables import read_table

# Verdicts of curated address rules: host with its subdomains, and how the path starts.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document; 4-word shingles, up to 4 differing bits."""
    groups = simhash.group_documents(read_table(spark, tables_dir, "documents"), words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), bpe.default_vocabulary("byte_bpe_50k.json"),
                        with_ids=False)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones have."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (passages.remove_repeats(docs)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order over eight shards of equal row counts."""
    dealt = sharding.deal(read_table(spark, tables_dir, "documents").select("doc_id", "text"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return dealt.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the address of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document; its source is its host."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    measured = cut_lineage(quality_rules.measure(docs).drop("text"))
    return quality_rules.judge(measured).select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether it stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_duplicates(docs).select("doc_id", *exact_dedup.RESULTS)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the identifiers."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    scored = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and hashes of the ids and of the decoded bytes, of every document."""
    ranks = bpe.SparkRanks(spark, bpe.default_vocabulary("byte_bpe_50k.tiktoken"))
    ids = read_table(spark, tables_dir, "documents").select("doc_id", bpe.encode("text", ranks).alias("ids"))
    return (ids.withColumn("decoded", bpe.decode("ids", ranks))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def hard_negatives_of_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; every seventh carries the label after its own, as a planted error."""
    vec_id, label = F.col("vec_id"), F.col("label")
    rows = read_table(spark, tables_dir, "embeddings").withColumn(
        "label", F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label))
    return hard_negatives.mine_negatives(rows, is_anchor=vec_id % 50 == 0)


def documents_near_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)


def line_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its lines, learned from the labels of two thirds of the identifiers."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = line_quality.learn(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return line_quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
