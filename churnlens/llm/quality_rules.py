"""Quality rules with a second look at the host.

Every text is measured and judged by itself: by its length, its repeated words
and its share of symbols. Failures are then counted by host, each host's
failure rate is shrunk towards the rate of all hosts by a beta prior fitted to
them, and a host whose shrunk rate stays too high takes its remaining documents
along.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnlens.llm.frames import cut_lineage

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_PERCENT = 10  # symbols for every hundred words
# A host is rejected when at least this share of its documents is expected to fail.
MAX_HOST_FAILURE_RATE = 0.8


def measure_text(text: str) -> tuple[int, int, int, int, int]:
    """The measures of one text, in the order of ``MEASURES``."""
    data = text.encode()
    words = data.split()  # bytes split at ASCII white space only
    blanks = len(data) - sum(map(len, words))
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in data.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line and not line.isspace():
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    covered = 0
    if len(set(windows)) < len(windows):
        found, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
    return len(words), len(text) - blanks, symbols, repeated_lines, covered


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measure_texts(texts: pa.Array) -> pa.Array:
    columns = zip(*(measure_text(text or "") for text in texts.to_pylist()))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * 5,
                                      names=list(MEASURES))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures and ``base_failed``; a null text has no words.

    ``base_failed`` covers length and repeated words; ``judge`` adds the symbols.
    Input columns named like a result are replaced.
    """
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return (docs.withColumn("__measures", measure_texts(F.col(text)))
            .withColumns({name: F.col(f"__measures.{name}") for name in MEASURES}).drop("__measures")
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats))


def text_failed() -> Column:
    """Whether a measured text fails by itself: too short, too repetitive or too full of symbols."""
    return F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words"))


def rejected_hosts(measured: DataFrame, host: str, max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Hosts whose failure rate stays at or above the limit after shrinking.

    The beta prior is fitted to the counts (method of moments): of the spread of
    the host rates, only what exceeds the chance of so few documents each tells
    hosts apart. Where all hosts have one document, or there is one host, nothing does,
    and the prior weighs as much as an average host. Documents without a host belong to none.
    """
    hosts = cut_lineage(measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("__host"))
                        .agg(F.count("*").alias("n"), F.sum(text_failed().cast("int")).alias("failed")))
    n, failed = F.col("n").cast("double"), F.col("failed").cast("double")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(n * n).alias("squares"),
                      F.sum(failed).alias("failed"), F.sum(failed * failed / n).alias("spread")).first()
    mean, weight = 0.0, 1.0
    if total["hosts"]:
        mean, weight = total["failed"] / total["n"], total["n"] / total["hosts"]
        room = total["n"] - total["squares"] / total["n"] - (total["hosts"] - 1)
        if 0 < mean < 1 and room > 1e-6:
            excess = (total["spread"] - total["n"] * mean**2) / (mean * (1 - mean)) - (total["hosts"] - 1)
            weight = max(room / excess - 1, 0.01) if excess > 0 else total["n"]
    return hosts.where((failed + weight * mean) / (n + weight) >= max_failure_rate).select("__host")


def judge(measured: DataFrame, host: str = "source",
          max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """``measured`` with ``kept``: false where the text failed or its host is rejected."""
    bad = rejected_hosts(measured, host, max_failure_rate).withColumn("__bad", F.lit(True))
    return (measured.join(bad, F.col(host) == F.col("__host"), "left")
            .withColumn("kept", ~text_failed() & F.col("__bad").isNull()).drop("__host", "__bad"))
