"""Allow or block web addresses by rules and a learned model.

Curated rules decide the addresses that they fit. A logistic regression on
hashed character n-grams of host and path, trained on a bounded table of
addresses with known verdicts, decides the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.frames import cut_lineage

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and where there is no ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.regexp_extract(url, ADDRESS, 2)


def matching_rule(rules: Sequence[str], host: Column, path: Column) -> Column:
    """The longest rule (``host/path start``) that fits a host or its subdomains; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        found = F.when(inside & path.startswith(f"/{start}"), F.lit(rule)).otherwise(found)
    return found


def ngrams(host: Column, path: Column, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    """Character n-grams of ``^host$path$``, marked so that host and path stay apart."""
    marked = F.concat(F.lit("^"), host, F.lit("$"), path, F.lit("$"))

    def of_size(chars: Column, n: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(chars) - n, F.lit(0)))
        grams = F.transform(starts, lambda i: F.concat(*[F.get(chars, i + k) for k in range(n)]))
        return F.when(F.size(chars) >= n, grams).otherwise(F.array())

    # An array of one element binds the characters, so that they are split once for all n-grams.
    return F.flatten(F.transform(F.array(F.split(marked, "")),
                                 lambda chars: F.concat(*[of_size(chars, n) for n in sizes])))


class UrlModel:
    """Logistic regression over hashed n-grams; the score is the chance of a block."""

    def __init__(self, features: int = 1 << 15, max_labelled: int = 10_000, penalty: float = 0.001):
        self.hashing = HashingTF(numFeatures=features, binary=True, inputCol="__grams", outputCol="__features")
        self.max_labelled, self.penalty = max_labelled, penalty
        self.model, self.constant = None, 0.0

    def fit(self, labelled: DataFrame) -> UrlModel:
        """``labelled`` has ``host``, ``path`` and ``blocked`` (0 or 1).

        At most ``max_labelled`` addresses are used, those with the smallest
        hashes. With labels of one kind only, the score is that label.
        """
        sample = cut_lineage(labelled.select("host", "path", F.col("blocked").cast("double").alias("label"))
                             .distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "label")
                             .limit(self.max_labelled).withColumn("__grams", ngrams(F.col("host"), F.col("path"))))
        kinds = [row[0] for row in sample.select("label").distinct().limit(3).collect()]
        if len(kinds) < 2:
            self.constant = kinds[0] if kinds else 0.0
        else:
            learner = LogisticRegression(featuresCol="__features", regParam=self.penalty, maxIter=50,
                                         probabilityCol="__probability", predictionCol="__prediction",
                                         rawPredictionCol="__raw")
            self.model = learner.fit(self.hashing.transform(sample))
        return self

    def score(self, urls: DataFrame) -> DataFrame:
        """``urls`` (with ``host`` and ``path``) and their ``block_score``."""
        if self.model is None:
            return urls.withColumn("block_score", F.lit(float(self.constant)))
        grams = urls.withColumn("__grams", ngrams(F.col("host"), F.col("path")))
        scored = self.model.transform(self.hashing.transform(grams))
        return (scored.withColumn("block_score", vector_to_array("__probability")[1])
                .drop("__grams", "__features", "__raw", "__probability", "__prediction"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", model: UrlModel | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``.

    ``rules`` maps ``host/path start`` to ``allow`` or ``block``. Without a
    fitted model, one is trained on the addresses that the rules decide.
    Addresses without ``://`` have no host and are scored like any other.
    Input columns named like a result are replaced.
    """
    host, path = split_url(F.col(url))
    parts = pages.withColumns({"__host": host, "__path": path})
    parts = parts.drop(*(c for c in ("host", "path") if c != url))
    parts = parts.withColumnsRenamed({"__host": "host", "__path": "path"})
    ruled = parts.withColumn("rule", matching_rule(list(rules), F.col("host"), F.col("path")))
    blocked = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "block"])
    if model is None:
        known = ruled.where(F.col("rule").isNotNull()).select("host", "path", blocked.cast("int").alias("blocked"))
        model = UrlModel().fit(known)
    decided = F.when(F.col("rule").isNotNull(), blocked).otherwise(F.col("block_score") >= 0.5)
    return model.score(ruled).withColumn("verdict", F.when(decided, F.lit("block")).otherwise(F.lit("allow")))
