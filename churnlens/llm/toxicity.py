"""Toxicity scores from the nearest labelled examples.

Texts are compared by exact TF-IDF cosine over the words, and openings of
words, that tell toxic from harmless examples. How telling a term has to be is
found by cross-validation over the examples. These lie in an inverted index cut
into blocks, with the greatest weight of every term in each block: blocks whose
bound cannot reach the nearest examples found so far are skipped. The
neighbours vote by similarity, and are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructType

from churnlens.llm.frames import cut_lineage

WORD = re.compile(r"[^\W\d_]+")
OPENING = 4  # letters; a mark keeps openings and words apart
BLOCK = 64
FOLDS = 4
# Least z-scores to choose from; below 2 a difference between the labels is likely chance.
LEAST_Z = (2.0, 2.5, 3.0, 4.0, 5.0, 6.0, 8.0, 11.0, 15.0)


def terms_of(text: str) -> Counter[str]:
    """How often a text has each word and each opening of longer words."""
    words = Counter(WORD.findall(text.lower()))
    openings: Counter[str] = Counter()
    for word, n in words.items():
        if len(word) > OPENING:
            openings[word[:OPENING] + "*"] += n
    words.update(openings)
    return words


@F.arrow_udf(ArrayType(StringType()))
def _distinct_terms(texts: pa.Array) -> pa.Array:
    return pa.array((list(terms_of(t or "")) for t in texts.to_pylist()), pa.list_(pa.string()))


def telling_terms(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Terms whose share differs between the labels, and how much.

    The measure is the absolute z-score of the log odds ratio. Its first column
    is over all ``examples``, the others leave out one ``fold`` each. Terms that
    reach the lowest limit in any of them are returned.
    """
    parts = [F.lit(True), *(F.col("fold") != k for k in range(FOLDS))]
    toxic_rows = [F.coalesce(F.sum(F.when(part, F.col("toxic"))), F.lit(0)) for part in parts]
    clean_rows = [F.coalesce(F.sum(F.when(part, 1 - F.col("toxic"))), F.lit(0)) for part in parts]
    sizes = examples.agg(F.array(*toxic_rows).alias("toxic"), F.array(*clean_rows).alias("clean")).first()
    if not sizes["toxic"][0] or not sizes["clean"][0]:
        return [], np.zeros((0, len(parts)))
    counts = (examples.select("toxic", "fold", F.explode(_distinct_terms("text")).alias("term")).groupBy("term")
              .agg(F.array(*toxic_rows).alias("a"), F.array(*clean_rows).alias("b")))
    scores = []
    for i, (toxic, clean) in enumerate(zip(sizes["toxic"], sizes["clean"])):
        if not toxic or not clean:
            scores.append(F.lit(0.0))
            continue
        half = clean / toxic / 2  # half a row, in proportion to the sizes
        a, b = F.col("a")[i] + 0.5, F.col("b")[i] + half
        scores.append(F.abs((F.log(a / toxic) - F.log(b / clean)) / F.sqrt(1 / a + 1 / b)))
    found = (counts.select("term", F.array(*scores).alias("z")).where(F.array_max("z") >= LEAST_Z[0])
             .orderBy("term").collect())
    return [row["term"] for row in found], np.array([row["z"] for row in found]).reshape(-1, len(parts))


class BlockMaxIndex:
    """Sparse unit vectors, in blocks of similar ones; a block holds only the terms that occur in it."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        self.order = np.lexsort(([w.max() for _, w in vectors], [t[w.argmax()] for t, w in vectors]))
        n_blocks = -(-len(vectors) // BLOCK)
        self.greatest = np.zeros((n_terms, n_blocks), np.float32)
        self.column = np.zeros((n_terms, n_blocks), np.int32)
        self.blocks = []
        for block in range(n_blocks):
            members = [vectors[i] for i in self.order[block * BLOCK:(block + 1) * BLOCK]]
            terms, column = np.unique(np.concatenate([t for t, _ in members]), return_inverse=True)
            dense = np.zeros((len(terms), len(members)), np.float32)
            dense[column, np.repeat(np.arange(len(members)), [len(t) for t, _ in members])] = np.concatenate(
                [w for _, w in members])
            self.greatest[terms, block] = dense.max(axis=1)
            self.column[terms, block] = np.arange(len(terms))
            self.blocks.append(dense)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest vectors and their similarities, nearest first; none without a common term."""
        weights = weights.astype(np.float32)
        greatest, column = self.greatest[terms], self.column[terms]
        bounds = weights @ greatest
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.float32)
        for block in np.argsort(-bounds, kind="stable"):
            least = scores[-1] if len(rows) == k else 0
            if bounds[block] <= least:
                break
            common = greatest[:, block].nonzero()[0]
            found = weights[common] @ self.blocks[block][column[common, block]]
            better = (found > least).nonzero()[0]
            if len(better):
                rows = np.concatenate([rows, better + block * BLOCK])
                scores = np.concatenate([scores, found[better]])
                best = np.lexsort((rows, -scores))[:k]
                rows, scores = rows[best], scores[best]
        return self.order[rows], scores.astype(float)


class Neighbours:
    """Labelled examples that vote on a text; a text is its term numbers and their counts."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, idf: np.ndarray, k: int):
        self.idf, self.k = idf, k
        told = np.array([len(terms) > 0 for terms, _ in texts], bool)
        self.rows = told.nonzero()[0]
        self.toxic = toxic[told]
        self.rate = float(toxic.mean()) if len(toxic) else 0.0
        self.silent_rate = float((toxic[~told].sum() + self.rate) / ((~told).sum() + 1))
        self.index = BlockMaxIndex([(texts[i][0], self.unit(*texts[i])) for i in self.rows], len(idf))

    def unit(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.linalg.norm(weights)

    def vote(self, terms: np.ndarray, counts: np.ndarray, own: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """Score of a text, and its neighbours with their similarities; the example ``own`` has no vote."""
        if not len(terms):
            return self.silent_rate, self.rows[:0], np.zeros(0)
        near, similar = self.index.nearest(terms, self.unit(terms, counts), self.k + (own >= 0))
        others = self.rows[near] != own
        near, similar = near[others][:self.k], similar[others][:self.k]
        if not len(near):
            return self.silent_rate, near, similar
        # Half a neighbour with the overall rate keeps thin evidence off 0 and 1.
        score = (similar @ self.toxic[near] + 0.5 * self.rate) / (similar.sum() + 0.5)
        return float(score), self.rows[near], similar


def inverse_frequency(n_texts: int, frequency: np.ndarray) -> np.ndarray:
    return np.log((1 + n_texts) / (1 + frequency)) + 1


def fold_loss(texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, folds: np.ndarray, z: np.ndarray,
              fold: int, least_z: float, k: int) -> float:
    """Log loss on the examples of one fold, learned from the others with terms of at least ``least_z``."""
    telling = z[:, 1 + fold] >= least_z
    number = np.cumsum(telling) - 1
    texts = [(number[t[telling[t]]], c[telling[t]]) for t, c in texts]
    frequency = np.bincount(np.concatenate([t for t, _ in texts]), minlength=telling.sum())
    held_out = (folds == fold).nonzero()[0]
    others = (folds != fold).nonzero()[0]
    learned = Neighbours([texts[i] for i in others], toxic[others], inverse_frequency(len(texts), frequency), k)
    scores = np.clip([learned.vote(*texts[i])[0] for i in held_out], 0.001, 0.999)
    return float(-np.log(np.where(toxic[held_out] == 1, scores, 1 - scores)).sum())


def choose_limit(spark: SparkSession, texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray,
                 folds: np.ndarray, z: np.ndarray, k: int) -> float:
    """The limit of ``LEAST_Z`` with the least loss over all folds; of equal ones the highest."""
    given = spark.sparkContext.broadcast((texts, toxic, folds, z))
    cases = [(fold, least_z) for least_z in LEAST_Z for fold in range(FOLDS)]

    @F.udf(DoubleType())
    def loss(case: int) -> float:
        return fold_loss(*given.value, *cases[case], k)

    total = dict.fromkeys(LEAST_Z, 0.0)
    # Sorted here, as sorting in Spark would compute every case twice.
    for row in sorted(spark.range(0, len(cases), 1, len(cases)).select("id", loss("id").alias("loss")).collect()):
        total[cases[row["id"]][1]] += row["loss"]
    return min(reversed(LEAST_Z), key=total.get)


def _count_terms(vocabulary: list[str]) -> Callable:
    """A function of a text column: numbers of the terms in ``vocabulary`` that a text has, and their counts."""
    number = {term: i for i, term in enumerate(vocabulary)}

    @F.arrow_udf(StructType().add("terms", ArrayType(IntegerType())).add("counts", ArrayType(IntegerType())))
    def project(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts.to_pylist():
            counts = terms_of(value or "")
            common = sorted(number[t] for t in number.keys() & counts.keys())
            found.append({"terms": common, "counts": [counts[vocabulary[i]] for i in common]})
        return pa.array(found, pa.struct([("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))

    return project


def _gather(examples: DataFrame) -> tuple[pa.Table, list[tuple[np.ndarray, np.ndarray]]]:
    """One row of every identifier, in order, and the terms and counts of each."""
    table = examples.dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    texts = []
    for batch in table.select(["terms", "counts"]).to_batches():
        ends = np.cumsum(batch["terms"].value_lengths().to_numpy(zero_copy_only=False))[:-1]
        texts += zip(*(np.split(batch[name].flatten().to_numpy(), ends) for name in ("terms", "counts")))
    return table, texts


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   max_examples: int = 20_000, neighbours: int = 15) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); identifiers with both
    labels, or none, teach nothing. At most ``max_examples`` labelled documents
    are learned from, those with the smallest hashes; document frequencies
    cover all of ``docs``. A text without a telling term, as a null or empty
    one, gets the share of toxic ones among such examples. Without labels the
    score is 0. ``evidence`` lists the nearest three examples. A labelled document
    has no vote on itself.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    chosen = cut_lineage(labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
                         .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other")
                         .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
                         .withColumn("fold", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS))))
    examples = rows.join(F.broadcast(chosen), "doc_id")
    vocabulary, z = telling_terms(examples)
    if vocabulary:
        table, texts = _gather(examples.select("doc_id", "toxic", "fold", _count_terms(vocabulary)("text").alias("p"))
                               .select("doc_id", "toxic", "fold", "p.*"))
        least_z = choose_limit(spark, texts, table["toxic"].to_numpy(), table["fold"].to_numpy(), z, neighbours)
        vocabulary = [term for term, score in zip(vocabulary, z[:, 0]) if score >= least_z]

    projected = cut_lineage(rows.select("doc_id", _count_terms(vocabulary)("text").alias("p")).select("doc_id", "p.*"))
    frequency = np.zeros(len(vocabulary))
    for term, n in projected.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    table, texts = _gather(projected.join(F.broadcast(chosen), "doc_id"))
    ids, toxic = table["doc_id"].to_pylist(), table["toxic"].to_numpy()
    learned = Neighbours(texts, toxic, inverse_frequency(projected.count(), frequency), neighbours)
    silent_rate = learned.silent_rate
    given = spark.sparkContext.broadcast((learned, ids, toxic, {doc: i for i, doc in enumerate(ids)}))

    neighbour = StructType().add("doc_id", rows.schema["doc_id"].dataType).add("similarity", DoubleType()).add("toxic", LongType())

    @F.udf(StructType().add("score", DoubleType()).add("evidence", ArrayType(neighbour)), useArrow=True)
    def vote(doc: object, terms: list[int], counts: list[int]) -> tuple[float, list]:
        learned, ids, toxic, place = given.value
        score, near, similar = learned.vote(np.array(terms), np.array(counts), place.get(doc, -1))
        return score, [(ids[i], float(s), int(toxic[i])) for i, s in zip(near[:3], similar)]

    silent_vote = F.struct(F.lit(silent_rate).alias("score"), F.array().cast(ArrayType(neighbour)).alias("evidence"))
    scored = [projected.where(F.size("terms") > 0).select("doc_id", vote("doc_id", "terms", "counts").alias("v")),
              projected.where(F.size("terms") == 0).select("doc_id", silent_vote.alias("v"))]
    return scored[0].union(scored[1]).select("doc_id", "v.*")
