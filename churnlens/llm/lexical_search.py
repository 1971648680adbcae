"""Ranked search for words over a whole corpus.

Every term of a query has a list of the documents that hold it, by falling
impact on their scores. The lists of a query are read side by side; each new
document is looked up in all of them at once, which also reveals its places
there. A list counts as read up to its best position, the end of its gapless
run of seen places. What the lists still offer from there bounds every unseen
document, and the search ends when this falls below the last result's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from churnlens.llm.blocks import compare_blocks
from churnlens.llm.frames import arrow_rows
from churnlens.session import scratch_dir

# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
BETWEEN_TERMS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
# An empty term stands for the document itself; it occurs as often as all of the terms together.
WHOLE = ""
QUERY_BLOCK = 10_000
POSTING_BLOCK = 1_000_000
FIRST_STEP = 32


def terms_of(text: str) -> list[bytes]:
    """The terms of a text, in order; only A-Z are lower-cased."""
    return text.encode().lower().translate(BETWEEN_TERMS).split()


@F.arrow_udf(StructType().add("terms", ArrayType(StringType())).add("counts", ArrayType(IntegerType())))
def count_terms(texts: pa.Array) -> pa.Array:
    """The distinct terms of each text and their counts, after ``WHOLE``; none for a text without terms."""
    terms: list[bytes] = []
    counts: list[int] = []
    ends = [0]
    for text in texts:
        found = terms_of(text.as_py() or "")
        if found:
            counted = Counter(found)
            terms += [WHOLE.encode(), *counted]
            counts += [len(found), *counted.values()]
        ends.append(len(terms))
    ends = pa.array(ends, pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(terms, pa.binary()).cast(pa.string())),
                                       pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["terms", "counts"])


class ImpactLists:
    """For every term its documents by falling impact, and where each document stands in the list.

    Terms and documents are given by small numbers.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        self.n_docs = int(doc.max(initial=-1)) + 1
        order = np.lexsort((doc, -impact, term))
        term, self.doc, self.impact = term[order], doc[order], impact[order]
        self.start = np.searchsorted(term, np.arange(int(term.max(initial=-1)) + 2))
        pair = term * self.n_docs + self.doc
        self.place = np.argsort(pair)
        self.pair = pair[self.place]

    def look_up(self, term: int, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``docs`` hold the term, and their places among all lists."""
        wanted = term * self.n_docs + docs
        at = np.minimum(np.searchsorted(self.pair, wanted), len(self.pair) - 1)
        holds = self.pair[at] == wanted
        return holds, self.place[at[holds]]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of the highest scores above 0, equal ones by number, and their scores."""
        start, end = self.start[terms], self.start[terms + 1]
        seen = [np.zeros(n + 1, bool) for n in end - start]  # the place after the last is never seen
        position = np.zeros(len(terms), int)
        met = np.zeros(self.n_docs, bool)
        docs, scores = np.zeros(0, int), np.zeros(0, int)
        depth, step = 0, FIRST_STEP
        while True:
            read = [self.doc[s + depth:min(s + depth + step, e)] for s, e in zip(start, end)]
            new = np.unique(np.concatenate([*read, docs[:0]]))
            new = new[~met[new]]
            met[new] = True
            score = np.zeros(len(new), int)
            offered = 0
            for i, (term, weight) in enumerate(zip(terms, weights)):
                holds, places = self.look_up(term, new)
                score[holds] += weight * self.impact[places]
                seen[i][places - start[i]] = True
                position[i] += seen[i][position[i]:].argmin()
                if start[i] + position[i] < end[i]:
                    offered += weight * self.impact[start[i] + position[i]]
            docs, scores = np.concatenate([docs, new[score > 0]]), np.concatenate([scores, score[score > 0]])
            first = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[first], scores[first]
            if offered < (scores[-1] if len(docs) == k else 1):
                return docs, scores
            depth, step = depth + step, 2 * step


def _search_block(n_docs: int, n_terms: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search one block of documents for a block of queries; the counts are those of the corpus."""

    def search(queries: pa.Table, postings: pa.Table) -> pa.Table:
        row, term, count = (postings[name].to_numpy() for name in ("row", "term", "count"))
        whole = term == 0
        ids, rows = postings["doc_id"].filter(pa.array(whole)).to_numpy(), row[whole]
        order = np.lexsort((rows, ids))  # numbers rise with the identifiers
        ids, by_row = ids[order], np.argsort(rows[order])
        doc = by_row[np.searchsorted(rows[order][by_row], row)]
        length = np.zeros(len(ids), int)
        length[doc[whole]] = count[whole]
        m = 10 + 90 * length * n_docs // n_terms
        term, doc, count = term[~whole], doc[~whole], count[~whole].astype(int)
        here, term = np.unique(term, return_inverse=True)
        lists = ImpactLists(term, doc, 1_000_000_000 * count // (1000 * count + 8 * m[doc]))
        number, found, scores = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, int)]
        if len(here):
            for i, given in enumerate(queries["terms"].combine_chunks()):
                terms, weights = (given.values.field(name).to_numpy() for name in ("term", "weight"))
                at = np.minimum(np.searchsorted(here, terms), len(here) - 1)
                held = here[at] == terms
                best, score = lists.best(at[held], weights[held], k)
                number.append(np.full(len(best), i))
                found.append(ids[best])
                scores.append(score)
        return pa.table({"item_id": queries["item_id"].take(pa.array(np.concatenate(number))),
                         "doc_id": pa.array(np.concatenate(found)), "score": pa.array(np.concatenate(scores))})

    return search


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents of every query.

    With N documents that have a term and L terms in them, a term held by df
    documents weighs w = floor(1000 ln((2N + 2) / (2df + 1))). A document of n
    terms has m = 10 + 90nN div L, and each distinct term of the query that it
    holds tf times adds w (10^9 tf div (1000 tf + 8m)). Equal scores rank by
    ``doc_id``, a whole number; documents with score 0 are left out.

    A null text has no terms. Documents without identifier count in N, L and df,
    but are never found. Rows with the same identifier are ranked one by one.
    Queries with the same identifier, null included, are one query with all
    their terms.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "search")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    asked = queries.select(F.col(item_id).alias("item_id"), F.explode(count_terms(F.col(item_text))["terms"]).alias("word"))
    asked = stored(asked.where(F.col("word") != WHOLE).distinct(), "queries")
    # Numbers from 1; 0 is the document itself.
    words = asked.select("word").distinct().withColumn("term", F.monotonically_increasing_id() + 1)
    words = stored(words.unionByName(spark.createDataFrame([(WHOLE, 0)], words.schema)), "words")
    counted = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                          count_terms(F.col(text)).alias("found"))
    postings = counted.select("doc_id", "row", F.inline(F.arrays_zip("found.terms", "found.counts")).alias("word", "count"))
    with arrow_rows(spark, 1000):
        postings = stored(postings.join(words, "word").drop("word"), "postings")

    frequency = postings.groupBy("term").agg(F.count("*").alias("df"), F.sum("count").alias("total"))
    corpus = frequency.where("term = 0").first()
    n_docs, n_terms = (corpus["df"], corpus["total"]) if corpus else (0, 1)
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weighted = words.join(frequency.where("term > 0"), "term").select("word", "term", weight.alias("weight"))
    items = asked.join(weighted, "word").groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))

    found = compare_blocks(items, postings.where("doc_id is not null"), _search_block(n_docs, n_terms, k),
                           f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long",
                           left_key="item_id", right_key="row", left_rows=QUERY_BLOCK, right_rows=POSTING_BLOCK)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
