"""Hard negatives: the rows of other labels that an anchor scores almost as high as its positives.

Scores are inner products of vectors in whole numbers. Anchors are gathered in
clusters of similar direction. For each cluster the candidates are sorted once
by the highest score that any direction of the cluster allows, and every member
walks this shared list until no later candidate can enter its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.blocks import compare_blocks
from churnlens.llm.frames import cut_lineage

ANCHOR_BLOCK = 16_384
CANDIDATE_BLOCK = 32_768
FIRST_STEP, LONGEST_STEP = 64, 4096
CLUSTER_ROUNDS = 5


def _matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Vectors of each column as the rows of a matrix; shorter ones end in zeros.

    Matrices are of the smallest type of float that holds every inner product exactly.
    """
    lengths = [c.combine_chunks().value_lengths().to_numpy(zero_copy_only=False) for c in columns]
    width = max((int(n.max()) for n in lengths if len(n)), default=0)
    found = []
    for column, n in zip(columns, lengths):
        matrix = np.zeros((len(n), width))
        matrix[np.arange(width) < n[:, None]] = column.combine_chunks().flatten().to_numpy()
        found.append(matrix)
    greatest = np.prod([np.linalg.norm(m, axis=1).max(initial=0) for m in found])
    if greatest >= 2**53:
        raise ValueError("vectors are too long for exact scores: inner products must stay below 2**53")
    return [m.astype(np.float32) for m in found] if greatest < 2**24 else found


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; a zero vector keeps a zero direction."""
    vectors = vectors.astype(float)
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths, lengths, 1)[:, None], lengths


def clusters(directions: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Members and unit centre of each cluster, by k-means over the directions."""
    k = max(1, int(np.sqrt(len(directions)) / 2))
    centres = directions[np.linspace(0, len(directions) - 1, k).astype(int)]
    for _ in range(CLUSTER_ROUNDS):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        centres = np.where(sums.any(axis=1)[:, None], _directions(sums)[0], centres)
    nearest = (directions @ centres.T).argmax(axis=1)
    for i in range(k):
        if (nearest == i).any():
            yield (nearest == i).nonzero()[0], centres[i]


def walk_shared_lists(anchors: np.ndarray, candidates: np.ndarray, take: Callable, needed: Callable) -> None:
    """Show every anchor its candidates, the most promising first, for as long as they can matter.

    ``take(anchors, candidates, scores)`` gets row numbers and their scores;
    ``needed(anchors)`` is the least score that could still change an anchor's
    result. A candidate at the angle b from the centre is at least b - a from
    any member, where a is the widest angle of a member; its length times the
    cosine of that bounds its score for a member of length one.
    """
    directions, lengths = _directions(anchors)
    towards, sizes = _directions(candidates)
    for members, centre in clusters(directions):
        member_angles = np.arccos(np.clip(directions[members] @ centre, -1, 1))
        widest = member_angles[lengths[members] > 0].max(initial=0)
        angles = np.arccos(np.clip(towards @ centre, -1, 1))
        bounds = sizes * (np.cos(np.maximum(angles - widest, 0)) + 1e-6)  # room for rounding
        order = np.argsort(-bounds, kind="stable")
        start, step = 0, FIRST_STEP
        while start < len(order) and len(members):
            part = order[start:start + step]
            take(members, part, anchors[members] @ candidates[part].T)
            start, step = start + step, min(2 * step, LONGEST_STEP)
            if start < len(order):
                members = members[lengths[members] * bounds[order[start]] >= needed(members)]


class Best:
    """The ``k`` best candidates of each asker so far: higher scores first, then smaller identifiers."""

    def __init__(self, askers: int, k: int):
        self.k = k
        self.asker, self.score, self.ident = np.zeros(0, int), np.zeros(0), np.zeros(0, int)
        self.least = np.full(askers, -np.inf)  # score and identifier to beat
        self.last = np.full(askers, np.iinfo(np.int64).max)

    def add(self, askers: np.ndarray, idents: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> None:
        """Offer ``idents`` to all ``askers``; ``scores`` and ``allowed`` have a row for each asker."""
        least = self.least[askers, None]
        better = allowed & (scores >= least)
        better &= (scores > least) | (idents < self.last[askers, None])
        row, column = better.nonzero()
        if not len(row):
            return
        asker = np.concatenate([self.asker, askers[row]])
        score = np.concatenate([self.score, scores[row, column]])
        ident = np.concatenate([self.ident, idents[column]])
        order = np.lexsort((ident, -score, asker))
        asker, score, ident = asker[order], score[order], ident[order]
        rank = np.arange(len(asker)) - np.searchsorted(asker, asker)
        kept = rank < self.k
        self.asker, self.score, self.ident = asker[kept], score[kept], ident[kept]
        full = rank == self.k - 1
        self.least[asker[full]], self.last[asker[full]] = score[full], ident[full]


def _labels(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the labels of both tables, equal where the labels are."""
    both = pa.chunked_array([*left["label"].chunks, *right["label"].chunks], left.schema.field("label").type)
    codes = both.combine_chunks().dictionary_encode().indices.to_numpy()
    return codes[:len(left)], codes[len(left):]


def _positives_in(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        best = Best(len(anchors), k)
        if len(anchors) and len(rows):
            a, b = _matrices(anchors["vector"], rows["vector"])
            mine, theirs = _labels(anchors, rows)
            own, ids = anchors["id"].to_numpy(), rows["id"].to_numpy()

            def take(who: np.ndarray, part: np.ndarray, scores: np.ndarray) -> None:
                allowed = (mine[who, None] == theirs[part]) & (own[who, None] != ids[part])
                best.add(who, ids[part], scores, allowed)

            walk_shared_lists(a, b, take, lambda who: best.least[who])
        return pa.table({"id": anchors["id"].take(pa.array(best.asker)), "positive_id": pa.array(best.ident),
                         "positive_score": pa.array(best.score).cast(pa.int64())})

    return find


def _negatives_in(k: int, least_percent: int, greatest_percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        given = anchors["positives"].combine_chunks()
        count = given.value_lengths().to_numpy(zero_copy_only=False)
        width = int(count.max(initial=0))
        pairs = given.flatten()
        best = Best(len(pairs), k)
        if len(pairs) and len(rows):
            a, b = _matrices(anchors["vector"], rows["vector"])
            mine, theirs = _labels(anchors, rows)
            ids = rows["id"].to_numpy()
            score = pairs.field("positive_score").to_numpy()
            low, high = -(-least_percent * score // 100), greatest_percent * score // 100
            first = np.cumsum(count) - count

            def take(who: np.ndarray, part: np.ndarray, scores: np.ndarray) -> None:
                other = mine[who, None] != theirs[part]
                for j in range(width):
                    some = count[who] > j
                    pair = first[who[some]] + j
                    within = (scores[some] >= low[pair, None]) & (scores[some] <= high[pair, None])
                    best.add(pair, ids[part], scores[some], other[some] & within)

            def needed(who: np.ndarray) -> np.ndarray:
                least = np.full(len(who), np.inf)
                for j in range(width):
                    some = count[who] > j
                    pair = first[who[some]] + j
                    least[some] = np.minimum(least[some], np.maximum(low[pair], best.least[pair]))
                return least

            walk_shared_lists(a, b, take, needed)
        anchor = np.repeat(np.arange(len(anchors)), count)[best.asker]
        chosen = pairs.take(pa.array(best.asker))
        return pa.table({"anchor_id": anchors["id"].take(pa.array(anchor)), "positive_id": chosen.field("positive_id"),
                         "negative_id": pa.array(best.ident), "positive_score": chosen.field("positive_score"),
                         "negative_score": pa.array(best.score).cast(pa.int64())})

    return find


def _ranked(rows: DataFrame, by: list[str], score: str, ident: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), ident)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, greatest_percent: int = 95, scale: int = 256, ident: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """The best ``negatives`` of each anchor for each of its best ``positives``.

    Components are scaled and rounded down. A positive is another row of the
    anchor's label; a negative has another label and ``least_percent`` to
    ``greatest_percent`` of the positive's score. Higher scores come first, then
    smaller identifiers, which are whole numbers.

    Rows without identifier, label or vector, or with a component that is null
    or not finite, take no part. Of rows with the same identifier, the one with
    the least label, then vector, does. Shorter vectors count as ending in
    zeros. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; an anchor without positive or
    negative has no row. Scores of 2**53 or more raise an error.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("int"))
    known = rows.where(F.col(ident).isNotNull() & F.col(label).isNotNull() & x.isNotNull() & finite)
    known = cut_lineage(known.groupBy(F.col(ident).cast("long").alias("id"))
                        .agg(F.min(F.struct(F.col(label).alias("label"), whole.alias("vector"),
                                            is_anchor.alias("is_anchor"))).alias("row")).select("id", "row.*"))
    anchors, rest = known.where("is_anchor").drop("is_anchor"), known.drop("is_anchor")
    sizes = {"left_key": "id", "right_key": "id", "left_rows": ANCHOR_BLOCK, "right_rows": CANDIDATE_BLOCK}

    found = compare_blocks(anchors, rest, _positives_in(positives), "id long, positive_id long, positive_score long", **sizes)
    listed = (_ranked(found, ["id"], "positive_score", "positive_id", positives).groupBy("id")
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    pairs = cut_lineage(anchors.join(listed, "id"))
    found = compare_blocks(pairs, rest, _negatives_in(negatives, least_percent, greatest_percent),
                           "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long", **sizes)
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
