"""Near-duplicate documents by SimHash and vantage-point trees.

A fingerprint has 64 bits, each set by the majority of the hashes of a text's
word shingles. Two texts are linked if few bits differ.

Distances between unrelated fingerprints are all close to 32, so a tree over
whole fingerprints prunes little. If the bits are cut into blocks, fingerprints
within ``max_bits`` are within ``max_bits // blocks`` in at least one block, and
the distance within a block obeys the triangle inequality as well. Hence one
vantage-point tree per block: a node splits by the distance to its vantage
point, and a fingerprint enters every branch that the triangle bound leaves
open. Any linked pair meets in a leaf of some tree, where all distances are
computed. The trees grow from a bounded sample, which only sets how even the
leaves are, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from churnlens.llm.components import connect
from churnlens.llm.frames import cut_lineage

SHINGLES_AT_ONCE = 1 << 16
BLOCKS = 3
LEAF_SIZE = 1000
MAX_LEAVES = 1 << 16
SAMPLE_PER_LEAF = 16
ALL_BITS = 2**64 - 1


def fingerprint_text(text: str, words: int, seed: int = 42) -> int:
    """SimHash of the shingles of ``words`` words; 0 without words.

    A text with fewer words is one shingle. Latin capitals count as small letters.
    """
    parts = text.encode().lower().split()  # only ASCII changes
    if not parts:
        return 0
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    n = max(1, len(parts) - words + 1)
    begin, end = starts[:n].tolist(), (starts[min(words, len(parts)):] - 1).tolist()
    votes = np.zeros(64, np.int64)
    for low in range(0, n, SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], seed) for a, b in
                           zip(begin[low:low + SHINGLES_AT_ONCE], end[low:low + SHINGLES_AT_ONCE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, words: int) -> Column:
    """Fingerprints of a text column as longs; a null text has no words."""
    @F.arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_text(t or "", words) for t in texts.to_pylist()), pa.int64())

    return fingerprints(text)


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def choose_split(points: np.ndarray, radius: int, rng: np.random.Generator) -> tuple[int, int] | None:
    """Vantage point and limit that leave the fewest pairs, or none if no split saves any."""
    best, found = 0.9 * len(points) ** 2, None
    for vantage in rng.choice(points, 8):
        counts = np.cumsum(np.bincount(distance(points, vantage), minlength=66 + radius))
        limits = np.arange(65)
        inner, outer = counts[limits + radius], len(points) - counts[limits]
        costs = inner.astype(float) ** 2 + outer.astype(float) ** 2
        limit = int(costs.argmin())
        if costs[limit] < best:
            best, found = costs[limit], (int(vantage), limit)
    return found


class VantageTree:
    """Vantage-point tree over the bits in ``mask``, kept as arrays by node."""

    def __init__(self, sample: np.ndarray, mask: int, radius: int, leaf_sample: int):
        self.mask, self.radius = np.uint64(mask), radius
        rng = np.random.default_rng(42)
        vantage, limit, inner, outer = [0], [-1], [0], [0]
        todo = [(0, sample & self.mask)]
        while todo:
            node, points = todo.pop()
            split = choose_split(points, radius, rng) if len(points) > leaf_sample else None
            if split is None:
                continue
            vantage[node], limit[node] = split
            inner[node], outer[node] = len(vantage), len(vantage) + 1
            for column in (vantage, inner, outer):
                column += [0, 0]
            limit += [-1, -1]
            far = distance(points, np.uint64(split[0]))
            todo += [(inner[node], points[far <= split[1] + radius]), (outer[node], points[far > split[1]])]
        self.vantage, self.limit = np.array(vantage, np.uint64), np.array(limit)
        self.inner, self.outer = np.array(inner), np.array(outer)

    def leaves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaf and index for every leaf that a point must enter.

        Points beyond the limit, but within the radius of it, enter both
        branches; so two points within the radius always share a branch.
        """
        masked = points & self.mask
        node, index = np.zeros(len(points), np.int64), np.arange(len(points))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(node):
            leaf = self.limit[node] < 0
            done.append((node[leaf], index[leaf]))
            node, index = node[~leaf], index[~leaf]
            far, limit = distance(masked[index], self.vantage[node]), self.limit[node]
            near, beyond = far <= limit + self.radius, far > limit
            node = np.concatenate([self.inner[node[near]], self.outer[node[beyond]]])
            index = np.concatenate([index[near], index[beyond]])
        return tuple(np.concatenate(part) for part in zip(*done)) if done else (node, index)


def split_crowd(points: np.ndarray, mask: int, radius: int) -> list[np.ndarray]:
    """Parts of a crowded leaf; points within ``radius`` over the bits in ``mask`` share one."""
    if len(points) <= 4 * LEAF_SIZE:
        return [points]
    leaf, index = VantageTree(points, mask, radius, LEAF_SIZE).leaves(points)
    order = np.argsort(leaf, kind="stable")
    return [points[part] for part in np.split(index[order], np.flatnonzero(np.diff(leaf[order])) + 1)]


def link_points(points: np.ndarray, max_bits: int, mask: int = ALL_BITS, radius: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the distinct ``points`` of one leaf: point and the first of its group.

    All links between points within ``max_bits`` that are within ``radius`` over
    the bits in ``mask`` too are found. The tree that all tasks share has a bounded number of
    leaves, so with more fingerprints each leaf holds more: a crowded one grows
    its own tree further over the same block of bits, then over all bits.
    """
    found = [_link_all(part, max_bits)
             for crowd in split_crowd(points, mask, max_bits if radius is None else radius)
             for part in split_crowd(crowd, ALL_BITS, max_bits)]
    return tuple(np.concatenate(side) for side in zip(*found))


def _link_all(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    rows = max(1, (1 << 22) // max(1, len(points)))
    close = [np.count_nonzero(distance(points[i:i + rows, None], points) <= max_bits, axis=1) > 1
             for i in range(0, len(points), rows)]
    left = points[np.concatenate(close)] if close else points
    nodes, roots = [], []
    while len(left):
        root, edge, left = left[0], left[:1], left[1:]
        while len(edge) and len(left):
            near = np.zeros(len(left), bool)
            step = max(1, (1 << 22) // len(left))
            for i in range(0, len(edge), step):
                near |= (distance(edge[i:i + step, None], left) <= max_bits).any(axis=0)
            edge, left = left[near], left[~near]
            nodes.append(edge)
            roots.append(np.full(len(edge), root))
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *nodes]), np.concatenate([none, *roots])


def _bit_blocks(blocks: int) -> list[int]:
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def link_fingerprints(prints: DataFrame, max_bits: int, blocks: int = BLOCKS) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints in the one column of ``prints``."""
    spark = prints.sparkSession
    name = prints.columns[0]
    count = prints.count()
    leaves = min(MAX_LEAVES, max(1, 2 * count // LEAF_SIZE))
    wanted = SAMPLE_PER_LEAF * leaves
    sample = prints.orderBy(F.xxhash64(name)).limit(wanted) if count > wanted else prints
    points = np.array([row[0] for row in sample.collect()], np.int64).view(np.uint64)
    masks, radius = _bit_blocks(blocks), max_bits // blocks
    trees = spark.sparkContext.broadcast([VantageTree(points, mask, radius, SAMPLE_PER_LEAF) for mask in masks])

    def enter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            for number, tree in enumerate(trees.value):
                leaf, index = tree.leaves(own.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(leaf * blocks + number), pa.array(own[index])],
                                                 names=["leaf", "print"])

    def link(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        mask = masks[key[0].as_py() % blocks]
        nodes, roots = link_points(table["print"].to_numpy().view(np.uint64), max_bits, mask, radius)
        return pa.table({"a": nodes.view(np.int64), "b": roots.view(np.int64)})

    return prints.mapInArrow(enter, "leaf long, print long").groupBy("leaf").applyInArrow(link, "a long, b long")


def group_documents(docs: DataFrame, words: int, max_bits: int, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``text_hash``, ``print``, ``root`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the least identifier reachable over links, the row's own
    included; it is null only where no row of the group has an identifier. Rows
    of a group share ``root``, a fingerprint; where identifiers repeat, two groups
    may share a ``component_id``.
    Equal fingerprints are linked, so texts without words form one group.
    """
    rows = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                                   fingerprint(text, words).alias("print")))
    distinct = cut_lineage(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    stars = connect(link_fingerprints(distinct.select("print"), max_bits))
    rooted = (distinct.join(stars.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(least, "root").select("print", "root", "component_id"), "print")


def keep_one_per_group(docs: DataFrame, words: int, max_bits: int, text: str = "text",
                       doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay when each group of near duplicates keeps one.

    It is the row with the least identifier, and among repeated identifiers the
    one with the least hash of its text.
    """
    groups = group_documents(docs, words, max_bits, text, doc_id)
    kept = (groups.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))).alias("k"))
            .select("k.__id", "k.__hash"))
    hashed = docs.withColumn("__text_hash", F.xxhash64(text))
    same = (F.col("__text_hash") == F.col("__hash")) & F.col(doc_id).eqNullSafe(F.col("__id"))
    return hashed.join(kept, same, "left_semi").dropDuplicates([doc_id, "__text_hash"]).select(*docs.columns)
