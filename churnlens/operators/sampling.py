"""Repeatable, exact-size sampling: train/test split, stratified folds and
class rebalancing.

``rand()`` and ``sampleBy`` depend on partitioning and give only approximate
sizes, so every draw here ranks rows by a 64-bit hash of (salt, group, key).
A global rank needs no single-task sort: rows are spread over hash buckets,
the per-bucket counts (a table bounded by groups x buckets) give each bucket
its offset, and ``row_number`` runs within one bucket only. Only class and
bucket counts reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.schema import LABEL_COLUMN

# Largest number of hash buckets per group (2**16), which bounds the offset
# table that is broadcast to (groups x 65536) rows.
MAX_BUCKET_BITS = 16
# Rows one bucket should hold at most before more buckets are used.
ROWS_PER_BUCKET = 1 << 20


def _bucket_bits(total_rows: int) -> int:
    if total_rows <= ROWS_PER_BUCKET:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(total_rows / ROWS_PER_BUCKET)))


def row_hash(salt: str, key: str, by: tuple[str, ...] = ()) -> Column:
    return F.xxhash64(F.lit(salt), *[F.col(b) for b in by], F.col(key))


def hash_rank(df: DataFrame, key: str, salt: str, by: tuple[str, ...] = (),
              total_rows: int | None = None) -> DataFrame:
    """Add ``_rank``: 1, 2, ... within each ``by`` group in the order of
    (hash(salt, group, key), key), identical whatever the partitioning."""
    if total_rows is None:
        total_rows = df.count()
    bits = _bucket_bits(total_rows)
    h = row_hash(salt, key, by)
    # Flipping the sign bit makes signed order of _h the unsigned order of h,
    # the order in which the buckets (top bits of h) follow each other.
    keyed = df.withColumn("_h", h.bitwiseXOR(F.lit(-(1 << 63))))
    if bits == 0:
        # One bucket of at most ROWS_PER_BUCKET rows: rank it directly.
        within = Window.partitionBy(*by).orderBy("_h", key)
        return keyed.withColumn("_rank", F.row_number().over(within).cast("long")).drop("_h")
    keyed = keyed.withColumn("_bucket", F.shiftrightunsigned(h, 64 - bits))
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*by, "_bucket").orderBy("_h", key)
    return (keyed.join(F.broadcast(offsets), [*by, "_bucket"])
            .withColumn("_rank", F.col("_offset") + F.row_number().over(within))
            .drop("_offset", "_bucket", "_h"))


def class_counts(df: DataFrame, label: str = LABEL_COLUMN, by: tuple[str, ...] = ()) -> dict:
    """``{(group..., class): rows}``, collected (one row per group and class)."""
    rows = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n")).collect()
    return {tuple(r[c] for c in (*by, label)): r["n"] for r in rows}


def train_test_split(population: DataFrame, train_size: float = 0.7, seed: int = 42,
                     key: str = "customer_id") -> DataFrame:
    """Add ``split``: exactly floor(train_size * n) rows 'train', the rest
    'test'; shuffled by seed, not stratified. Rows are ranked by their hash
    (within hash buckets, see ``hash_rank``) and the first floor(train_size *
    n) ranks train.
    """
    if not 0.0 < train_size < 1.0:
        raise ValueError("train_size must lie strictly between 0 and 1")
    n = population.count()
    n_train = int(math.floor(train_size * n))
    ranked = hash_rank(population, key, f"split:{seed}", (), n)
    return ranked.withColumn("split", F.when(F.col("_rank") <= n_train, "train").otherwise("test")) \
                 .drop("_rank")


def _check_imbalance(method: str) -> str:
    if method not in ("oversampling", "undersampling"):
        raise ValueError("imbalance must be 'oversampling' or 'undersampling'")
    return method


def oversample_copies(df: DataFrame, seed: int = 0, label: str = LABEL_COLUMN,
                      key: str = "customer_id", by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``copies``: how often each row appears once every class of its
    group is redrawn, with replacement, up to the group's largest class.

    Every row keeps one copy. The extra draws of a class with ``m`` rows and
    deficit ``d`` are ``d`` hashed positions in ``1..m``; they come from one
    ``spark.range`` over all deficits, so their number grows with the data
    without any per-group loop or generator.
    """
    counts = class_counts(df, label, by)
    largest: dict[tuple, int] = {}
    for k, n in counts.items():
        largest[k[:-1]] = max(largest.get(k[:-1], 0), n)
    deficits = [(k, n, largest[k[:-1]] - n) for k, n in sorted(counts.items(), key=str)
                if largest[k[:-1]] > n]
    ranked = hash_rank(df, key, f"resample:{seed}", (*by, label), sum(counts.values()))
    if not deficits:
        return ranked.withColumn("copies", F.lit(1).cast("long")).drop("_rank")
    total = sum(d for _, _, d in deficits)
    draw = F.col("id")
    pair_id, pair_size, pair_start = F.lit(None), F.lit(None), F.lit(None)
    start = 0
    group_cols: list[Column] = [F.lit(None)] * (len(by) + 1)
    for i, (k, n, d) in enumerate(deficits):
        inside = (draw >= start) & (draw < start + d)
        pair_id = F.when(inside, F.lit(i)).otherwise(pair_id)
        pair_size = F.when(inside, F.lit(n)).otherwise(pair_size)
        pair_start = F.when(inside, F.lit(start)).otherwise(pair_start)
        group_cols = [F.when(inside, F.lit(v)).otherwise(c) for v, c in zip(k, group_cols)]
        start += d
    draws = df.sparkSession.range(total).select(
        *[c.alias(name) for c, name in zip(group_cols, (*by, label))],
        (F.pmod(F.xxhash64(F.lit(f"draw:{seed}"), pair_id, draw - pair_start), pair_size) + 1)
        .alias("_rank"))
    typed = [F.col(c).cast(df.schema[c].dataType).alias(c) for c in (*by, label)]
    extra = draws.select(*typed, "_rank").groupBy(*by, label, "_rank").agg(F.count(F.lit(1)).alias("_extra"))
    return (ranked.join(extra, [*by, label, "_rank"], "left")
            .withColumn("copies", (1 + F.coalesce(F.col("_extra"), F.lit(0))).cast("long"))
            .drop("_rank", "_extra"))


def undersample(df: DataFrame, seed: int = 0, label: str = LABEL_COLUMN, key: str = "customer_id",
                by: tuple[str, ...] = ()) -> DataFrame:
    """Keep, in every class of a group, as many rows as its smallest class,
    drawn without replacement."""
    counts = class_counts(df, label, by)
    smallest: dict[tuple, int] = {}
    for k, n in counts.items():
        smallest[k[:-1]] = min(smallest.get(k[:-1], n), n)
    ranked = hash_rank(df, key, f"resample:{seed}", (*by, label), sum(counts.values()))
    limit = F.lit(None).cast("long")
    for g, n in smallest.items():
        match = F.lit(True)
        for c, v in zip(by, g):
            match = match & (F.col(c) == F.lit(v))
        limit = F.when(match, F.lit(n)).otherwise(limit)
    return ranked.where(F.col("_rank") <= limit).drop("_rank")


def resample(df: DataFrame, imbalance: str = "oversampling", seed: int = 0,
             label: str = LABEL_COLUMN, key: str = "customer_id",
             by: tuple[str, ...] = ()) -> DataFrame:
    """Balanced training rows: oversampled rows are repeated ``copies``
    times (each copy is a separate row, as a fit should see them)."""
    if _check_imbalance(imbalance) == "undersampling":
        return undersample(df, seed, label, key, by)
    withcopies = oversample_copies(df, seed, label, key, by)
    return withcopies.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))) \
                     .drop("_copy", "copies")


def stratified_folds(population: DataFrame, n_splits: int = 5, n_repeats: int = 3, seed: int = 1,
                     label: str = LABEL_COLUMN, key: str = "customer_id") -> DataFrame:
    """``(key, label, repeat, fold)``: per repeat, an independent shuffle in
    which each class is dealt round-robin over the folds.

    A class's rows start where the lower classes ended, so both the per-class
    and the total fold sizes differ by at most one.
    """
    if n_splits < 2 or n_repeats < 1:
        raise ValueError("need n_splits >= 2 and n_repeats >= 1")
    counts = class_counts(population, label)
    offsets, running = {}, 0
    for (cls,), n in sorted(counts.items()):
        offsets[cls] = running
        running += n
    offset = F.lit(0).cast("long")
    for cls, off in offsets.items():
        offset = F.when(F.col(label) == F.lit(cls), F.lit(off)).otherwise(offset)
    repeated = population.select(key, label, F.explode(F.sequence(F.lit(0), F.lit(n_repeats - 1))).alias("repeat"))
    ranked = hash_rank(repeated, key, f"folds:{seed}", ("repeat", label), running * n_repeats)
    return ranked.select(key, label, F.col("repeat").cast("int"),
                         F.pmod(offset + F.col("_rank") - 1, F.lit(n_splits)).cast("int").alias("fold"))


def round_training_rows(folds: DataFrame, n_splits: int = 5) -> DataFrame:
    """Training rows of every cross-validation round: a customer in fold f of
    repeat r trains in each round (r, g) with g != f. Column ``fold`` names
    the round's validation fold."""
    others = F.filter(F.sequence(F.lit(0), F.lit(n_splits - 1)), lambda g: g != F.col("fold"))
    return folds.select(*[c for c in folds.columns if c != "fold"], F.explode(others).alias("fold"))


def balanced_fold_counts(folds: DataFrame, imbalance: str = "oversampling", n_splits: int = 5,
                         seed: int = 0, label: str = LABEL_COLUMN) -> DataFrame:
    """Per round and class: training rows after resampling the round's
    training part, and the untouched validation rows."""
    _check_imbalance(imbalance)
    training = resample(round_training_rows(folds, n_splits), imbalance, seed, label,
                        by=("repeat", "fold"))
    train_counts = training.groupBy("repeat", "fold", label).agg(F.count(F.lit(1)).alias("train_rows"))
    validation = folds.groupBy("repeat", "fold", label).agg(F.count(F.lit(1)).alias("validation_rows"))
    return (validation.join(train_counts, ["repeat", "fold", label], "full")
            .select(F.col("repeat").cast("int"), F.col("fold").cast("int"), F.col(label).cast("int"),
                    F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
                    F.coalesce("validation_rows", F.lit(0)).cast("long").alias("validation_rows")))
