"""Laws of the split, the folds and the resamplers, and their independence
from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnlens.operators import sampling as samp


def _population(spark, n=90, positives=25):
    rows = [(f"c{i:04d}", 1 if i < positives else 0) for i in range(n)]
    return spark.createDataFrame(rows, "customer_id STRING, is_returning_customer INT")


def test_split_has_exact_size_and_ignores_partitioning(spark):
    pop = _population(spark)
    a = samp.train_test_split(pop, 0.7, 42)
    b = samp.train_test_split(pop.repartition(7), 0.7, 42)
    assert a.where("split = 'train'").count() == math.floor(0.7 * 90) == 62
    assert sorted(a.collect()) == sorted(b.collect())


def test_folds_are_balanced(spark):
    pop = _population(spark, 103, 31)
    folds = samp.stratified_folds(pop, 5, 3, 1)
    assert folds.count() == 3 * 103
    per_class = folds.groupBy("repeat", "is_returning_customer", "fold").count().collect()
    for (r, c) in {(x["repeat"], x["is_returning_customer"]) for x in per_class}:
        sizes = [x["count"] for x in per_class if x["repeat"] == r and x["is_returning_customer"] == c]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    totals = folds.groupBy("repeat", "fold").count().collect()
    for r in range(3):
        sizes = [x["count"] for x in totals if x["repeat"] == r]
        assert max(sizes) - min(sizes) <= 1
    again = samp.stratified_folds(pop.repartition(5), 5, 3, 1)
    assert sorted(folds.collect()) == sorted(again.collect())
    repeats = folds.groupBy("customer_id").agg(F.collect_list("fold").alias("f")).collect()
    assert any(len(set(r["f"])) > 1 for r in repeats)


def test_oversample_reaches_largest_class(spark):
    pop = _population(spark)
    copies = samp.oversample_copies(pop, seed=3)
    sums = {r[0]: r[1] for r in copies.groupBy("is_returning_customer").agg(F.sum("copies")).collect()}
    assert sums == {0: 65, 1: 65}
    assert copies.where("copies < 1").count() == 0
    assert copies.where("is_returning_customer = 0 AND copies <> 1").count() == 0
    assert sorted(copies.collect()) == sorted(samp.oversample_copies(pop.repartition(3), seed=3).collect())


def test_undersample_keeps_smallest_class(spark):
    kept = samp.undersample(_population(spark), seed=3)
    counts = {r[0]: r[1] for r in kept.groupBy("is_returning_customer").count().collect()}
    assert counts == {0: 25, 1: 25}
    assert kept.select("customer_id").distinct().count() == 50


def test_round_training_never_holds_its_validation_fold(spark):
    folds = samp.stratified_folds(_population(spark), 5, 2, 1)
    train = samp.resample(samp.round_training_rows(folds), "oversampling", 0, by=("repeat", "fold"))
    clash = train.alias("t").join(folds.alias("v"), ["customer_id", "repeat", "fold"])
    assert clash.count() == 0
    counts = samp.balanced_fold_counts(folds, "oversampling").collect()
    for r in counts:
        same_round = [x for x in counts if x["repeat"] == r["repeat"] and x["fold"] == r["fold"]]
        assert len({x["train_rows"] for x in same_round}) == 1


def test_segment_scores_follow_the_measures(spark, sf0001):
    from churnlens.plans import jobs
    seg = jobs.customer_segments(spark, sf0001).toPandas()
    assert seg.customer_id.is_unique and seg.r_score.between(1, 5).all()
    for measure, score in (("frequency", "f_score"), ("monetary", "m_score")):
        ordered = seg.sort_values(measure)
        assert ordered[score].is_monotonic_increasing
    dated = seg[seg.recency_days.notna()].sort_values("recency_days")
    assert dated.r_score.is_monotonic_decreasing
    counts = seg.m_score.value_counts()
    assert counts.max() <= 2.5 * counts.min()


def test_bucketed_rank_equals_plain_rank(spark, monkeypatch):
    pop = _population(spark, 500, 120)
    plain = {r["customer_id"]: r["_rank"] for r in samp.hash_rank(pop, "customer_id", "s", ("is_returning_customer",)).collect()}
    monkeypatch.setattr(samp, "ROWS_PER_BUCKET", 16)
    bucketed = {r["customer_id"]: r["_rank"] for r in samp.hash_rank(pop, "customer_id", "s", ("is_returning_customer",)).collect()}
    assert plain == bucketed
