"""Profiles as of past dates, backtest, score groups, calibration and drift, on the smallest tables with small forests."""

from __future__ import annotations

import datetime as dt
import os
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators.customers import label_join
from churnlens.operators.drift import distribution_shift
from churnlens.operators.profile import calendar_origin, profiles_as_of, status_profile
from churnlens.operators.quality import label_coverage
from churnlens.plans import training as tr
from churnlens.schema import DEFAULT_AS_OF, LABEL_COLUMN
from churnlens.sources.labels import clean_labels, load_labels
from churnlens.sources.order_log import load_orders, usable_orders
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small(spark):
    tables = os.path.join(data_root(), "sf0.001")
    return load_orders(spark, tables), load_labels(spark, tables)


def test_profiles_as_of_equal_a_cut_history(spark, small):
    usable, origin = usable_orders(small[0]), calendar_origin(small[0])
    dates = [dt.date(2016, 2, 29), DEFAULT_AS_OF]
    every = profiles_as_of(usable, origin, dates).cache()
    for date in dates:
        alone = status_profile(usable.where(F.col("order_date") <= F.lit(date)), origin, date)
        assert_same(every.where(F.col("as_of") == F.lit(date)).drop("as_of"), alone.toPandas(), rtol=1e-7, atol=1e-4)


def test_backtest_counts_populations_and_returns(spark, small):
    orders = usable_orders(small[0]).where("order_date is not null").select("customer_id", "order_date", "is_failed").toPandas()
    found = tr.return_backtest(small[0], params=tr.ForestParams(4, 8)).collect()
    days = tr.BACKTEST_DATES
    assert [(r["train_cutoff"], r["test_cutoff"]) for r in found] == [(days[0], days[1]), (days[1], days[2])]
    for row, end in zip(found, days[2:]):
        known = {at: set(orders.customer_id[orders.order_date <= at]) for at in (row["train_cutoff"], row["test_cutoff"])}
        later = orders[(orders.is_failed == 0) & (orders.order_date > row["test_cutoff"]) & (orders.order_date <= end)]
        assert (row["train_customers"], row["test_customers"]) == tuple(map(len, known.values()))
        assert row["test_returning"] == len(known[row["test_cutoff"]] & set(later.customer_id)) == row["tp"] + row["fn"]
        assert row["f1"] == pytest.approx(2 * row["tp"] / (2 * row["tp"] + row["fp"] + row["fn"]))
    with pytest.raises(ValueError, match="three dates"):
        tr.return_backtest(small[0], cutoffs=days[:2])


def test_calibrated_scores_forecast_returns(spark, scratch, small):
    orders, labels = small
    rows = tr.calibrated_scores(orders, labels, scratch, "calibrated", tr.ForestParams(6, 20)).toPandas()
    truth = label_join(usable_orders(orders), clean_labels(labels)).toPandas()
    rows = rows.merge(truth, on="customer_id")
    assert len(rows) == len(truth) and rows.split.isna().equals(rows[LABEL_COLUMN].isna())
    assert (rows.split == "train").sum() == int(0.7 * rows.split.notna().sum())
    ordered = rows.sort_values("score").probability.to_numpy()
    assert ordered[0] >= 0 and ordered[-1] <= 1 and (np.diff(ordered) >= -1e-12).all()
    test = rows[rows.split == "test"].sort_values(["probability", "customer_id"])
    for part in np.array_split(np.arange(len(test)), 5):
        group = test.iloc[part]
        assert abs(group.probability.mean() - group[LABEL_COLUMN].mean()) <= 0.03 + 2.5 / np.sqrt(len(group))
    assert tr.saved_model_importance(spark, scratch, "calibrated").count() == 20


def test_moved_columns_rank_first(spark):
    rows = spark.range(4000).select((F.col("id") % 2 == 0).alias("old"), F.pmod(F.hash("id"), F.lit(1000)).alias("x"))
    rows = rows.select("old", F.col("x").alias("still"), F.when(F.col("old"), F.col("x")).otherwise(F.col("x") + 500).alias("half"),
                       F.when(F.col("old"), F.col("x")).otherwise(F.col("x") + 5000).alias("gone"),
                       F.when(F.col("old"), F.col("x")).alias("absent"), F.lit(0).alias("constant"))
    found = distribution_shift(rows, ["still", "half", "gone", "absent", "constant"], F.col("old"), ~F.col("old")).collect()
    assert [r["feature"] for r in found] == ["gone", "half", "still", "constant", "absent"]
    assert [r["distance"] for r in found[:4]] == pytest.approx([1, 0.5, 0, 0], abs=0.05) and found[4]["distance"] is None


def test_scoring_keeps_recency_as_of_the_date(spark, scratch, small):
    orders, labels = small
    tr.model_save_load(orders, labels, scratch, "m", tr.ForestParams(3, 4)).count()
    scores = tr.batch_scoring(spark, orders, scratch, "m", as_of=dt.date(2017, 3, 31), keep=("days_since_last_success_order",))
    last = usable_orders(orders).where("is_failed = 0").groupBy("customer_id").agg(F.max("order_date").alias("last"))
    wrong = F.coalesce(F.datediff(F.lit(dt.date(2017, 3, 31)), "last"), F.lit(999999999)) != F.col("days_since_last_success_order")
    assert scores.join(last, "customer_id", "left").where(wrong).count() == 0
    cities = tr.churn_risk_by_city(spark, orders, scratch, "m").agg(F.sum("customers")).first()[0]
    assert cities == scores.count()


def test_newly_at_risk_and_promotion(spark, scratch, small):
    orders, labels = small
    params = tr.ForestParams(4, 8)
    origin = calendar_origin(orders)
    earlier = tr.labelled_features(usable_orders(orders).where("order_date < '2015-09-01'"), labels, origin)
    tr.save_model(tr.fit_forest(tr.balanced_training_rows(earlier, "oversampling", 0), params), scratch, "m", origin,
                  train_customers=earlier.count())
    before, now = dt.date(2017, 1, 31), dt.date(2017, 2, 28)
    risks = tr.newly_at_risk(spark, orders, scratch, "m", before, now, f"{scratch}/risks").toPandas().set_index("customer_id")
    dated = usable_orders(orders).where(F.col("order_date") <= F.lit(now)).toPandas()
    assert set(risks.index) == set(dated.customer_id)
    assert risks.success_orders.sum() == (dated.is_failed == 0).sum() and risks.failed_orders.sum() == (dated.is_failed == 1).sum()
    assert set(risks.index[risks.previous_probability.isna()]) == set(dated.customer_id) - set(dated.customer_id[dated.order_date <= before])
    assert risks.newly_at_risk.equals((risks.previous_probability > 0.5) & (risks.probability <= 0.5))

    found = {r["model"]: r for r in tr.retrain_and_promote(spark, orders, labels, scratch, "m", params).collect()}
    winner = "candidate" if found["candidate"]["f1"] > found["stored"]["f1"] else "stored"
    assert [name for name, r in found.items() if r["in_use"]] == [winner]
    assert tr.load_model(spark, scratch, "m").train_customers == found[winner]["train_customers"]
    assert found["stored"]["train_customers"] == earlier.count()


def test_conflicts_beside_other_labels(spark):
    """A customer with 0, 1 and the invalid label 2 conflicts; one with 0 and 2 does not."""
    labels = spark.createDataFrame([("a", 0), ("a", 1), ("a", 2), ("b", 0), ("b", 2)], f"customer_id string, {LABEL_COLUMN} int")
    found = {r["category"]: r["n"] for r in label_coverage(labels.select("customer_id"), labels).collect()}
    assert found["conflicting_label"] == 1 and found["labelled"] == 2


class Together(Exception):
    """Raised once so many forests are being fitted at a time."""


def expect_together(monkeypatch, forests: int) -> None:
    waiting = threading.Barrier(forests, timeout=60)

    def fit(*args):
        waiting.wait()
        raise Together

    monkeypatch.setattr(tr, "fit_forest", fit)


def test_forests_of_a_calibration_are_fitted_side_by_side(scratch, small, monkeypatch):
    expect_together(monkeypatch, 4)
    with pytest.raises(Together):
        tr.calibrated_scores(*small, scratch, "together", tr.ForestParams(2, 2))


def test_rounds_of_a_backtest_are_fitted_side_by_side(small, monkeypatch):
    expect_together(monkeypatch, 2)
    with pytest.raises(Together):
        tr.return_backtest(small[0], params=tr.ForestParams(2, 2))
