"""Model storage, argument checks and the hold-out round trip, on the
smallest tables with small forests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnlens.operators.profile import calendar_origin
from churnlens.plans import training as tr
from churnlens.sources.labels import load_labels
from churnlens.sources.order_log import load_orders, usable_orders
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small(spark):
    tables = os.path.join(data_root(), "sf0.001")
    return load_orders(spark, tables), load_labels(spark, tables)


def _usable(orders):
    return usable_orders(orders), calendar_origin(orders)


def _matrix(orders, labels):
    usable, origin = _usable(orders)
    return tr.labelled_features(usable, labels, origin)


def test_reload_predicts_identically(spark, scratch, small):
    orders, labels = small
    out = tr.model_save_load(orders, labels, scratch, "m", tr.ForestParams(5, 10)).collect()
    assert out and all(r["prediction_before"] == r["prediction_after"] for r in out)
    assert all(r["probability_before"] == r["probability_after"] for r in out)


def test_absent_model_fails_clearly(spark, scratch):
    with pytest.raises(FileNotFoundError, match="nothing_here"):
        tr.load_model(spark, scratch, "nothing_here")


def test_bad_arguments_fail_before_work(spark, scratch, small):
    orders, labels = small
    with pytest.raises(ValueError, match="model name"):
        tr.train_and_evaluate(orders, labels, scratch, scratch, None)
    with pytest.raises(ValueError, match="imbalance"):
        tr.train_and_evaluate(orders, labels, scratch, scratch, "m", imbalance="smote")


def test_importances_are_normalized(spark, small):
    orders, labels = small
    top = tr.feature_importance(orders, labels, tr.ForestParams(5, 10)).collect()
    assert len(top) == 20 and [r["rank"] for r in top] == list(range(1, 21))
    assert all(a["importance"] >= b["importance"] for a, b in zip(top, top[1:]))


def test_small_grid_ranks_candidates(spark, small):
    orders, labels = small
    matrix = tr.labelled_features(usable_orders(orders), labels, calendar_origin(orders))
    train, _ = tr.split_features(matrix)
    scores = tr.grid_search(train, (3, 40), (5,), n_splits=2, n_repeats=1, parallelism=2).collect()
    by_depth = {r["max_depth"]: r for r in scores}
    assert by_depth[40]["depth_used"] == 30 and sorted(r["rank"] for r in scores) == [1, 2]


def test_tuning_rounds_pick_stored_rows(spark, small):
    """No round sends the features of all customers again, and every customer is validated once in each repeat."""
    orders, labels = small
    train, _ = tr.split_features(tr.labelled_features(usable_orders(orders), labels, calendar_origin(orders)))
    learned, validated = tr._tuning_rows(train, "undersampling", 3, 2, 1, 0, 50)
    for rows in (learned.where("repeat = 1 and fold = 2"), validated.where("folds[1] = 2")):
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
        assert set(train.columns) <= set(rows.columns)
    in_training = learned.join(validated.select("customer_id", "folds"), "customer_id")
    assert in_training.where("folds[repeat] = fold").isEmpty()
    assert validated.count() == train.count() and validated.where("size(folds) <> 2").isEmpty()


def test_forest_learns_a_planted_label(spark, small):
    """The label is a rule of two features (enough orders and recent), so a
    forest that learns at all must predict held-out customers well."""
    orders, labels = small
    from churnlens.operators.customers import build_customer_features
    features = build_customer_features(usable_orders(orders), calendar_origin(orders))
    planted = features.select(
        "customer_id",
        ((F.col("number_of_success_order") >= 3) & (F.col("days_since_last_success_order") <= 365))
        .cast("int").alias("is_returning_customer"))
    scored = tr.forest_predictions(orders, planted, tr.ForestParams(8, 30)).toPandas()
    accuracy = (scored.prediction == scored.is_returning_customer).mean()
    assert len(scored) > 200 and accuracy > 0.9


def test_rerun_gives_identical_predictions(spark, small):
    orders, labels = small
    first = tr.forest_predictions(orders, labels, tr.ForestParams(6, 12, seed=7)).collect()
    again = tr.forest_predictions(orders.repartition(5), labels, tr.ForestParams(6, 12, seed=7)).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_forest_does_not_depend_on_the_input_layout_or_cores(spark, small):
    orders, labels = small
    matrix = tr.reliable_checkpoint(_matrix(orders, labels))
    first = tr.fit_forest(matrix, tr.ForestParams(4, 5, seed=3))
    again = tr.fit_forest(matrix.repartition(3), tr.ForestParams(4, 5, seed=3))
    assert first.stages[-1].toDebugString.split("\n")[1:] == again.stages[-1].toDebugString.split("\n")[1:]


def test_training_stores_a_model_for_evaluation_importance_and_later_scoring(spark, scratch, small):
    orders, labels = small
    models, holdout = f"{scratch}/models", f"{scratch}/holdout"
    trained = tr.train_and_evaluate(orders, labels, models, holdout, "m", max_depths=(3,), n_estimators=(4, 6),
                                    n_splits=2, n_repeats=1, as_of=dt.date(2017, 1, 31)).collect()
    assert sorted(tr.evaluate(spark, models, holdout, "m").collect()) == sorted(trained)
    assert tr.load_model(spark, models, "m").as_of == dt.date(2017, 1, 31)
    assert tr.saved_model_importance(spark, models, "m").count() == 20
    scores = tr.batch_scoring(spark, orders, models, "m").collect()
    assert sorted(scores) == sorted(tr.batch_scoring(spark, orders, models, "m", as_of=dt.date(2017, 1, 31)).collect())
    assert len(scores) == usable_orders(orders).select("customer_id").distinct().count()


def test_a_later_date_moves_recency_only(small):
    orders, labels = small
    usable, origin = _usable(orders)
    recency = [tr.labelled_features(usable, labels, origin, as_of).agg(
        F.min("days_since_last_success_order"), F.sum("number_of_success_order")).first()
        for as_of in (dt.date(2017, 2, 28), dt.date(2017, 3, 10))]
    assert recency[1][0] - recency[0][0] == 10 and recency[0][1] == recency[1][1]


def test_damaged_model_is_not_reported_as_absent(spark, scratch):
    spark.createDataFrame([(None, None, None)], tr.CALENDAR_SCHEMA).write.json(f"{scratch}/broken/calendar")
    with pytest.raises(Exception) as error:
        tr.load_model(spark, scratch, "broken")
    assert not isinstance(error.value, FileNotFoundError)
