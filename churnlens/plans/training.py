"""Training, tuning, storing, evaluating and applying the returning-customer
forest.

The model is an MLlib ``PipelineModel`` (``VectorAssembler`` over the 76
features, then a random forest). Class balance is restored on the
training rows only, before each fit, so validation and test rows stay
untouched. Hyper-parameters are chosen by mean class-1 F1 over repeated
stratified folds; each fit is itself distributed, and independent fits run
concurrently from a small thread pool.

Inputs are checkpointed into the session's checkpoint folder before the
many fits, so lineage stays short and a lost executor costs one stage, not
the whole feature pipeline.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from churnlens.operators import metrics as met
from churnlens.operators import sampling as samp
from churnlens.operators.customers import build_customer_features, customer_features, feature_matrix, training_table
from churnlens.operators.drift import distribution_shift
from churnlens.operators.profile import calendar_origin, profiles_as_of
from churnlens.plans.forest import TOP_LEVELS, fit_deep_forest
from churnlens.schema import DEFAULT_AS_OF, LABEL_COLUMN, model_feature_columns
from churnlens.session import reliable_checkpoint, stored_table
from churnlens.sources.holdout import read_holdout, write_holdout
from churnlens.sources.labels import clean_labels
from churnlens.sources.order_log import usable_orders

log = logging.getLogger(__name__)

# Deepest tree MLlib can grow; deeper requests are clamped to it.
MLLIB_MAX_DEPTH = 30
DEFAULT_MAX_DEPTHS = (50, 60, 70, 80)
DEFAULT_N_ESTIMATORS = (300, 400, 500)
CALENDAR_SCHEMA = "origin_month DATE, as_of DATE, train_customers BIGINT"
IMBALANCE_METHODS = ("oversampling", "undersampling")
# A forest's input has one partition per so many rows, and at least MIN_FIT_PARTITIONS.
ROWS_PER_FIT_PARTITION = 50_000
MIN_FIT_PARTITIONS = 8
# Labelled customers that one cross-validation fit learns from, at most.
TUNING_ROWS = 1_000
# Split histograms (MB) of one such fit; several run side by side.
TUNING_MEMORY_MB = 64


@dataclass(frozen=True)
class ForestParams:
    max_depth: int = 20
    n_estimators: int = 100
    max_bins: int = 32
    seed: int = 0
    memory_mb: int = 256

    @property
    def depth_used(self) -> int:
        return min(self.max_depth, MLLIB_MAX_DEPTH)


def _validate(imbalance: str, model_name: str | None = None, need_name: bool = False) -> None:
    if need_name and (model_name is None or not str(model_name).strip()):
        raise ValueError("a model name is required")
    if imbalance not in IMBALANCE_METHODS:
        raise ValueError(f"imbalance must be one of {IMBALANCE_METHODS}, got {imbalance!r}")


# --------------------------------------------------------------------------
# Fitting and applying


def forest_pipeline(params: ForestParams) -> Pipeline:
    if params.max_depth > MLLIB_MAX_DEPTH:
        log.warning("max_depth %d exceeds MLlib's limit; using %d", params.max_depth, MLLIB_MAX_DEPTH)
    assembler = VectorAssembler(inputCols=model_feature_columns(), outputCol="features")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", maxDepth=params.depth_used,
        numTrees=params.n_estimators, maxBins=params.max_bins, seed=params.seed,
        impurity="gini", featureSubsetStrategy="sqrt", maxMemoryInMB=params.memory_mb,
        # Deep trees: keep each row's node id instead of shipping every tree
        # to the executors at each level.
        cacheNodeIds=True)
    return Pipeline(stages=[assembler, forest])


def fit_forest(training_rows: DataFrame, params: ForestParams, partitions: int | None = None) -> PipelineModel:
    """Fit on rows holding ``customer_id``, the 76 features and the label.

    MLlib draws each row's bootstrap weights by partition and row order. The
    rows are therefore hash-partitioned and sorted by customer, and the number
    of partitions follows from the number of rows alone: the same input and
    seed give the same forest on any machine. The input is persisted, since the
    forest reads it several times. Trees deeper than MLlib grows well are finished
    by ``fit_deep_forest``; few rows, for which ``partitions`` is given, are left to MLlib.
    """
    labelled = training_rows.withColumn("label", F.col(LABEL_COLUMN).cast("double"))
    rows = 0 if partitions else labelled.count()
    parts = partitions or max(MIN_FIT_PARTITIONS, math.ceil(rows / ROWS_PER_FIT_PARTITION))
    data = (labelled.repartition(parts, "customer_id").sortWithinPartitions("customer_id")
            .persist(StorageLevel.MEMORY_AND_DISK))
    pipeline = forest_pipeline(params)
    try:
        if partitions or params.depth_used <= TOP_LEVELS:
            return pipeline.fit(data)
        assembler, forest = pipeline.getStages()
        return PipelineModel([assembler, fit_deep_forest(assembler.transform(data), forest, rows)])
    finally:
        data.unpersist()


def predict(model: PipelineModel, features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``customer_id``, ``keep`` columns, ``probability`` of class 1 and the
    0/1 ``prediction`` (1 when the probability exceeds 0.5)."""
    scored = model.transform(features)
    p1 = vector_to_array(F.col("probability"))[1]
    return scored.select("customer_id", *keep, p1.alias("probability"),
                         (p1 > 0.5).cast("int").alias("prediction"))


def fit_calibrated_forest(train: DataFrame, params: ForestParams, imbalance: str = "oversampling",
                          folds: int = 3) -> PipelineModel:
    """A balanced forest followed by a curve that turns its scores into true chances.

    Balancing the classes, and trees that know their own training rows, both
    distort the scores. The curve is the best one that never falls (isotonic
    regression), fitted to scores of training customers by forests that had not
    seen them, at their natural class sizes. It is a stage of the model, so it is stored with it.
    The forests are fitted side by side.
    """
    parts = samp.stratified_folds(train.select("customer_id", LABEL_COLUMN), folds, 1, params.seed)
    tagged = reliable_checkpoint(train.join(parts.select("customer_id", "fold"), "customer_id"))
    learned = [tagged.where(F.col("fold") != fold).drop("fold") for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=folds + 1) as pool:
        *models, forest = pool.map(lambda rows: fit_forest(balanced_training_rows(rows, imbalance, params.seed), params),
                                   [*learned, tagged.drop("fold")])
    unseen = reduce(DataFrame.union, [
        model.transform(tagged.where(F.col("fold") == fold)).select("probability", F.col(LABEL_COLUMN).cast("double").alias("label"))
        for fold, model in enumerate(models)])
    curve = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="label", predictionCol="calibrated")
    return PipelineModel([*forest.stages, curve.fit(reliable_checkpoint(unseen))])


def balanced_training_rows(train: DataFrame, imbalance: str, seed: int) -> DataFrame:
    """Resample the training customers to balanced classes (features follow
    the key through a join, so only keys and labels are resampled)."""
    keys = samp.resample(train.select("customer_id", LABEL_COLUMN), imbalance, seed)
    return keys.join(train.drop(LABEL_COLUMN), "customer_id")


# --------------------------------------------------------------------------
# Building the training data


def labelled_features(usable: DataFrame, labels: DataFrame, origin_month: dt.date | None,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Feature matrix of customers with one clean label: key, 76 features, label."""
    features = build_customer_features(usable, origin_month, as_of)
    return feature_matrix(training_table(features, clean_labels(labels)))


def split_features(matrix: DataFrame, train_size: float = 0.7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    split = samp.train_test_split(matrix.select("customer_id", LABEL_COLUMN), train_size, seed)
    tagged = matrix.join(split.select("customer_id", "split"), "customer_id")
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")
    return train, test


# --------------------------------------------------------------------------
# Grid search over repeated stratified folds


def _round_scores(fit_rows: DataFrame, valid: DataFrame, depth: int, tree_counts: list[int],
                  max_bins: int, seed: int) -> dict[tuple[int, int], float]:
    """Class-1 F1 on ``valid`` of forests of one depth and rising tree counts.

    Each forest extends the one before: only the missing trees are fitted, and
    a joint forest's probability is the mean of its parts weighted by trees.
    """
    scored, votes, counts = valid, F.lit(0.0), []
    actual = F.col(LABEL_COLUMN) == 1
    for trees, before in zip(tree_counts, [0, *tree_counts]):
        part = ForestParams(depth, trees - before, max_bins, seed + before, TUNING_MEMORY_MB)
        assembler, forest = fit_forest(fit_rows, part, partitions=1).stages
        if before == 0:
            scored = assembler.transform(scored)
        forest.setPredictionCol("").setRawPredictionCol("").setProbabilityCol(f"part_{trees}")
        scored = forest.transform(scored)
        votes = votes + vector_to_array(F.col(f"part_{trees}"))[1] * (trees - before)
        chosen = votes / trees > 0.5
        counts += [F.count_if(chosen & actual).alias(f"hits_{trees}"),
                   F.count_if(chosen != actual).alias(f"errors_{trees}")]
    found = scored.agg(*counts).first()
    f1 = {}
    for trees in tree_counts:
        hits, errors = found[f"hits_{trees}"], found[f"errors_{trees}"]
        f1[depth, trees] = 2 * hits / (2 * hits + errors) if hits else 0.0
    return f1


def _tuning_rows(train: DataFrame, imbalance: str, n_splits: int, n_repeats: int, fold_seed: int, seed: int,
                 tuning_rows: int) -> tuple[DataFrame, DataFrame]:
    """Rows that each round learns from, by ``repeat`` and ``fold``, and the training customers with their
    fold in every repeat (``folds``).

    Both are stored with their features, so that a round only picks its rows: the features of all
    customers are sent once, and not for every round.
    """
    keys = reliable_checkpoint(train.select("customer_id", LABEL_COLUMN))
    folds = reliable_checkpoint(samp.stratified_folds(keys, n_splits, n_repeats, fold_seed))
    drawn = samp.hash_rank(samp.round_training_rows(folds, n_splits), "customer_id", f"tuning:{seed}",
                           ("repeat", "fold")).where(F.col("_rank") <= tuning_rows).drop("_rank")
    chosen = samp.resample(reliable_checkpoint(drawn), imbalance, seed, by=("repeat", "fold"))
    by_repeat = folds.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("repeat", "fold"))).alias("folds"))
    validated = stored_table(train.join(by_repeat, "customer_id"), "tuning")
    features = validated.drop(LABEL_COLUMN, "folds")
    return reliable_checkpoint(F.broadcast(chosen).join(features, "customer_id")), validated


def grid_search(train: DataFrame, max_depths=DEFAULT_MAX_DEPTHS, n_estimators=DEFAULT_N_ESTIMATORS,
                imbalance: str = "oversampling", n_splits: int = 5, n_repeats: int = 3,
                fold_seed: int = 1, seed: int = 0, max_bins: int = 32,
                parallelism: int = 8, tuning_rows: int = TUNING_ROWS) -> DataFrame:
    """Mean and (population) deviation of class-1 F1 of every candidate over
    ``n_splits`` x ``n_repeats`` stratified rounds, ranked best first.

    Each round learns from at most ``tuning_rows`` customers of its training
    part, drawn by hash and then resampled to balanced classes; its validation
    fold is scored whole and never resampled. Candidates whose depth clamps to
    the same MLlib depth are the same model and fitted once. ``parallelism``
    rounds run at a time. Ties rank by grid order, depth first.
    """
    _validate(imbalance)
    grid = [(d, n) for d in max_depths for n in n_estimators]
    depths, tree_counts = sorted({min(d, MLLIB_MAX_DEPTH) for d in max_depths}), sorted(set(n_estimators))
    learned, validated = _tuning_rows(train, imbalance, n_splits, n_repeats, fold_seed, seed, tuning_rows)

    def run(task: tuple[int, int, int]) -> dict[tuple[int, int], float]:
        repeat, fold, depth = task
        fit_rows = learned.where((F.col("repeat") == repeat) & (F.col("fold") == fold)).drop("repeat", "fold")
        valid = validated.where(F.col("folds")[repeat] == fold).drop("folds")
        return _round_scores(fit_rows, valid, depth, tree_counts, max_bins, seed)

    tasks = [(r, f, d) for r in range(n_repeats) for f in range(n_splits) for d in depths]
    scores: dict[tuple[int, int], list[float]] = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for found in pool.map(run, tasks):
            for candidate, f1 in found.items():
                scores.setdefault(candidate, []).append(f1)
    out = []
    for i, (d, n) in enumerate(grid):
        s = scores[(min(d, MLLIB_MAX_DEPTH), n)]
        mean = sum(s) / len(s)
        std = math.sqrt(sum((x - mean) ** 2 for x in s) / len(s))
        out.append((i, d, n, min(d, MLLIB_MAX_DEPTH), mean, std))
    ranked = sorted(out, key=lambda t: (-t[4], t[0]))
    rank_of = {t[0]: k + 1 for k, t in enumerate(ranked)}
    data = [(d, n, used, mean, std, rank_of[i]) for i, d, n, used, mean, std in out]
    return train.sparkSession.createDataFrame(
        data, "max_depth INT, n_estimators INT, depth_used INT, mean_f1 DOUBLE, std_f1 DOUBLE, rank INT")


# --------------------------------------------------------------------------
# Storing models


def model_path(model_root: str, model_name: str) -> str:
    return f"{model_root.rstrip('/')}/{model_name}"


class SavedModel(NamedTuple):
    """A stored pipeline with the calendar that its features were built on."""

    model: PipelineModel
    origin_month: dt.date | None
    as_of: dt.date
    train_customers: int | None = None


def save_model(model: PipelineModel, model_root: str, model_name: str, origin_month: dt.date | None,
               as_of: dt.date = DEFAULT_AS_OF, train_customers: int | None = None) -> str:
    """Store the pipeline, the calendar's origin month, the as-of date and the number of customers it learned from."""
    _validate("oversampling", model_name, need_name=True)
    path = model_path(model_root, model_name)
    model.write().overwrite().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(origin_month, as_of, train_customers)], CALENDAR_SCHEMA).coalesce(1) \
        .write.mode("overwrite").json(f"{path}/calendar")
    return path


def load_model(spark: SparkSession, model_root: str, model_name: str) -> SavedModel:
    """The stored model; FileNotFoundError when there is none of that name.
    Any other fault, such as a damaged model or a denied read, is raised as it is."""
    path = model_path(model_root, model_name)
    try:
        calendar = spark.read.schema(CALENDAR_SCHEMA).json(f"{path}/calendar").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no saved model named '{model_name}' under {model_root}") from error
    return SavedModel(PipelineModel.load(f"{path}/pipeline"), calendar["origin_month"],
                      calendar["as_of"] or DEFAULT_AS_OF, calendar["train_customers"])


# --------------------------------------------------------------------------
# Entry points


def forest_predictions(orders: DataFrame, labels: DataFrame, params: ForestParams = ForestParams(),
                       imbalance: str = "oversampling") -> DataFrame:
    """Fit on the balanced training customers; score the test customers."""
    _validate(imbalance)
    usable = usable_orders(orders)
    matrix = reliable_checkpoint(labelled_features(usable, labels, calendar_origin(orders)))
    train, test = split_features(matrix)
    model = fit_forest(balanced_training_rows(train, imbalance, params.seed), params)
    return predict(model, test, keep=(LABEL_COLUMN,)).select(
        "customer_id", F.col(LABEL_COLUMN).cast("int"), "probability", "prediction")


def feature_importance(orders: DataFrame, labels: DataFrame, params: ForestParams = ForestParams(),
                       imbalance: str = "oversampling", top: int = 20) -> DataFrame:
    """The ``top`` features by mean impurity decrease (normalized to sum 1);
    ties go to the alphabetically smaller name."""
    usable = usable_orders(orders)
    matrix = reliable_checkpoint(labelled_features(usable, labels, calendar_origin(orders)))
    train, _ = split_features(matrix)
    model = fit_forest(balanced_training_rows(train, imbalance, params.seed), params)
    return importance_table(model, top)


def holdout_deciles(orders: DataFrame, labels: DataFrame, params: ForestParams = ForestParams(),
                    imbalance: str = "oversampling") -> DataFrame:
    """Predicted and actual returns of the test customers by tenth of the score."""
    scored = reliable_checkpoint(forest_predictions(orders, labels, params, imbalance))
    return met.score_groups(scored, 10)


def calibrated_scores(orders: DataFrame, labels: DataFrame, model_root: str, model_name: str = "random_forest",
                      params: ForestParams = ForestParams(), imbalance: str = "oversampling") -> DataFrame:
    """Train a forest with its calibration, store both as one model, and score every customer with it.

    ``split`` tells training and test customers; it is null for those without a clean label.
    """
    _validate(imbalance, model_name, need_name=True)
    origin = calendar_origin(orders)
    features = reliable_checkpoint(build_customer_features(usable_orders(orders), origin))
    population = training_table(features, clean_labels(labels))
    split = reliable_checkpoint(samp.train_test_split(population.select("customer_id", LABEL_COLUMN)))
    train = feature_matrix(population.join(split.where("split = 'train'").select("customer_id"), "customer_id"))
    save_model(fit_calibrated_forest(train, params, imbalance), model_root, model_name, origin)
    scored = load_model(features.sparkSession, model_root, model_name).model.transform(features)
    return scored.join(split.select("customer_id", "split"), "customer_id", "left").select(
        "customer_id", "split", vector_to_array("probability")[1].alias("score"), F.col("calibrated").alias("probability"))


# Half a year apart: each date is the end of the outcome of the one before it.
BACKTEST_DATES = (dt.date(2015, 8, 31), dt.date(2016, 2, 29), dt.date(2016, 8, 31), dt.date(2017, 2, 28))


def return_backtest(orders: DataFrame, cutoffs: tuple[dt.date, ...] = BACKTEST_DATES,
                    params: ForestParams = ForestParams(), imbalance: str = "oversampling") -> DataFrame:
    """Train on the customers known at one date and predict those known at the next.

    A customer returned when a successful order follows the date, up to the
    next one. The last date only ends the outcome of the one before it. One row
    per round, with the class-1 F1.
    """
    _validate(imbalance)
    cutoffs = tuple(sorted(set(cutoffs)))
    if len(cutoffs) < 3:
        raise ValueError("a backtest needs three dates or more: to train, to test, and to end the outcome")
    usable = usable_orders(orders)
    features = customer_features(profiles_as_of(usable, calendar_origin(orders), list(cutoffs[:-1])), by=("as_of",))
    since = F.lit(None).cast("date")
    for start, end in zip(cutoffs, cutoffs[1:]):
        since = F.when((F.col("order_date") > F.lit(start)) & (F.col("order_date") <= F.lit(end)), F.lit(start)).otherwise(since)
    returned = (usable.where(F.col("is_failed") == 0).select("customer_id", since.alias("as_of")).dropna().distinct()
                .withColumn(LABEL_COLUMN, F.lit(1)))
    labelled = features.join(returned, ["as_of", "customer_id"], "left").na.fill(0, [LABEL_COLUMN])
    rows = reliable_checkpoint(labelled.select("as_of", "customer_id", *model_feature_columns(), LABEL_COLUMN))

    def tested(train_date: dt.date, test_date: dt.date) -> tuple:
        train, test = (rows.where(F.col("as_of") == F.lit(d)).drop("as_of") for d in (train_date, test_date))
        if len(samp.class_counts(train)) < 2:
            raise ValueError(f"customers of both classes are needed to train as of {train_date}")
        model = fit_forest(balanced_training_rows(train, imbalance, params.seed), params)
        found = met.binary_f1(predict(model, test, keep=(LABEL_COLUMN,)), label=LABEL_COLUMN).first()
        return (train_date, test_date, train.count(), test.count(), found["tp"] + found["fn"],
                found["tp"], found["fp"], found["fn"], found["f1"])

    with ThreadPoolExecutor(max_workers=2) as pool:
        results = list(pool.map(tested, cutoffs, cutoffs[1:-1]))
    return rows.sparkSession.createDataFrame(
        results, "train_cutoff DATE, test_cutoff DATE, train_customers LONG, test_customers LONG, test_returning LONG, "
                 "tp LONG, fp LONG, fn LONG, f1 DOUBLE")


def feature_drift(orders: DataFrame, trained: dt.date, scored: dt.date) -> DataFrame:
    """How far each model feature has moved between two dates, the furthest first."""
    profiles = profiles_as_of(usable_orders(orders), calendar_origin(orders), [trained, scored])
    features = customer_features(profiles, by=("as_of",))
    return distribution_shift(features, model_feature_columns(), F.col("as_of") == F.lit(trained), F.col("as_of") == F.lit(scored))


def saved_model_importance(spark: SparkSession, model_root: str, model_name: str = "random_forest",
                           top: int = 20) -> DataFrame:
    """The ``top`` features of a stored model; nothing is fitted."""
    return importance_table(load_model(spark, model_root, model_name).model, top)


def importance_table(model: PipelineModel, top: int = 20) -> DataFrame:
    values = model.stages[1].featureImportances.toArray().tolist()
    pairs = sorted(zip(model_feature_columns(), values), key=lambda p: (-p[1], p[0]))[:top]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(pairs)],
                                 "rank INT, feature STRING, importance DOUBLE")


def model_save_load(orders: DataFrame, labels: DataFrame, model_root: str, model_name: str = "random_forest",
                    params: ForestParams = ForestParams(), imbalance: str = "oversampling") -> DataFrame:
    """Fit, save by name, load back and score the test customers with both."""
    usable = usable_orders(orders)
    origin = calendar_origin(orders)
    matrix = reliable_checkpoint(labelled_features(usable, labels, origin))
    train, test = split_features(matrix)
    model = fit_forest(balanced_training_rows(train, imbalance, params.seed), params)
    save_model(model, model_root, model_name, origin)
    loaded = load_model(test.sparkSession, model_root, model_name).model
    before = predict(model, test).select("customer_id", F.col("prediction").alias("prediction_before"),
                                         F.col("probability").alias("probability_before"))
    after = predict(loaded, test).select("customer_id", F.col("prediction").alias("prediction_after"),
                                         F.col("probability").alias("probability_after"))
    return before.join(after, "customer_id").select(
        "customer_id", "prediction_before", "prediction_after", "probability_before", "probability_after")


def train_and_evaluate(orders: DataFrame, labels: DataFrame, model_root: str, holdout_root: str,
                       model_name: str | None, imbalance: str = "oversampling",
                       max_depths=DEFAULT_MAX_DEPTHS, n_estimators=DEFAULT_N_ESTIMATORS,
                       n_splits: int = 5, n_repeats: int = 3, seed: int = 0,
                       parallelism: int = 8, tuning_rows: int = TUNING_ROWS,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The training job: features as of a date and clean labels, a 70/30 split,
    the hold-out written keyed by customer, a grid search, a refit of the best
    candidate on all training customers, the model saved under its name with
    its calendar, and the hold-out report. A grid of one candidate leaves
    nothing to search, so it is fitted at once."""
    _validate(imbalance, model_name, need_name=True)
    usable = usable_orders(orders)
    origin = calendar_origin(orders)
    matrix = reliable_checkpoint(labelled_features(usable, labels, origin, as_of))
    train, test = split_features(matrix)
    write_holdout(test, holdout_root)
    if len(max_depths) == len(n_estimators) == 1:
        params = ForestParams(max_depths[0], n_estimators[0], seed=seed)
    else:
        scores = grid_search(train, max_depths, n_estimators, imbalance, n_splits, n_repeats,
                             seed=seed, parallelism=parallelism, tuning_rows=tuning_rows)
        best = scores.where(F.col("rank") == 1).first()
        params = ForestParams(best["depth_used"], best["n_estimators"], seed=seed)
    model = fit_forest(balanced_training_rows(train, imbalance, seed), params)
    save_model(model, model_root, model_name, origin, as_of)
    report = met.classification_report(predict(model, test, keep=(LABEL_COLUMN,)), label=LABEL_COLUMN)
    log.info("hold-out report of %s: %s", model_name, report.collect())
    return report


def evaluate(spark: SparkSession, model_root: str, holdout_root: str,
             model_name: str = "random_forest") -> DataFrame:
    """Load a saved model by name, score the stored hold-out (features and
    labels joined on customer_id) and report."""
    model = load_model(spark, model_root, model_name).model
    holdout = read_holdout(spark, holdout_root)
    return met.classification_report(predict(model, holdout, keep=(LABEL_COLUMN,)), label=LABEL_COLUMN)


def batch_scoring(spark: SparkSession, orders: DataFrame, model_root: str, model_name: str,
                  output_path: str | None = None, as_of: dt.date | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every customer with a usable order using a saved model. Months
    are numbered from the origin stored with the model, so features mean
    the same as in training; recency counts up to ``as_of``, by default the
    date that the model was trained for. Features named in ``keep`` are returned
    too. The scores are written to ``output_path`` when given and returned."""
    saved = load_model(spark, model_root, model_name)
    features = build_customer_features(usable_orders(orders), saved.origin_month, as_of or saved.as_of)
    scores = predict(saved.model, features, keep)
    if output_path:
        scores.write.mode("overwrite").parquet(output_path)
        scores = spark.read.parquet(output_path)
    return scores


def newly_at_risk(spark: SparkSession, orders: DataFrame, model_root: str, model_name: str, previous: dt.date,
                  as_of: dt.date, output_path: str | None = None) -> DataFrame:
    """Customers whose chance of returning fell to half or below since the ``previous`` date.

    A saved model scores every customer as of both dates, each time from the
    orders up to that date; one pass over the orders serves both. The previous
    chance is null for customers without an order by then, who are never newly
    at risk. The scores are written to ``output_path`` when given and returned.
    """
    saved = load_model(spark, model_root, model_name)
    profiles = profiles_as_of(usable_orders(orders), saved.origin_month, [previous, as_of])
    counts = {"number_of_success_order": "success_orders", "number_of_failed_order": "failed_orders"}
    scored = predict(saved.model, customer_features(profiles, by=("as_of",)), keep=("as_of", *counts))

    def at(date: dt.date, column: str) -> Column:
        return F.max(F.when(F.col("as_of") == F.lit(date), F.col(column)))

    risks = scored.groupBy("customer_id").agg(
        *[at(as_of, c).alias(name) for c, name in counts.items()],
        at(previous, "probability").alias("previous_probability"), at(as_of, "probability").alias("probability"))
    fell = (F.col("previous_probability") > 0.5) & (F.col("probability") <= 0.5)
    risks = risks.withColumn("newly_at_risk", F.coalesce(fell, F.lit(False)))
    if output_path:
        risks.write.mode("overwrite").parquet(output_path)
        risks = spark.read.parquet(output_path)
    return risks


def retrain_and_promote(spark: SparkSession, orders: DataFrame, labels: DataFrame, model_root: str, model_name: str,
                        params: ForestParams = ForestParams(), imbalance: str = "oversampling") -> DataFrame:
    """Train a candidate on the latest orders; it takes the stored model's name only if it predicts better.

    Both models predict the same test customers from all orders, each with its
    own numbering of months, and are compared by class-1 F1. Until the candidate
    has won, the stored model stays as it is. One row for each model.
    """
    stored = load_model(spark, model_root, model_name)
    usable, origin = usable_orders(orders), calendar_origin(orders)
    matrix = reliable_checkpoint(labelled_features(usable, labels, origin, stored.as_of))
    train, test = split_features(matrix)
    candidate = fit_forest(balanced_training_rows(train, imbalance, params.seed), params)
    same_months = stored.origin_month == origin
    seen_by_stored = test if same_months else split_features(
        reliable_checkpoint(labelled_features(usable, labels, stored.origin_month, stored.as_of)))[1]
    found = {name: met.binary_f1(predict(model, rows, keep=(LABEL_COLUMN,)), label=LABEL_COLUMN).first()
             for name, model, rows in (("stored", stored.model, seen_by_stored), ("candidate", candidate, test))}
    learned, tested = train.count(), test.count()
    better = found["candidate"]["f1"] > found["stored"]["f1"]
    if better:
        save_model(candidate, model_root, model_name, origin, stored.as_of, learned)
    rows = [(name, stored.train_customers if name == "stored" else learned, tested, r["tp"], r["fp"], r["fn"], r["f1"],
             better == (name == "candidate")) for name, r in found.items()]
    return spark.createDataFrame(rows, "model STRING, train_customers LONG, test_customers LONG, tp LONG, fp LONG, "
                                       "fn LONG, f1 DOUBLE, in_use BOOLEAN")


def churn_risk_by_city(spark: SparkSession, orders: DataFrame, model_root: str, model_name: str) -> DataFrame:
    """Mean chance of returning by the city and the platform that most of a customer's successful orders name.

    The smallest id wins a tie; customers without such an order or id form groups of their own.
    """
    scores = batch_scoring(spark, orders, model_root, model_name)
    success = usable_orders(orders).where(F.col("is_failed") == 0)
    homes = success.groupBy("customer_id").agg(*[F.mode(c, True).alias(c) for c in ("city_id", "platform_id")])
    return (scores.join(homes, "customer_id", "left").groupBy("city_id", "platform_id")
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("probability").alias("return_probability"))
            .withColumn("churn_risk", 1 - F.col("return_probability")))
