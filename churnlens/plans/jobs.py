"""The library's jobs, one function per report or table.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the Parquet
tables ``order_log``, ``returning_labels`` and ``order_export_lines``. A job
returns a lazy DataFrame; nothing is collected except small scalars such as
the calendar origin month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import approx
from churnlens.operators import customers as cust
from churnlens.operators import forecast
from churnlens.operators import lifecycle as life
from churnlens.operators import metrics as met
from churnlens.operators import orders as ords
from churnlens.operators import profile as prof
from churnlens.operators import quality as qual
from churnlens.operators import reports as rep
from churnlens.operators import sampling as samp
from churnlens.operators import segments as seg
from churnlens.plans import training as tr
from churnlens.schema import DEFAULT_AS_OF, LABEL_COLUMN
from churnlens.session import scratch_dir, stored_table
from churnlens.operators.upsert import ProfileTable
from churnlens.sources import export_csv
from churnlens.sources.holdout import read_holdout, write_holdout
from churnlens.sources.labels import clean_labels, label_quarantine, load_labels
from churnlens.sources.order_log import conform_orders, load_orders, usable_orders
from churnlens.sources.tables import read_table


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_orders(load_orders(spark, tables_dir))


def _origin(spark: SparkSession, tables_dir: str) -> dt.date | None:
    return prof.calendar_origin(load_orders(spark, tables_dir))


# ---------------------------------------------------------------- ingestion

def order_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order log bound by name into its fixed schema, NaN money as NULL."""
    return conform_orders(read_table(spark, tables_dir, "order_log"))


def label_ingest(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Validate the labels: the clean table (one label per customer) and the
    quarantine of customers with conflicting or invalid values are written
    under ``output_root``; the clean table is returned."""
    root = output_root or scratch_dir(spark, "labels")
    labels = load_labels(spark, tables_dir)
    label_quarantine(labels).write.mode("overwrite").parquet(f"{root}/quarantine")
    clean_labels(labels).write.mode("overwrite").parquet(f"{root}/clean")
    return spark.read.parquet(f"{root}/clean")


# ---------------------------------------------------------------- per order

def status_filter(spark: SparkSession, tables_dir: str, status: int = 0) -> DataFrame:
    return ords.status_filter(load_orders(spark, tables_dir, nan_as_null=False), status)


def order_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ords.order_flags(usable_orders(load_orders(spark, tables_dir, nan_as_null=False)))


def daypart_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ords.daypart_flags(_usable(spark, tables_dir), wrap_supper=False)


def daypart_flags_wrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ords.daypart_flags(_usable(spark, tables_dir), wrap_supper=True)


def order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ords.order_dates(_usable(spark, tables_dir))


def month_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.month_calendar(load_orders(spark, tables_dir))


def month_indexed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ords.month_indexed_orders(usable_orders(load_orders(spark, tables_dir, nan_as_null=False)),
                                     _origin(spark, tables_dir))


def order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ords.order_gaps(_usable(spark, tables_dir))


def landing_order_gaps(spark: SparkSession, tables_dir: str, order_by: str = "loaded_at") -> DataFrame:
    """Days between consecutive orders of a customer in the order they landed."""
    return ords.gaps_in_row_order(_usable(spark, tables_dir), order_by)


# ---------------------------------------------------------------- per profile

def order_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.order_frequency(_usable(spark, tables_dir))


def timestamp_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.timestamp_stats(_usable(spark, tables_dir))


def hour_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.hour_stats(_usable(spark, tables_dir))


def mean_order_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.mean_order_gap(_usable(spark, tables_dir))


def flag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.flag_totals(_usable(spark, tables_dir))


def money_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.money_stats(_usable(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.distinct_counts(_usable(spark, tables_dir))


def favourites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.favourites(_usable(spark, tables_dir))


def recency_span(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return cust.recency_span(_usable(spark, tables_dir), as_of)


def status_customer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.status_customer_counts(_usable(spark, tables_dir))


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.monthly_activity(_usable(spark, tables_dir), _origin(spark, tables_dir))


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.monthly_series(monthly_activity(spark, tables_dir))


def monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.monthly_trends(monthly_activity(spark, tables_dir), "halved")


def monthly_trends_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.monthly_trends(monthly_activity(spark, tables_dir), "flat")


def _profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.status_profile(_usable(spark, tables_dir), _origin(spark, tables_dir))


def success_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.status_block(_profile(spark, tables_dir), 0)


def failed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.status_block(_profile(spark, tables_dir), 1)


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.customer_features(_profile(spark, tables_dir))


def label_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.label_join(_usable(spark, tables_dir), clean_labels(load_labels(spark, tables_dir)))


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.training_table(customer_features(spark, tables_dir), clean_labels(load_labels(spark, tables_dir)))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.feature_matrix(training_table(spark, tables_dir))


# ---------------------------------------------------------------- reports

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_labels(load_labels(spark, tables_dir))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.monthly_cohort_retention(_usable(spark, tables_dir))


def monthly_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.monthly_order_summary(_usable(spark, tables_dir))


def failure_rate_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.failure_rate_by_platform(_usable(spark, tables_dir))


def city_daypart_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.city_daypart_mix(_usable(spark, tables_dir))


def restaurant_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.restaurant_loyalty(_usable(spark, tables_dir))


def promo_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.promo_return_rate(_usable(spark, tables_dir), _clean(spark, tables_dir))


def return_rate_by_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.return_rate_by_order_count(_usable(spark, tables_dir), _clean(spark, tables_dir))


def recency_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.recency_return_rate(_usable(spark, tables_dir), _clean(spark, tables_dir))


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_customers_by_spend(_usable(spark, tables_dir), 100)


def recovery_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.recovery_after_failure(_usable(spark, tables_dir))


def inter_order_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.inter_order_gap_histogram(_usable(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.hour_of_day_profile(_usable(spark, tables_dir))


def monthly_customer_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return life.monthly_customer_flow(_usable(spark, tables_dir))


def reorder_survival(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return life.reorder_survival(_usable(spark, tables_dir), as_of)


def expected_orders(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    """Orders that each customer will place in the ``days`` after ``as_of``."""
    return forecast.expected_orders(_usable(spark, tables_dir), as_of, days)


def label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return life.label_drift(_usable(spark, tables_dir), _clean(spark, tables_dir))


# ---------------------------------------------------------------- data quality

def order_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.order_column_profile(read_table(spark, tables_dir, "order_log"))


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def order_log_quarantine(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write (and return) the rows no feature can use, with the reason."""
    path = output_path or f"{scratch_dir(spark, 'order-quarantine')}/quarantine"
    return _written(spark, qual.order_log_quarantine(load_orders(spark, tables_dir, nan_as_null=False)), path)


def order_dedup(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write (and return) the order log with exact repeats collapsed."""
    path = output_path or f"{scratch_dir(spark, 'order-dedup')}/orders"
    return _written(spark, qual.order_dedup(load_orders(spark, tables_dir, nan_as_null=False)), path)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.late_arrivals(load_orders(spark, tables_dir, nan_as_null=False))


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.label_coverage(_usable(spark, tables_dir), load_labels(spark, tables_dir))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.label_balance(rep.labelled_population(_usable(spark, tables_dir), _clean(spark, tables_dir)))


# ---------------------------------------------------------------- sampling

def _population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.labelled_population(_usable(spark, tables_dir), _clean(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str, train_size: float = 0.7,
                     seed: int = 42) -> DataFrame:
    return samp.train_test_split(_population(spark, tables_dir), train_size, seed)


def oversample(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return samp.oversample_copies(_population(spark, tables_dir), seed) \
        .select("customer_id", LABEL_COLUMN, "copies")


def undersample(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return samp.undersample(_population(spark, tables_dir), seed).select("customer_id", LABEL_COLUMN)


def stratified_folds(spark: SparkSession, tables_dir: str, n_splits: int = 5, n_repeats: int = 3,
                     seed: int = 1) -> DataFrame:
    return samp.stratified_folds(_population(spark, tables_dir), n_splits, n_repeats, seed)


def balanced_fold_counts(spark: SparkSession, tables_dir: str, imbalance: str = "oversampling") -> DataFrame:
    folds = stratified_folds(spark, tables_dir)
    return samp.balanced_fold_counts(folds, imbalance)


# ---------------------------------------------------------------- metrics

def _rule_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    usable = _usable(spark, tables_dir)
    return met.recency_rule_prediction(usable, rep.labelled_population(usable, _clean(spark, tables_dir)))


def binary_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.binary_f1(_rule_scored(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.classification_report(_rule_scored(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.confusion_matrix(_rule_scored(spark, tables_dir))


# ---------------------------------------------------------------- model

def forest_predictions(spark: SparkSession, tables_dir: str, max_depth: int = 20, n_estimators: int = 100,
                       imbalance: str = "oversampling", seed: int = 0) -> DataFrame:
    """Balanced forest fitted on the training customers, applied to the test
    customers."""
    return tr.forest_predictions(load_orders(spark, tables_dir), load_labels(spark, tables_dir),
                                 tr.ForestParams(max_depth, n_estimators, seed=seed), imbalance)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most important model features of the default forest."""
    return tr.feature_importance(load_orders(spark, tables_dir), load_labels(spark, tables_dir))


def holdout_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and actual returns of the test customers by tenth of the default forest's score."""
    return tr.holdout_deciles(load_orders(spark, tables_dir), load_labels(spark, tables_dir))


def calibrated_scores(spark: SparkSession, tables_dir: str, model_root: str | None = None,
                      model_name: str = "random_forest") -> DataFrame:
    """True chance of returning of every customer; the model is stored with its calibration."""
    return tr.calibrated_scores(load_orders(spark, tables_dir), load_labels(spark, tables_dir),
                                model_root or scratch_dir(spark, "models"), model_name)


def return_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well forests trained at past dates foresee who returns by the next date."""
    return tr.return_backtest(load_orders(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str, trained: dt.date = dt.date(2016, 8, 31),
                  scored: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How far each model feature has moved between a training and a scoring date."""
    return tr.feature_drift(load_orders(spark, tables_dir), trained, scored)


def model_save_load(spark: SparkSession, tables_dir: str, model_root: str | None = None,
                    model_name: str = "random_forest") -> DataFrame:
    """Predictions of a fitted forest before saving and after reloading it."""
    root = model_root or scratch_dir(spark, "models")
    return tr.model_save_load(load_orders(spark, tables_dir), load_labels(spark, tables_dir), root, model_name)


def grid_search_scores(spark: SparkSession, tables_dir: str, max_depths=tr.DEFAULT_MAX_DEPTHS,
                       n_estimators=tr.DEFAULT_N_ESTIMATORS, imbalance: str = "oversampling",
                       parallelism: int = 8) -> DataFrame:
    """Cross-validated class-1 F1 of every grid candidate on the training
    customers (5 stratified folds x 3 repeats), ranked."""
    orders, labels = load_orders(spark, tables_dir), load_labels(spark, tables_dir)
    matrix = tr.labelled_features(usable_orders(orders), labels, prof.calendar_origin(orders))
    train, _ = tr.split_features(tr.reliable_checkpoint(matrix))
    return tr.grid_search(train, max_depths, n_estimators, imbalance, parallelism=parallelism)


def train_and_evaluate(spark: SparkSession, tables_dir: str, model_name: str = "random_forest",
                       imbalance: str = "oversampling", max_depths=tr.DEFAULT_MAX_DEPTHS,
                       n_estimators=tr.DEFAULT_N_ESTIMATORS, model_root: str | None = None,
                       holdout_root: str | None = None, parallelism: int = 8) -> DataFrame:
    """The training entry point; returns the hold-out report of the saved model."""
    tr._validate(imbalance, model_name, need_name=True)
    run = scratch_dir(spark, "training")
    return tr.train_and_evaluate(load_orders(spark, tables_dir), load_labels(spark, tables_dir),
                                 model_root or f"{run}/models", holdout_root or f"{run}/holdout",
                                 model_name, imbalance, max_depths, n_estimators,
                                 parallelism=parallelism)


def holdout_roundtrip(spark: SparkSession, tables_dir: str, holdout_root: str | None = None) -> DataFrame:
    """Write the test customers' features and labels as headed CSV folders
    keyed by customer, and read them back joined on the key."""
    orders, labels = load_orders(spark, tables_dir), load_labels(spark, tables_dir)
    matrix = tr.labelled_features(usable_orders(orders), labels, prof.calendar_origin(orders))
    _, test = tr.split_features(stored_table(matrix, "features"))
    root = holdout_root or scratch_dir(spark, "holdout")
    write_holdout(test, root)
    return read_holdout(spark, root)


# ---------------------------------------------------------------- CSV exports

def _export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_export_lines")


def order_csv_ingest(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Parse every export file by its header into typed orders; the typed
    table and the quarantine of malformed lines are written under
    ``output_root`` and the typed table is returned."""
    root = output_root or scratch_dir(spark, "csv-ingest")
    parsed = export_csv.parse_export_lines(_export_lines(spark, tables_dir))
    parsed = tr.reliable_checkpoint(parsed)
    export_csv.export_quarantine(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    export_csv.export_orders(parsed).write.mode("overwrite").parquet(f"{root}/orders")
    return spark.read.parquet(f"{root}/orders")


def unified_orders(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write (and return) one table of the distinct orders of the log and the
    exports; malformed export lines go to a quarantine beside it."""
    root = output_root or scratch_dir(spark, "unified-orders")
    exported = order_csv_ingest(spark, tables_dir, root)
    return _written(spark, export_csv.unify_orders(load_orders(spark, tables_dir), exported), f"{root}/unified")


def export_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_csv.export_file_summary(_export_lines(spark, tables_dir))


def profile_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Start the per-customer status totals from the order log, then merge
    the export files into them one file per merge, in file-name order."""
    table = ProfileTable(spark, table_root or scratch_dir(spark, "profile-table"))
    table.initialise(load_orders(spark, tables_dir))
    lines = _export_lines(spark, tables_dir)
    names = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    # Parsed once, before any line is left out, into a folder for each file: a merge reads its own and no other.
    folder = F.xxhash64("file_name")
    by_file = scratch_dir(spark, "parsed-exports")
    (export_csv.parse_export_lines(lines).withColumn("folder", folder).repartition("folder")
     .write.partitionBy("folder").parquet(by_file))
    parsed = spark.read.parquet(by_file)
    for name in names:
        one = parsed.where((F.col("folder") == F.xxhash64(F.lit(name))) & (F.col("file_name") == name))
        table.merge_file(name, export_csv.export_orders(one))
    return table.read()


# ---------------------------------------------------------------- approximate

def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(_usable(spark, tables_dir))


def approx_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_spend_quantiles(_usable(spark, tables_dir))


def approx_restaurant_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_restaurant_reach(_usable(spark, tables_dir))


def approx_heavy_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_restaurants(_usable(spark, tables_dir))


def approx_distinct_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_restaurants(_usable(spark, tables_dir))


# ---------------------------------------------------------------- segments

def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency / frequency / spend quintile scores per customer."""
    return seg.customer_segments(_usable(spark, tables_dir))


def segment_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate of labelled customers per RFM segment."""
    return seg.segment_return_rates(customer_segments(spark, tables_dir), _clean(spark, tables_dir))
