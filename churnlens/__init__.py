"""churnlens: customer-retention analytics on Spark.

The library turns a food-delivery order log into per-customer behavioural
features (frequency, recency, spend, time-of-day habits, favourites and monthly
trends, for successful and failed orders separately), cleans the returning
customer labels, and trains, tunes, stores and evaluates a class-balanced
random forest that predicts which customers come back.

Everything is a ``DataFrame -> DataFrame`` function so that Catalyst plans the
work and the cluster runs it; only scalars (class sizes, scores, the calendar
origin) ever reach the Spark driver.

Layout:

* ``sources``   - reading and validating the order log, labels, CSV exports,
                  and the hold-out files.
* ``functions`` - column expressions shared by the jobs (usable rows, flags,
                  dayparts, epoch days, month numbers, hashing).
* ``operators`` - the transformations: per-order derivations, per-customer
                  profiles, reports, data-quality checks, sampling, metrics and
                  approximate aggregates.
* ``plans``     - the runnable jobs, each taking ``(spark, tables_dir)``, and
                  the model training / evaluation / scoring entry points.
* ``streaming`` - Structured Streaming versions of ingestion and the running
                  per-customer state.
"""

__version__ = "0.1.0"
