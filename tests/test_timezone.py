"""Date and landing-time results do not depend on the session time zone."""

from __future__ import annotations

from churnlens.plans import jobs


def test_results_ignore_session_time_zone(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [sorted(map(repr, getattr(jobs, n)(spark, sf0001).collect()))
               for n in ("order_dates", "late_arrivals", "recency_span")]
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = [sorted(map(repr, getattr(jobs, n)(spark, sf0001).collect()))
               for n in ("order_dates", "late_arrivals", "recency_span")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far
