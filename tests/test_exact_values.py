"""Values that must survive as they are: empty fields, NaN, blanks, types."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.plans import jobs
from churnlens.session import scratch_dir
from churnlens.sources.order_log import OrderSchemaError, conform_orders, load_orders


@pytest.mark.parametrize("job", [jobs.status_filter, jobs.order_flags, jobs.month_indexed_orders])
def test_copied_money_keeps_nan(spark, sf001, job):
    assert job(spark, sf001).where(F.isnan("voucher_amount")).count() > 0


def test_other_types_are_rejected(spark, sf0001):
    orders = load_orders(spark, sf0001)
    for column, kind in (("restaurant_id", "int"), ("amount_paid", "float")):
        with pytest.raises(OrderSchemaError, match=column):
            conform_orders(orders.withColumn(column, F.col(column).cast(kind)))


def test_scratch_folders_do_not_nest(spark):
    assert len({scratch_dir(spark, "depth").count("/") for _ in range(5)}) == 1
