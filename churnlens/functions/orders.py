"""Column expressions over order rows.

These are built-in expressions only, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that averages and sums skip it like a missing value."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_usable(customer_id: str = "customer_id", is_failed: str = "is_failed") -> Column:
    """A row any customer feature can use: a known customer and a status of 0
    (success) or 1 (failed)."""
    return F.col(customer_id).isNotNull() & F.col(is_failed).isin(0, 1)


def is_free_delivery(fee: str | Column = "delivery_fee") -> Column:
    """1 when the fee is exactly 0; a missing fee is not free delivery."""
    return col(fee).eqNullSafe(F.lit(0.0)).cast("int")


def is_promo(voucher: str | Column = "voucher_amount") -> Column:
    """1 when the voucher is not 0; a missing voucher counts as a promo."""
    return (~col(voucher).eqNullSafe(F.lit(0.0))).cast("int")


def daypart_flags(hour: str | Column = "order_hour", wrap_supper: bool = False) -> dict[str, Column]:
    """Daypart flags with exclusive bounds: breakfast 4 < h < 11, lunch
    10 < h < 17, dinner 16 < h < 23, supper 22 < h < 5.

    As written the supper bounds can never hold, so hours 23 and 0-4 get no
    daypart; ``wrap_supper=True`` reads them as h > 22 or h < 5 instead. A
    null hour gets no daypart.
    """
    h = col(hour)

    def between(lo: int, hi: int) -> Column:
        return F.coalesce(((h > lo) & (h < hi)).cast("int"), F.lit(0))

    supper = ((h > 22) | (h < 5)) if wrap_supper else ((h > 22) & (h < 5))
    return {
        "is_breakfast_order": between(4, 11),
        "is_lunch_order": between(10, 17),
        "is_dinner_order": between(16, 23),
        "is_supper_order": F.coalesce(supper.cast("int"), F.lit(0)),
    }


def epoch_days(d: str | Column = "order_date") -> Column:
    """Days since 1970-01-01, independent of the session time zone."""
    return F.unix_date(col(d)).cast("long")


def epoch_seconds(d: str | Column = "order_date") -> Column:
    """Midnight of the date as seconds since 1970-01-01, a 64-bit integer."""
    return epoch_days(d) * F.lit(86400)


def year_month(d: str | Column = "order_date") -> Column:
    """First day of the date's month."""
    return F.trunc(col(d), "month")


def month_index(d: str | Column, origin_month: dt.date) -> Column:
    """Gap-free month number: 1 for ``origin_month``, +1 per calendar month.

    Computed arithmetically, so numbering orders needs no join with a
    calendar table.
    """
    d = col(d)
    return ((F.year(d) - origin_month.year) * 12 + (F.month(d) - origin_month.month) + 1).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / micros_per_day).cast("int"))
