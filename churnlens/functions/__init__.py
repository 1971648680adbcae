"""Column expressions shared by the jobs."""

from churnlens.functions.orders import (
    daypart_flags, epoch_days, epoch_seconds, is_free_delivery, is_promo,
    is_usable, month_index, nan_to_null, year_month,
)
