"""How far the distributions of columns lie apart between two groups of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Shares of the rows at whose values the two distributions are compared.
SHARES = [i / 100 for i in range(101)]


def distribution_shift(rows: DataFrame, columns: list[str], before: Column, after: Column) -> DataFrame:
    """For each column, the greatest difference between the shares of rows up to any value.

    ``before`` and ``after`` say which rows belong to either group. The
    ``distance`` (Kolmogorov-Smirnov) is 0 for equal distributions and 1 for
    separate ones, and null when a group has no value. Every column of a group becomes a quantile
    sketch of a few kilobytes, all in one aggregation; distances are exact to
    about 0.02. ``rank`` 1 has moved furthest, ties by name.
    """
    sketches = rows.agg(*[F.kll_sketch_agg_double(F.when(group, F.col(c).cast("double"))).alias(f"{side}_{i}")
                          for i, c in enumerate(columns) for side, group in (("before", before), ("after", after))])
    listed = sketches.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"before_{i}").alias("b"), F.col(f"after_{i}").alias("a"))
        for i, c in enumerate(columns)])))
    filled = (F.coalesce(F.kll_sketch_get_n_double("b"), F.lit(0)) > 0) & (F.coalesce(F.kll_sketch_get_n_double("a"), F.lit(0)) > 0)

    def found(c: Column) -> Column:
        return F.when(filled, c)

    def up_to(values: str, x: Column) -> Column:
        return F.size(F.filter(values, lambda v: v <= x))

    shares = F.array(*map(F.lit, SHARES))
    valued = listed.select("feature", found(F.kll_sketch_get_quantile_double("b", shares)).alias("b"),
                           found(F.kll_sketch_get_quantile_double("a", shares)).alias("a"))
    gaps = F.transform(F.concat("b", "a"), lambda x: F.abs(up_to("b", x) - up_to("a", x)) / len(SHARES))
    middle = len(SHARES) // 2
    compared = valued.select("feature", F.array_max(gaps).alias("distance"), F.get("b", F.lit(middle)).alias("median_before"),
                             F.get("a", F.lit(middle)).alias("median_after"))
    order = Window.orderBy(F.desc_nulls_last("distance"), "feature")  # one row per column
    return compared.select(F.row_number().over(order).alias("rank"), "*")
