"""Comparing all rows of one table with all rows of another, block by block."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_blocks(left: DataFrame, right: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                   left_key: str, right_key: str, left_rows: int, right_rows: int) -> DataFrame:
    """What ``compare`` returns for every pair of a left and a right block.

    Rows are dealt to blocks by the hash of their key, about ``left_rows`` or
    ``right_rows`` to a block, so a task holds one block of each at a time,
    however large the tables are. Each row is sent once for every block of the
    other table. Rows of equal key share a block.
    """
    n_left = max(1, math.ceil(left.count() / left_rows))
    n_right = max(1, math.ceil(right.count() / right_rows))

    def dealt(rows: DataFrame, key: str, n: int, own: str, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64(F.lit("block"), key), F.lit(n)).cast("int")
        return (rows.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))
                .groupBy("__left", "__right"))

    return (dealt(left, left_key, n_left, "__left", "__right", n_right)
            .cogroup(dealt(right, right_key, n_right, "__right", "__left", n_left)).applyInArrow(compare, schema))
