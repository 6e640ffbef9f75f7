"""First row per group and top-k operators.

All of them end every ordering with a key so that ties resolve the same way
on every run, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_number"


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    Written as ``row_number() = 1`` over a window. Catalyst plans it with a
    partial WindowGroupLimit before the shuffle, so every map task forwards at
    most one row per key: a key that holds a third of all rows costs one row
    per task in the exchange, not a third of the data in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global top ``k`` rows under ``order``.

    ``orderBy().limit()`` is planned as TakeOrderedAndProject: each task
    keeps its own top ``k`` and only those are merged.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows of every group, numbered 1..k in ``rank_col``.

    Like first_per_group, the limit is applied partially before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def smallest_value_per_group(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Smallest non-null ``col`` per ``keys`` group (binary, i.e. code-point, order).

    ``min`` of a string has no fixed-width buffer, so Spark would plan the
    whole aggregation as a sort aggregate over every input row. Taking the
    distinct ``(keys, col)`` values first is a hash aggregation that shrinks
    the rows to one per spelling; only that small set is then sorted, by a
    window (an aggregate on top would let Catalyst drop the distinct again).
    """
    spellings = df.select(*keys, col).where(F.col(col).isNotNull()).distinct()
    return first_per_group(spellings, keys, [F.col(col).asc()])
