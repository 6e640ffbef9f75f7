"""Join helpers: size-checked broadcast and semi joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import BROADCAST_MAX_ROWS


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows.

    Every task counts its own rows, so only one number per task is sent on.
    """
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    A dimension that outgrows ``max_rows`` is returned unmarked, so the join
    falls back to a shuffle (sort-merge) join, which adaptive execution may
    still turn into a broadcast join when the runtime size allows it.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def semi_join(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``; each row at most once."""
    return df.join(keys, on=on, how="left_semi")


def either_end_semi_join(df: DataFrame, keys: DataFrame, key_col: str,
                         ends: tuple[str, str]) -> DataFrame:
    """Rows of ``df`` where either end column holds a key of ``keys``.

    Each row appears once even when both ends match, and a row with one NULL
    end is judged on the other. Written as two IN-subqueries joined by OR,
    which Catalyst plans as two existence (semi) hash joins instead of a
    nested-loop join on an OR condition.
    """
    a, b = ends
    spark = df.sparkSession
    key_set = keys.select(F.col(key_col).alias("k"))
    return spark.sql(
        f"SELECT * FROM {{df}} WHERE `{a}` IN (SELECT k FROM {{keys}}) "
        f"OR `{b}` IN (SELECT k FROM {{keys}})",
        df=df, keys=key_set,
    )
