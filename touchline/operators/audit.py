"""Row-count audit of a set of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame) -> Column:
    """A 128-bit digest of a whole row, in which NULL differs from every value and positions count.

    Two 64-bit hashes of different column orders are taken over every value
    with its NULL flag (Spark's hashes skip NULLs), so two of n different rows
    share a digest with a chance of about n^2 / 2^129.
    """
    values = [part for c in df.columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("second"), *reversed(values)).alias("b"))


def table_audit(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows, columns, rows with a NULL key column and repeated rows.

    Repeated rows are ``rows`` minus the number of distinct whole rows, with
    NULLs comparing equal. Rows are counted by their digest, so 16 bytes a row
    are shuffled however wide the table is, and partial aggregation collapses
    repeats of a hot row inside each task.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]) if keys else F.lit(False)
    per_row = (df.select(row_digest(df).alias("row"), null_key.alias("null_key"))
               .groupBy("row").agg(F.count(F.lit(1)).alias("n"), F.count_if("null_key").alias("null_keys")))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum("null_keys"), F.lit(0)).cast("long").alias("null_key_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        "rows",
        F.lit(len(df.columns)).cast("long").alias("columns"),
        "null_key_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def row_count_audit(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """Union of table_audit over ``tables`` (name -> DataFrame)."""
    parts = [table_audit(name, df, keys.get(name, [])) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
