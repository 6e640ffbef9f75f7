"""Reading stored tables by declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.schemas import SCHEMAS


class MissingColumnError(ValueError):
    """A table lacks a column its declared schema requires."""


def conform(df: DataFrame, table: str, required: list[str] | None = None) -> DataFrame:
    """Bind ``df``'s columns by name to the declared schema of ``table``.

    Declared columns are cast to their declared types (a no-op when the
    stored type already matches); undeclared columns pass through unchanged.
    Raises MissingColumnError when a required column is absent; by default
    every declared column is required.
    """
    declared = SCHEMAS[table]
    present = set(df.columns)
    needed = required if required is not None else [n for n, _ in declared]
    missing = [c for c in needed if c not in present]
    if missing:
        raise MissingColumnError(f"table {table!r} lacks required columns {missing}")
    cols = []
    declared_names = set()
    for name, dtype in declared:
        declared_names.add(name)
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    cols += [F.col(c) for c in df.columns if c not in declared_names]
    return df.select(*cols)


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str,
               required: list[str] | None = None) -> DataFrame:
    """Read ``{root}/{table}.parquet`` conformed to its declared schema.

    Only the columns a plan uses are read: Catalyst prunes the projection
    down to the Parquet scan, and filters on them are pushed into it.
    """
    return conform(spark.read.parquet(table_path(root, table)), table, required)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).games``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
