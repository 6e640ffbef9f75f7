"""Reading raw headered CSV files by column name.

A folder of raw files may mix column orders (season files written by
different exports), and Spark's CSV reader binds columns by position. So
files are grouped by their header line, each group is read with its own
column order, and the groups are unioned by name. Missing markers
(``NA``, ``None``, ``null``, empty, ``NaN``) become NULL, values are cast to
the declared types by name, and a missing required column is an error.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources.files import hadoop_path
from touchline.sources.schemas import SCHEMAS
from touchline.sources.tables import MissingColumnError

MISSING_MARKERS = ("", "NA", "N/A", "None", "null", "NULL", "NaN", "nan")


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names of one file, compressed or not; nothing but its beginning is read."""
    jvm = spark.sparkContext._jvm
    fs, hpath = hadoop_path(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(hpath)
    stream = fs.open(hpath)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return tuple(next(csv.reader([(lines.readLine() or "").removeprefix("\ufeff")]), ()))
    finally:
        lines.close()


def _typed(col: str, dtype: T.DataType):
    # Missing markers are recognised with surrounding spaces; text values
    # themselves keep their spaces (names may end in one).
    raw = F.col(col)
    clean = F.when(~F.trim(raw).isin(*MISSING_MARKERS), raw)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # Whole numbers may be written as decimals, such as 1995.0.
        num = F.trim(clean)
        return F.when(num.rlike(r"^-?[0-9]+$"), num.cast(dtype)) \
            .otherwise(num.try_cast("double").cast(dtype)).alias(col)
    if isinstance(dtype, T.DateType):
        # Dates may carry a time suffix.
        return F.to_date(F.substring(F.trim(clean), 1, 10)).alias(col)
    if isinstance(dtype, T.BooleanType):
        return F.when(clean.isNotNull(), F.lower(F.trim(clean)).isin("true", "1", "t", "yes")).alias(col)
    if isinstance(dtype, T.StringType):
        return clean.alias(col)
    value = F.trim(clean).try_cast(dtype)
    if isinstance(dtype, T.DoubleType):
        value = F.when(~F.isnan(value), value)
    return value.alias(col)


def read_csv_table(spark: SparkSession, paths: str | Sequence[str], table: str,
                   renames: dict[str, str] | None = None,
                   required: Sequence[str] | None = None, multi_line: bool = False) -> DataFrame:
    """Read headered CSV files into the declared schema of ``table``.

    ``paths`` may hold globs. ``renames`` maps source headers to the
    library's column names (for example ``Matches Played`` to
    ``matches_played``). Large files are split over tasks; ``multi_line``
    allows line breaks inside quoted values, at the price of one task per file.
    Empty files are skipped. No Spark job runs for the headers: the driver reads
    the first line of many files at once.
    """
    renames = renames or {}
    files = sorted(spark.read.text(paths if isinstance(paths, str) else list(paths)).inputFiles())
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for path, header in zip(files, pool.map(lambda path: _header(spark, path), files), strict=True):
            if header:
                groups[header].append(path)
    if not groups:
        raise FileNotFoundError(f"no files with a header match {paths}")
    frames = []
    for header, group in groups.items():
        schema = T.StructType([T.StructField(h, T.StringType(), True) for h in header])
        df = (spark.read.option("header", True).option("enforceSchema", False)
              .option("multiLine", multi_line).option("escape", '"')
              .schema(schema).csv(group))
        frames.append(df.toDF(*[renames.get(h, h) for h in header]))
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    declared = SCHEMAS[table]
    needed = list(required) if required is not None else [n for n, _ in declared]
    missing = [c for c in needed if c not in raw.columns]
    if missing:
        raise MissingColumnError(f"raw {table!r} files lack required columns {missing}")
    cols = [(_typed(n, t) if n in raw.columns else F.lit(None).cast(t).alias(n)) for n, t in declared]
    extra = [F.col(c) for c in raw.columns if c not in {n for n, _ in declared}]
    return raw.select(*cols, *extra)
