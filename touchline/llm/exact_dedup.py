"""Exact deduplication with an extendible-hash index kept in shared files.

Every text has a 64-bit key. The leading bits of the key choose a bucket of
the index through a directory, which doubles until no bucket holds more than
``BUCKET_KEYS`` keys. Each bucket belongs to one owner task, which gets one entry
per text however often the text occurs. Texts with equal keys are compared byte
by byte; different texts under one key are chained in the bucket. Every row then
finds its group by looking its key up in the bucket that the directory names.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.common import helper_names, read_documents, split_by_marks, stored

# Keys that a bucket holds before the directory splits it.
BUCKET_KEYS = 20_000

# The directory has at most 2 ** DIRECTORY_BITS entries; buckets of a full
# directory take all further keys.
DIRECTORY_BITS = 16


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def directory_depths(counts: dict[int, int], capacity: int = BUCKET_KEYS) -> list[int]:
    """Local depth of every directory entry, for keys counted by their first DIRECTORY_BITS bits.

    The directory starts with one entry and doubles while a bucket is overfull
    and can still be split. An entry's bucket is shared by all entries that
    agree with it in the first ``depth`` bits.
    """
    depths, width = [0], 0
    while True:
        held: dict[int, int] = {}
        for cell, keys in counts.items():
            entry = cell >> (DIRECTORY_BITS - width)
            bucket = entry >> (width - depths[entry])
            held[(depths[entry], bucket)] = held.get((depths[entry], bucket), 0) + keys
        full = {b for b, keys in held.items() if keys > capacity}
        if not full or width == DIRECTORY_BITS:
            return depths
        depths = [d for d in depths for _ in range(2)]
        width += 1
        depths = [d + 1 if (d, e >> (width - d)) in full else d for e, d in enumerate(depths)]


def bucket_of(key: Column, depths: list[int]) -> Column:
    """First directory cell of the bucket that owns ``key``."""
    width = len(depths).bit_length() - 1
    cell = F.shiftrightunsigned(key, 64 - DIRECTORY_BITS).cast("int")
    depth = F.get(F.array(*map(F.lit, depths)), F.shiftright(cell, DIRECTORY_BITS - width))
    unused = F.lit(DIRECTORY_BITS) - depth
    return (F.floor(cell / F.pow(F.lit(2), unused)) * F.pow(F.lit(2), unused)).cast("int")


def duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts of every row, and which row of it stays.

    Texts are equal when identical after lower-casing A-Z. Returns per row
    ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept``, ``text_sha256`` of the normalised text, and the group's place in
    the index: ``bucket`` and ``chain`` (0 unless other texts share its key).

    Null and empty texts are one group. Repeated rows each count; all rows
    that carry the kept id are marked as kept. A group whose ids are all null
    has a null ``keep_id`` and keeps its rows. Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    digests = stored(rows.select("doc_id", text_key(F.col("text")).alias("key"),
                                 F.sha2("text", 256).alias("text_sha256")), "digests")

    keys = digests.groupBy("key").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    keys = stored(keys, "keys")
    cells = (keys.groupBy(F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).alias("cell"))
             .agg(F.count("*").alias("keys")).collect())  # 2 ** DIRECTORY_BITS rows at most
    depths = directory_depths({r["cell"]: r["keys"] for r in cells})

    # Grouping by the text itself compares bytes. Each task first reduces its
    # own rows to one per text, so a text of many rows stays a few rows here.
    repeated = keys.filter("group_size > 1").select("key")
    compared, _ = split_by_marks(rows.withColumn("key", text_key(F.col("text"))), F.col("key"), repeated)
    compared = (compared.groupBy("key", "text")
                .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                .select("key", F.sha2("text", 256).alias("entry_sha256"), "keep_id", "group_size"))
    single = keys.filter("group_size = 1").join(compared.select("key").distinct(), "key", "left_anti")
    entries = compared.unionByName(single.select("key", F.lit(None).cast("string").alias("entry_sha256"), "keep_id", "group_size"))
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("entry_sha256")) - 1
    index = stored(entries.withColumn("bucket", bucket_of(F.col("key"), depths)).repartition("bucket")
                   .withColumn("chain", chain), "index")

    looked_up = digests.withColumn("bucket", bucket_of(F.col("key"), depths))
    same = F.col("entry_sha256").isNull() | (F.col("entry_sha256") == F.col("text_sha256"))
    return looked_up.join(index, ["bucket", "key"]).filter(same).select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256", "bucket", "chain")


def drop_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of every group of equal texts, with all its columns.

    The row with the largest id stays, a row without an id only where no row
    of its group has one. Rows are told apart by their texts, so ids may
    repeat. Each task forwards one row of a group at most.
    """
    groups = duplicate_groups(documents, id_col, text_col)
    repeated = stored(groups.filter("group_size > 1").select("text_sha256").distinct(), "repeated")
    digest, (place,) = F.sha2(normalised(F.col(text_col)), 256), helper_names("place")
    some, rest = split_by_marks(documents, digest, repeated)
    first = F.row_number().over(Window.partitionBy(digest).orderBy(F.col(id_col).desc_nulls_last()))
    return some.withColumn(place, first).filter(F.col(place) == 1).select(*documents.columns).unionByName(rest)


def run_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_groups(read_documents(spark, folder))
