"""Helpers shared by the corpus operators: input, stored intermediates, word codes."""

from __future__ import annotations

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder; on a cluster
    a missing setting is an error, since a machine's own disk would hide rows
    from the other machines.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="touchline-")
    sc.setCheckpointDir(folder)
    return folder


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Let Python workers get about ``size`` bytes of rows at once in all jobs that run meanwhile.

    By default Spark sends up to 64 MB, which both the executor and the worker
    hold several times over, and which executors don't give back.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    The rows are computed once, survive the loss of executors, and later reads
    take only the columns they use. Each call writes a new folder, which stays
    until the shared folder is cleaned.
    """
    path = f"{shared_folder(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def helper_names(*names: str) -> list[str]:
    """Names for columns added to a table of unknown columns, different each time, so that none can clash."""
    return [f"{name}_{uuid.uuid4().hex}" for name in names]


def hash_fraction(*keys: Column | str) -> Column:
    """A number from 0 up to 1 that follows from ``keys``, evenly spread: rows below ``share`` are a sample of that share."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


# Bits of the bitmap that thins out rows before a shuffle (8 MB when broadcast).
MARK_BITS = 1 << 26


def split_by_marks(df: DataFrame, key: Column, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may occur in ``marked`` and rows whose key surely doesn't.

    ``marked`` has one column of the key's type. Its values set bits of a
    bitmap of fixed size, which is broadcast, so rows without a partner are
    set aside without a shuffle. The first result can hold rows without a
    partner too (equal bits), so a join must follow; its size alone depends on
    how full the bitmap is.
    """
    number, bucket, bits = helper_names("number", "bucket", "bits")
    slot = lambda value: F.pmod(F.xxhash64(value), F.lit(MARK_BITS)) + 1
    maps = (marked.select(slot(marked[0]).alias(number))
            .groupBy(F.bitmap_bucket_number(number).alias(bucket))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias(bits)))
    maps = stored(maps, "marks")
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    held = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    rows = (df.withColumn(number, slot(key)).withColumn(bucket, F.bitmap_bucket_number(number))
            .join(F.broadcast(maps), bucket, "left"))
    return rows.filter(held).select(*df.columns), rows.filter(~held).select(*df.columns)


def without_ids(documents: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents whose id isn't in ``dropped`` (one column); a document without an id stays.

    Only documents that may be dropped are shuffled.
    """
    dropped = dropped.toDF(*helper_names("dropped"))
    some, rest = split_by_marks(documents, F.col(id_col), dropped)
    return some.join(dropped, some[id_col] == dropped[dropped.columns[0]], "left_anti").unionByName(rest)


def text_blocks(batches: Iterable[pa.RecordBatch], size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches with a binary column ``text`` into runs of rows with about ``size`` bytes of text.

    Memory of finished batches goes back to the system at the end, since the
    worker process lives on for other work.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(lengths, dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def ascii_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text between ASCII white space, with A-Z lower-cased and nothing else changed."""
    return (text or b"").lower().split()


def word_codes(documents: Iterable[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Number the distinct words of some documents.

    Returns each word's number in text order, the offsets at which documents
    begin (one more than documents), and the distinct words by number.
    """
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    parts, ends = [np.zeros(0, np.int32)], [0]
    for words in documents:
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        ends.append(ends[-1] + len(words))
    numbers.default_factory = None  # it refers to the dictionary, which would outlive this call until a garbage collection
    return np.concatenate(parts), np.array(ends, np.int64), list(numbers)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class HashedValues:
    """Values by 64-bit key in an open hash table that numpy probes for many keys at once."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> HashedValues:
        """``keys`` must be distinct; key 0 stands for a free place."""
        size = 1 << max(4, (2 * len(keys)).bit_length())
        table = cls(np.zeros(size, np.uint64), np.zeros(size, values.dtype))
        left, at = np.arange(len(keys)), (keys & np.uint64(size - 1)).astype(np.int64)
        while len(left):
            free = table.keys[at] == 0
            table.keys[at[free]] = keys[left[free]]
            mine = table.keys[at] == keys[left]
            table.values[at[mine]] = values[left[mine]]
            left, at = left[~mine], (at[~mine] + 1) & (size - 1)
        return table

    def get(self, keys: np.ndarray, missing: np.ndarray | float = 0.0) -> np.ndarray:
        found = np.full(len(keys), missing, self.values.dtype)
        left, at = np.arange(len(keys)), (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        while len(left):
            held = self.keys[at]
            hit = held == keys[left]
            found[left[hit]] = self.values[at[hit]]
            more = ~hit & (held != 0)
            left, at = left[more], (at[more] + 1) & (len(self.keys) - 1)
        return found
