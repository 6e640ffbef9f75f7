"""Fingerprints that follow the edit distance of texts, by Order MinHash.

A text's k-mers are pairs of neighbouring words, numbered by occurrence. For
each of many random orders the smallest k-mers are selected, put back into text
order and hashed together. Texts agree in a hash where they share both k-mers
in the same order, so moved passages count as differences, unlike in MinHash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import ascii_words, mix64, read_documents, word_codes, word_hashes

# Random orders of a fingerprint; the two smallest k-mers of each are hashed.
ORDERS = 64

# Bytes of text fingerprinted at once.
BLOCK = 2_000_000

_FACTORS = np.random.default_rng(2).integers(0, 2**63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ORDERS 16-bit hashes for each text; texts without words get zeros."""
    codes, ends, words = word_codes(ascii_words(t.encode("utf-8", "surrogatepass")) for t in texts)
    found = np.zeros((len(texts), ORDERS), np.uint16)
    filled = np.flatnonzero(np.diff(ends))
    if not len(filled):
        return found
    hashes = mix64(word_hashes(words))[codes]
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    # The last word of a text pairs with nothing; it is a k-mer of its own only where it is the only word.
    kmers = mix64(hashes * _GOLDEN + np.append(hashes[1:], hashes[:1]))
    last = ends[1:][filled] - 1
    single = np.diff(ends)[filled] == 1
    kmers[last[single]] = hashes[last[single]]
    kept = np.ones(len(kmers), bool)
    kept[last[~single]] = False
    kmers, text = kmers[kept], text[kept]
    starts = np.flatnonzero(np.diff(text, prepend=-1))

    same = mix64(kmers + text.astype(np.uint64) * _GOLDEN)
    order = np.argsort(same, kind="stable")
    first = np.diff(same[order], prepend=same[order[:1]] + np.uint64(1)) != 0
    run = np.flatnonzero(first)
    number = np.empty(len(kmers), np.uint64)
    number[order] = np.arange(len(kmers)) - run[np.cumsum(first) - 1]
    values = mix64(kmers + number * np.uint64(0xD1342543DE82EF95))

    # The low bits hold the place in the block, so that the smallest value tells where it stands.
    width = np.uint64(max(1, int(len(kmers)).bit_length()))
    low = (np.uint64(1) << width) - np.uint64(1)
    place = np.arange(len(kmers), dtype=np.uint64)
    ranked = np.empty_like(values)
    for i, factor in enumerate(_FACTORS):
        np.multiply(values, factor, out=ranked)
        np.bitwise_and(ranked, ~low, out=ranked)
        np.bitwise_or(ranked, place, out=ranked)
        one = (np.minimum.reduceat(ranked, starts) & low).astype(np.int64)
        ranked[one] = ~np.uint64(0)
        two = np.minimum.reduceat(ranked, starts)
        two = np.where(two == ~np.uint64(0), one.astype(np.uint64), two & low).astype(np.int64)
        found[filled, i] = mix64(kmers[np.minimum(one, two)] * _GOLDEN + kmers[np.maximum(one, two)]) >> np.uint64(48)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common k-mers, from 0 to 1: both k-mers of a hash must agree, hence the root."""
    return np.sqrt((a == b).mean(axis=-1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order of their bucket and id; the last row of a bucket only serves the one before it."""
    rows: list[tuple[int | None, str, bool]] = []
    size = 0

    def finish() -> pa.RecordBatch:
        texts = [t for _, t, _ in rows]
        edited = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for t, after in zip(texts, texts[1:], strict=False)]
        own, changed = fingerprints(texts), fingerprints(edited)
        kept = [i for i, row in enumerate(rows[:-1]) if not row[2]]
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[i][0] for i in kept], pa.int64()), pa.array([len(texts[i]) for i in kept], pa.int64()),
             pa.array([hashlib.sha256(edited[i].encode("utf-8", "surrogatepass")).hexdigest() for i in kept], pa.string()),
             pa.array([own[i].tobytes().hex() for i in kept], pa.string()),
             pa.array([changed[i].tobytes().hex() for i in kept], pa.string()),
             pa.array(likeness(own[:-1], changed)[kept], pa.float64()),
             pa.array(likeness(own[:-1], own[1:])[kept], pa.float64())],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    for batch in batches:
        for doc_id, text, borrowed in zip(*(batch.column(c) for c in ("doc_id", "text", "borrowed")), strict=True):
            rows.append((doc_id.as_py(), text.as_py() or "", borrowed.as_py()))
            size += len(rows[-1][1])
            if size > BLOCK:
                yield finish()
                rows, size = rows[-1:], len(rows[-1][1])
    if len(rows) > 1:
        yield finish()


def edited_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the text with its last quarter replaced by the start of the next document.

    Documents follow each other by id, the first after the last; rows without
    an id come first. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (likeness to the edited text and to the next document). Null texts count
    as empty. Repeated ids stand side by side in any order.

    Documents are dealt out in ranges of ids, so whole texts are shuffled once.
    Each range borrows the first document of the range after it.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    number = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx(number, [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    ranges = Bucketizer(splits=[-float("inf"), *sorted(set(cuts or [0.0])), float("inf")], inputCol="_number", outputCol="_range")
    ranged = lambda df: ranges.transform(df.withColumn("_number", number)).withColumn("_range", F.col("_range").cast("int"))

    firsts = ranged(rows.select("doc_id")).groupBy("_range").agg(F.min(number).alias("first")).orderBy("_range").collect()
    if not firsts:
        return rows.select("doc_id").mapInArrow(lambda batches: iter(()), _COMPARED)
    lender = {r["first"]: firsts[i - 1]["_range"] for i, r in enumerate(firsts)}  # one row for each range
    lent = F.element_at(F.create_map(*[F.lit(x) for pair in lender.items() for x in pair]), number)
    borrowed = rows.filter(number.isin(list(lender))).withColumn("_range", lent)
    dealt = (ranged(rows).select("doc_id", "text", "_range", F.lit(False).alias("borrowed"))
             .unionByName(borrowed.withColumn("borrowed", F.lit(True))))
    return (dealt.repartition(parts, "_range").sortWithinPartitions("_range", "borrowed", "doc_id")
            .select("doc_id", "text", "borrowed").mapInArrow(_compare, _COMPARED))


_COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def run_edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return edited_fingerprints(read_documents(spark, folder))
