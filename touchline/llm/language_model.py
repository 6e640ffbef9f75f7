"""Language-model scores from a log-frequency Bloom filter.

The filter holds each n-gram once for every power of two that its count
reaches, so probing one power after the other until one is missing gives the
count's size. It is built in parts, each by the task that counts the part's
n-grams and as large as they need. The filter is broadcast to all workers;
where it is too large for one, n-grams are sent to the part that holds them. A word's probability blends its share
after the word before it with its share overall.

Scores come with a baseline: exact add-one unigram probabilities.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import (HashedValues, ascii_words, mix64, read_documents, stored, text_blocks, word_codes,
                                  word_hashes)

# Exact counts of words with at least a FREQUENT_WORDS-th of all tokens are
# broadcast, which can't be more words than that; the others are joined.
FREQUENT_WORDS = 500_000

# Tokens counted by one task, on average.
PART_TOKENS = 2_000_000

# Bits of the filter for each power of two that an n-gram's count reaches.
BITS_PER_ENTRY = 8

# A filter of more bytes isn't broadcast.
BROADCAST_BYTES = 1 << 27
PROBES = 3

# Ends a text. Words hold no white space, so no word is equal to it.
END = b"\n"

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the tokens of all texts, the texts' offsets, and a hash of each distinct token."""
    codes, ends, words = word_codes([*ascii_words(t), END] for t in texts)
    return codes, ends, word_hashes(words) | np.uint64(1)


def _bigrams(hashes: np.ndarray) -> np.ndarray:
    """A hash of each token and the one before it; the end of a text stands before the next text."""
    before = np.concatenate([word_hashes([END]) | np.uint64(1), hashes[:-1]])
    return mix64(before * _GOLDEN + hashes)


def split_grams(grams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that holds each n-gram, and the rest of its hash."""
    return (grams >> np.uint64(32)) % np.uint64(parts), grams & np.uint64(0xFFFFFFFF)


def _places(part: np.ndarray, rest: np.ndarray, size: int, width: np.ndarray | int) -> Iterator[np.ndarray]:
    """Bits within its part of ``width`` bits that stand for an n-gram whose count reaches ``2 ** size``."""
    key = mix64((part << np.uint64(32) | rest) * _GOLDEN + np.uint64(size))
    for _ in range(PROBES):
        yield (key % np.asarray(width, np.uint64)).astype(np.int64)
        key = mix64(key + _GOLDEN)


def fill_part(part: int, rest: np.ndarray, counts: np.ndarray) -> bytes:
    """The bits of one part, for its n-grams and their counts."""
    entries = int(np.frexp(counts.astype(np.float64))[1].sum())
    bits = np.zeros(max(64, -(-BITS_PER_ENTRY * entries // 8) * 8), bool)
    size = 0
    while (more := counts >= 1 << size).any():
        rest, counts = rest[more], counts[more]
        for place in _places(np.full(len(rest), part, np.uint64), rest, size, len(bits)):
            bits[place] = True
        size += 1
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass
class CountFilter:
    """Sizes of n-gram counts; part ``i`` has the bytes from ``starts[i]`` to ``starts[i + 1]``."""

    bits: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, held: dict[int, bytes], parts: int) -> CountFilter:
        sizes = [len(held.get(i, b"")) for i in range(parts)]
        return cls(np.frombuffer(b"".join(held[i] for i in sorted(held)), np.uint8), np.cumsum([0, *sizes]))

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Estimated counts; 0 for n-grams that don't occur."""
        part, rest = split_grams(grams, len(self.starts) - 1)
        first, width = self.starts[:-1] * 8, np.diff(self.starts) * 8
        sizes, left, size = np.full(len(grams), -1), np.flatnonzero(width[part.astype(np.int64)]), 0
        while len(left):
            held, own = np.ones(len(left), bool), part[left].astype(np.int64)
            for place in _places(part[left], rest[left], size, width[own]):
                at = first[own] + place
                held &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            left = left[held]
            sizes[left] = size
            size += 1
        return np.where(sizes > 0, 2.0 ** (sizes + 0.5), sizes + 1.0)


def build_filter(texts: DataFrame, parts: int) -> DataFrame:
    """The filter's parts over the uni- and bigrams of ``texts`` (column ``text``), with the tokens of repeated bigrams."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            codes, _, words = _tokens(batch.column("text").to_pylist())
            grams, counts = np.unique(_bigrams(words[codes]), return_counts=True)
            grams = np.concatenate([grams, mix64(words)])
            counts = np.concatenate([counts, np.bincount(codes)]).astype(np.uint32)
            pair = np.arange(len(grams)) < len(grams) - len(words)
            part, rest = split_grams(grams, parts)
            order = np.lexsort((counts > 1, part))
            part, rest, counts, pair = part[order], rest[order].astype(np.uint32), counts[order], pair[order]
            first = np.flatnonzero(np.diff(part, prepend=parts))
            rows = []
            for a, b in zip(first.tolist(), [*first[1:].tolist(), len(part)], strict=True):
                many = a + int(np.searchsorted(counts[a:b] > 1, True))  # most n-grams occur once in a block
                rows.append((int(part[a]), rest[a:b].tobytes(), counts[many:b].tobytes(), np.packbits(pair[a:b]).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                             names=["part", "grams", "counts", "pairs"])

    def fill(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        rests, counts, pairs = [], [], []
        for r, c, p in zip(*(table.column(n).to_pylist() for n in ("grams", "counts", "pairs")), strict=True):
            rest, many = np.frombuffer(r, np.uint32), np.frombuffer(c, np.uint32)
            rests.append(rest)
            counts.append(np.concatenate([np.ones(len(rest) - len(many), np.uint32), many]))
            pairs.append(np.unpackbits(np.frombuffer(p, np.uint8), count=len(rest)).astype(bool))
        rest, count, pair = np.concatenate(rests), np.concatenate(counts), np.concatenate(pairs)
        order = np.argsort(rest)
        rest, count, pair = rest[order], count[order], pair[order]
        first = np.flatnonzero(np.diff(rest.astype(np.int64), prepend=-1))
        total = np.add.reduceat(count.astype(np.int64), first)
        repeated = int(total[pair[first] & (total > 1)].sum())
        bits = fill_part(part, rest[first].astype(np.uint64), total)
        return pa.table({"part": [part], "bits": [bits], "repeated": [repeated]})

    return stored(texts.mapInArrow(count, "part long, grams binary, counts binary, pairs binary")
                  .groupBy("part").applyInArrow(fill, "part long, bits binary, repeated long"), "filter")


def with_sent_counts(rows: DataFrame, held: DataFrame, parts: int) -> DataFrame:
    """Rows packed into blocks, each with the counts of all its n-grams, looked up by the tasks that hold the filter's parts."""
    columns = ["doc_id", "text", "train"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, 2_000_000):
            lists = [pa.array([batch.column(c).to_pylist()], pa.list_(batch.column(c).type)) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), *lists], names=["block", *columns])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch.column("block").to_pylist(), batch.column("text"), strict=True):
                codes, _, hashes = _tokens(texts.as_py())
                grams = np.unique(np.concatenate([mix64(hashes), _bigrams(hashes[codes])]))
                part = split_grams(grams, parts)[0].astype(np.int64)
                order = np.argsort(part)
                asked, first = np.unique(part[order], return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked), pa.array([block] * len(asked)),
                     pa.array([g.tobytes() for g in np.split(grams[order], first[1:])], pa.binary())], names=["part", "block", "grams"])

    def tell(asked: pa.Table, own: pa.Table) -> pa.Table:
        model = CountFilter.of(dict(zip(own.column("part").to_pylist(), own.column("bits").to_pylist(), strict=True)), parts)
        counts = [model.counts(np.frombuffer(g, np.uint64)).tobytes() for g in asked.column("grams").to_pylist()]
        return pa.table({"block": asked.column("block"), "grams": asked.column("grams"), "counts": pa.array(counts, pa.binary())})

    blocks = stored(rows.select(*columns).mapInArrow(
        pack, "block string, doc_id array<long>, text array<binary>, train array<boolean>"), "blocks")
    told = (blocks.select("block", "text").mapInArrow(ask, "part long, block string, grams binary").groupBy("part")
            .cogroup(held.select("part", "bits").groupBy("part")).applyInArrow(tell, "block string, grams binary, counts binary"))
    return blocks.join(told.groupBy("block").agg(F.collect_list(F.struct("grams", "counts")).alias("told")), "block")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, 32_000_000):
        codes, _, words = _tokens(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.bincount(codes))], names=["word", "n"])


def score_texts(documents: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model of the rows for which ``train`` is true.

    Words stand between ASCII white space, A-Z in lower case, and each text
    ends with an end token. Returns ``doc_id``, ``held_out`` (not ``train``),
    ``n_tokens``, ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` (log10 probability under exact add-one
    unigrams) and ``score`` (the model's log10 probability).

    Null and empty texts are one end token. Ids may be null or repeated; every
    row is scored on its own. Without training texts all words are unknown and
    equally likely.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                            F.coalesce(train, F.lit(False)).alias("train"))
    texts = rows.filter("train").select("text")
    words = stored(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = F.col("n") >= max(1, tokens / FREQUENT_WORDS)
    table = words.filter(frequent).toArrow()
    exact = HashedValues.build(table.column("word").to_numpy().view(np.uint64), table.column("n").to_numpy().astype(np.float64))
    parts = max(1, round(tokens / PART_TOKENS))
    held = build_filter(texts, parts)
    size, repeated = held.agg(F.coalesce(F.sum(F.length("bits")), F.lit(0)), F.coalesce(F.sum("repeated"), F.lit(0))).first()
    blend = min(0.9, repeated / max(1, tokens))
    whole = float(tokens + distinct + 1)

    def score(batch: pa.RecordBatch, count: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
        codes, ends, hashes = _tokens(batch.column("text").to_pylist())
        counts = exact.get(hashes)
        own = count(mix64(hashes))
        in_text = hashes[codes]
        before = np.concatenate([own[codes[ends[1] - 1:ends[1]]], own[codes[:-1]]])  # the end token's, then each word's
        after = np.minimum(count(_bigrams(in_text)) / np.maximum(before, 1.0), 1.0)
        likely = np.log10(blend * after + (1 - blend) * (own[codes] + 1) / whole)
        known = counts[codes]
        rare = known == 0
        starts = ends[:-1]
        rare_ends = np.concatenate([[0], np.cumsum(rare)])[ends].astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("train"), pa.array(np.diff(ends)),
             pa.array(np.add.reduceat((~rare).astype(np.int64), starts)),
             pa.array(np.add.reduceat(np.log10(known + 1), starts)), pa.array(np.add.reduceat(likely, starts)),
             pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(in_text[rare].view(np.int64)))],
            names=["doc_id", "train", "n_tokens", "n_frequent", "frequent", "score", "rare"])

    def score_sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            grams, counts = (np.frombuffer(b"".join(t[c] for t in block["told"]), kind)
                             for c, kind in (("grams", np.uint64), ("counts", np.float64)))
            order = np.argsort(grams)
            table = pa.record_batch({"doc_id": pa.array(block["doc_id"], pa.int64()), "text": pa.array(block["text"], pa.binary()),
                                     "train": pa.array(block["train"], pa.bool_())})
            yield score(table, lambda g, grams=grams[order], counts=counts[order]: counts[np.searchsorted(grams, g)])

    kinds = "doc_id long, train boolean, n_tokens long, n_frequent long, frequent double, score double, rare array<long>"
    if size > BROADCAST_BYTES:
        scored = with_sent_counts(rows, held, parts).mapInArrow(score_sent, kinds)
    else:
        table = held.select("part", "bits").toArrow()
        model = CountFilter.of(dict(zip(table.column("part").to_pylist(), table.column("bits").to_pylist(), strict=True)), parts)
        scored = rows.mapInArrow(lambda batches: (score(b, model.counts) for b in text_blocks(batches)), kinds)
    scored = stored(scored.withColumn("_row", F.monotonically_increasing_id()), "scored")
    others = (scored.select("_row", F.explode("rare").alias("word")).join(words.filter(~frequent), "word")
              .groupBy("_row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum")))
    zero = F.lit(0)
    return scored.drop("rare").join(others, "_row", "left").select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", zero)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequent") + F.coalesce("rare_sum", zero) - F.col("n_tokens") * float(np.log10(whole))).alias("base_score"),
        "score")


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; every seventh by its id's hash is held out from learning."""
    return score_texts(read_documents(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
