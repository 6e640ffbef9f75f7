"""Toxicity scores from class-conditional Kneser-Ney models over the bytes of words.

A byte is predicted from up to five bytes before it in its word. Toxic and
ordinary texts each have their own counts for the longest context; both back
off to the same continuation counts of shorter contexts. Where neither class
has seen a context, the models agree, so rare words say nothing, while a new
ending of a known insult still counts. Most words of a toxic text are ordinary, so its
likelihood mixes both models. A text's score comes from the difference of its
toxic and ordinary log-likelihoods per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import HashedValues, ascii_words, hash_fraction, mix64, read_documents, text_blocks, word_codes
from touchline.sources.tables import table_path

# At most about so many labelled texts of each class are learned from.
TOXIC_SAMPLE = 3_000
ORDINARY_SAMPLE = 6_000

# Share of a toxic text's words that its own model writes; ordinary words make up the rest.
EXPRESSIONS = 0.001

CONTEXT = 5
DISCOUNT = 0.75
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _positions(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words, each word with a blank before and after it; every byte's word and place in it."""
    data = np.frombuffer(b"".join(b" %b " % w for w in words), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    starts = (np.cumsum(sizes) - sizes).astype(np.int32)
    return data, word, np.arange(len(data), dtype=np.int32) - np.repeat(starts, sizes)


def _keys(data: np.ndarray, place: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte a key of the ``context`` bytes before it, and one of them and the byte."""
    before = np.zeros(len(data), np.uint64)
    for i in range(context, 0, -1):
        inside = place >= i
        before[inside] = mix64(before[inside] * _GOLDEN + data[np.flatnonzero(inside) - i] + np.uint64(1))
    return before, mix64(before * _GOLDEN + data + np.uint64(512))


def _totals(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The summed weights of each key, and whether a position is the first with its key."""
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    new = np.zeros(len(keys), bool)
    new[first] = True
    return np.bincount(group, weights)[group], new


@dataclass
class ToxicityModel:
    """Log-likelihood differences by context and byte, and the curve that turns their mean into a score."""

    differences: HashedValues
    share: float
    slope: float = 1.0
    offset: float = 0.0

    def per_word(self, texts: list[bytes | None]) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of each text, divided by its words, on a log scale."""
        codes, ends, words = word_codes(map(ascii_words, texts))
        if not words:
            return np.full(len(texts), np.log(1e-4))
        data, word, place = _positions(words)
        before, whole = _keys(data, place, CONTEXT)
        known = self.differences.get(whole, self.differences.get(before))
        of_word = np.bincount(word, np.where(place > 0, known, 0), len(words))
        of_word = np.log1p(EXPRESSIONS * np.expm1(np.minimum(of_word, 50)))
        summed = np.concatenate([[0], np.cumsum(of_word[codes])])
        means = (summed[ends[1:]] - summed[ends[:-1]]) / np.maximum(np.diff(ends), 1)
        return np.log(np.maximum(means, 0) + 1e-4)

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        means = self.per_word(texts)
        scores = 1 / (1 + np.exp(-np.clip(self.slope * means + self.offset, -30, 30)))
        return np.where([bool(t and t.strip()) for t in texts], scores, self.share)


def _packed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words with up to CONTEXT bytes before it and their number, in one integer; and the byte's word."""
    data, word, place = _positions(words)
    told = np.flatnonzero(place > 0)
    known = np.minimum(place[told], CONTEXT)
    packed = data[told] | known.astype(np.uint64) << np.uint64(8 * CONTEXT + 8)
    for i in range(1, CONTEXT + 1):
        packed |= np.where(known >= i, data[np.maximum(told - i, 0)], np.uint64(0)) << np.uint64(8 * i)
    return packed, word[told]


def _packed_keys(packed: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys that ``_keys`` gives for bytes with their contexts."""
    known = packed >> np.uint64(8 * CONTEXT + 8)
    before = np.zeros(len(packed), np.uint64)
    for i in range(context, 0, -1):
        byte = packed >> np.uint64(8 * i) & np.uint64(255)
        before = np.where(known >= i, mix64(before * _GOLDEN + byte + np.uint64(1)), before)
    return before, mix64(before * _GOLDEN + (packed & np.uint64(255)) + np.uint64(512))


def fit_differences(packed: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> HashedValues:
    """Fit both models on distinct bytes with their contexts and how often each occurs in toxic and in ordinary texts."""
    n = len(packed)
    p = np.full(n, 1 / 256)
    before, whole = _packed_keys(packed, 0)
    for context in range(1, CONTEXT + 1):
        longer = _packed_keys(packed, context)
        # Continuation counts: in how many longer contexts a byte follows this one.
        new = _totals(longer[1], np.ones(n))[1].astype(float)
        p = _discounted(before, whole, new, p)[0]
        before, whole = longer
    seen, unseen, known = np.zeros(n), np.zeros(n), np.ones(n, bool)
    for sign, counts in ((1, toxic), (-1, ordinary)):
        of_class, left = _discounted(before, whole, counts, p)
        seen += sign * np.log(of_class)
        unseen += sign * np.log(left)
        known &= left < 1
    unseen[~known] = 0  # only a class that knows the context could be surprised, which says nothing
    keys, first = np.unique(np.concatenate([whole, before]), return_index=True)
    return HashedValues.build(keys, np.concatenate([seen, unseen])[first].astype(np.float32))


def _discounted(before: np.ndarray, whole: np.ndarray, counts: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kneser-Ney probability of each byte given its context, backing off to ``p``, and the share of the backoff."""
    follows, first = _totals(whole, counts)
    total, _ = _totals(before, counts)
    kinds, _ = _totals(before, (first & (follows > 0)).astype(float))
    left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
    return np.maximum(follows - DISCOUNT, 0) / np.maximum(total, 1) + left * p, left


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        codes, ends, words = word_codes(map(ascii_words, batch.column("text").to_pylist()))
        toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False), np.diff(ends)) == 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array(np.bincount(codes[toxic], minlength=len(words)).astype(np.int64)),
             pa.array(np.bincount(codes[~toxic], minlength=len(words)).astype(np.int64))],
            names=["word", "toxic", "ordinary"])


def _context_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed, word = _packed(batch.column("word").to_pylist())
        packed, group = np.unique(packed, return_inverse=True)
        sums = [np.bincount(group, batch.column(c).to_numpy()[word], len(packed)).astype(np.int64) for c in ("toxic", "ordinary")]
        yield pa.RecordBatch.from_arrays([pa.array(packed.astype(np.int64)), *map(pa.array, sums)], names=["packed", "toxic", "ordinary"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> ToxicityModel:
    """Learn from a sample of labelled texts (``labels``: ``doc_id``, ``toxic``).

    The sample is chosen by a hash of the id and bounded by TOXIC_SAMPLE and
    ORDINARY_SAMPLE, so the counts that reach the driver are bounded too.
    A quarter of it is held back to fit the curve from differences to scores.
    Rows without id or label are left out. Without texts of both classes
    nothing can be learned and every score is the share of toxic labels, 0
    without labels.
    """
    labelled = labels.select(F.col("doc_id").alias("_id"), "toxic").filter("_id IS NOT NULL AND toxic IS NOT NULL")
    n = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = n.get(1, 0) / max(1, sum(n.values()))
    share_of = lambda toxic, most: most / max(1, n.get(toxic, 0))
    sample = labelled.filter(hash_fraction("_id") < F.when(F.col("toxic") == 1, share_of(1, TOXIC_SAMPLE))
                             .otherwise(share_of(0, ORDINARY_SAMPLE)))
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text")).join(
        F.broadcast(sample), "_id")  # about TOXIC_SAMPLE + ORDINARY_SAMPLE rows at most
    held = F.pmod(F.xxhash64("_id", F.lit("curve")), F.lit(4)) == 0
    counts = (texts.filter(~held).select("text", "toxic").mapInArrow(_word_counts, "word binary, toxic long, ordinary long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
              .mapInArrow(_context_counts, "packed long, toxic long, ordinary long")
              .groupBy("packed").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))).toArrow()
    toxic, ordinary = (counts.column(c).to_numpy().astype(float) for c in ("toxic", "ordinary"))
    if not toxic.sum() or not ordinary.sum():
        return ToxicityModel(HashedValues.build(np.zeros(0, np.uint64), np.zeros(0)), share, 0.0,
                             float(np.log(max(share, 1e-9) / max(1 - share, 1e-9))))
    model = ToxicityModel(fit_differences(counts.column("packed").to_numpy().astype(np.uint64), toxic, ordinary), share)

    def means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(model.per_word(batch.column("text").to_pylist())), batch.column("toxic").cast(pa.int32())],
                names=["mean", "toxic"])

    curve = texts.filter(held).select("text", "toxic").mapInArrow(means, "mean double, toxic int").toArrow()
    model.slope, model.offset = fit_curve(curve.column("mean").to_numpy(), curve.column("toxic").to_numpy() == 1, share)
    return model


def fit_curve(means: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Logistic curve through labelled means, with both classes weighted to their shares among all labels."""
    if toxic.all() or not toxic.any():
        return 20.0, 0.0
    weight = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    scale = means.std() or 1.0
    x = np.column_stack([means / scale, np.ones(len(means))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + 0.01 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1, 4 / np.abs(step).max()) if np.abs(step).max() > 1e-9 else 0
    return float(w[0] / scale), float(w[1])


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score column from 0 to 1 for a text column; null and empty texts get the share of toxic labels."""

    @F.arrow_udf("double")
    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            blocks = text_blocks([pa.RecordBatch.from_arrays([array], names=["text"])], 2_000_000)
            scores = [model.scores(b.column("text").to_pylist()) for b in blocks]
            yield pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(text.cast("binary"))


def toxicity_scores(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Score every text, with a fifth of all ids held out from learning.

    Returns ``doc_id``, ``held_out`` (crc32 of the id's digits is divisible by
    5), ``score`` and ``predicted`` (1 from a score of 0.5). A null id isn't
    held out. Labels serve learning only.
    """
    held_out = lambda column: F.coalesce(F.crc32(column.cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(documents, labels.filter(~held_out(F.col("doc_id"))), id_col, text_col)
    return (documents.select(F.col(id_col).cast("long").alias("doc_id"), toxicity(model, F.col(text_col)).alias("score"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity_scores(read_documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))
