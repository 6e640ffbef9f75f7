"""Mix domains to target weights by soft membership.

A classifier learned from a labelled table gives every document a probability
for each domain. Projected gradient steps then fit a nonnegative rate (expected
number of copies) for every document, so that the expected tokens of all
domains match their targets in the least-squares sense.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import hash_fraction, helper_names, read_documents, stored, text_blocks

# At most about so many labelled texts of each domain are learned from.
DOMAIN_SAMPLE = 500

# Without given weights, a domain's weight is its share of tokens to this
# power, which lifts small domains.
SMOOTHING = 0.7

# Fitting ends when every domain is this close to its target, or with a
# warning that names the remaining distance after MAX_STEPS.
TOLERANCE = 0.001
MAX_STEPS = 40


@dataclass
class DomainModel:
    """Log-probabilities of byte pairs by domain."""

    domains: list[str]
    weights: np.ndarray
    sharpness: float = 10.0

    def posteriors(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Words of each text and its probability for each domain; texts without byte pairs get equal ones."""
        data = np.frombuffer(b"".join(b" %b " % (t or b"") for t in texts), np.uint8)
        sizes = np.fromiter((len(t or b"") + 2 for t in texts), np.int64, len(texts))
        starts = np.cumsum(sizes) - sizes
        blank = (data == 32) | (data - np.uint8(9) < 5)
        words = np.add.reduceat(blank & ~np.append(blank[1:], True), starts)
        pairs = data[:-1].astype(np.int32) << 8 | data[1:]
        summed = np.stack([np.add.reduceat(np.append(w[pairs], 0).astype(np.float64), starts)
                           for w in self.weights], axis=1)
        means = self.sharpness * summed / sizes[:, None] * (words > 0)[:, None]
        likely = np.exp(means - means.max(axis=1, keepdims=True))
        return words, likely / likely.sum(axis=1, keepdims=True)


def fit_domains(documents: DataFrame, domains: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DomainModel:
    """Learn from a sample of the labelled table ``domains`` (``doc_id``, ``domain``).

    The sample is chosen by a hash of the id, DOMAIN_SAMPLE texts of a domain
    at most on average. Rows without id or domain are left out.
    """
    named = domains.toDF("_id", "_domain").filter("_id IS NOT NULL AND _domain IS NOT NULL")
    sizes = {r["_domain"]: r["n"] for r in named.groupBy("_domain").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return DomainModel([], np.zeros((0, 1 << 16), np.float32))
    names = sorted(sizes)
    limit = F.element_at(F.create_map(*[F.lit(x) for d in names for x in (d, DOMAIN_SAMPLE / sizes[d])]),
                         F.col("_domain"))
    sample = named.filter(hash_fraction("_id") < limit)
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text")).join(
        F.broadcast(sample), "_id").select("text", F.col("_domain").alias("domain"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((len(names), 1 << 16), np.int64)
        for batch in batches:
            for text, domain in zip(batch.column("text"), batch.column("domain").to_pylist(), strict=True):
                data = np.frombuffer(b" %b " % (text.as_py() or b""), np.uint8).astype(np.int32)
                pairs[names.index(domain)] += np.bincount(data[:-1] << 8 | data[1:], minlength=1 << 16)
        domain, pair = np.nonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(domain), pa.array(pair), pa.array(pairs[domain, pair])],
                                         names=["domain", "pair", "n"])

    table = texts.mapInArrow(count, "domain long, pair long, n long").groupBy("domain", "pair").agg(
        F.sum("n").alias("n")).toArrow()  # 65,536 pairs for each domain at most
    counts = np.full((len(names), 1 << 16), 0.1)
    counts[table.column("domain").to_numpy(), table.column("pair").to_numpy()] += table.column("n").to_numpy()
    return DomainModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def membership(model: DomainModel, text: Column) -> Column:
    """Struct of a text's ``tokens`` (words) and its probability for each domain."""

    @F.arrow_udf("struct<tokens: long, domains: array<double>>")
    def member(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            parts = []
            for block in text_blocks([pa.RecordBatch.from_arrays([array], names=["text"])], 2_000_000):
                tokens, shares = model.posteriors(block.column("text").to_pylist())
                ends = np.arange(len(tokens) + 1, dtype=np.int32) * shares.shape[1]
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(tokens.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(shares.ravel()))],
                    names=["tokens", "domains"]))
            yield pa.concat_arrays(parts) if parts else pa.array(
                [], pa.struct([("tokens", pa.int64()), ("domains", pa.list_(pa.float64()))]))

    return member(text.cast("binary"))


def rate(member: Column, steps: list[list[float]]) -> Column:
    """A document's rate after the given steps: each lowers it by the excess of its domains, never below 0."""
    value = F.lit(1.0)
    for excess in steps:
        value = F.greatest(F.lit(0.0), value - sum(
            (member["domains"][k] * F.lit(x) for k, x in enumerate(excess)), F.lit(0.0)))
    return value


def fit_steps(members: DataFrame, domains: list[str], weights: Mapping[str, float] | None = None) -> list[list[float]]:
    """Projected gradient steps that bring expected tokens by domain to their targets.

    ``members`` has the column ``member``. The total is set so that the domain
    with the most tokens for its weight keeps them all and none must shrink.
    Every pass only sums tokens by domain; rates follow from the steps so far.
    """
    def totals(steps: list[list[float]]) -> np.ndarray:
        tokens = F.col("member.tokens") * rate(F.col("member"), steps)
        sums = members.agg(*[F.coalesce(F.sum(tokens * F.col("member.domains")[k]), F.lit(0.0)).alias(f"d{k}")
                             for k in range(len(domains))]).first()
        return np.array(sums, float)

    if not domains:
        return []
    held = totals([])
    if not held.sum():
        return []
    wanted = np.array([weights.get(d, 0.0) for d in domains]) if weights else (held / held.sum()) ** SMOOTHING
    wanted = wanted / wanted.sum()
    target = wanted * (held / np.maximum(wanted, 1e-12))[wanted > 0].max()
    steps: list[list[float]] = []
    now = held
    while len(steps) < MAX_STEPS and np.abs(now - target).max() > TOLERANCE * target.sum() / len(domains):
        steps.append(((now - target) / np.maximum(held, 1.0)).tolist())
        now = totals(steps)
    distance = np.abs(now - target).max() / target.sum()
    if distance * len(domains) > TOLERANCE:
        warnings.warn(f"after {len(steps)} steps a domain is still {distance:.2%} of all tokens away from its target", stacklevel=2)
    return steps


def copies(rates: Column, doc_id: Column) -> Column:
    """Whole copies for a rate: its whole part, and one more with the probability of the rest, drawn by the id."""
    draw = F.pmod(F.xxhash64(doc_id, F.lit("copies")), F.lit(1_000_000)) / 1e6
    return (F.floor(rates) + (draw < rates - F.floor(rates)).cast("int")).cast("int")


def document_rates(documents: DataFrame, domains: DataFrame, weights: Mapping[str, float] | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rate and copies of every document.

    Returns ``doc_id``, ``tokens``, ``membership`` (probability by domain),
    ``rate`` and ``copies``. ``weights`` holds the target share of tokens by
    domain; a domain left out gets none. By default small domains are lifted
    (SMOOTHING). Null and empty texts have no tokens and belong to all domains
    alike; ids may repeat or be null; other columns are ignored.
    """
    model = fit_domains(documents, domains, id_col, text_col)
    members = stored(documents.select(F.col(id_col).cast("long").alias("doc_id"),
                                      membership(model, F.col(text_col)).alias("member")), "members")
    rates = rate(F.col("member"), fit_steps(members, model.domains, weights))
    names = F.array(*map(F.lit, model.domains)).cast("array<string>")
    return members.select(
        "doc_id", F.col("member.tokens").alias("tokens"),
        F.map_from_arrays(names, "member.domains").alias("membership"), rates.alias("rate"),
        copies(rates, F.col("doc_id")).alias("copies"))


def mixed(documents: DataFrame, domains: DataFrame, weights: Mapping[str, float] | None = None,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, each repeated as often as the mix asks for, with all columns."""
    model = fit_domains(documents, domains, id_col, text_col)
    member = membership(model, F.col(text_col))
    steps = fit_steps(stored(documents.select(member.alias("member")), "members"), model.domains, weights)
    found, copy = helper_names("member", "copy")
    times = copies(rate(F.col(found), steps), F.col(id_col))
    return (documents.withColumn(found, member).withColumn(copy, F.explode(F.array_repeat(F.lit(0), times)))
            .select(*documents.columns))


def language_labels(documents: DataFrame) -> DataFrame:
    """Each document's language as its domain."""
    return documents.select("doc_id", F.col("lang").alias("domain"))


def run_document_rates(spark: SparkSession, folder: str) -> DataFrame:
    documents = read_documents(spark, folder)
    return document_rates(documents, language_labels(documents))
