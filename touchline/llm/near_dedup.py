"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set holds its distinct two-word shingles. Signatures are sorted
in several orders, each starting with other values of the signature. In an
order, documents with the longest common prefix stand side by side: where
many documents share a prefix, neighbours agree in a deeper one, and where few
do, a short one is enough. Neighbours are candidates, and so are the smallest
document of the region that shares the shortest allowed prefix and the one that
shares most regions with others, mostly the original of independent edits.
Candidates are confirmed on the full sets of shingles. Where a region is larger
than the neighbours cover and still holds several groups, all its documents of
different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.common import (ascii_words, mix64, read_documents, split_by_marks, stored, text_blocks, word_codes,
                                  word_hashes, without_ids)
from touchline.llm.components import connected_components

# Documents are linked when 100 * intersection >= LINK_PERCENT * union.
LINK_PERCENT = 80

# Two sets with a similarity of 0.8 agree in all of MIN_DEPTH values with
# probability 0.41, so that all of ORDERS miss them with probability 3e-5.
ORDERS = 20
MIN_DEPTH = 4
MORE_DEPTH = 2

# Neighbours on one side that a document is compared with in each order.
NEIGHBOURS = 4

# Regions of more documents are cut along their order, so that no task holds a whole one.
REGION_ROWS = 2_000

# Shingles on each side of a comparison within one task, on average.
BLOCK_SHINGLES = 200_000

_VALUES = ORDERS * MIN_DEPTH
_FACTORS = np.random.default_rng(8).integers(0, 2**63, _VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, one text after the other, and their numbers."""
    codes, ends, words = word_codes(map(ascii_words, texts))
    hashes = mix64(word_hashes(words))[codes]
    pairs = mix64(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) if len(hashes) else hashes
    sets = [np.unique(pairs[a:b - 1]) if b - a > 1 else hashes[a:b]
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
    return np.concatenate([hashes[:0], *sets]), np.array([len(s) for s in sets], np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, 2_000_000):
        shingles, sizes = shingle_sets(batch.column("text").to_pylist())
        filled = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[filled]
        signatures = np.zeros((len(sizes), _VALUES), np.uint32)
        low, high = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
        if len(filled):
            for i, factor in enumerate(_FACTORS):
                signatures[filled, i] = np.minimum.reduceat(shingles * factor, starts) >> np.uint64(32)
            low[filled] = np.add.reduceat(shingles, starts)
            high[filled] = np.add.reduceat(mix64(shingles ^ np.uint64(0x5851F42D4C957F2D)), starts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
             pa.array([s.tobytes() for s in signatures], pa.binary())],
            names=["doc_id", "n_shingles", "set_low", "set_high", "signature"])


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and order: the region (order and shortest prefix) and the values after it."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(n, _VALUES)
        values = values.astype(np.uint64)
        for order in range(ORDERS):
            turned = np.roll(values, -order * MIN_DEPTH, axis=1)
            region = np.full(n, order, np.uint64)
            for i in range(MIN_DEPTH):
                region = mix64(region * np.uint64(0x9E3779B97F4A7C15) + turned[:, i] + np.uint64(1))
            rest = turned[:, MIN_DEPTH] << np.uint64(32) | turned[:, MIN_DEPTH + 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(region.view(np.int64)), pa.array(rest.view(np.int64)), batch.column("doc_id"),
                 batch.column("n_shingles")], names=["region", "rest", "doc_id", "n_shingles"])


def _shingles(text: bytes | None) -> set:
    words = ascii_words(text)
    return set(zip(words, words[1:], strict=False)) if len(words) > 1 else set(words)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, others = None, set()
    for batch in batches:
        linked = []
        for text, other, text_b in zip(batch.column("text_a").to_pylist(), batch.column("b").to_pylist(),
                                       batch.column("text_b"), strict=True):
            if other != last:
                last, others = other, _shingles(text_b.as_py())
            own = _shingles(text)
            both = len(own & others)
            linked.append(100 * both >= LINK_PERCENT * (len(own) + len(others) - both) > 0)
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _confirm, "a long, b long")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, 2_000_000):
        shingles, sizes = shingle_sets(batch.column("text").to_pylist())
        ends = np.cumsum(sizes).tolist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([shingles[a:b].tobytes() for a, b in zip([0, *ends], ends, strict=False)], pa.binary())],
            names=["doc_id", "shingles"])


def joining_links(ids: np.ndarray, groups: np.ndarray, outside: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all groups which similar documents connect, where one of the two is ``outside``.

    Each outside document is compared with all others until one group is left.
    Documents made of common shingles come first, since they join most.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    common = np.add.reduceat(np.bincount(codes)[codes], starts) / sizes
    groups, held, links = groups.copy(), np.zeros(codes.max() + 1, bool), []
    for i in sorted(np.flatnonzero(outside).tolist(), key=lambda i: -common[i]):
        others = groups != groups[i]
        if not others.any():
            break
        own = codes[starts[i]:starts[i] + sizes[i]]
        held[own] = True
        both = np.add.reduceat(held[codes], starts, dtype=np.int64)
        held[own] = False
        similar = np.flatnonzero(others & (100 * both >= LINK_PERCENT * (sizes + sizes[i] - both)))
        joined, first = np.unique(groups[similar], return_index=True)
        links += [(int(ids[i]), int(ids[j])) for j in similar[first]]
        groups[np.isin(groups, joined)] = groups[i]
    return links


def _join_block(table: pa.Table) -> pa.Table:
    links = joining_links(table.column("doc_id").to_numpy(), table.column("component").to_numpy(),
                          table.column("outside").to_numpy(), [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()])
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def links_between_groups(crowded: DataFrame, groups: DataFrame, rows: DataFrame) -> DataFrame | None:
    """Links between documents of one region (``crowded``) that ``groups`` leaves apart; none if no region has such documents.

    Two documents of different groups aren't both in the region's largest
    group, so it is enough to compare the documents outside it with all. Both
    sides are split into blocks, and each pair of blocks is one task's work.
    """
    members = crowded.join(groups, crowded["doc_id"] == groups["node"], "left").select(
        "region", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    sizes = members.groupBy("region", "component").agg(F.sum("n_shingles").alias("size"))
    blocks = lambda size: F.ceil(size / BLOCK_SHINGLES).cast("int")
    mixed = stored(sizes.groupBy("region").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"), blocks(F.sum("size")).alias("blocks"),
        blocks(F.sum("size") - F.max("size")).alias("outside_blocks")).filter("outside_blocks > 0"), "mixed-regions")
    if mixed.isEmpty():
        return None
    members = stored(split_by_marks(members, F.col("region"), mixed.select("region"))[0].join(mixed, "region"), "apart")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    block = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    columns = ["region", "doc_id", "component"]
    placed = members.select(*columns, F.lit(False).alias("outside"), every("outside_blocks").alias("i"), block("blocks").alias("j")).unionByName(
        members.filter("component != largest").select(
            *columns, F.lit(True).alias("outside"), block("outside_blocks").alias("i"), every("blocks").alias("j")))
    ids = members.select("doc_id").distinct()
    sets = split_by_marks(rows, F.col("doc_id"), ids)[0].mapInArrow(_sets, "doc_id long, shingles binary").filter(
        F.length("shingles") > 0)
    return placed.join(sets, "doc_id").groupBy("region", "i", "j").applyInArrow(_join_block, "a long, b long")


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-duplicates of every row.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (smallest id
    that links lead to, the row's own included) and ``kept``, true for the
    row with that id. Documents with equal sets are linked as one. Documents
    without words have an empty set and no links. Rows that share an id count
    as one document; a row without an id has no links, a null component, and
    is kept. Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    sketches = stored(rows.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_low long, set_high long, signature binary"), "sketches")

    same_set = ["set_low", "set_high", "n_shingles"]
    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = stored(linkable.groupBy(same_set).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows")), "sets")
    firsts = linkable.select("doc_id", *same_set, "signature").join(
        sets.select("first_id", *same_set), same_set).filter("doc_id = first_id")

    places = stored(firsts.select("doc_id", "n_shingles", "signature").mapInArrow(
        _orders, "region long, rest long, doc_id long, n_shingles long"), "places")
    # Neighbours are all others in regions of up to NEIGHBOURS + 1 documents.
    large_regions = stored(places.groupBy("region").agg(
        F.count("*").alias("members"), F.min(F.struct("doc_id", "n_shingles")).alias("first")).filter(
        F.col("members") > NEIGHBOURS + 1), "large-regions")
    wide = F.col("members") > REGION_ROWS
    cut, whole = split_by_marks(places, F.col("region"), large_regions.filter(wide).select("region"))
    parts = whole.withColumn("part", F.lit(0)).unionByName(
        cut.repartitionByRange("region", "rest", "doc_id").withColumn("part", F.spark_partition_id()))

    in_part = Window.partitionBy("region", "part")
    in_order = in_part.orderBy("rest", "doc_id")
    near = [F.lag(F.struct("doc_id", "n_shingles"), i).over(in_order) for i in range(1, NEIGHBOURS + 1)]
    hub = F.min(F.struct("doc_id", "n_shingles")).over(in_part)
    neighbours = (parts
                  .select("doc_id", "n_shingles", F.array(hub, *near).alias("near"))
                  .select("doc_id", "n_shingles", F.posexplode("near").alias("place", "other")))
    small = F.least("n_shingles", "other.n_shingles")
    large = F.greatest("n_shingles", "other.n_shingles")
    candidates = (neighbours.filter(F.col("other.doc_id") != F.col("doc_id"))
                  .filter(100 * small >= LINK_PERCENT * large)
                  .groupBy(F.greatest("doc_id", "other.doc_id").alias("a"), F.least("doc_id", "other.doc_id").alias("b"))
                  .agg(F.max(F.col("place") == 0).alias("hub")))

    crowded = split_by_marks(places.select("region", "doc_id", "n_shingles"), F.col("region"), large_regions.select("region"))[0]
    crowded = stored(crowded.join(large_regions, "region"), "crowded")
    met = crowded.groupBy("doc_id").agg(F.sum("members").alias("met"))
    centres = crowded.join(met, "doc_id").groupBy("region").agg(F.max_by("doc_id", F.struct("met", "doc_id")).alias("centre"))
    central = crowded.join(centres, "region").filter("doc_id != centre").select(
        F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b"), F.lit(False).alias("hub"))
    firsts_of_cut = crowded.filter(wide & (F.col("first.doc_id") != F.col("doc_id"))).select(
        F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b"), F.lit(True).alias("hub"))
    candidates = stored(candidates.unionByName(central.distinct()).unionByName(firsts_of_cut.distinct()), "candidates")

    ids = candidates.select("a").union(candidates.select("b")).distinct()
    texts, _ = split_by_marks(rows, F.col("doc_id"), ids)
    texts = stored(texts, "texts")

    # Most documents of a group are linked with its smallest one; only
    # candidates that this leaves in different groups are compared after it.
    links = stored(confirmed(candidates.filter("hub").groupBy("a").agg(F.min("b").alias("b")), texts), "hub-links")
    groups = connected_components(links)
    of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
    apart = candidates.join(of("a"), "a", "left").join(of("b"), "b", "left").filter(
        F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b").distinct()
    links = links.unionByName(confirmed(apart, texts))

    equal = linkable.join(sets.filter("rows > 1").select("first_id", *same_set), same_set).filter(
        "doc_id > first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(links.unionByName(equal))
    more = links_between_groups(crowded, groups, rows)
    if more is not None:
        more = stored(more, "more-links")
        if not more.isEmpty():
            groups = connected_components(groups.toDF("a", "b").unionByName(more))
    component = F.coalesce("component", "doc_id")
    return sketches.join(groups, sketches["doc_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest id, with all its columns.

    Rows are dropped by id, so an id that stands for several different texts
    stays: one of them may have no near-duplicate.
    """
    groups = near_duplicate_groups(documents, id_col, text_col)
    copies = stored(groups.filter("NOT kept").select("doc_id").distinct(), "near-copies")
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text"))
    several = (split_by_marks(texts, F.col("doc_id"), copies)[0].groupBy("doc_id")
               .agg(F.min("text").alias("low"), F.max("text").alias("high")).filter("low != high"))
    return without_ids(documents, copies.join(several, "doc_id", "left_anti"), id_col)


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_groups(read_documents(spark, folder))
