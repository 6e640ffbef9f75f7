"""Groups of near-duplicate vectors: spherical k-means cells, then blocked cosine products within each cell.

Centres are fitted on a bounded sample. Every vector lives in the cell of its
nearest centre and also visits cells whose border it is close to, so a pair
meets even where a border runs between its two vectors. Cells are compared in
blocks of bounded size, so no task holds a whole cell. Vectors very close to
the centre of their cell (its core) are all alike by the triangle inequality:
their links are counted, not compared, so a large group of copies costs no
more than its size.

Whether a pair on both sides of a border meets depends on how far its
difference points across that border. ``reach`` is that distance in standard
deviations of a difference with random direction: at 4, fewer than one in
10,000 of the pairs that are barely alike are missed. From the square root of
the vectors' length on, no pair can be missed, at the price of more visits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import hash_fraction, stored
from touchline.llm.components import connected_components
from touchline.llm.vectors import usable_vectors, vector_matrix
from touchline.sources.tables import table_path

SIMILARITY = 0.9
REACH = 4.0
# Numbers in the sample that centres are fitted on (32 MB), and the most centres.
SAMPLE_NUMBERS = 4_000_000
MAX_CELLS = 2048
# Vectors in one block of a cell; a task compares two blocks at a time.
BLOCK = 2048
# The parts of a cell: its own vectors outside the core, those in the core, and vectors of other cells.
OTHERS, CORE, VISITORS = range(3)

PLACED = "id long, unit binary, home int, cells array<int>, core boolean"
FOUND = "id long, links long, least long"


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 5) -> np.ndarray:
    """Spherical k-means: at most ``cells`` unit centres for a sample of unit vectors.

    Starts from sample vectors that aren't alike, so a large group of copies
    gets one centre and not many.
    """
    nearest = np.full(len(sample), -1.0)
    chosen = []
    while len(chosen) < cells and nearest.min() < 0.8:
        chosen.append(int(np.argmax(nearest < 0.8)))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
        nearest[chosen[-1]] = 1.0
    centres = sample[chosen]
    for _ in range(rounds):
        home = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        norms = np.linalg.norm(sums, axis=1)
        moved = norms > 1e-9
        centres[moved] = sums[moved] / norms[moved, None]
    return centres


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors scaled to length 1; a zero vector stays zero."""
    rows = vector_matrix(column)
    rows = rows / np.maximum(np.abs(rows).max(1, initial=0), 1e-300)[:, None]  # squares of tiny or huge numbers stay in range
    return rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-300)[:, None]


def place(batches: Iterator[pa.RecordBatch], centres: np.ndarray, similarity: float, reach: float) -> Iterator[pa.RecordBatch]:
    """Give each vector its cell, all cells it takes part in, and whether it belongs to its cell's core."""
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    np.fill_diagonal(apart, 1)
    # Two linked vectors are at most this far apart; one of them is within half of it from any border between them.
    distance = np.sqrt(2 - 2 * similarity)
    border = distance / 2 * min(1.0, reach / np.sqrt(centres.shape[1])) + 1e-9
    core = np.sqrt((1 + similarity) / 2) + 1e-9
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            units = unit_vectors(part.column("vector"))
            near = units @ centres.T
            home = near.argmax(1)
            best = near[np.arange(len(units)), home]
            rows, cells = np.nonzero(best[:, None] - near <= border * apart[home])
            offsets = np.searchsorted(rows, np.arange(len(units) + 1))
            real = units.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([u.tobytes() for u in units], pa.binary()), pa.array(home, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(cells, pa.int32())),
                 pa.array(best >= core)], ["id", "unit", "home", "cells", "core"]).filter(pa.array(real))


def spanning_labels(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest member of the connected group of each of ``size`` nodes, given links between ``a`` and ``b``."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def compare_blocks(table: pa.Table, similarity: float) -> pa.Table:
    """Links between two blocks of a cell (or within one): their number per vector, and links that connect each group."""
    table = table.sort_by("id")
    ids, home, block = (table.column(c).to_numpy() for c in ("id", "home", "block"))
    cell, first, second = (table.column(c)[0].as_py() for c in ("cell", "first", "second"))
    units = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(len(ids), -1)
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    foreign = np.unique(home[home != cell])
    # Whether a vector also takes part in the home cell of a visitor.
    cells = table.column("cells").combine_chunks()
    visits = np.zeros((len(ids), len(foreign) + 1), bool)
    if len(foreign):
        row = np.repeat(np.arange(len(ids)), cells.value_lengths().to_numpy())
        flat = cells.flatten().to_numpy()
        at = np.minimum(np.searchsorted(foreign, flat), len(foreign) - 1)
        known = foreign[at] == flat
        visits[row[known], at[known]] = True
    column = np.where(home == cell, len(foreign), np.searchsorted(foreign, home))
    pairs = []
    for start in range(0, len(left), 512):
        part = left[start:start + 512]
        i, j = np.nonzero(units[part] @ units[right].T >= similarity)
        i, j = part[i], right[j]
        keep = ids[i] != ids[j]
        if first == second:
            keep &= i < j
        i, j = i[keep], j[keep]
        # A pair with one visitor may meet in the other cell too; it counts in the cell with the smaller number.
        mine, guest = np.where(home[i] == cell, i, j), np.where(home[i] == cell, j, i)
        twice = visits[mine, column[guest]] & (home[guest] < cell)
        pairs.append((i[~twice], j[~twice]))
    i, j = (np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (np.zeros(0, int),) * 2
    links = np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
    least = ids[spanning_labels(i, j, len(ids))]
    linked = links > 0
    return pa.table({"id": ids[linked], "links": links[linked], "least": least[linked]})


def links_of_one_length(usable: DataFrame, count: int, length: int, similarity: float, reach: float) -> DataFrame:
    """Number of links and one linked id that connects its group, per part of a comparison (``FOUND``)."""
    spark = usable.sparkSession
    most = max(1, SAMPLE_NUMBERS // length)
    sample = usable.filter(hash_fraction("id") < most / count).limit(2 * most).toArrow()
    centres = np.zeros((1, length))
    if sample.num_rows:
        units = unit_vectors(sample.column("vector").combine_chunks())
        units = units[units.any(axis=1)]
        if len(units):
            centres = fit_centres(units, min(MAX_CELLS, 1 + int(np.sqrt(count) / 2)))
    shared = spark.sparkContext.broadcast(centres)
    placed = stored(usable.mapInArrow(lambda batches: place(batches, shared.value, similarity, reach), PLACED), "placed")

    def compare(table: pa.Table) -> pa.Table:
        return compare_blocks(table, similarity)

    core = (placed.filter("core").groupBy(F.col("home").alias("cell"), "id").agg(F.count("*").alias("own")))
    sizes = core.groupBy("cell").agg(F.sum("own").alias("size"), F.min("id").alias("least"))
    within = (core.join(F.broadcast(sizes), "cell").filter("size > own")
              .select("id", (F.col("own") * (F.col("size") - F.col("own"))).alias("links"), "least"))

    members = placed.withColumn("cell", F.explode("cells")).withColumn(
        "part", F.when(F.col("cell") != F.col("home"), VISITORS).when(F.col("core"), CORE).otherwise(OTHERS))
    # At most MAX_CELLS rows: the first block of each part of a cell, with the blocks numbered through.
    filled = lambda part: F.ceil(F.count_if(F.col("part") == part) / BLOCK).cast("int")
    blocks = (members.groupBy("cell").agg(filled(OTHERS).alias("core_from"), filled(CORE).alias("core_blocks"),
                                          filled(VISITORS).alias("visitor_blocks"))
              .select("cell", "core_from", (F.col("core_from") + F.col("core_blocks")).alias("visitors_from"), "visitor_blocks")
              .withColumn("end", F.col("visitors_from") + F.col("visitor_blocks")))
    first = F.when(F.col("part") == OTHERS, 0).when(F.col("part") == CORE, F.col("core_from")).otherwise(F.col("visitors_from"))
    after = (F.when(F.col("part") == OTHERS, F.col("core_from")).when(F.col("part") == CORE, F.col("visitors_from"))
             .otherwise(F.col("end")))
    # Within the core all pairs are known to be alike; two visitors meet in the home cell of one of them.
    partners = F.filter(F.sequence(F.lit(0), "end"), lambda block: (block < F.col("end")) & (
        (F.col("part") == OTHERS) | (block < first) | (block >= after)))
    compared = (members.join(F.broadcast(blocks), "cell")
                .withColumn("block", (first + F.pmod(F.xxhash64("id", "cell"), after - first)).cast("int"))
                .withColumn("partner", F.explode(partners))
                .select("id", "unit", "home", "cells", "cell", "block",
                        F.least("block", "partner").alias("first"), F.greatest("block", "partner").alias("second"))
                .groupBy("cell", "first", "second")
                .applyInArrow(compare, FOUND))
    return within.unionByName(compared)


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           similarity: float = SIMILARITY, reach: float = REACH) -> DataFrame:
    """Per row: id, ``n_links`` (rows of other ids with at least this cosine), ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included; the row that has it is kept. Vectors that are null, empty, zero
    or hold nulls or non-finite numbers link with nothing, nor do vectors of
    different lengths or rows without an id, which are kept. Rows that repeat
    an id count as one vector whose links add up. Other columns are ignored.
    """
    usable = usable_vectors(vectors, id_col, vector_col).filter("id IS NOT NULL")
    lengths = usable.groupBy(F.size("vector").alias("length")).count().collect()
    found = vectors.sparkSession.createDataFrame([], FOUND)
    for length, count in lengths:
        part = usable.filter(F.size("vector") == length)
        found = found.unionByName(links_of_one_length(part, count, length, similarity, reach))
    found = stored(found, "vector-links")
    degrees = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select("id", "least"))
    result = (vectors.select(F.col(id_col).alias("id"))
              .join(degrees, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return result.select(F.col("id").alias(id_col), "n_links", "component_id",
                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def run_near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(table_path(folder, "embeddings")))
