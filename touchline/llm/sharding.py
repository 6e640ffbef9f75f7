"""Shards along a Hilbert curve through several metadata columns.

Each column is cut into ranges of about equally many rows, the cell of a row
is placed on a Hilbert curve, and shards are runs along the curve. Rows near
each other on the curve have similar values in all columns, so the smallest
and largest values of a shard rule it out for most filters on any of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.common import read_documents, stored

SHARDS = 16

# Every column is cut into 2 ** BITS ranges.
BITS = 5


def curve_states(dimensions: int) -> list[int]:
    """Walk of a Hilbert curve, as a table over its state and the half of each dimension that a point lies in.

    A state is the corner at which the curve enters a cube and the direction
    in which it leaves. Entry ``state << dimensions | halves`` holds the next
    state and the place of the subcube on the curve in the same form.
    """
    size = 1 << dimensions

    def rotated(x: int, by: int) -> int:
        by %= dimensions
        return (x << by | x >> (dimensions - by)) & (size - 1)

    def gray(x: int) -> int:
        return x ^ x >> 1

    place_of = {gray(x): x for x in range(size)}
    table = []
    for state in range(dimensions * size):
        direction, entry = divmod(state, size)
        for halves in range(size):
            place = place_of[rotated(halves ^ entry, -(direction + 1))]
            corner = gray((place - 1) // 2 * 2) if place else 0
            odd = place - 1 + place % 2 if place else 0  # of the pair of subcubes, the odd one's ones at its end
            turn = ((odd + 1) & -(odd + 1)).bit_length() - 1 if place else 0
            table.append(((direction + turn + 1) % dimensions * size + (entry ^ rotated(corner, direction + 1)))
                         << dimensions | place)
    return table


def curve_index(cells: Sequence[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a point whose coordinates are whole numbers below ``2 ** bits``."""
    n = len(cells)
    table = F.array(*map(F.lit, curve_states(n)))

    def deeper(walk: Column, bit: Column) -> Column:
        halves = sum((F.pmod(F.floor(cell / F.pow(F.lit(2), bit)), F.lit(2)).cast("int") * (1 << i)
                      for i, cell in enumerate(cells)), F.lit(0))
        entry = F.get(table, walk["state"] * (1 << n) + halves)
        return F.struct((walk["place"] * (1 << n) + entry % (1 << n)).cast("long").alias("place"),
                        F.floor(entry / (1 << n)).cast("int").alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("state"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, deeper, lambda walk: walk["place"])


def as_number(column: Column, kind: str) -> Column:
    """The column as a number in the same order; of texts the first seven bytes count, null comes first."""
    if kind == "string":
        column = F.conv(F.rpad(F.hex(F.substring(column.cast("binary"), 1, 7)), 14, "0"), 16, 10)
    return F.coalesce(column.cast("double"), F.lit(-1e300))


def _bounds_below(number: Column, bounds: Sequence[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < number))


def hilbert_shards(rows: DataFrame, columns: Sequence[str], key: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    Shards are runs along the curve through ``columns``, their numbers of rows
    at most one apart. Ties on the curve are ordered by ``key``, then by all
    columns. Nulls count as smallest. ``rows`` is stored several times, so it should
    hold what describes a row rather than long texts.
    """
    kinds = dict(rows.dtypes)
    numbers = [as_number(F.col(c), kinds[c]) for c in columns]
    rows = stored(rows, "rows")
    parts = 1 << BITS
    shares = [i / parts for i in range(1, parts)]
    bounds = rows.agg(*[F.percentile_approx(x, shares, 1000).alias(f"b{i}") for i, x in enumerate(numbers)]).first()
    cells = [_bounds_below(x, b or [0.0]) for b, x in zip(bounds, numbers, strict=True)]

    # Sorted once over all tasks; a row's place follows from its place in the
    # part and the sizes of the parts before it.
    ordered = stored(rows.withColumn("_curve", curve_index(cells)), "placed")
    order = ["_curve", key, *[c for c in rows.columns if c != key]]
    ordered = stored(ordered.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("_row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_row", 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))  # one row for each task
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("_rows").over(Window.partitionBy())
    sizes = sizes.select("_part", before.alias("_before"), total.alias("_total"))
    place = F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)
    shard = F.expr(f"(_place * {shards}) div _total")
    return (ordered.join(F.broadcast(sizes), part == F.col("_part")).withColumn("_place", place)
            .withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_place") - F.expr(f"(shard * _total + {shards - 1}) div {shards}"))
            .select(*rows.columns, "shard", "slot"))


def document_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shards of documents by source, language, size and id.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one more),
    ``text_crc32``, ``law`` ("rows": numbers of rows are at most one apart),
    ``shard``, ``slot`` and ``grown_shard`` (null, since adding a shard moves
    rows between all). Null texts count as empty; ids may repeat or be null.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                            F.col("lang").cast("string").alias("lang"), (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"))
    return hilbert_shards(rows, ["source", "lang", "size", "doc_id"], "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


def run_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    return document_shards(read_documents(spark, folder))
