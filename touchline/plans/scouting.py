"""Players alike in their season's statistics."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.ranking import first_per_group, top_k_per_group
from touchline.sources.schemas import FEATURE_NAMES
from touchline.sources.tables import Tables

PROFILE = [c for c in FEATURE_NAMES if c != "pos"]
NEIGHBOURS = 10
# Players in one block of a group; a task compares two blocks at a time.
BLOCK = 4096
# Pairs of blocks that a task gets, on average.
PAIRS_PER_TASK = 8


def nearest_between(table: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest players of each player among those of two blocks, ties by name."""
    table = table.sort_by("player")  # position then stands for the name's order
    block = table.column("block").to_numpy()
    first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
    profiles = table.column("profile").combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    squares = (profiles * profiles).sum(1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for own, other in {(first, second), (second, first)}:
        rows, others = np.flatnonzero(block == own), np.flatnonzero(block == other)
        for start in range(0, len(rows) if len(others) else 0, 256):
            part = rows[start:start + 256]
            near = squares[part][:, None] + squares[others] - 2 * profiles[part] @ profiles[others].T
            near[part[:, None] == others] = np.inf
            last = np.partition(near, min(k, len(others)) - 1, axis=1)[:, min(k, len(others)) - 1, None]
            # The products round; whatever may be among the nearest is measured again, exactly.
            i, j = np.nonzero((near <= last + 1e-5 * (1 + np.sqrt(np.abs(last)))) & np.isfinite(near))
            i, j = part[i], others[j]
            distance = np.round(np.sqrt(((profiles[i] - profiles[j]) ** 2).sum(1)), 6)
            order = np.lexsort((j, distance, i))
            i, j, distance = i[order], j[order], distance[order]
            best = np.arange(len(i)) - np.searchsorted(i, i) < k
            found.append((i[best], j[best], distance[best]))
    i, j, distance = (np.concatenate(c) for c in zip(*found, strict=True))
    return pa.table({"season": table.column("season").take(i), "pos": table.column("pos").take(i),
                     "player": table.column("player").take(i), "similar_player": table.column("player").take(j),
                     "distance": distance})


def similar_players(stats: DataFrame, k: int = NEIGHBOURS, block: int = BLOCK) -> DataFrame:
    """The ``k`` players nearest to every player of the same season and position.

    One row per player and season counts, the stint with the most minutes.
    Profiles are the 40 numeric features in standard deviations from the
    group's mean, missing values as 0; a feature with one value in the group
    says nothing and is left out. Groups are compared in pairs of blocks, each
    reduced to ``k`` rows per player before they meet. The number of tasks
    follows that of the pairs, so a task's memory doesn't grow with a group.
    """
    order = [F.col("avg_mins_per_match").desc_nulls_last(), F.col("squad").asc_nulls_last(), F.col("comp").asc_nulls_last(),
             F.col("matches_played").desc_nulls_last(), F.col("born").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in FEATURE_NAMES]
    values = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(c) for c in PROFILE]
    players = (first_per_group(stats, ["player", "season"], order).where("pos IS NOT NULL")
               .select("season", "pos", "player", *values))
    scale = lambda c: F.when(F.min(c) < F.max(c), F.stddev_pop(c))
    groups = players.groupBy("season", "pos").agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"),
        F.array(*[F.avg(c) for c in PROFILE]).alias("means"), F.array(*[scale(c) for c in PROFILE]).alias("scales"))
    profile = F.array(*[F.coalesce((F.col(c) - F.col("means")[i]) / F.col("scales")[i], F.lit(0.0))
                        for i, c in enumerate(PROFILE)])
    blocked = (players.join(groups, ["season", "pos"])
               .select("season", "pos", "player", profile.alias("profile"),
                       F.pmod(F.xxhash64("player"), "blocks").cast("int").alias("block"),
                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"))
               .withColumn("first", F.least("block", "partner")).withColumn("second", F.greatest("block", "partner"))
               .drop("partner"))

    pairs = groups.agg(F.sum(F.col("blocks").cast("long") * (F.col("blocks") + 1) / 2)).first()[0] or 0
    tasks = max(stats.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / PAIRS_PER_TASK))

    def nearest(table: pa.Table) -> pa.Table:
        return nearest_between(table, k)

    found = blocked.repartition(tasks, "season", "pos", "first", "second").groupBy("season", "pos", "first", "second").applyInArrow(
        nearest, "season string, pos string, player string, similar_player string, distance double")
    ranked = top_k_per_group(found.repartition(tasks, "season", "pos", "player"), ["season", "pos", "player"], [F.col("distance").asc(), F.col("similar_player").asc()], k)
    return ranked.select("season", "pos", "player", "rank", "similar_player", "distance")


def run_similar_players(spark: SparkSession, root: str) -> DataFrame:
    return similar_players(Tables(spark, root).season_stats)


def _similar_players_sql() -> str:
    value = lambda c: f"CASE WHEN isnan({c}::DOUBLE) THEN 0 ELSE coalesce({c}::DOUBLE, 0) END"
    order = ", ".join(["avg_mins_per_match DESC NULLS LAST", "squad NULLS LAST", "comp NULLS LAST",
                       "matches_played DESC NULLS LAST", "born NULLS LAST", *[f"{c} NULLS LAST" for c in FEATURE_NAMES]])
    entries = "\n  UNION ALL ".join(f"SELECT season, pos, player, {i} AS feature, {value(c)} AS v FROM one" for i, c in enumerate(PROFILE))
    return f"""
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player, season ORDER BY {order}) AS n FROM season_stats)
  WHERE n = 1 AND pos IS NOT NULL
), entries AS (
  {entries}
), scaled AS (
  SELECT e.season, e.pos, e.player, e.feature, (e.v - g.mean) / g.spread AS z
  FROM entries e JOIN (
    SELECT season, pos, feature, avg(v) AS mean, stddev_pop(v) AS spread
    FROM entries GROUP BY season, pos, feature HAVING min(v) < max(v)) g
  ON e.season = g.season AND e.pos = g.pos AND e.feature = g.feature
), pairs AS (
  SELECT a.season, a.pos, a.player, b.player AS similar_player, coalesce(sum((x.z - y.z) * (x.z - y.z)), 0) AS d
  FROM one a JOIN one b ON a.season = b.season AND a.pos = b.pos AND a.player <> b.player
  LEFT JOIN scaled x ON x.season = a.season AND x.pos = a.pos AND x.player = a.player
  LEFT JOIN scaled y ON y.season = a.season AND y.pos = a.pos AND y.player = b.player AND y.feature = x.feature
  GROUP BY a.season, a.pos, a.player, b.player
), ranked AS (
  SELECT season, pos, player, row_number() OVER (PARTITION BY season, player ORDER BY round(sqrt(d), 6), similar_player) AS rank,
         similar_player, round(sqrt(d), 6) AS distance
  FROM pairs
)
SELECT * FROM ranked WHERE rank <= {NEIGHBOURS}
"""


SIMILAR_PLAYERS_SQL = _similar_players_sql()
