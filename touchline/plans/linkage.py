"""Linking season statistics to market values across two providers.

The statistics provider and the valuation provider share no ids, so rows are
linked by folded player name, birth year and season start year:

* ``season_values``: per (name as stored, birth year, season) the last known
  market value, each column taking its own last non-null value in date order;
  namesakes born in the same year merge.
* ``season_stats_unified``: the statistics typed, with season start year and
  folded name.
* ``linked``: statistics LEFT JOIN season values on the three keys, all
  non-null and equal. Two spellings that fold alike, or namesakes, duplicate a
  statistics row; that is kept, and ``ambiguous_link_keys`` reports it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.names import fold_name
from touchline.functions.seasons import season_of_date, season_of_label
from touchline.operators.joins import broadcast_if_small
from touchline.session import cut_lineage, folder_tag, output_root
from touchline.sources.schemas import FEATURE_NAMES, SCHEMAS
from touchline.sources.tables import Tables
from touchline.sources.versions import Versions

LINK_KEYS = ["player_clean", "born", "season_start_year"]
STAT_ID_COLUMNS = ["player", "nation", "squad", "comp", "born", "season"]


def _nan_to_null(df: DataFrame, table: str) -> DataFrame:
    """Stored NaN in a floating column means missing, as does NULL."""
    cols = []
    for name, dtype in SCHEMAS[table]:
        c = F.col(name)
        if isinstance(dtype, T.DoubleType):
            c = F.when(~F.isnan(c), c).alias(name)
        cols.append(c)
    return df.select(*cols)


def season_stats_unified(stats: DataFrame) -> DataFrame:
    """Season statistics as one typed table with season start year and folded name.

    Birth years stored as decimals (``1995.0``) become integers; a season
    label that does not start with four digits raises an error.
    """
    s = _nan_to_null(stats, "season_stats")
    return s.withColumn("born", F.col("born").cast("int")) \
        .withColumn("season_start_year", season_of_label("season")) \
        .withColumn("player_clean", fold_name("player"))


def season_values(valuations: DataFrame, players: DataFrame) -> DataFrame:
    """Last known market value per player name, birth year and season.

    ``market_value_in_eur`` is the value of the latest-dated row that has one
    (same day: the higher); ``player_id`` and ``date`` come from the
    latest-dated row (same day: the higher value, then the smaller id). Rows
    with no name, birth year or season drop. The aggregation is partial, so
    a name shared by many rows is reduced inside each task; names are folded
    after it, once per output row.
    """
    p = players.select("player_id", F.col("name").alias("player_name"),
                       F.year("date_of_birth").cast("int").alias("born"))
    v = valuations.select("player_id", "date", "market_value_in_eur") \
        .withColumn("season_start_year", season_of_date("date"))
    rows = v.join(p, "player_id").where(
        F.col("player_name").isNotNull() & F.col("born").isNotNull()
        & F.col("season_start_year").isNotNull())
    value = F.col("market_value_in_eur")
    latest_row = F.struct(F.col("date"), value, -F.col("player_id"))
    agg = rows.groupBy("player_name", "born", "season_start_year").agg(
        F.max_by(F.struct("player_id", "date"), latest_row).alias("latest"),
        F.max_by(value, F.when(value.isNotNull(), F.struct(F.col("date"), value))).alias("market_value_in_eur"),
    )
    return agg.select("player_name", "born", "season_start_year",
                      F.col("latest.player_id").alias("player_id"), F.col("latest.date").alias("date"),
                      "market_value_in_eur", fold_name("player_name").alias("player_name_clean"))


def _value_side(values: DataFrame) -> DataFrame:
    return values.select(
        F.col("player_name_clean").alias("player_clean"), "born", "season_start_year",
        F.col("player_id").alias("value_player_id"), "market_value_in_eur")


def _complete_key():
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in LINK_KEYS])


def linked(stats_unified: DataFrame, values: DataFrame) -> DataFrame:
    """Statistics rows LEFT JOIN season values on folded name, birth year and season.

    A statistics row appears once per matching value row, or once unmatched.
    NULL keys never match (plain equality).
    """
    return stats_unified.join(_value_side(values), LINK_KEYS, "left")


def model_data(stats_unified: DataFrame, values: DataFrame) -> DataFrame:
    """Labelled training table: 41 features, market value, player and season label."""
    j = linked(stats_unified, values).where(F.col("market_value_in_eur").isNotNull())
    return j.select(*FEATURE_NAMES, "market_value_in_eur", "player", "season")


def _value_key_counts(values: DataFrame) -> DataFrame:
    return _value_side(values).groupBy(*LINK_KEYS).agg(
        F.count(F.lit(1)).alias("value_rows"),
        F.count("market_value_in_eur").alias("valued_rows"),
        F.count_distinct("value_player_id").alias("player_ids"))


def _stats_key_counts(stats_unified: DataFrame) -> DataFrame:
    """Statistics rows per link key; incomplete keys form their own groups."""
    return stats_unified.groupBy(*LINK_KEYS).agg(F.count(F.lit(1)).alias("stats_rows")) \
        .withColumn("complete", _complete_key())


def _key_counts(stats_unified: DataFrame, values: DataFrame) -> DataFrame:
    """Per statistics link key: statistics rows and the matching value rows.

    Both sides are reduced to one row per key before they meet, so a key
    shared by many rows on both sides never multiplies out. Incomplete keys
    never match (plain equality on NULL is not true).
    """
    return _stats_key_counts(stats_unified).join(_value_key_counts(values), LINK_KEYS, "left")


def link_match_rate(stats_unified: DataFrame, values: DataFrame) -> DataFrame:
    """One row: statistics rows, joined rows, matched rows, match rate, ambiguous keys.

    Counted from per-key totals: a key with ``s`` statistics rows and ``v``
    value rows yields ``s * v`` joined rows (``s`` when unmatched), so the
    duplicates of the link are counted without being produced.
    """
    k = _key_counts(stats_unified, values)
    value_rows = F.coalesce("value_rows", F.lit(0))
    agg = k.agg(
        F.coalesce(F.sum("stats_rows"), F.lit(0)).alias("stats_rows"),
        F.coalesce(F.sum(F.col("stats_rows") * F.greatest(value_rows, F.lit(1))), F.lit(0)).alias("joined_rows"),
        F.coalesce(F.sum(F.col("stats_rows") * F.coalesce("valued_rows", F.lit(0))), F.lit(0)).alias("matched_rows"),
        F.count_if(value_rows >= 2).alias("ambiguous_keys"))
    return agg.select(
        F.col("stats_rows").cast("long"), F.col("joined_rows").cast("long"),
        F.col("matched_rows").cast("long"),
        F.try_divide(F.col("matched_rows").cast("double"), F.col("joined_rows").cast("double")).alias("match_rate"),
        F.col("ambiguous_keys").cast("long"))


def ambiguous_link_keys(stats_unified: DataFrame, values: DataFrame) -> DataFrame:
    """Statistics link keys that match two or more season value rows."""
    return _key_counts(stats_unified, values).where(F.col("value_rows") >= 2).select(
        *LINK_KEYS, F.col("stats_rows").cast("long"), F.col("value_rows").cast("long"),
        F.col("player_ids").cast("long"))


def unlinked_stat_rows(stats_unified: DataFrame, values: DataFrame) -> DataFrame:
    """Joined rows without a market value: unmatched, or matched to a group without one."""
    j = linked(stats_unified, values).where(F.col("market_value_in_eur").isNull())
    return j.select("player", "player_clean", "born", "season", "season_start_year", "squad", "comp")


def player_name_keys(players: DataFrame) -> DataFrame:
    """Folded link key for every player name."""
    return players.select("player_id", "name", fold_name("name").alias("name_key"))


def primary_stints(stats: DataFrame) -> DataFrame:
    """One statistics row per player name and season: the stint with most minutes.

    Ties go to the smaller squad, then comp, then more matches, then the
    smaller birth year (NULL last). ``stints`` counts the group's rows. One
    aggregation does both, with partial aggregation before the shuffle.
    """
    order = F.struct(
        F.col("avg_mins_per_match").isNull(), -F.col("avg_mins_per_match"),
        F.col("squad").isNull(), F.col("squad"), F.col("comp").isNull(), F.col("comp"),
        F.col("matches_played").isNull(), -F.col("matches_played"),
        F.col("born").isNull(), F.col("born"))
    kept = F.struct("squad", "comp", "born", "avg_mins_per_match", "matches_played")
    agg = stats.groupBy("player", "season").agg(
        F.min_by(kept, order).alias("k"), F.count(F.lit(1)).alias("stints"))
    return agg.select("player", "season", "k.*", "stints")


def multi_stint_players(stats: DataFrame) -> DataFrame:
    """Player seasons split over several clubs, with stints, clubs and minutes."""
    return stats.groupBy("player", "season").agg(
        F.count(F.lit(1)).alias("stints"),
        F.count_distinct("squad").alias("clubs"),
        F.sum("avg_mins_per_match").alias("total_minutes"),
        F.max("avg_mins_per_match").alias("max_minutes"),
    ).where(F.col("stints") >= 2)


def feature_null_counts(data: DataFrame) -> DataFrame:
    """Missing values per feature column of the training table (41 rows)."""
    counts = data.agg(F.count(F.lit(1)).alias("rows"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in FEATURE_NAMES])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("null_rows")) for c in FEATURE_NAMES]))
    return counts.select(F.col("rows"), stacked.alias("f")).select(
        "f.feature", F.col("rows").cast("long"), F.col("f.null_rows").cast("long").alias("null_rows"))


def linked_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Season statistics and season values as they are linked."""
    t = Tables(spark, root)
    return season_stats_unified(t.season_stats), season_values(t.player_valuations, t.players)


def run_season_stats_unified(spark: SparkSession, root: str) -> DataFrame:
    return season_stats_unified(Tables(spark, root).season_stats)


def run_season_values(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return season_values(t.player_valuations, t.players)


def run_model_data(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the training table, and its link match rate beside it; return the table."""
    stats, values = (cut_lineage(df) for df in linked_inputs(spark, root))  # both results need both
    versions = Versions(spark, out_dir or f"{output_root(spark)}/model_data/{folder_tag(root)}")
    target = versions.new()
    model_data(stats, values).write.parquet(f"{target}/rows")
    link_match_rate(stats, values).write.parquet(f"{target}/link_match_rate")
    versions.publish(target)
    return spark.read.parquet(f"{target}/rows")


def run_link_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return link_match_rate(*linked_inputs(spark, root))


def run_ambiguous_link_keys(spark: SparkSession, root: str) -> DataFrame:
    return ambiguous_link_keys(*linked_inputs(spark, root))


def run_unlinked_stat_rows(spark: SparkSession, root: str) -> DataFrame:
    return unlinked_stat_rows(*linked_inputs(spark, root))


def run_player_name_keys(spark: SparkSession, root: str) -> DataFrame:
    return player_name_keys(Tables(spark, root).players)


def run_primary_stints(spark: SparkSession, root: str) -> DataFrame:
    return primary_stints(Tables(spark, root).season_stats)


def run_multi_stint_players(spark: SparkSession, root: str) -> DataFrame:
    return multi_stint_players(Tables(spark, root).season_stats)


def run_feature_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return feature_null_counts(model_data(*linked_inputs(spark, root)))


# Reference SQL. DuckDB has no NFKD normalisation; strip_accents plus the
# Latin compatibility ligatures and digraphs written out below, then deleting
# what is left outside ASCII, folds the same way for Latin-script names.
_COMPAT = [("ﬀ", "ff"), ("ﬁ", "fi"), ("ﬂ", "fl"), ("ﬃ", "ffi"), ("ﬄ", "ffl"), ("ﬅ", "st"),
           ("ﬆ", "st"), ("Ǆ", "DZ"), ("ǅ", "Dz"), ("ǆ", "dz"), ("Ǉ", "LJ"), ("ǈ", "Lj"),
           ("ǉ", "lj"), ("Ǌ", "NJ"), ("ǋ", "Nj"), ("ǌ", "nj"), ("Ĳ", "IJ"), ("ĳ", "ij"),
           ("ŉ", "'n"), ("ſ", "s")]


def fold_sql(expr: str) -> str:
    for src, dst in _COMPAT:
        expr = f"replace({expr}, '{src}', '{dst.replace("'", "''")}')"
    return f"regexp_replace(strip_accents({expr}), '[^\\x00-\\x7F]', '', 'g')"


_FEATURES_SQL = ", ".join(f"s.{c}" for c in FEATURE_NAMES)

_LINK_CTES = f"""
stats AS (
  SELECT *, born::INT AS born_i, substr(season, 1, 4)::INT AS season_start_year,
         {fold_sql('player')} AS player_clean
  FROM season_stats
),
vrows AS (
  SELECT v.player_id, v.date, v.market_value_in_eur, p.name AS player_name,
         year(p.date_of_birth)::INT AS born,
         (year(v.date) - CASE WHEN month(v.date) < 7 THEN 1 ELSE 0 END)::INT AS season_start_year
  FROM player_valuations v JOIN players p ON p.player_id = v.player_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_name, born, season_start_year
             ORDER BY date DESC, market_value_in_eur DESC NULLS LAST, player_id) AS rn
  FROM vrows
  WHERE player_name IS NOT NULL AND born IS NOT NULL AND season_start_year IS NOT NULL
),
season_values AS (
  SELECT r.player_name, r.born, r.season_start_year, r.player_id, r.date,
         (SELECT arg_max(x.market_value_in_eur, (x.date, x.market_value_in_eur))
            FROM ranked x WHERE x.player_name = r.player_name AND x.born = r.born
             AND x.season_start_year = r.season_start_year AND x.market_value_in_eur IS NOT NULL) AS market_value_in_eur,
         {fold_sql('r.player_name')} AS player_name_clean
  FROM ranked r WHERE r.rn = 1
),
joined AS (
  SELECT s.*, sv.market_value_in_eur, sv.player_id AS value_player_id
  FROM stats s LEFT JOIN season_values sv
    ON sv.player_name_clean = s.player_clean AND sv.born = s.born_i
   AND sv.season_start_year = s.season_start_year
)"""

SEASON_VALUES_SQL = "WITH" + _LINK_CTES + "\nSELECT * FROM season_values"

MODEL_DATA_SQL = "WITH" + _LINK_CTES + f"""
SELECT {_FEATURES_SQL}, s.market_value_in_eur, s.player, s.season
FROM joined s WHERE s.market_value_in_eur IS NOT NULL
"""

LINK_MATCH_RATE_SQL = "WITH" + _LINK_CTES + """,
amb AS (
  SELECT count(*) AS n FROM (
    SELECT s.player_clean, s.born_i, s.season_start_year
    FROM (SELECT DISTINCT player_clean, born_i, season_start_year FROM stats) s
    JOIN season_values sv ON sv.player_name_clean = s.player_clean AND sv.born = s.born_i
     AND sv.season_start_year = s.season_start_year
    GROUP BY 1, 2, 3 HAVING count(*) >= 2))
SELECT (SELECT count(*) FROM season_stats)::BIGINT AS stats_rows,
       count(*)::BIGINT AS joined_rows,
       count(market_value_in_eur)::BIGINT AS matched_rows,
       count(market_value_in_eur)::DOUBLE / nullif(count(*), 0) AS match_rate,
       (SELECT n FROM amb)::BIGINT AS ambiguous_keys
FROM joined
"""

AMBIGUOUS_LINK_KEYS_SQL = "WITH" + _LINK_CTES + """,
sk AS (SELECT player_clean, born_i, season_start_year, count(*) AS stats_rows
       FROM stats GROUP BY 1, 2, 3)
SELECT sk.player_clean, sk.born_i AS born, sk.season_start_year,
       sk.stats_rows::BIGINT AS stats_rows, count(*)::BIGINT AS value_rows,
       count(DISTINCT sv.player_id)::BIGINT AS player_ids
FROM sk JOIN season_values sv ON sv.player_name_clean = sk.player_clean AND sv.born = sk.born_i
  AND sv.season_start_year = sk.season_start_year
GROUP BY sk.player_clean, sk.born_i, sk.season_start_year, sk.stats_rows
HAVING count(*) >= 2
"""

UNLINKED_STAT_ROWS_SQL = "WITH" + _LINK_CTES + """
SELECT player, player_clean, born_i AS born, season, season_start_year, squad, comp
FROM joined WHERE market_value_in_eur IS NULL
"""

PLAYER_NAME_KEYS_SQL = f"SELECT player_id, name, {fold_sql('name')} AS name_key FROM players"

SEASON_STATS_UNIFIED_SQL = f"""
SELECT player, nation, squad, comp, born::INT AS born, season,
       {", ".join(FEATURE_NAMES)},
       substr(season, 1, 4)::INT AS season_start_year, {fold_sql('player')} AS player_clean
FROM season_stats
"""

PRIMARY_STINTS_SQL = """
SELECT player, season, squad, comp, born, avg_mins_per_match, matches_played, stints FROM (
  SELECT *, count(*) OVER (PARTITION BY player, season) AS stints,
         row_number() OVER (PARTITION BY player, season ORDER BY avg_mins_per_match DESC NULLS LAST,
                            squad, comp, matches_played DESC, born ASC NULLS LAST) AS rn
  FROM season_stats) WHERE rn = 1
"""

MULTI_STINT_PLAYERS_SQL = """
SELECT player, season, count(*)::BIGINT AS stints, count(DISTINCT squad)::BIGINT AS clubs,
       sum(avg_mins_per_match)::BIGINT AS total_minutes, max(avg_mins_per_match) AS max_minutes
FROM season_stats GROUP BY player, season HAVING count(*) >= 2
"""

FEATURE_NULL_COUNTS_SQL = "WITH" + _LINK_CTES + ",\nmd AS (SELECT * FROM joined WHERE market_value_in_eur IS NOT NULL)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, (SELECT count(*) FROM md)::BIGINT AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows FROM md"
        for c in FEATURE_NAMES)
