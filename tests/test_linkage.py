import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F
from oracle import assert_same

from touchline.functions.names import fold_name, fold_text
from touchline.plans import linkage as lk

CASES = [
    (lk.run_season_values, lk.SEASON_VALUES_SQL),
    (lk.run_model_data, lk.MODEL_DATA_SQL),
    (lk.run_link_match_rate, lk.LINK_MATCH_RATE_SQL),
    (lk.run_ambiguous_link_keys, lk.AMBIGUOUS_LINK_KEYS_SQL),
    (lk.run_unlinked_stat_rows, lk.UNLINKED_STAT_ROWS_SQL),
    (lk.run_player_name_keys, lk.PLAYER_NAME_KEYS_SQL),
    (lk.run_season_stats_unified, lk.SEASON_STATS_UNIFIED_SQL),
    (lk.run_primary_stints, lk.PRIMARY_STINTS_SQL),
    (lk.run_multi_stint_players, lk.MULTI_STINT_PLAYERS_SQL),
    (lk.run_feature_null_counts, lk.FEATURE_NULL_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), sql, root)


def test_folding_rules(spark):
    names = ["Mbappé", "Sørloth", "Groß", "ﬁnn", None, "김민재", "Ǆemal"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.k for r in df.select(fold_name("name").alias("k")).collect()]
    assert got == ["Mbappe", "Srloth", "Gro", "finn", None, "", "DZemal"]


def test_folding_is_idempotent_and_matches_python(spark, sf001):
    players = spark.read.parquet(f"{sf001}/players.parquet")
    keys = lk.player_name_keys(players).toPandas()
    again = fold_text(keys["name_key"])
    assert (again.fillna("<null>") == keys["name_key"].fillna("<null>")).all()
    brute = keys["name"].map(lambda s: None if s is None else
                             unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii"))
    assert (brute.fillna("<null>") == keys["name_key"].fillna("<null>")).all()


def test_season_label_must_start_with_year(spark):
    df = spark.createDataFrame([("x", "20-21")], "player string, season string")
    from touchline.functions.seasons import season_of_label
    with pytest.raises(Exception):
        df.select(season_of_label("season")).collect()


def test_last_value_versus_latest_row(spark):
    # Value 5, then a NULL value later the same season: the season value is 5.
    v = spark.createDataFrame([(1, "2020-08-01", 5), (1, "2020-09-01", None)],
                              "player_id long, date string, market_value_in_eur long") \
        .withColumn("date", F.to_date("date"))
    p = spark.createDataFrame([(1, "José", "1990-03-01")], "player_id long, name string, date_of_birth string") \
        .withColumn("date_of_birth", F.to_date("date_of_birth"))
    r = lk.season_values(v, p).collect()[0]
    assert r.market_value_in_eur == 5 and str(r.date) == "2020-09-01" and r.player_name_clean == "Jose"


def test_two_spellings_duplicate_a_stats_row(spark):
    v = spark.createDataFrame([(1, "2020-08-01", 5), (2, "2020-08-02", 7)],
                              "player_id long, date string, market_value_in_eur long") \
        .withColumn("date", F.to_date("date"))
    p = spark.createDataFrame([(1, "José", "1990-03-01"), (2, "Jose", "1990-05-01")],
                              "player_id long, name string, date_of_birth string") \
        .withColumn("date_of_birth", F.to_date("date_of_birth"))
    values = lk.season_values(v, p)
    stats = spark.createDataFrame([("Jose", 1990.0, "2020-2021"), ("Nobody", None, "2020-2021")],
                                  "player string, born double, season string")
    s = lk.season_stats_unified(stats.select(
        "player", F.lit(None).cast("string").alias("nation"), F.lit("A").alias("squad"),
        F.lit("GB1").alias("comp"), "born", "season",
        *[F.lit(None).cast(t).alias(n) for n, t in lk.SCHEMAS["season_stats"][6:]]))
    rate = lk.link_match_rate(s, values).collect()[0]
    assert (rate.stats_rows, rate.joined_rows, rate.matched_rows, rate.ambiguous_keys) == (2, 3, 2, 1)
    assert lk.unlinked_stat_rows(s, values).count() == 1
