"""What players bring to the clubs that field and buy them.

* ``lineup_value_results``: the market value of each side's players on the day of a game, beside the result.
* ``transfer_return``: games, goals and later fees that each paid signing brought the buying club.
* ``player_crosswalk``: the valuation provider's player id for each player of the season statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.config import TOP5_LEAGUES
from touchline.functions.names import fold_name
from touchline.operators.asof import bracket_by_date
from touchline.plans.linkage import fold_sql, season_stats_unified
from touchline.sources.tables import Tables


def lineup_value_results(games: DataFrame, appearances: DataFrame, valuations: DataFrame,
                         leagues: Sequence[str] = TOP5_LEAGUES) -> DataFrame:
    """Two rows per league game: players fielded, their known market value, the opponent's, and points.

    A player's value is the latest one dated on or before the game's day (the
    higher of a day); later valuations never count. Sides without appearances
    are kept with zeros. Points are NULL while a score is missing.
    """
    g = games.where(F.col("competition_id").isin(*leagues)).select(
        "game_id", F.col("competition_id").alias("league"), "season", "date",
        "home_club_id", "away_club_id", "home_club_goals", "away_club_goals").distinct()
    fielded = appearances.select("game_id", F.col("player_club_id").alias("club_id"), "player_id").distinct() \
        .join(g.select("game_id", "date"), "game_id")
    known = valuations.where(F.col("date").isNotNull() & F.col("market_value_in_eur").isNotNull()) \
        .groupBy("player_id", "date").agg(F.max("market_value_in_eur").alias("value"))
    around = bracket_by_date(fielded, known, "player_id", "date", "value")
    values = around.select("player_id", "date", F.when(F.col("after_day") == F.col("date"), F.col("after_value"))
                           .otherwise(F.col("before_value")).alias("value"))
    lineups = fielded.join(values, ["player_id", "date"], "left").groupBy("game_id", "club_id").agg(
        F.count("player_id").alias("players"), F.count("value").alias("valued_players"), F.sum("value").alias("lineup_value"))

    own, other = F.col("side.own_goals"), F.col("side.other_goals")
    side = lambda hosting, mine, theirs: F.struct(
        F.lit(hosting).alias("hosting"), F.col(f"{mine}_club_id").alias("club_id"),
        F.col(f"{mine}_club_goals").alias("own_goals"), F.col(f"{theirs}_club_goals").alias("other_goals"))
    sides = g.withColumn("side", F.explode(F.array(side("Home", "home", "away"), side("Away", "away", "home")))).select(
        "game_id", "side.hosting", "league", "season", "side.club_id",
        F.when(own > other, 3).when(own == other, 1).when(own < other, 0).alias("points"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    rows = sides.join(lineups, ["game_id", "club_id"], "left").select(
        *sides.columns, zero("players"), zero("valued_players"), zero("lineup_value"))
    both = F.sum("lineup_value").over(Window.partitionBy("game_id"))
    return rows.select("game_id", "hosting", "league", "season", "club_id", "players", "valued_players", "lineup_value",
                       (both - F.col("lineup_value")).alias("opponent_value"), "points")


def transfer_return(transfers: DataFrame, clubs: DataFrame, appearances: DataFrame,
                    leagues: Sequence[str] = TOP5_LEAGUES) -> DataFrame:
    """One row per paid signing of a league club: what the player gave the club until it next signed them.

    Repeated transfer rows are one move with its highest known fee. League
    appearances for the club and fees of moves away from it count from the
    day of the signing to the day before the next one. Those periods don't
    overlap, so the joins below keep at most one row for each appearance.
    """
    moves = transfers.where(F.col("transfer_date").isNotNull()) \
        .groupBy("player_id", "transfer_date", "from_club_id", "to_club_id").agg(F.max("transfer_fee").alias("fee"))
    buyers = clubs.where(F.col("domestic_competition_id").isin(*leagues)).select("club_id").distinct()
    key = ["player_id", "club_id", "transfer_date"]
    signings = moves.where(F.col("fee") > 0).withColumnRenamed("to_club_id", "club_id").join(buyers, "club_id", "left_semi") \
        .groupBy(*key).agg(F.sum("fee").alias("fee")) \
        .withColumn("until", F.lead("transfer_date").over(Window.partitionBy("player_id", "club_id").orderBy("transfer_date")))
    within = (F.col("day") >= F.col("transfer_date")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))

    per_game = appearances.where(F.col("competition_id").isin(*leagues)) \
        .groupBy("player_id", F.col("player_club_id").alias("club_id"), F.col("date").alias("day"), "game_id") \
        .agg(*[F.sum(c).alias(c) for c in ("minutes_played", "goals", "assists")])
    given = per_game.join(signings.drop("fee"), ["player_id", "club_id"]).where(within).groupBy(*key).agg(
        F.count_distinct("game_id").alias("games"), F.sum("minutes_played").alias("minutes"),
        F.sum("goals").alias("goals"), F.sum("assists").alias("assists"))
    sales = moves.where(F.col("fee").isNotNull()).select(
        "player_id", F.col("from_club_id").alias("club_id"), F.col("transfer_date").alias("day"), F.col("fee").alias("received"))
    received = sales.join(signings.drop("fee"), ["player_id", "club_id"]).where(within) \
        .groupBy(*key).agg(F.sum("received").alias("fees_received"))
    fees = F.coalesce("fees_received", F.lit(0.0))
    return signings.join(given, key, "left").join(received, key, "left").select(
        *key, "fee", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("games", "minutes", "goals", "assists")],
        fees.alias("fees_received"), (F.col("fee") - fees).alias("net_cost"))


def player_crosswalk(stats: DataFrame, players: DataFrame, appearances: DataFrame, games: DataFrame,
                     clubs: DataFrame) -> DataFrame:
    """Player id for every (player, born, season, squad) of the season statistics.

    Candidates share the folded name and the birth year. Of several, the one
    who appeared for the club in that season is taken, if only one did. Names
    that fold to nothing and unknown birth years match nobody.
    """
    key = ["player", "born", "season", "squad"]
    rows = season_stats_unified(stats).select(*key, "season_start_year", F.col("player_clean").alias("name_key")).distinct()
    named = players.select("player_id", "name", F.year("date_of_birth").alias("born")).where("born IS NOT NULL").distinct() \
        .select("player_id", "born", fold_name("name").alias("name_key")).where("name_key <> ''")
    candidates = rows.join(named, ["name_key", "born"]).withColumn("club", F.trim("squad"))

    seasons = games.select("game_id", F.col("season").alias("season_start_year")).distinct()
    seen = appearances.select("game_id", "player_id", F.col("player_club_id").alias("club_id")).distinct() \
        .join(seasons, "game_id").select("player_id", "club_id", "season_start_year").distinct() \
        .join(clubs.select("club_id", F.trim("name").alias("club")), "club_id") \
        .select("player_id", "season_start_year", "club").distinct().withColumn("seen", F.lit(True))
    found = candidates.join(seen, ["player_id", "season_start_year", "club"], "left").select(*key, "player_id", "seen")
    # Rows without a candidate join the count as they are, so that NULL keys need no join.
    every = rows.select(*key, F.lit(None).cast("long").alias("player_id"), F.lit(None).cast("boolean").alias("seen"))
    seen_id = F.when(F.col("seen"), F.col("player_id"))
    return found.unionByName(every).groupBy(*key).agg(
        F.count_distinct("player_id").alias("candidates"), F.count_distinct(seen_id).alias("seen_at_club"),
        F.max("player_id").alias("_any"), F.max(seen_id).alias("_seen")).select(
        *key, "candidates", "seen_at_club",
        F.when(F.col("candidates") == 1, F.col("_any")).when(F.col("seen_at_club") == 1, F.col("_seen")).alias("player_id"))


def run_lineup_value_results(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lineup_value_results(t.games, t.appearances, t.player_valuations)


def run_transfer_return(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return transfer_return(t.transfers, t.clubs, t.appearances)


def run_player_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return player_crosswalk(t.season_stats, t.players, t.appearances, t.games, t.clubs)


# Reference SQL (DuckDB).

LINEUP_VALUE_RESULTS_SQL = """
WITH g AS (SELECT DISTINCT * FROM games WHERE competition_id IN ('GB1','ES1','L1','IT1','FR1')),
sides AS (
  SELECT game_id, 'Home' AS hosting, competition_id AS league, season, date, home_club_id AS club_id,
         home_club_goals AS own, away_club_goals AS other FROM g
  UNION ALL
  SELECT game_id, 'Away', competition_id, season, date, away_club_id, away_club_goals, home_club_goals FROM g),
fielded AS (SELECT DISTINCT game_id, player_club_id AS club_id, player_id FROM appearances),
valued AS (
  SELECT s.game_id, s.club_id, f.player_id,
         (SELECT v.market_value_in_eur FROM player_valuations v
          WHERE v.player_id = f.player_id AND v.date <= s.date AND v.market_value_in_eur IS NOT NULL
          ORDER BY v.date DESC, v.market_value_in_eur DESC LIMIT 1) AS value
  FROM sides s JOIN fielded f USING (game_id, club_id)),
totals AS (SELECT game_id, club_id, count(*) AS players, count(value) AS valued, coalesce(sum(value), 0) AS total
           FROM valued GROUP BY ALL)
SELECT s.game_id, s.hosting, s.league, s.season, s.club_id, coalesce(t.players, 0) AS players,
       coalesce(t.valued, 0) AS valued_players, coalesce(t.total, 0)::BIGINT AS lineup_value,
       coalesce(u.total, 0)::BIGINT AS opponent_value,
       CASE WHEN s.own > s.other THEN 3 WHEN s.own = s.other THEN 1 WHEN s.own < s.other THEN 0 END AS points
FROM sides s JOIN sides o ON o.game_id = s.game_id AND o.hosting <> s.hosting
LEFT JOIN totals t ON t.game_id = s.game_id AND t.club_id = s.club_id
LEFT JOIN totals u ON u.game_id = s.game_id AND u.club_id = o.club_id
"""

TRANSFER_RETURN_SQL = """
WITH moves AS (
  SELECT player_id, transfer_date, from_club_id, to_club_id, max(transfer_fee) AS fee
  FROM transfers WHERE transfer_date IS NOT NULL GROUP BY ALL),
signings AS (
  SELECT player_id, to_club_id AS club_id, transfer_date, sum(fee) AS fee FROM moves
  WHERE fee > 0 AND to_club_id IN (SELECT club_id FROM clubs WHERE domestic_competition_id IN ('GB1','ES1','L1','IT1','FR1'))
  GROUP BY ALL),
periods AS (
  SELECT s.*, coalesce((SELECT min(n.transfer_date) FROM signings n WHERE n.player_id = s.player_id
                        AND n.club_id = s.club_id AND n.transfer_date > s.transfer_date), DATE '9999-01-01') AS until
  FROM signings s),
given AS (
  SELECT p.player_id, p.club_id, p.transfer_date, count(DISTINCT a.game_id) AS games, sum(a.minutes_played) AS minutes,
         sum(a.goals) AS goals, sum(a.assists) AS assists
  FROM periods p JOIN appearances a ON a.player_id = p.player_id AND a.player_club_id = p.club_id
       AND a.date >= p.transfer_date AND a.date < p.until AND a.competition_id IN ('GB1','ES1','L1','IT1','FR1')
  GROUP BY ALL),
received AS (
  SELECT p.player_id, p.club_id, p.transfer_date, sum(m.fee) AS fees
  FROM periods p JOIN moves m ON m.player_id = p.player_id AND m.from_club_id = p.club_id
       AND m.transfer_date >= p.transfer_date AND m.transfer_date < p.until
  GROUP BY ALL)
SELECT player_id, club_id, transfer_date, fee, coalesce(games, 0) AS games, coalesce(minutes, 0)::BIGINT AS minutes,
       coalesce(goals, 0)::BIGINT AS goals, coalesce(assists, 0)::BIGINT AS assists,
       coalesce(fees, 0) AS fees_received, fee - coalesce(fees, 0) AS net_cost
FROM periods LEFT JOIN given USING (player_id, club_id, transfer_date)
LEFT JOIN received USING (player_id, club_id, transfer_date)
"""

PLAYER_CROSSWALK_SQL = f"""
WITH keys AS (
  SELECT DISTINCT player, CASE WHEN NOT isnan(born) THEN born::INT END AS born, season, squad,
         {fold_sql('player')} AS name_key FROM season_stats),
named AS (SELECT DISTINCT player_id, year(date_of_birth) AS born, {fold_sql('name')} AS name_key FROM players),
seen AS (
  SELECT DISTINCT a.player_id, g.season AS start_year, trim(c.name) AS club
  FROM appearances a JOIN games g USING (game_id) JOIN clubs c ON c.club_id = a.player_club_id),
found AS (
  SELECT k.player, k.born, k.season, k.squad, n.player_id, s.player_id AS seen_id
  FROM keys k LEFT JOIN named n ON n.name_key = k.name_key AND n.born = k.born AND k.name_key <> ''
  LEFT JOIN seen s ON s.player_id = n.player_id AND s.start_year = left(k.season, 4)::INT AND s.club = trim(k.squad))
SELECT player, born, season, squad, count(DISTINCT player_id) AS candidates, count(DISTINCT seen_id) AS seen_at_club,
       CASE WHEN count(DISTINCT player_id) = 1 THEN max(player_id)
            WHEN count(DISTINCT seen_id) = 1 THEN max(seen_id) END AS player_id
FROM found GROUP BY player, born, season, squad
"""
