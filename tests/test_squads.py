import datetime as dt

import pytest
from oracle import assert_same

from touchline.plans import squads

CASES = [
    (squads.run_lineup_value_results, squads.LINEUP_VALUE_RESULTS_SQL),
    (squads.run_transfer_return, squads.TRANSFER_RETURN_SQL),
    (squads.run_player_crosswalk, squads.PLAYER_CROSSWALK_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), sql, root)


def test_a_signing_ends_where_the_next_one_begins(spark):
    day = lambda month: dt.date(2020, month, 1)
    transfers = spark.createDataFrame(
        [(1, day(1), 9, 5, 10.0), (1, day(1), 9, 5, None), (1, day(3), 5, 9, 4.0), (1, day(6), 9, 5, 20.0)],
        "player_id long, transfer_date date, from_club_id long, to_club_id long, transfer_fee double")
    clubs = spark.createDataFrame([(5, "GB1"), (9, None)], "club_id long, domestic_competition_id string")
    appearances = spark.createDataFrame(
        [(1, 5, day(m), m, "GB1", 90, 1, 0) for m in (1, 2, 6, 7, 8)],
        "player_id long, player_club_id long, date date, game_id long, competition_id string, minutes_played long, "
        "goals long, assists long")
    rows = squads.transfer_return(transfers, clubs, appearances).orderBy("transfer_date").collect()
    assert [(r.fee, r.games, r.goals, r.fees_received, r.net_cost) for r in rows] == [
        (10.0, 2, 2, 4.0, 6.0), (20.0, 3, 3, 0.0, 20.0)]
