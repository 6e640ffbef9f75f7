"""Similar players against all pairs. Players and figures of the small tables are made up for the test."""

import numpy as np
import pytest
from oracle import assert_same

from touchline.plans import scouting
from touchline.sources.schemas import SCHEMAS


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(scouting.run_similar_players(spark, root), scouting.SIMILAR_PLAYERS_SQL, root)


def stats(spark, rows):
    """Rows of (season, position, player, minutes, goals, passes); other figures are missing."""
    schema = ", ".join(f"{name} {kind.simpleString()}" for name, kind in SCHEMAS["season_stats"])
    names = ("season", "pos", "player", "avg_mins_per_match", "goals", "passes_completed")
    return spark.createDataFrame([tuple(dict(zip(names, r, strict=True)).get(n) for n, _ in SCHEMAS["season_stats"]) for r in rows],
                                 schema)


def test_blocks_give_the_same_neighbours_as_all_pairs(spark):
    draw = np.random.default_rng(1)
    figures = draw.integers(0, 6, (60, 3)).tolist()  # small numbers, so many ties
    rows = [("2020-2021", "MF", f"Player {i:02}", *f) for i, f in enumerate(figures)]
    found = {(r.player, r.rank): (r.similar_player, r.distance) for r in scouting.similar_players(stats(spark, rows), block=7).collect()}
    assert len(found) == 600
    z = np.array(figures, float)
    z = (z - z.mean(0)) / z.std(0)
    for i in range(60):
        order = sorted((round(float(np.sqrt(((z[i] - z[j]) ** 2).sum())), 6), rows[j][2]) for j in range(60) if j != i)
        for rank, (distance, name) in enumerate(order[:10], 1):
            assert found[rows[i][2], rank] == (name, pytest.approx(distance, abs=2e-6))


def test_tasks_follow_the_pairs_of_blocks(spark):
    rows = [("2020-2021", "MF", f"Player {i:03}", i, i % 7, i % 5) for i in range(120)]
    found = scouting.similar_players(stats(spark, rows), block=2)  # 60 blocks, so 1830 pairs
    assert found.rdd.getNumPartitions() >= 1830 / scouting.PAIRS_PER_TASK
    assert found.count() == 1200


def test_groups_of_one_missing_positions_and_equal_players(spark):
    rows = [("2020-2021", "GK", "Alone", 1, 1, 1), ("2020-2021", None, "Nowhere", 1, 1, 1),
            ("2020-2021", "FW", "A", 5, 1, None), ("2020-2021", "FW", "B", 5, 1, None), ("2020-2021", "FW", "A", 4, 9, 9)]
    found = {tuple(r) for r in scouting.similar_players(stats(spark, rows)).collect()}
    assert found == {("2020-2021", "FW", "A", 1, "B", 0.0), ("2020-2021", "FW", "B", 1, "A", 0.0)}
    assert scouting.similar_players(stats(spark, rows[:0])).count() == 0
