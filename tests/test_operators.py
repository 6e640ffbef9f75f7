import random
from datetime import date, timedelta

from touchline.operators.audit import table_audit
from touchline.operators.asof import bracket_by_date


def _brute_force(points, history):
    out = set()
    for key, day in points:
        if key is None or day is None:
            continue
        days = {d: v for k, d, v in history if k == key}
        before = max((d for d in days if d < day), default=None)
        after = min((d for d in days if d >= day), default=None)
        out.add((key, day, before, days.get(before), after, days.get(after)))
    return sorted(out, key=repr)


def test_bracket_by_date_matches_brute_force_on_random_histories(spark):
    rng = random.Random(7)
    start = date(2015, 1, 1)
    history, points = [], []
    for key in range(60):
        # Some keys have no history, some many observations on few days.
        days = sorted(rng.sample(range(0, 400), rng.choice([0, 1, 3, 20, 80])))
        history += [(key, start + timedelta(days=d), rng.randrange(1, 10_000)) for d in days]
        for _ in range(rng.choice([0, 1, 5])):
            day = start + timedelta(days=rng.choice([*days, rng.randrange(-20, 420)] if days else [5]))
            points += [(key, day)] * rng.choice([1, 2])
    points += [(None, start), (3, None), (999, start)]
    got = bracket_by_date(spark.createDataFrame(points, "k long, d date"),
                          spark.createDataFrame(history, "k long, d date, v long"), "k", "d", "v")
    rows = sorted((tuple(r) for r in got.collect()), key=repr)
    assert rows == _brute_force(points, history)
    assert len(rows) == len({p for p in points if p[0] is not None and p[1] is not None})


def test_audit_tells_nulls_and_places_apart(spark):
    rows = [(None, 1), (1, None), (1, None), (1, 1), (None, None), (None, None), (None, None)]
    found = table_audit("t", spark.createDataFrame(rows, "a long, b long"), ["a"]).first()
    assert tuple(found) == ("t", 7, 2, 4, 3)
