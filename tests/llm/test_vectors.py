"""Near-duplicate vectors against all pairs, and whitening against numpy. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from touchline.llm import vector_dedup, whitening

SCHEMA = "vec_id long, embedding array<double>, label string, links long, cell int, vector int"


def table(spark, ids, rows):
    values = [None if v is None else [None if c is None else float(c) for c in v] for v in rows]
    return spark.createDataFrame([(i, v, "x", 1, 2, 3) for i, v in zip(ids, values, strict=True)], SCHEMA).repartition(3)


def near_groups(ids, rows, least):
    """Links and smallest reachable id by comparing all pairs."""
    usable = [v is not None and len(v) > 0 and all(c is not None and math.isfinite(c) for c in v) and any(v) for v in rows]
    unit = lambda v: np.array(v) / max(map(abs, v)) / np.linalg.norm(np.array(v) / max(map(abs, v)))
    rows = [unit(v) if ok else None for v, ok in zip(rows, usable, strict=True)]
    alike = lambda a, b: len(a) == len(b) and a @ b >= least
    links = {i: {k for k, w, ok in zip(ids, rows, usable, strict=True) if ok and use and k != i and alike(v, w)}
             for i, v, use in zip(ids, rows, usable, strict=True)}
    group = {}
    for i in sorted(ids):
        todo = [i]
        while todo:
            k = todo.pop()
            if k not in group:
                group[k] = i
                todo += links[k]
    return {i: (len(links[i]), group[i], group[i] == i) for i in ids}


@pytest.mark.parametrize(("length", "noise"), [(24, 0.3), (3, 0.2)])
def test_near_duplicates_match_all_pairs(spark, length, noise, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    draw = np.random.default_rng(length)
    middles = draw.normal(size=(30, length))
    rows = [middles[i % 30] + draw.normal(size=length) * noise for i in range(300)]
    rows += [middles[0] * (1 + i / 100) for i in range(120)]  # a large group of copies
    rows += [None, [], [0.0] * length, [math.nan] + [1.0] * (length - 1), [None] + [1.0] * (length - 1), [1.0, 2.0], [2.0, 4.0],
             [1e-200] * length, [1e200] * length]
    ids = [int(i) for i in draw.permutation(len(rows))]
    found = vector_dedup.near_duplicate_vectors(table(spark, ids, rows)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == near_groups(ids, rows, 0.9)


def test_repeated_and_missing_ids(spark):
    rows = [[1.0, 0.0], [1.0, 0.01], [0.0, 1.0], [1.0, 0.0], [1.0, 0.0]]
    found = vector_dedup.near_duplicate_vectors(table(spark, [5, 5, 5, 7, None], rows)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in found) == [
        (0, 0, None, True), (5, 2, 5, True), (5, 2, 5, True), (5, 2, 5, True), (7, 2, 5, False)]
    assert vector_dedup.near_duplicate_vectors(table(spark, [], [])).count() == 0


def expected_whitening(rows):
    x = np.floor(1024 * np.array(rows)) + 100_000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return x.astype(np.int64).astype(object), centred, values[::-1], vectors[:, ::-1]


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(200, 12)) * np.arange(1, 13)
    odd = [None, [], [math.inf] * 12, [None] * 12, [1.0, 2.0]]
    found = whitening.whitened(table(spark, range(205), [*rows, *odd])).collect()
    x, centred, values, vectors = expected_whitening(rows)
    assert len(found) == 200 * 8
    white = np.zeros((200, 8))
    for r in found:
        white[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (200, sum((200 * x[r.vec_id] - x.sum(0)) ** 2))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    expected = centred @ vectors[:, :8] / np.sqrt(values[:8])
    assert np.abs(white * np.sign((white * expected).sum(0)) - expected).max() < 1e-9


def test_equal_eigenvalues_and_few_dimensions(spark):
    cross = [[s * (i == k) for k in range(4)] + [0.0] for i in range(4) for s in (1.0, -1.0)]  # four equal eigenvalues
    found = whitening.whitened(table(spark, range(8), cross)).collect()
    assert {r.component for r in found} == {1, 2, 3, 4}
    assert all(r.explained == pytest.approx(0.25) and r.identity_error < 1e-9 for r in found)
    line = whitening.whitened(table(spark, range(3), [[1.0, 2.0], [2.0, 4.0], [4.0, 8.0]])).collect()
    assert {r.component for r in line} == {1}
    for rows in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whitening.whitened(table(spark, range(len(rows)), rows)).count() == 0


def test_huge_entries_stay_exact(spark):
    rows = [[1e8, 1.0], [-1e8, 2.0], [3e7, -5.0], [1e300, 0.0]]
    found = whitening.whitened(table(spark, range(4), rows)).filter("component = 1").collect()
    x = np.clip(np.floor(1024 * np.array(rows)), -whitening.LARGEST, whitening.LARGEST).astype(np.int64).astype(object) + 100_000
    for r in found:
        exact = sum((4 * x[r.vec_id] - x.sum(0)) ** 2)
        assert r.deviation_text == str(exact)
        assert r.deviation == (exact if exact < 2**63 else None)


def test_characteristic_polynomial_is_exact(spark):
    draw = np.random.default_rng(3)
    half = draw.integers(-10**6, 10**6, (5, 7)).astype(object)
    matrix = half.T @ half  # of rank 5
    found = whitening.characteristic_polynomial(spark, matrix)
    power, coefficients = np.eye(7, dtype=object) * 1, [1]
    for k in range(1, 8):  # Faddeev and LeVerrier's recurrence
        product = matrix @ power
        coefficients.append(-int(np.trace(product)) // k)
        power = product + np.eye(7, dtype=object) * coefficients[-1]
    assert found == coefficients[::-1]
    assert whitening.eigenvalues_above(found, whitening.Fraction(0)) == 5
