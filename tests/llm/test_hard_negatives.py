import random

import numpy as np
import pytest

from cardlens.llm import hard_negatives
from cardlens.llm.queries import negatives_of_anchors

SCHEMA = "id long, label int, vector array<bigint>, anchor boolean, score string, window string, rank string"


def brute_negatives(rows, positives=5, negatives=10, low=30, high=90):
    """The same by sorting all rows for every anchor."""
    known = [(i, label, vector, anchor) for i, label, vector, anchor in rows if None not in (i, label, vector) and None not in vector]
    found = []
    for anchor_id, anchor_label, anchor_vector, _ in {r[0]: r for r in known if r[3]}.values():
        scored = [(-sum(a * b for a, b in zip(anchor_vector, v, strict=False)), i, label) for i, label, v, _ in known]
        scored.sort()
        for best, positive, _ in [s for s in scored if s[2] == anchor_label and s[1] != anchor_id][:positives]:
            near = [(i, -s) for s, i, label in scored if label != anchor_label and low * -best <= 100 * -s <= high * -best]
            found += [(anchor_id, positive, n + 1, i, -best, s) for n, (i, s) in enumerate(near[:negatives])]
    return sorted(found)


def mined(spark, rows, **options):
    frame = spark.createDataFrame([(*r, "s", "w", "r") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(frame, **options).collect())


@pytest.mark.parametrize("spread", [3, 200])
def test_mined_rows_equal_those_of_a_full_sort(spark, monkeypatch, spread):
    """Anchors in several blocks; a small spread gives many ties, and few rows of a label leave windows open."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = random.Random(spread)
    rows = [(i, rng.choice([0, 0, 0, 1, 1, 2]), [rng.randint(-spread, spread) for _ in range(20)], i % 12 == 0) for i in range(240)]
    rows += [(300, 5, [1] * 20, True), (301, None, [1] * 20, True), (302, 1, None, True), (303, 1, [None] * 20, False)]
    rows += [(304, 0, [9] * 3, True), (305, 1, [], True), (None, 1, [1] * 20, False)]
    want = brute_negatives(rows)
    assert len(want) > 100
    assert mined(spark, rows) == want
    assert mined(spark, rows, positives=2, negatives=3, low=50, high=100) == brute_negatives(rows, 2, 3, 50, 100)


def test_index_misses_no_pair():
    rng = np.random.default_rng(2)
    queries, rows = (rng.integers(-50, 50, (n, 40)) * np.linspace(3, 0, 40).astype(int) * 1.0 for n in (30, 200))
    scores = rows @ queries.T
    for share in (0.8, 0.3, 0.0):
        lowest = scores.max(axis=0) * share
        index = hard_negatives.Index(queries, lowest, np.linalg.norm(rows, axis=1).max())
        assert share == 0 or (index.indexed < 40).all()
        row, query, score = index.search(rows)
        assert sorted(zip(row, query, strict=True)) == sorted(zip(*np.nonzero(scores >= lowest), strict=True))
        assert (score == scores[row, query]).all()


def test_no_rows_and_no_anchors(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, 1, [1, 2], False), (2, 2, [1, 2], False)]) == []
    assert mined(spark, [(1, 1, [1, 2], True)]) == []


def test_components_are_rounded_down(spark):
    """Scores are of whole numbers; rows with components that are not finite are left out."""
    rows = [(0, 1, [0.5, -0.001]), (1, 1, [1.0, 0.0]), (2, 2, [0.25, 0.0]), (3, 2, [float("nan"), 0.0]), (4, 2, [float("inf"), 0.0])]
    found = negatives_of_anchors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()
    assert [tuple(r) for r in found] == []
    rows[2] = (2, 2, [0.5, 0.0])
    found = negatives_of_anchors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 128 * 256, 128 * 128)]
