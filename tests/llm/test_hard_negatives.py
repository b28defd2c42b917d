import itertools
import math
import random

import numpy as np
import pytest

from pathcast.llm import hard_negatives as module
from pathcast.llm.hard_negatives import hard_negatives, hilbert_keys, inner_products, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, block string, score string"


def brute_force(rows):
    vectors = {i: ([math.floor(256 * c) for c in x], label) for i, x, label, *_ in rows
               if label is not None and x and all(c is not None and math.isfinite(c) for c in x)}
    expected = set()
    for a, (x, label) in vectors.items():
        if a % 10:
            continue
        scored = sorted(((-sum(p * q for p, q in zip(x, y)), i, other) for i, (y, other) in vectors.items() if i != a))
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            within = [s for s in scored if s[2] != label and -30 * minus <= -100 * s[0] <= -90 * minus][:10]
            expected |= {(a, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(within, 1)}
    return expected


def made_up_rows():
    draw = random.Random(6)
    centres = [[draw.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(240):
        x = [float(np.float32(c + draw.gauss(0, 0.2))) for c in draw.choice(centres)]
        rows.append((i, x, draw.choice([0, 0, 0, 1, 2]), "clash", "clash"))
    same = rows[5][1]
    rows += [(1000 + i, same, i % 2, None, None) for i in range(30)]
    rows += [(2000, None, 1, None, None), (2010, same, None, None, None), (2020, [], 1, None, None), (2030, [None] * 6, 1, None, None),
             (2040, [math.nan] * 6, 1, None, None), (2050, [math.inf] + [0.0] * 5, 1, None, None), (2060, [0.0] * 6, 7, None, None),
             (2070, [0.0] * 6, 1, None, None), (-10, same, 2, None, None)]
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # many blocks, and anchors in several batches
        monkeypatch.setattr(module, "BLOCK_ROWS", 7)
        monkeypatch.setattr(module, "ANCHORS_AT_ONCE", 15)
        monkeypatch.setattr(module, "SCORES_AT_ONCE", 20)
    rows = made_up_rows()
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda vec_id: vec_id % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == sorted(brute_force(rows))


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), lambda vec_id: vec_id % 10 == 0).collect() == []


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2)])
def test_hilbert_curve_moves_one_step_at_a_time(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert np.all(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1)


def test_bounds_hold_and_large_scores_are_exact():
    draw = np.random.default_rng(1)
    points, anchors = draw.integers(-50, 50, (40, 5)), draw.integers(-50, 50, (9, 5))
    low, high = score_bounds(anchors, points.min(axis=0), points.max(axis=0))
    scores = inner_products(anchors, points)
    assert np.all((low[:, None] <= scores) & (scores <= high[:, None]))
    assert inner_products(np.array([[3 ** 19, 1]]), np.array([[3 ** 19, 1]])).item() == 3 ** 38 + 1
