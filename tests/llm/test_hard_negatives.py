"""Hard negatives against sorting all pairs, and packed products against plain ones."""

from __future__ import annotations

import numpy as np
import pytest

from mentorlake.llm import hard_negatives
from mentorlake.llm.hard_negatives import inner_products, mine_hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, score string"  # `score` clashes with a name in use


@pytest.mark.parametrize("largest", [0, 1, 10, 300, 10**5, 10**7, 2**27])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, r = rng.integers(-largest, largest + 1, (7, 16)), rng.integers(-largest, largest + 1, (23, 16))
    r[3] = 2**20  # one large row among small ones
    assert (inner_products(a, r) == (a.astype(object) @ r.T.astype(object))).all()


def sorted_pairs(rows: list[tuple]) -> set[tuple]:
    """What `mine_hard_negatives` should find, from all scores of every anchor."""
    valid = {(i, tuple(v), label) for i, v, label, _ in rows if i is not None and v and label is not None and all(x is not None and np.isfinite(x) for x in v)}
    whole = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in sorted(valid)]
    found = set()
    for anchor, vector, label in whole:
        if anchor % 100:
            continue
        scored = sorted((-int(v @ vector), i, other == label) for i, v, other in whole if i != anchor and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fitting = [(n, i) for n, i, same in scored if not same and -80 * p <= -100 * n <= -100 * p][:5]
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fitting, 1)}
    return found


def odd_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).round(1).tolist(), i % 3, "") for i in range(400)]
    rows += [(400 + i, [0.5] * 8, i % 2, "") for i in range(120)]  # one vector many times, under two labels
    rows += [(700, None, 1, ""), (800, [1.0, None] * 4, 1, ""), (900, [float("nan")] * 8, 1, ""), (1000, [0.1] * 8, None, "")]
    rows += [(None, [0.1] * 8, 1, ""), (1100, [], 1, ""), (1200, [0.0] * 8, 1, ""), (1300, [0.3, 0.2], 1, ""), (1301, [0.3, 0.2], 1, ""), (1302, [0.3, 0.19], 2, "")]
    return rows + rows[:50]


@pytest.mark.parametrize("anchor_values", [hard_negatives.ANCHOR_VALUES, 16])  # in one part, and in several
def test_hard_negatives_match_all_pairs(spark, monkeypatch, anchor_values):
    monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", anchor_values)
    rows = odd_vectors()
    found = [tuple(row) for row in mine_hard_negatives(spark.createDataFrame(rows, ROWS)).collect()]
    assert len(found) == len(set(found)) > 50 and set(found) == sorted_pairs(rows)


def test_no_vectors_give_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], ROWS)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(0, [1.0], 1, "")], ROWS)).count() == 0
