"""Hard negatives against a brute-force search on small rows, odd ones included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamgate.llm import hard_negatives


def brute_force(made):
    vectors = {i: (label, np.floor(np.float32(v).astype(float) * 256).astype(int)) for i, v, label in made}
    want = []
    for anchor in (i for i in vectors if i % 10 == 0):
        label, own = vectors[anchor]
        scored = sorted((-int(own @ v), i, other == label) for i, (other, v) in vectors.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2]][:5]:
            near = [(i, -s) for s, i, same in scored if not same and 30 * -minus <= 100 * -s <= 90 * -minus][:10]
            want += [(anchor, positive, rank + 1, i, -minus, score) for rank, (i, score) in enumerate(near)]
    return sorted(want)


@pytest.mark.parametrize("width", [3, 40])
def test_equals_brute_force(spark, width):
    random.seed(width)
    centres = [[random.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    made = []
    for i in range(400):
        centre = random.choice(centres)
        made.append((i, [c + random.gauss(0, 0.4) for c in centre], random.randrange(3)))
    made += [(i, made[7][1], i % 3) for i in range(400, 460)]  # ties
    made += [(460, [0.0] * width, 1), (470, [1e-4] * width, 2), (480, [-3.0] * width, 1), (481, [900.0] * width, 9)]
    odd = [(490, None, 1), (500, [None] * width, 1), (510, [float("nan")] * width, 1), (520, [float("inf")] * width, 1), (530, made[0][1], None), (None, made[0][1], 1)]
    df = spark.createDataFrame([(*row, 5, 6) for row in made + odd], "vec_id long, embedding array<float>, label int, score int, slot int")
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, slice_rows=50).collect()
    assert sorted(map(tuple, got)) == brute_force(made)


def test_bounds_hold_and_skip_pages():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 300, (6, 32))
    vectors = (centres[rng.integers(0, 6, 3000)] + rng.normal(0, 20, (3000, 32))).astype(np.int64)
    directions = hard_negatives.spread_directions(vectors[:200], 16)
    pages = hard_negatives.Pages.of(np.arange(3000), np.zeros(3000), vectors, directions, 100)
    least, most = pages.bounds(vectors[:50], directions)
    scores = vectors[:50] @ pages.vectors.T
    for page, start in enumerate(pages.starts):
        some = scores[:, start : start + 100]
        assert (some >= least[:, page, None]).all() and (some <= most[:, page, None]).all()
    best = np.sort(scores, axis=1)[:, -10]
    assert (most < best[:, None]).mean() > 0.5


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
