"""Central names and moving topics against plain Python."""

from __future__ import annotations

import random

import numpy as np

from pulsewire.plans.centrality import central_names


def test_central_names_solve_the_equation(spark):
    rng = random.Random(6)
    # Made-up links: a hub, a chain, a pair of its own, and some at random.
    counts = {("a000", f"a{i:03d}"): rng.randint(1, 9) for i in range(1, 30)} | {("y", "z"): 1000}
    counts |= {(f"b{i:02d}", f"b{i + 1:02d}"): 1 for i in range(20)}
    counts |= {tuple(sorted(rng.sample([f"a{i:03d}" for i in range(40)], 2))): 2 for _ in range(60)}
    names = sorted({n for pair in counts for n in pair})
    matrix = np.zeros((len(names),) * 2)
    for (a, b), n in counts.items():
        i, j = names.index(a), names.index(b)
        matrix[i, j] = matrix[j, i] = n
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * matrix / matrix.sum(0), np.full(len(names), 0.15 / len(names)))
    pairs = spark.createDataFrame([(*pair, n) for pair, n in counts.items()], "name_a string, name_b string, count long")
    rows = central_names(pairs).collect()
    assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    found = {r.name: r for r in rows}
    assert set(found) == set(names)
    for i, name in enumerate(names):
        assert abs(found[name].score / exact[i] - 1) < 1e-7 and found[name].links == (matrix[i] > 0).sum()
    assert central_names(pairs.limit(0)).count() == 0
