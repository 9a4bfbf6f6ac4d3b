"""Groups of near-equal vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from plancast.llm import near_vectors as module
from plancast.llm.near_vectors import multi_sequence, near_vectors

SCHEMA = "vec_id long, embedding array<float>, n_links int, component_id string"


def by_brute_force(ids, x):
    x = x.astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.95
    np.fill_diagonal(links, False)
    roots = ids.copy()
    for _ in ids:
        roots = np.minimum(roots, np.where(links, roots, 1 << 60).min(axis=1))
    return {i: (n, r) for i, n, r in zip(ids.tolist(), links.sum(axis=1).tolist(), roots.tolist())}


@pytest.mark.parametrize("block", [module.BLOCK_ROWS, 16])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    """Chains and a large group of near copies, exact copies among them, in one block or many."""
    monkeypatch.setattr(module, "BLOCK_ROWS", block)
    pick = np.random.default_rng(5)
    far = pick.normal(size=(300, 32))
    near = far[0] + 0.2 * pick.normal(size=(150, 32))
    chain = np.cumsum(0.22 * pick.normal(size=(60, 32)), axis=0) + far[1]
    x = np.concatenate((far, near, chain, np.repeat(far[2:3], 40, axis=0)))
    ids = pick.permutation(len(x)) + 7
    rows = [(int(i), v.tolist(), 1, "x") for i, v in zip(ids, x)]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == by_brute_force(ids, x)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_odd_vectors(spark):
    """Nulls, zeros, numbers that aren't finite and rows without an id link with nothing; lengths never mix."""
    one, nan = [1.0, 0.0], float("nan")
    rows = [(5, one), (3, one), (3, one), (4, None), (6, [0.0, 0.0]), (7, [1.0, None]), (8, [nan, 1.0]), (None, one), (9, [1.0]),
            (10, [2.0]), (11, [1e30, 1e28]), (12, [])]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = [(r.vec_id, r.n_links, r.component_id, r.kept) for r in near_vectors(vectors).collect()]
    assert sorted(f for f in found if f[0]) == [
        (3, 2, 3, True), (3, 2, 3, True), (4, 0, 4, True), (5, 2, 3, False), (6, 0, 6, True), (7, 0, 7, True), (8, 0, 8, True),
        (9, 1, 9, True), (10, 1, 9, False), (11, 2, 3, False), (12, 0, 12, True)]
    assert (None, 0, None, True) in found
    assert near_vectors(vectors.limit(0)).count() == 0


def test_cells_come_by_ascending_distance():
    pick = np.random.default_rng(1)
    a, b = pick.random(9), pick.random(12)
    found = [a[i] + b[j] for i, j in multi_sequence(a, b, 0.9)]
    assert found == sorted(found) and len(found) == (a[:, None] + b <= 0.9).sum()
