"""Whitening and near-duplicate vectors against dense numpy versions, with odd rows."""

import numpy as np
import pytest

from playstats.llm import vector_duplicates, whitening

TABLE = "vec_id long, embedding array<float>, label int, node long, x string"
ODD = [(None, [1.0, 0.0, 0.0, 0.0], 1), (900, None, 1), (901, [None, 1.0, 0.0, 0.0], 1), (902, [float("nan"), 1.0, 0.0, 0.0], 1),
       (903, [float("inf"), 1.0, 0.0, 0.0], 1)]


@pytest.fixture
def vectors(spark):
    """A table of (id, vector, label), with columns whose names the operators use themselves."""
    return lambda rows: spark.createDataFrame([(*r, 0, "") for r in rows], TABLE)


def near_copies(rng, n, groups):
    centres = rng.standard_normal((groups, 4))
    return [(i, (centres[rng.integers(groups)] * rng.uniform(0.5, 2) + rng.normal(0, 0.08, 4)).tolist(), int(rng.integers(3))) for i in range(n)]


def linked_by_hand(rows, min_cosine):
    """(id, links, smallest reachable id) of every row, from all pairs."""
    usable = [v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v, label in rows]
    unit = [np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if ok else None for ok, (_, v, _) in zip(usable, rows, strict=True)]
    near = [[j for j in range(len(rows)) if i != j and usable[i] and usable[j] and rows[i][2] == rows[j][2]
             and unit[i] @ unit[j] >= min_cosine] for i in range(len(rows))]
    ids = [float("inf") if r[0] is None else r[0] for r in rows]
    smallest = list(ids)
    for _ in rows:
        smallest = [min([smallest[i], *(smallest[j] for j in near[i])]) for i in range(len(rows))]
    return [(r[0], len(n), None if s == float("inf") else s) for r, n, s in zip(rows, near, smallest, strict=True)]


@pytest.mark.parametrize("cell, block", [(2048, 4096), (20, 4096), (20, 30)])
def test_near_duplicates_match_all_pairs(vectors, cell, block):
    rows = near_copies(np.random.default_rng(cell), 300, 40) + ODD
    rows += [rows[0], rows[0], (5, rows[7][1], rows[7][2]), (910, [0.0] * 4, 1), (911, [1e-30, 0.0, 0.0, 0.0], 1), (912, [1.0, 0.0, 0.0, 0.0], None)]
    found = vector_duplicates.near_duplicate_vectors(vectors(rows), 0.98, cell_vectors=cell, block_vectors=block).collect()
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted([(r.vec_id, r.n_links, r.component_id) for r in found], key=key) == sorted(linked_by_hand(rows, 0.98), key=key)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_a_vector_near_a_border_is_copied_to_the_cell_behind_it():
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((400, 3))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    row, cell, home = vector_duplicates.cells_of(rows, rows[:25], 0.2)
    member, at_home = set(zip(row, cell, strict=True)), dict(zip(row[home], cell[home], strict=True))
    close = np.linalg.norm(rows[:, None] - rows, axis=2) <= 0.2
    assert len(member) < 400 * 25 / 2
    assert all((j, at_home[i]) in member for i, j in zip(*np.nonzero(close), strict=True))


def test_no_vectors(vectors):
    assert vector_duplicates.near_duplicate_vectors(vectors([])).count() == 0
    assert whitening.whiten(vectors([])).count() == 0
    assert whitening.whiten(vectors([(1, [1.0, 2.0], 0)] * 3)).count() == 0


@pytest.mark.parametrize("size, k", [(64, 32), (200, 8), (5, 9)])
def test_eigenpairs_match_a_dense_solver(size, k):
    rows = np.random.default_rng(size).standard_normal((2 * size, size))
    matrix = rows.T @ rows / len(rows)
    values, vectors = whitening.largest_eigenpairs(lambda block: matrix @ block, size, k)
    k = min(size, k)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], rtol=1e-13)
    assert abs(matrix @ vectors - vectors * values).max() < 1e-13 * values[0]
    assert abs(vectors.T @ vectors - np.eye(k)).max() < 1e-14


def test_minres_solves_an_indefinite_system():
    matrix = np.diag([3.0, -2.0, 1.0, 0.5])
    right = np.arange(8.0).reshape(4, 2)
    assert np.allclose(matrix @ whitening.minres(lambda x: matrix @ x, right, 4), right)


@pytest.mark.parametrize("offset", [0, 1_000_000])
def test_whitened_vectors_match_a_dense_version(vectors, offset):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, [3, 1, 2, 0.5]).tolist(), 0) for i in range(200)]
    whole = np.floor(64 * np.float32([r[1] for r in rows]).astype(float)).astype(np.int64)
    found = whitening.whiten(vectors(rows + ODD[1:]), k=3, offset=offset).toPandas().sort_values(["vec_id", "component"])
    centred = whole - whole.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / 200)
    want = (centred @ turn / np.sqrt(values))[:, ::-1][:, :3]
    got = found.whitened.to_numpy().reshape(200, 3)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-10)
    assert (found.n == 200).all() and found.identity_error.max() < 1e-12
    assert np.allclose(found.explained[:3], values[::-1][:3] / values.sum())
    assert (found.deviation[::3].to_numpy() == ((200 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)).all()


def test_directions_without_variance_are_left_out(vectors):
    rows = [(None, [float(i), float(i), 1.0], 0) for i in range(10)]
    found = whitening.whiten(vectors(rows)).collect()
    assert len(found) == 10 and {r.component for r in found} == {1} and all(r.vec_id is None for r in found)
