"""Whitening, clusters and inner products of vectors, against the same worked out row by row in Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from closingbell.llm import centroid_clusters, whitening
from closingbell.llm.contour_eigen import count_above, greatest_eigenpairs
from closingbell.llm.threshold_search import greatest_products

SCHEMA = "vec_id long, embedding array<float>, rank string, id string"


def table(spark, vectors):
    """Vectors with columns whose names clash with those that the operators add."""
    return spark.createDataFrame([(i, v, "r", "x") for i, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters, many copies of one vector, near copies, negative and constant components."""
    random = np.random.default_rng(2)
    centres = random.standard_normal((6, 12))
    made = [c + 0.2 * random.standard_normal(12) for c in centres for _ in range(50)]
    made += [made[0]] * 60 + [made[7] + 0.01 * random.standard_normal(12) for _ in range(60)]
    made = np.float32(made)
    made[:, 3] = 0.25
    return [(3 * i, [float(x) for x in row]) for i, row in enumerate(made)]


ODD = [(10_000, None), (10_001, [None] + [1.0] * 11), (10_002, [float("nan")] * 12), (10_003, [float("inf")] * 12)]


def whole(rows, scale):
    return {i: [int(np.floor(scale * float(c))) for c in v] for i, v in rows}


# ---- eigenvalues ----------------------------------------------------------------


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1, 1, 1, 1, 1, 1, 1, 1], [9, 9, 9, 1e-3, 1e-3, 0, 0], [7], [0, 0], np.linspace(1, 2, 70), 0.5 ** np.arange(40)])
def test_greatest_eigenpairs(values):
    values = np.array(values, float)
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    for bound in (0.3, 1.5, 4.5):
        assert count_above(matrix, bound) == (values > bound).sum()
    found, vectors = greatest_eigenpairs(matrix, 32)
    want = np.sort(values[values > 1e-11 * values.sum()])[::-1][:32]
    np.testing.assert_allclose(found[: len(want)], want, rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-11)


def test_inertia_of_a_matrix_without_a_diagonal():
    matrix = np.array([[0.0, 1, 0], [1, 0, 0], [0, 0, 0]])
    assert count_above(matrix, 0) == 1 and count_above(matrix, -0.5) == 2


# ---- whitening ---------------------------------------------------------------------


def test_whitening_equals_dense_algebra(spark, rows):
    x = np.array(list(whole(rows, 64).values()), float)
    fitted = whitening.fit(table(spark, rows + ODD))
    got = {r.vec_id: r for r in whitening.whiten(table(spark, rows + ODD), fitted).collect()}
    assert sorted(got) == [i for i, _ in rows]
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:11], vectors[:, ::-1][:, :11]  # one component never varies
    np.testing.assert_allclose(fitted.variances, values, rtol=1e-9)
    want = np.abs(centred @ vectors / np.sqrt(values))
    np.testing.assert_allclose(np.abs([got[i].whitened for i, _ in rows]), want, atol=1e-7)
    exact = whole(rows, 64)
    n, sums = len(rows), [sum(c) for c in zip(*exact.values())]
    assert all(got[i].deviation == sum((n * c - s) ** 2 for c, s in zip(v, sums)) for i, v in exact.items())
    assert whitening.identity_error(table(spark, rows + ODD), fitted) < 1e-9
    assert sum(fitted.explained) == pytest.approx(1)


def test_deviations_beyond_64_bits():
    rows = np.array([[1 << 40, -(1 << 41)]])
    assert [int(v) for v in whitening._squares(rows).to_pylist()] == [(1 << 80) + (1 << 82)]


@pytest.mark.parametrize("vectors", [[], ODD, [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0]), (3, [])], [(1, [])]])
def test_whitening_without_variance(spark, vectors):
    fitted = whitening.fit(table(spark, vectors))
    assert len(fitted.variances) == 0 and whitening.identity_error(table(spark, vectors), fitted) == 0
    assert all(r.whitened == [] for r in whitening.whiten(table(spark, vectors), fitted).collect())


# ---- clusters ------------------------------------------------------------------------


def cluster_row_by_row(rows, k, rounds, seed):
    x = whole(rows, 1024)
    first = sorted(x, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [x[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        held = [[] for _ in centroids]
        for v in x.values():
            held[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(own) for c in zip(*own)] if own else old for own, old in zip(held, centroids)]
    return {i: nearest(v) for i, v in x.items()}, centroids


@pytest.mark.parametrize("k, rounds", [(8, 10), (5, 1), (3, 0)])
def test_clusters_equal_those_found_row_by_row(spark, rows, k, rounds):
    want, centroids = cluster_row_by_row(rows, k, rounds, 3)
    odd = [*ODD, (10_004, [1.0] * 11), (10_005, [])]
    got = centroid_clusters.cluster(table(spark, rows + odd), 12, k=k, rounds=rounds, seed=3).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == want
    for r in got:
        assert r.centroid == centroids[r.cluster]
        assert r.cluster_inertia == sum(d for d, c in want.values() if c == r.cluster)
        assert r.inertia == sum(d for d, _ in want.values())


def test_clusters_of_few_vectors(spark):
    assert centroid_clusters.cluster(table(spark, ODD), 12).collect() == []
    copies = [(i, [0.5, -0.5]) for i in range(20)]
    got = centroid_clusters.cluster(table(spark, copies), 2).collect()
    assert {(r.cluster, r.distance, r.inertia) for r in got} == {(0, 0, 0)} and len(got) == 20
    assert [r.centroid for r in centroid_clusters.cluster(table(spark, [(1, [0.0, 0.0])]), 2).collect()] == [[0, 0]]


# ---- inner products ---------------------------------------------------------------------


def best_products(rows, asked, k, scale=1024):
    x = whole(rows, scale)
    out = {}
    for q in asked:
        scores = [(-sum(a * b for a, b in zip(x[q], v)), i) for i, v in x.items() if i != q]
        out.update({(q, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)})
    return out


@pytest.mark.parametrize("k, slices, block", [(10, 2, 16384), (3, 3, 50), (1, 1, 100), (1000, 2, 100)])
def test_products_equal_those_of_all_pairs(spark, rows, k, slices, block):
    asked = [i for i, _ in rows if i % 21 == 0]  # copies and near copies among them
    vectors = table(spark, rows + ODD)
    got = greatest_products(vectors, vectors.where("vec_id % 21 = 0"), k=k, slices=slices, block=block).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == best_products(rows, asked, k)


def test_products_of_odd_tables(spark):
    uneven = [(0, [1.0, 2.0]), (1, [1.0]), (2, []), (3, [0.0, 0.0]), (4, [-1e6, 3e5])]
    padded = [(i, v + [0.0] * (2 - len(v))) for i, v in uneven]
    vectors = table(spark, [*uneven, (None, [9.0, 9.0])])
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in greatest_products(vectors, vectors, k=2).collect()}
    assert got == best_products(padded, range(5), 2)
    for few in ([], ODD, [(1, [1.0, 2.0])], [(1, [])]):
        assert greatest_products(table(spark, few), table(spark, few)).collect() == []
