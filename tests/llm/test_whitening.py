import numpy as np
import pytest

from tessera.llm.whitening import exact_scatter, principal_components, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_factor_and_components_of_a_singular_matrix():
    rng = np.random.default_rng(3)
    half = rng.normal(size=(9, 5)) * [100, 10, 1, 0.1, 0.01]
    matrix = half @ half.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (9, 5)
    np.testing.assert_allclose(factor @ factor.T, matrix, atol=1e-10)
    values, vectors = principal_components(matrix)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:5], rtol=1e-8)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(5), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-9)


@pytest.mark.parametrize("matrix,count", [(np.zeros((3, 3)), 0), (np.diag([4.0, 0, 1]), 2), (np.ones((1, 1)), 1)])
def test_components_of_flat_matrices(matrix, count):
    values, vectors = principal_components(matrix)
    assert len(values) == count and vectors.shape == (len(matrix), count)
    assert (np.diff(values) <= 0).all()


def test_scatter_of_large_numbers_is_exact():
    rows = np.array([[1 << 40, 3], [-(1 << 39) + 1, 5], [7, -11]])
    want = [[sum(int(r[i]) * int(r[j]) for r in rows) for j in range(2)] for i in range(2)]
    assert exact_scatter(rows).tolist() == want


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    nan = float("nan")
    odd = [(900, None, None), (901, [], "y"), (902, [1.0, None] + [0.0] * 4, "y"), (903, [nan] * 6, "y"),
           (904, [float("-inf")] + [0.0] * 5, "y"), (905, [1.0, 2.0], "y"), (None, vectors[0].tolist(), None)]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), "vec_id", components=4).collect()
    assert len(got) == 301 and sum(r.vec_id is None for r in got) == 1
    x = np.floor(np.vstack([vectors, vectors[:1]]).astype(float) * 64).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = {r.vec_id: r for r in got if r.vec_id is not None}
    np.testing.assert_allclose(np.abs([found[i].whitened for i in range(300)]), np.abs(want[:300]), atol=1e-9)
    assert found[7].whitened == found[8].whitened
    assert [found[i].deviation for i in range(300)] == ((n * x - total) ** 2).sum(axis=1)[:300].tolist()
    np.testing.assert_allclose(found[0].explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert {r.n for r in got} == {301} and max(r.identity_error for r in got) < 1e-9


def test_equal_few_and_no_vectors(spark):
    flat = whiten(spark.createDataFrame([(1, [0.5, 1.0], ""), (2, [0.5, 1.0], "")], SCHEMA), "vec_id").collect()
    assert [(r.whitened, r.deviation, r.n) for r in flat] == [([], 0, 2)] * 2
    two = whiten(spark.createDataFrame([(1, [0.0, 1.0], ""), (2, [1.0, 1.0], "")], SCHEMA), "vec_id").collect()
    assert sorted(abs(x) for r in two for x in r.whitened) == pytest.approx([1.0, 1.0])
    assert whiten(spark.createDataFrame([(1, None, "")], SCHEMA), "vec_id").collect() == []


def test_deviations_beyond_a_long_are_null(spark):
    rows = [(1, [-9e9], ""), (2, [9e9], "")]
    assert [r.deviation for r in whiten(spark.createDataFrame(rows, SCHEMA), "vec_id").collect()] == [None, None]
