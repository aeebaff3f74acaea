import numpy as np
import pytest

from tessera.operators.profile import density_1d, density_2d


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    return np.round(np.concatenate([rng.normal(0, 1, (400, 2)), rng.normal(40, 1, (30, 2)), [[90.0, -5.0]]]), 1)


def test_one_column_equals_the_full_sum(spark, points):
    df = spark.createDataFrame([(float(x), 5.0) for x in points[:, 0]] + [(None, 5.0)], "x double, flat double")
    rows = density_1d(df, ["x", "flat"], points=200).collect()
    got = sorted((r.point, r.x, r.density) for r in rows if r.column_name == "x")
    x = points[:, 0]
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
    want = np.exp(-((grid[:, None] - x) / h) ** 2 / 2).sum(axis=1) / (len(x) * h * np.sqrt(2 * np.pi))
    assert [p for p, _, _ in got] == list(range(200))
    assert np.allclose([v for _, _, v in got], want, rtol=0, atol=1e-12)
    assert {r.density for r in rows if r.column_name == "flat"} == {None}


def test_two_columns_equal_the_full_sum(spark, points):
    df = spark.createDataFrame([tuple(map(float, p)) for p in points], "x double, y double")
    got = {(r.i, r.j): r.density for r in density_2d(df, "x", "y", grid=20).collect()}
    kernel = np.cov(points.T) * len(points) ** (-1 / 3)
    sd, inverse = np.sqrt(np.diag(kernel)), np.linalg.inv(kernel)
    axes = [np.linspace(points[:, a].min() - 3 * sd[a], points[:, a].max() + 3 * sd[a], 20) for a in (0, 1)]
    for i, x in enumerate(axes[0]):
        for j, y in enumerate(axes[1]):
            away = np.array([x, y]) - points
            want = np.exp(-np.einsum("na,ab,nb->n", away, inverse, away) / 2).sum() / (
                len(points) * 2 * np.pi * np.sqrt(np.linalg.det(kernel)))
            assert abs(got.pop((i, j)) - want) < 1e-12
    assert not got
    assert density_2d(df.selectExpr("x", "1.0 as y"), "x", "y").count() == 0
