import math

import numpy as np
import pytest

from tessera.llm import vector_duplicates
from tessera.llm.vector_duplicates import HammingIndex, near_vectors, parents, unit_rows

SCHEMA = "vec_id long, embedding array<float>, label int, component string"


def clusters(rng, centres, each, size, noise):
    middle = unit_rows(rng.normal(size=(centres, size)))
    rows = np.repeat(middle, each, axis=0)
    return (rows + noise * rng.normal(size=rows.shape) / math.sqrt(size)).astype(np.float32)


def brute_force(keys, vectors, labels, similarity=0.98):
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= similarity) & (labels[:, None] == labels)
    np.fill_diagonal(near, True)
    root = np.array(keys)
    while True:
        lower = np.where(near, root, np.iinfo(int).max).min(axis=1)
        if (lower == root).all():
            return {k: (int(n) - 1, int(r)) for k, n, r in zip(keys, near.sum(axis=1), root)}
        root = lower


def test_links_hold_together_what_is_near():
    near = np.eye(6, dtype=bool)
    for i, j in [(0, 3), (3, 5), (5, 0), (1, 4)]:
        near[i, j] = near[j, i] = True
    parent = parents(near)
    assert parent[2] == 2 and sum(parent != np.arange(6)) == 3
    assert all(near[i, p] for i, p in enumerate(parent))


@pytest.mark.parametrize("block", [1_500, 7])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    rng = np.random.default_rng(1)
    vectors = np.vstack([clusters(rng, 40, 12, 32, 0.13), clusters(rng, 1, 60, 32, 0.13)])
    vectors[5] = vectors[4]
    vectors[6] = 3 * vectors[4]
    labels = rng.integers(0, 2, len(vectors))
    labels[4:7] = 1
    keys = rng.permutation(len(vectors)) + 10
    df = spark.createDataFrame([(int(k), v.tolist(), int(t), "x") for k, v, t in zip(keys, vectors, labels)], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component) for r in near_vectors(df.repartition(3), "vec_id").collect()}
    want = brute_force(keys, vectors, labels)
    found, all_links = sum(n for n, _ in got.values()), sum(n for n, _ in want.values())
    assert all(got[k][0] <= want[k][0] for k in want)
    assert all_links > 1_000 and found >= 0.99 * all_links
    assert sum(got[k] == want[k] for k in want) >= 0.97 * len(want)


def test_most_near_pairs_share_a_table():
    rng = np.random.default_rng(2)
    one = rng.normal(size=(4_000, 64))
    two = unit_rows(one) + 0.2031 * unit_rows(rng.normal(size=one.shape))  # cosines about 0.98
    index = HammingIndex(unit_rows(one), 10_000_000, 0.98)
    bits = [np.unpackbits(index.codes(x).view(np.uint8), axis=1, bitorder="little") for x in (one, two)]
    differ = (bits[0] != bits[1])[:, :index.width * index.tables].reshape(len(one), index.tables, index.width)
    assert (~differ.any(axis=2)).any(axis=1).mean() > 0.97
    assert ((bits[0] != bits[1])[:, :64].sum(axis=1) <= index.reach).mean() > 0.99


def test_odd_rows_link_with_nothing(spark):
    nan, v = float("nan"), [1.0, 2.0, 3.0]
    rows = [(3, v, 1, ""), (2, v, 1, ""), (2, v, 1, ""), (1, v, 2, ""), (4, v, None, ""), (5, None, 1, ""),
            (6, [0.0] * 3, 1, ""), (7, [0.0] * 3, 1, ""), (8, [1.0, None, 3.0], 1, ""), (9, [nan, 2.0, 3.0], 1, ""),
            (10, [], 1, ""), (11, [1.0, 2.0, 3.0, 0.0], 1, ""), (None, v, 1, ""), (12, [3e38, 3e38, 0.0], 1, ""),
            (13, [1.0, 1.0, 0.0], 1, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.vec_id or 0, r.n_links, r.component) for r in near_vectors(df, "vec_id").collect())
    alone = [(k, 0, k) for k in (1, 4, 5, 6, 7, 8, 9, 10, 11)]
    assert got == sorted(alone + [(3, 3, 2), (2, 3, 2), (2, 3, 2), (0, 3, 2), (12, 1, 12), (13, 1, 12)])
    assert near_vectors(df.limit(0), "vec_id").count() == 0
    assert near_vectors(df.filter("vec_id = 5"), "vec_id").collect() == [(5, 0, 5)]
