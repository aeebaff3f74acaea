import numpy as np
import pytest

from tessera.operators import boosting, models
from tessera.plans import screenings as sc


def test_packed_features_give_the_same_sums_as_single_ones():
    rng = np.random.default_rng(0)
    x = rng.integers(0, [2, 2, 2, 30, 12, 1], size=(500, 6)).astype(float)
    packing = boosting.Packing([np.arange(most) + 0.5 for most in (1, 1, 1, 29, 11, 0)])
    assert packing.bytes == 2
    target, first = rng.normal(size=500), np.array([3])
    blocks = [(packing.pack(x[i:i + 100]), target[i:i + 100]) for i in range(0, 500, 100)]
    left = packing.left_sums(iter(blocks), [first])
    splits = [(f, cut) for f, cuts in enumerate(packing.cuts) for cut in cuts]
    assert splits[3] == (3, 0.5)
    for node in (0, 1):
        here = (x[:, 3] > 0.5) == node
        wanted = [here & (x[:, f] <= cut) for f, cut in splits] + [here]
        assert left[0, node].tolist() == [w.sum() for w in wanted]
        np.testing.assert_allclose(left[1, node], [target[w].sum() for w in wanted], atol=1e-9)


def test_trees_from_packed_rows_predict_what_mllib_predicts(spark, sf001, monkeypatch):
    monkeypatch.setattr(boosting, "HISTORY", 3)
    monkeypatch.setattr(boosting, "LEAST_ROWS", 1_000)
    train, test = sc.prepared_split(spark, sf001)[1:3]
    estimator = models.boosted_trees(rounds=7)
    packed = boosting.fit_boosted_trees(estimator, train).transform(test).withColumnRenamed("prediction", "packed")
    both = estimator.fit(train).transform(packed)
    assert both.where("packed = 1").count() > 0
    assert both.where("packed <> prediction").count() == 0


def test_other_labels_than_two_classes_are_refused(spark):
    rows = models.assemble(spark.createDataFrame([(0.0, 0.0), (1.0, 2.0)], "x double, label double"), ["x"])
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        boosting.fit_boosted_trees(models.boosted_trees(rounds=1), rows)


def test_forest_learns_from_all_rows_whatever_the_number_of_tasks(spark, monkeypatch):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6_000, 5))
    label = ((x[:, 0] > 0) != (x[:, 1] > 0.5)).astype(float)
    table = spark.createDataFrame([(i, *map(float, r), float(y)) for i, (r, y) in enumerate(zip(x, label))],
                                  "id int, a double, b double, c double, d double, e double, label double")
    rows = models.right_size(models.assemble(table, list("abcde")), 6_000, "id", rows_per_partition=1_000).cache()
    estimator = models.random_forest(trees=20, max_depth=6)
    forests = []
    for least in (6_000, 1_500):
        monkeypatch.setattr(boosting, "LEAST_ROWS", least)
        forests.append(boosting.fit_forest(estimator, rows))
    for (levels, leaves), (again, same) in zip(*(f.trees for f in forests)):
        assert [s.tolist() for s in levels] == [s.tolist() for s in again] and leaves.tolist() == same.tolist()
    assert len({str(levels) for levels, _ in forests[0].trees}) == 20
    right = [m.transform(rows).where("prediction = label").count() for m in (forests[0], estimator.fit(rows))]
    assert right[0] > 5_400 and right[0] > right[1] - 200
    rows.unpersist()
