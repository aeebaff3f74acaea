import pytest
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.plans import flowers as fl
from tests.support import assert_matches_sql

EXACT = [
    (fl.flower_species_share, fl.FLOWER_SPECIES_SHARE_SQL, ["species"]),
    (fl.flower_rule_accuracy, fl.FLOWER_RULE_ACCURACY_SQL, None),
    (fl.flower_rule_confusion, fl.FLOWER_RULE_CONFUSION_SQL, ["actual", "predicted"]),
    (fl.flower_rule_report, fl.FLOWER_RULE_REPORT_SQL, ["row_label"]),
    (fl.flower_scorecard, fl.FLOWER_SCORECARD_SQL, ["split"]),
    (fl.leaderboard_selection, fl.LEADERBOARD_SELECTION_SQL, ["metric"]),
    (fl.flower_density_1d, fl.FLOWER_DENSITY_1D_SQL, ["column_name", "point"]),
    (fl.flower_density_2d, fl.FLOWER_DENSITY_2D_SQL, ["i", "j"]),
    (fl.flower_pair_grid, fl.FLOWER_PAIR_GRID_SQL, ["col_a", "col_b", "bin_a", "bin_b", "species"]),
    (fl.flower_gaussian_nb, fl.FLOWER_GAUSSIAN_NB_SQL, ["flower_id"]),
    (fl.flower_kfold_stratified, fl.FLOWER_KFOLD_STRATIFIED_SQL, ["flower_id", "repeat"]),
    (fl.flower_split_stratified, fl.FLOWER_SPLIT_STRATIFIED_SQL, ["flower_id"]),
]


@pytest.mark.parametrize("job,sql,keys", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_flower_jobs_match_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql, keys)


def test_report_known_answer(spark):
    # Confusion [[15,0,0],[0,20,2],[0,0,8]] with actual classes as rows.
    rows = [(0, 0)] * 15 + [(1, 1)] * 20 + [(1, 2)] * 2 + [(2, 2)] * 8
    df = spark.createDataFrame(rows, "label int, prediction int")
    rep = {r.row_label: r for r in metrics.classification_report(metrics.confusion_counts(df)).collect()}
    assert rep["1"].recall == pytest.approx(0.909091, abs=1e-6)
    assert rep["2"].precision == pytest.approx(0.8)
    assert rep["accuracy"].f1 == pytest.approx(0.955556, abs=1e-6)
    assert rep["macro"].f1 == pytest.approx(0.947090, abs=1e-6)
    assert rep["weighted"].f1 == pytest.approx(0.956966, abs=1e-6)
    assert rep["weighted"].support == 45


def test_folds_balanced_within_class(spark, sf001):
    folds = fl.flower_kfold_stratified(spark, sf001).join(fl.flowers(spark, sf001), "flower_id")
    sizes = folds.groupBy("repeat", "species", "fold").count() \
        .groupBy("repeat", "species").agg((F.max("count") - F.min("count")).alias("spread"))
    assert sizes.where(F.col("spread") > 1).count() == 0


def _holdout_accuracy(spark, base, job):
    pred = job(spark, base)
    data = fl.SpeciesData(fl.flowers(spark, base))
    test = data.frame.where(F.col("split") == "test").select("flower_id", "species")
    j = pred.join(test, "flower_id")
    return j.agg(F.avg((F.col("predicted") == F.col("species")).cast("double"))).first()[0]


@pytest.mark.parametrize("job,floor", [(fl.flower_decision_tree, 0.85), (fl.flower_random_forest, 0.85),
                                       (fl.flower_svm_linear, 0.8), (fl.flower_svm_kernel, 0.85),
                                       (fl.flower_mlp, 0.8)], ids=lambda x: getattr(x, "__name__", str(x)))
def test_classifiers_reach_quality(spark, sf001, job, floor):
    assert _holdout_accuracy(spark, sf001, job) >= floor


@pytest.mark.parametrize("job,key,count", [(fl.flower_tune_grid, ["max_depth", "min_leaf"], 36),
                                           (fl.flower_tune_random, ["trees", "max_depth"], 10)])
def test_searches_mark_the_first_best_candidate(spark, sf001, job, key, count):
    rows = job(spark, sf001).collect()
    assert len({tuple(r[k] for k in key) for r in rows}) == len(rows) == count
    top = max(r.mean_accuracy for r in rows)
    assert [r.best for r in rows].index(True) == [r.mean_accuracy for r in rows].index(top)
    assert sum(r.best for r in rows) == 1 and top >= 0.85


def test_score_sheet_is_replaced_by_a_rerun(spark, sf001, tmp_path):
    for _ in range(2):
        rows = {r.score: r for r in fl.flower_score_sheet(spark, sf001, str(tmp_path / "sheet")).collect()}
    assert len(rows) == 8 and fl.flower_score_sheet(spark, sf001, str(tmp_path / "sheet")).count() == 8
    for part in ("Train", "Test"):
        assert rows[f"Recall {part}"][1:] == pytest.approx(rows[f"Accuracy {part}"][1:])
        right = fl.flowers(spark, sf001).where(F.col("flower_id") % 2 == int(part == "Train")).where(
            "species = CASE WHEN petal_length_cm < 2.5 THEN 'Iris-setosa' WHEN petal_length_cm < 4.85 "
            "THEN 'Iris-versicolor' ELSE 'Iris-virginica' END").count()
        total = fl.flowers(spark, sf001).where(F.col("flower_id") % 2 == int(part == "Train")).count()
        assert rows[f"Accuracy {part}"].model_1 == pytest.approx(right / total)
