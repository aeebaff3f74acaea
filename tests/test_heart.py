import pytest
from pyspark.sql import functions as F

from tessera.plans import heart as h
from tests.support import assert_matches_sql, duck

EXACT = [
    (h.heart_correlation_matrix, h.HEART_CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    (h.heart_describe_numeric, h.HEART_DESCRIBE_NUMERIC_SQL, ["column_name"]),
    (h.heart_box_stats, h.HEART_BOX_STATS_SQL, ["column_name"]),
    (h.heart_outlier_filter, h.HEART_OUTLIER_FILTER_SQL, ["record_id"]),
    (h.heart_impute_most_frequent, h.HEART_IMPUTE_MOST_FREQUENT_SQL, ["record_id"]),
    (h.heart_standard_scale, h.HEART_STANDARD_SCALE_SQL, ["record_id"]),
    (h.heart_split_random, h.HEART_SPLIT_RANDOM_SQL, ["record_id"]),
    (h.heart_missing_profile, h.HEART_MISSING_PROFILE_SQL, ["column_name"]),
    (h.melt_heart_flags, h.MELT_HEART_FLAGS_SQL, ["record_id", "flag"]),
    (h.heart_rule_roc_auc, h.HEART_RULE_ROC_AUC_SQL, None),
]


@pytest.mark.parametrize("job,sql,keys", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heart_jobs_match_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql, keys)


def test_split_is_exact_and_partition_independent(spark, sf001):
    a = h.heart_split_random(spark, sf001)
    df = h.checks(spark, sf001).repartition(7, "age").select("record_id")
    from tessera.operators.sampling import split_random
    b = split_random(df, "record_id", 0.2, h.SEED)
    n = df.count()
    assert a.where(F.col("split") == "test").count() == -(-n // 5)
    assert sorted(a.collect()) == sorted(b.collect())


def test_correlation_laws(spark, sf001):
    rows = h.heart_correlation_matrix(spark, sf001).collect()
    r = {(x.col_a, x.col_b): x.r for x in rows}
    for (a, b), v in r.items():
        assert v is None or -1 <= v <= 1
        assert (v is None and r[(b, a)] is None) or abs(v - r[(b, a)]) < 1e-12


def test_correlation_constant_and_null_columns_give_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (2.0, 2.0, None), (3.0, 2.0, 1.0)],
                               "a double, b double, c double")
    from tessera.operators.profile import correlation_matrix
    got = {(x.col_a, x.col_b): x.r for x in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("b", "b")] is None and got[("a", "b")] is None
    assert got[("a", "c")] is None and got[("c", "c")] is None


def test_logistic_beats_majority(spark, sf001):
    probs = h.heart_logistic(spark, sf001)
    assert probs.count() == duck(sf001).execute("select count(*) from heart_checks").fetchone()[0]
    assert probs.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    joined = probs.join(h.checks(spark, sf001).select("record_id", "ten_year_chd"), "record_id").toPandas()
    accuracy = (joined.prediction == joined.ten_year_chd).mean()
    assert accuracy >= max(joined.ten_year_chd.mean(), 1 - joined.ten_year_chd.mean())
    ranks, ones = joined.probability.rank(), joined.ten_year_chd == 1
    auc = (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())
    assert auc >= 0.65


def test_best_model_selected_once(spark, sf001):
    rows = h.heart_risk_best_model(spark, sf001).collect()
    assert len(rows) == 3 and sum(r.selected for r in rows) == 1
    best = [r for r in rows if r.selected][0]
    assert best.accuracy == max(r.accuracy for r in rows)
    assert best.accuracy >= 0.8


def test_correlation_matches_pairwise_pandas_across_partitions(spark):
    import numpy as np
    import pandas as pd
    from tessera.operators.profile import correlation_matrix
    # Made-up measurements: nulls in every column, one constant column, one pair never complete.
    rng = np.random.default_rng(7)
    x = rng.normal(50, 10, size=(400, 5))
    x[rng.random((400, 5)) < 0.25] = np.nan
    x[:, 3] = 2.5
    x[:200, 4] = np.nan
    x[200:, 0] = np.nan
    pdf = pd.DataFrame(x, columns=list("abcde"))
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None)).repartition(6)
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, list("abcde")).collect()}
    want = pdf.corr()
    assert len(got) == 25
    for (a, b), r in got.items():
        w = want.loc[a, b]
        if np.isnan(w):
            assert r is None, (a, b, r)
        else:
            assert abs(r - w) < 1e-9, (a, b, r, w)


def test_roc_auc_equals_counting_all_pairs(spark):
    import random
    from tessera.operators.metrics import roc_auc
    # Made-up scores with many ties, missing values, a constant column and one without values.
    rng = random.Random(3)
    rows = [(rng.choice([0, 0, 1, None]), rng.choice([None, *range(6)]), rng.random(), 1.0, None) for _ in range(300)]
    df = spark.createDataFrame([(y, None if a is None else float(a), b, c, d) for y, a, b, c, d in rows],
                               "label int, tied double, fine double, flat double, none double").repartition(5)
    got = {r.column_name: r for r in roc_auc(df, ["tied", "fine", "flat", "none"]).collect()}
    for i, name in enumerate(["tied", "fine", "flat", "none"], start=1):
        ill, healthy = ([r[i] for r in rows if r[0] == y and r[i] is not None] for y in (1, 0))
        won = sum((a > b) + (a == b) / 2 for a in ill for b in healthy)
        assert (got[name].positives, got[name].negatives) == (len(ill), len(healthy))
        assert got[name].roc_auc == (pytest.approx(won / len(ill) / len(healthy)) if ill and healthy else None)


def test_measurement_auc_matches_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_matches_sql(h.heart_measurement_auc(spark, base), base, h.HEART_MEASUREMENT_AUC_SQL)


def test_logistic_risks_rank_patients(spark, sf001):
    from tessera.operators.metrics import roc_auc
    scored = h.heart_logistic(spark, sf001).join(h.checks(spark, sf001), "record_id")
    assert roc_auc(scored, ["probability"], "ten_year_chd").first().roc_auc > 0.6


def test_risk_bands_hold_every_held_out_patient(spark, sf001):
    rows = sorted(h.heart_risk_bands(spark, sf001).collect())
    total = h.checks(spark, sf001).count()
    sizes = [r.patients for r in rows]
    assert [r.band for r in rows] == list(range(1, 11)) and sum(sizes) == -(-total // 5) and max(sizes) - min(sizes) <= 1
    assert [r.mean_risk for r in rows] == sorted(r.mean_risk for r in rows)
    overall = sum(r.observed_rate * r.patients for r in rows) / sum(sizes)
    assert rows[-1].observed_rate >= 1.5 * overall
