import numpy as np
import pytest

from tessera.plans import housing as hs
from tests.support import assert_matches_sql, duck

EXACT = [
    (hs.housing_text_records, hs.HOUSING_TEXT_RECORDS_SQL, ["file_id", "record_no"]),
    (hs.housing_ols_simple, hs.HOUSING_OLS_SIMPLE_SQL, None),
    (hs.housing_line_predictions, hs.HOUSING_LINE_PREDICTIONS_SQL, ["file_id", "record_no"]),
    (hs.housing_r2, hs.HOUSING_R2_SQL, ["split"]),
]


@pytest.mark.parametrize("job,sql,keys", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_housing_jobs_match_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql, keys, tol=1e-8)


def test_simple_line_known_answer(spark):
    ys = [2, 3, 1, 1, 4, 5, 3, 4, 3, 5]
    df = spark.createDataFrame([(float(x), float(y)) for x, y in enumerate(ys)], "f6 double, target double")
    n, b0, b1 = hs.fit_line(df, "f6", "target")
    assert n == 10
    assert b0 == pytest.approx(1.7636363636363637, abs=1e-12)
    assert b1 == pytest.approx(0.296969696969697, abs=1e-12)


def test_short_and_odd_lines(spark):
    # Made-up text lines: preamble of 2, a record with a short second line, a junk field, and a lone last line.
    lines = ["title", "", " 1  2   3", "4 5", "  7 x 9 ", "10  11  12", "13"]
    df = spark.createDataFrame([(1, i + 1, s) for i, s in enumerate(lines)], "file_id long, line_no long, line string")
    from tessera.sources.text_records import records_from_lines
    got = sorted(records_from_lines(df, [["a", "b", "c"], ["d", "e", "f"]], 2).collect())
    assert [tuple(r)[1:] for r in got] == [(1, 1.0, 2.0, 3.0, 4.0, 5.0, None),
                                            (2, 7.0, None, 9.0, 10.0, 11.0, 12.0),
                                            (3, 13.0, None, None, None, None, None)]


def test_multiple_regression_matches_numpy(spark, sf001):
    got = {r.term: r for r in hs.housing_ols_multiple(spark, sf001).collect()}
    rec = duck(sf001).execute(hs.HOUSING_TEXT_RECORDS_SQL).fetchdf().dropna()
    X = np.column_stack([np.ones(len(rec))] + [rec[f].to_numpy() for f in hs.FEATURES])
    beta, *_ = np.linalg.lstsq(X, rec["target"].to_numpy(), rcond=None)
    assert got["intercept"].coefficient == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
    for i, f in enumerate(hs.FEATURES):
        assert got[f].coefficient == pytest.approx(beta[i + 1], rel=1e-6, abs=1e-6)
    resid = rec["target"].to_numpy() - X @ beta
    r2 = 1 - (resid ** 2).sum() / ((rec["target"] - rec["target"].mean()) ** 2).sum()
    assert got["f1"].r2 == pytest.approx(r2, abs=1e-9)


def test_regression_eval_quality(spark, sf001):
    rows = {r.split: r for r in hs.housing_regression_eval(spark, sf001).collect()}
    full = hs.housing_ols_multiple(spark, sf001).first().r2
    assert rows["train"].r2 >= full - 0.02 and rows["test"].r2 > 0.5
    total = rows["train"].records + rows["test"].records
    assert rows["test"].records == -(-total * 4 // 10)


def test_residuals_come_from_the_train_part_alone(spark, sf001):
    rows = hs.housing_residuals(spark, sf001).toPandas()
    train = rows[rows.split == "train"]
    assert abs(train.residual.mean()) < 1e-6
    assert abs((rows.split == "test").sum() - 0.4 * len(rows)) <= 1
    full = rows.merge(hs.housing_text_records(spark, sf001).toPandas(), on=["file_id", "record_no"])
    x = np.column_stack([np.ones(len(full)), full[hs.FEATURES]])
    part = (full.split == "train").to_numpy()
    weights = np.linalg.lstsq(x[part], full.target_x[part], rcond=None)[0]
    assert np.allclose(x @ weights, full.predicted, atol=1e-6)
