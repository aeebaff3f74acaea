import pytest
from pyspark.sql import functions as F

from tessera.operators import models
from tessera.plans import screenings as sc
from tests.support import assert_matches_sql

EXACT = [
    (sc.screening_age_groups, sc.SCREENING_AGE_GROUPS_SQL, ["screening_id"]),
    (sc.screening_answer_counts, sc.SCREENING_ANSWER_COUNTS_SQL, ["column_name", "value", "class_asd"]),
    (sc.screening_recode, sc.SCREENING_RECODE_SQL, ["screening_id"]),
    (sc.screening_describe_categorical, sc.SCREENING_DESCRIBE_CATEGORICAL_SQL, ["column_name"]),
    (sc.screening_intake_stream, sc.SCREENING_INTAKE_STREAM_SQL, ["screening_id"]),
    (sc.screening_oversample, sc.SCREENING_OVERSAMPLE_SQL, ["screening_id", "copy"]),
]


@pytest.mark.parametrize("job,sql,keys", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_screening_jobs_match_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql, keys)


def test_oversample_balances_and_keeps_originals(spark, odd):
    out = sc.screening_oversample(spark, odd)
    counts = {r.class_asd: r["count"] for r in out.groupBy("class_asd").count().collect()}
    assert len(set(counts.values())) == 1
    originals = out.where(F.col("copy") == 0)
    assert originals.count() == originals.select("screening_id").distinct().count()


def test_correlation_flags_laws(spark, sf001):
    rows = sc.screening_correlation_flags(spark, sf001).collect()
    assert len(rows) == 21 * 21
    for r in rows:
        assert r.high == (r.r is not None and r.r > 0.8)


def test_model_comparison_beats_chance(spark, sf001):
    rows = sc.screening_model_comparison(spark, sf001).collect()
    assert len(rows) == 3 and max(r.roc_auc for r in rows) > 0.6


def test_boosted_trees_are_the_same_without_nodes_kept_for_every_row(spark, sf001):
    train = sc.prepared_split(spark, sf001)[1]
    quick = models.boosted_trees(rounds=3)
    assert not quick.getCacheNodeIds()
    one, two = (e.fit(train) for e in (quick, quick.copy().setCacheNodeIds(True)))
    assert one.toDebugString.split("\n")[1:] == two.toDebugString.split("\n")[1:]


def test_boosted_trees_on_held_out_forms(spark, sf001):
    held_out = sc.prepared_split(spark, sf001)[2].select("screening_id", "label")
    rows = sc.screening_boosted_trees(spark, sf001).join(held_out, "screening_id").toPandas()
    rates = [(rows.prediction[rows.label == y] == y).mean() for y in (0, 1)]
    assert sum(rates) / 2 >= 0.6


def test_a_form_is_stored_once_however_often_it_is_sent(spark, sf001, tmp_path):
    forms = spark.read.parquet(sf001 + "/screenings.parquet")
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    forms.where("screening_id % 2 = 0").write.parquet(source + "/screenings.parquet")
    first = sc.screening_intake_stream(spark, source, out)
    assert first.count() == forms.where("screening_id % 2 = 0").select("screening_id").distinct().count()
    forms.write.mode("append").parquet(source + "/screenings.parquet")
    again = sc.screening_intake_stream(spark, source, out)
    assert again.count() == again.select("screening_id").distinct().count() == forms.select("screening_id").distinct().count()
