import pytest
from pyspark.sql import functions as F

from tessera.plans import passengers as p
from tests.support import assert_matches_sql, duck

EXACT = [
    (p.passenger_table_info, p.PASSENGER_TABLE_INFO_SQL, ["column_name"]),
    (p.passenger_missing_profile, p.PASSENGER_MISSING_PROFILE_SQL, ["column_name"]),
    (p.passenger_titles, p.PASSENGER_TITLES_SQL, ["passenger_id"]),
    (p.title_sex_crosstab, p.TITLE_SEX_CROSSTAB_SQL, ["title", "sex"]),
    (p.survival_rate_by_title, p.SURVIVAL_RATE_BY_TITLE_SQL, ["title"]),
    (p.survival_by_category, p.SURVIVAL_BY_CATEGORY_SQL, ["column_name", "value", "survived"]),
    (p.passenger_age_bands, p.PASSENGER_AGE_BANDS_SQL, ["passenger_id"]),
    (p.title_age_modes, p.TITLE_AGE_MODES_SQL, ["title", "age_band"]),
    (p.passenger_age_impute_by_title, p.PASSENGER_AGE_IMPUTE_BY_TITLE_SQL, ["passenger_id"]),
    (p.passenger_fare_impute, p.PASSENGER_FARE_IMPUTE_SQL, ["passenger_id"]),
    (p.passenger_fare_bands, p.PASSENGER_FARE_BANDS_SQL, ["passenger_id"]),
    (p.passenger_survival_rate_by_band, p.PASSENGER_SURVIVAL_RATE_BY_BAND_SQL, ["kind", "band"]),
    (p.passenger_fill_constants, p.PASSENGER_FILL_CONSTANTS_SQL, ["passenger_id"]),
]


@pytest.mark.parametrize("job,sql,keys", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_passenger_jobs_match_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql, keys)


def test_titles_on_made_up_names(spark):
    # Made-up names covering a rare title, no title, a maiden name and outer spaces.
    rows = [(1, "Smith, Mr. John"), (2, "Doe, Countess. of X (Jane Roe)"), (3, "Nobody here"),
            (4, "  Lee, Mlle. Anne  "), (5, "Brown, Mme. Ada"), (6, "Gray, Dr. Who")]
    df = spark.createDataFrame(rows, "passenger_id bigint, name string")
    got = {r.passenger_id: (r.raw_title, r.title) for r in p.with_titles(df).collect()}
    assert got == {1: ("Mr", "Mr"), 2: ("Countess", "Rare"), 3: (None, None), 4: ("Mlle", "Miss"),
                   5: ("Mme", "Mrs"), 6: ("Dr", "Rare")}


def test_age_band_edges(spark):
    ages = [None, 0.0, 0.5, 5.0, 5.01, 12.0, 18.0, 24.0, 35.0, 60.0, 60.5, -3.0]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "passenger_id bigint, age double")
    got = [r.age_band for r in p.with_age_band(df).orderBy("passenger_id").collect()]
    assert got == ["Unknown", "Unknown", "Baby", "Baby", "Child", "Child", "Teenager", "Student",
                   "Young Adult", "Adult", "Senior", None]


def test_survival_model_beats_majority(spark, sf001):
    df = p.passengers(spark, sf001)
    acc = p.survival_validation_accuracy(df)
    share = duck(sf001).execute(
        "select max(c) / sum(c) from (select count(*) c from passengers where survived is not null "
        "group by survived)").fetchone()[0]
    assert acc >= share + 0.05


def test_prediction_file_covers_every_unlabelled_row_once(spark, sf001, tmp_path):
    out = str(tmp_path / "preds")
    n = duck(sf001).execute("select count(*) from passengers where survived is null").fetchone()[0]
    for _ in range(2):
        got = p.survival_prediction_file(spark, sf001, out_dir=out)
        assert got.count() == n
        assert got.select("passenger_id").distinct().count() == n
        assert set(r[0] for r in got.select("survived").distinct().collect()) <= {0, 1}
    scored = p.passenger_batch_scoring(spark, sf001)
    assert scored.where((F.col("prediction") == 1) != (F.col("outcome") == "Survived")).count() == 0


def test_stream_scoring_equals_batch_scoring(spark, sf001, tmp_path):
    out = str(tmp_path / "stream")
    streamed = p.passenger_stream_scoring(spark, sf001, out_dir=out)
    batch = p.passenger_batch_scoring(spark, sf001)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # A second run over the same files finds nothing new: the checkpoint keeps each file scored once.
    again = p.passenger_stream_scoring(spark, sf001, out_dir=out)
    assert again.count() == batch.count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_csv_round_trip_keeps_rows(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    back = p.passenger_csv_round_trip(spark, base, out_dir=str(tmp_path / which))
    orig = p.passengers(spark, base)
    cast = back.select([back[f.name].cast(orig.schema[f.name].dataType).alias(f.name) for f in orig.schema])
    assert cast.exceptAll(orig).count() == 0 and orig.exceptAll(cast).count() == 0


def test_csv_keeps_quotes_commas_and_spaces(spark, tmp_path):
    from tessera.sources.csv import read_csv, write_csv
    # Made-up names for the test, with the awkward characters real name fields carry.
    rows = [(1, ' Smith, Mr. John "Jack" '), (2, None), (3, ""), (4, "Line\nbreak, \"q\"")]
    df = spark.createDataFrame(rows, "id bigint, name string")
    path = write_csv(df, str(tmp_path / "names"))
    back = {r.id: r.name for r in read_csv(spark, path, "id bigint, name string").collect()}
    # An empty field is missing on reading, so the empty name comes back as NULL.
    assert back == {1: rows[0][1], 2: None, 3: None, 4: rows[3][1]}


def test_predictions_do_not_depend_on_how_the_table_is_laid_out(spark, sf001):
    table = p.passengers(spark, sf001)
    laid_out = [table.repartition(n, "ticket") for n in (3, 11)]
    one, two = ({r.passenger_id: r.prediction for r in p.score_passengers(df).collect()} for df in laid_out)
    assert one == two
