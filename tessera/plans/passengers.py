"""Passenger list jobs: profiling, title extraction, age and fare bands,
imputation learned on labelled rows, and a survival classifier.

Rows with ``survived`` set are the labelled (training) rows; the others are
the rows to score.  Every statistic, band edge and encoding is fitted on
labelled rows only and applied to all rows as literal expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.binning import AGE_BAND_EDGES, AGE_BAND_LABELS, right_closed_bands
from tessera.functions.text import collapse_title, extract_title
from tessera.operators import profile
from tessera.operators.features import (apply_group_means, fill_constants, fit_group_means,
                                        fit_quantile_edges, quantile_band)
from tessera.operators.models import TREE_MEMORY_MB
from tessera.operators.sampling import split_random
from tessera.plans.common import load, save_run
from tessera.session import fresh_subdir, shared_dir
from tessera.sources.csv import read_csv, write_csv
from tessera.sources.tables import SCHEMAS, table_path
from tessera.streaming.scoring import score_file_stream

LABEL = "survived"
SEED = 42


def passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "passengers")


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNotNull())


def with_titles(df: DataFrame) -> DataFrame:
    return df.withColumn("raw_title", extract_title(F.col("name"))) \
        .withColumn("title", collapse_title(F.col("raw_title")))


def age_band(age) -> F.Column:
    """Right-closed age band; a missing age counts as -0.5, i.e. Unknown."""
    return right_closed_bands(F.coalesce(age, F.lit(-0.5)), AGE_BAND_EDGES, AGE_BAND_LABELS)


def with_age_band(df: DataFrame) -> DataFrame:
    return df.withColumn("age_band", age_band(F.col("age")))


def fit_title_band_map(train: DataFrame) -> dict:
    """Most frequent known age band per collapsed title (smallest label on a tie)."""
    known = with_age_band(with_titles(train)).where(
        F.col("title").isNotNull() & F.col("age_band").isNotNull() & (F.col("age_band") != "Unknown"))
    counts = known.groupBy("title", "age_band").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("title").agg(
        F.min_by("age_band", F.struct((-F.col("n")).alias("f"), F.col("age_band").alias("b")))
        .alias("band"))
    return {r.title: r.band for r in best.collect()}


def apply_title_band_map(df: DataFrame, mapping: dict) -> DataFrame:
    """Unknown bands take their title's mapped band; unmapped titles stay Unknown."""
    if not mapping:
        return df
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    mapped = F.try_element_at(lookup, F.col("title"))
    return df.withColumn("age_band", F.when(F.col("age_band") == "Unknown",
                                            F.coalesce(mapped, F.lit("Unknown")))
                         .otherwise(F.col("age_band")))


# ---------------------------------------------------------------- profiling jobs

def passenger_table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column positions, types, row count and non-null counts."""
    return profile.table_info(passengers(spark, base_dir))


def passenger_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """length, present, missing and missing percentage per column."""
    return profile.missing_profile(passengers(spark, base_dir))


def passenger_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw title from the name and its collapsed form."""
    return with_titles(passengers(spark, base_dir)).select("passenger_id", "raw_title", "title")


def title_sex_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled counts of raw title by sex, NULL title included."""
    df = with_titles(passengers(spark, base_dir)).select(F.col("raw_title").alias("title"), "sex")
    return profile.crosstab_filled(df, "title", "sex", "passengers")


def survival_rate_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled passengers and mean survival per collapsed title."""
    df = with_titles(labelled(passengers(spark, base_dir))).where(F.col("title").isNotNull())
    return df.groupBy("title").agg(F.count(F.lit(1)).alias("passengers"),
                                   F.avg(F.col(LABEL).cast("double")).alias("survival_rate"))


def survival_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled passenger counts per (column, value, survived) for sex, pclass, embarked."""
    df = labelled(passengers(spark, base_dir))
    return profile.count_by_class(df, ["sex", "pclass", "embarked"], LABEL, "passengers")


def passenger_age_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_age_band(passengers(spark, base_dir)).select("passenger_id", "age_band")


def title_age_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every age band tied for most frequent within each collapsed title."""
    df = with_age_band(with_titles(passengers(spark, base_dir))).where(
        F.col("title").isNotNull() & F.col("age_band").isNotNull())
    counts = df.groupBy("title", "age_band").agg(F.count(F.lit(1)).alias("passengers"))
    top = counts.groupBy("title").agg(F.max("passengers").alias("passengers"))
    return counts.join(top, on=["title", "passengers"], how="inner") \
        .select("title", "age_band", "passengers")


def passenger_age_impute_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unknown age bands filled from the title's most frequent band on labelled rows."""
    df = passengers(spark, base_dir)
    mapping = fit_title_band_map(labelled(df))
    banded = with_age_band(with_titles(df))
    return apply_title_band_map(banded, mapping).select("passenger_id", "age_band")


def passenger_fare_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing fares take the labelled-row mean fare of their class, to four places."""
    df = passengers(spark, base_dir)
    means = fit_group_means(labelled(df), "pclass", "fare")
    return apply_group_means(df, means, "pclass", "fare", places=4).select("passenger_id", "fare")


def passenger_fare_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fare quartile band 1..4 with edges fitted on labelled fares."""
    df = passengers(spark, base_dir)
    edges = fit_quantile_edges(labelled(df), "fare")
    return df.select("passenger_id", quantile_band(F.col("fare"), edges).alias("fare_band"))


def passenger_fill_constants(spark: SparkSession, base_dir: str) -> DataFrame:
    """embarked S, cabin U, fare and age -0.5 where missing."""
    df = fill_constants(passengers(spark, base_dir),
                        {"embarked": "S", "cabin": "U", "fare": -0.5, "age": -0.5})
    return df.select("passenger_id", "embarked", "cabin", "fare", "age")


def passenger_survival_rate_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled passengers and survival rate per age band and per fare band."""
    df = labelled(passengers(spark, base_dir))
    fare = quantile_band(F.col("fare"), fit_quantile_edges(df, "fare")).cast("string")
    long = df.select(LABEL, F.inline(F.array(
        F.struct(F.lit("age").alias("kind"), age_band(F.col("age")).alias("band")),
        F.struct(F.lit("fare").alias("kind"), fare.alias("band")))))
    return long.where(F.col("band").isNotNull()).groupBy("kind", "band").agg(
        F.count(F.lit(1)).alias("passengers"), F.avg(F.col(LABEL).cast("double")).alias("survival_rate"))


# Title groups as numbers: first Mr, Miss, Mrs and Master, then the nobility, then other rare titles.
TITLE_CODES = {1: ["Mr"], 2: ["Miss", "Mlle", "Ms"], 3: ["Mrs", "Mme"], 4: ["Master"], 5: ["Countess", "Sir"],
               6: ["Lady", "Capt", "Col", "Don", "Dr", "Major", "Rev", "Jonkheer", "Dona"]}
# The age band that stands in for an unknown age, by title code.
AGE_BY_TITLE = {1: 5, 2: 4, 3: 6, 4: 1, 5: 6, 6: 6}


def passenger_model_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric model features of labelled and unlabelled passengers by one set of rules.

    Fare statistics come from labelled passengers only.
    """
    df = passengers(spark, base_dir)
    means, edges = fit_group_means(labelled(df), "pclass", "fare"), fit_quantile_edges(labelled(df), "fare")
    df = apply_group_means(df, means, "pclass", "fare", places=4)
    title = extract_title(F.col("name"))
    title_code = F.coalesce(*[F.when(title.isin(names), F.lit(code)) for code, names in TITLE_CODES.items()], F.lit(0))
    age = F.coalesce("age", F.lit(-0.5))
    known = F.coalesce(*[F.when((age > low) & (age <= high), F.lit(code)) for code, (low, high) in enumerate(
        zip(AGE_BAND_EDGES[1:-1], AGE_BAND_EDGES[2:]), start=1)])
    by_title = F.coalesce(*[F.when(F.col("title_code") == code, F.lit(band)) for code, band in AGE_BY_TITLE.items()])
    return df.withColumn("title_code", title_code).select(
        "passenger_id", LABEL, "pclass", "title_code",
        F.when(F.col("sex") == "male", 0).when(F.col("sex") == "female", 1).alias("sex_code"),
        F.when((age > -1) & (age <= 0), by_title).otherwise(known).alias("age_code"),
        "sibsp", "parch", quantile_band(F.col("fare"), edges).alias("fare_band"),
        F.when(F.coalesce("embarked", F.lit("S")) == "S", 1).when(F.col("embarked") == "C", 2)
        .when(F.col("embarked") == "Q", 3).alias("embarked_code"))


# ---------------------------------------------------------------- survival model

CATEGORICAL = ["title", "sex", "age_band", "embarked"]
NUMERIC = ["pclass", "sibsp", "parch", "fare_band"]


class SurvivalFeatures:
    """Row-level survival features whose statistics are fitted on training rows."""

    def __init__(self, train: DataFrame):
        self.title_bands = fit_title_band_map(train)
        self.fare_means = {r.pclass: r._group_mean for r in
                           fit_group_means(train, "pclass", "fare").collect()}
        filled = self._fill_fare(train)
        self.fare_edges = fit_quantile_edges(filled, "fare")

    def _fill_fare(self, df: DataFrame) -> DataFrame:
        if not self.fare_means:
            return df
        lookup = F.create_map(*[x for k, v in self.fare_means.items() for x in (F.lit(k), F.lit(v))])
        return df.withColumn("fare", F.coalesce(F.col("fare"), F.try_element_at(lookup, F.col("pclass"))))

    def transform(self, df: DataFrame) -> DataFrame:
        out = apply_title_band_map(with_age_band(with_titles(df)), self.title_bands)
        out = self._fill_fare(out)
        out = out.withColumn("fare_band", F.coalesce(quantile_band(F.col("fare"), self.fare_edges),
                                                     F.lit(0)).cast("double"))
        return out.withColumns({
            "embarked": F.coalesce("embarked", F.lit("S")),
            "title": F.coalesce("title", F.lit("None")),
            "age_band": F.coalesce("age_band", F.lit("Unknown")),
            "pclass": F.col("pclass").cast("double"),
            "sibsp": F.col("sibsp").cast("double"),
            "parch": F.col("parch").cast("double"),
            "label": F.col(LABEL).cast("double"),
        })


def survival_pipeline(seed: int = SEED, trees: int = 100, depth: int = 8) -> Pipeline:
    indexers = StringIndexer(inputCols=CATEGORICAL, outputCols=[c + "_ix" for c in CATEGORICAL],
                             handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[c + "_ix" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed,
                                    featureSubsetStrategy="sqrt", labelCol="label",
                                    maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True)
    return Pipeline(stages=[indexers, assembler, forest])


def fit_survival_model(train: DataFrame):
    from tessera.operators.models import right_size

    features = SurvivalFeatures(train)
    prepared = features.transform(train)
    prepared = right_size(prepared, prepared.count(), "passenger_id", spread=True).cache()
    model = survival_pipeline().fit(prepared)
    prepared.unpersist()
    return features, model


def survival_validation_accuracy(df: DataFrame, fraction: float = 0.2, seed: int = SEED) -> float:
    """Fit on a hashed (1 - fraction) of labelled rows and score the rest."""
    split = split_random(labelled(df), "passenger_id", fraction, seed).cache()
    train, valid = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    features, model = fit_survival_model(train)
    scored = model.transform(features.transform(valid))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    split.unpersist()
    return acc


def score_passengers(df: DataFrame) -> DataFrame:
    """Fit on all labelled rows and predict every unlabelled row."""
    features, model = fit_survival_model(labelled(df))
    scoring = df.where(F.col(LABEL).isNull())
    return model.transform(features.transform(scoring)) \
        .select("passenger_id", F.col("prediction").cast("int").alias("prediction"))


def survival_prediction_file(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a headed CSV (passenger_id, survived) for every unlabelled passenger.

    The validation accuracy of the same recipe on a hashed 80/20 split of the
    labelled rows is written beside it.  Without ``out_dir`` the files go to
    a fixed place in the shared folder, where a rerun replaces them.
    """
    df = passengers(spark, base_dir)
    out_dir = out_dir or shared_dir(spark).rstrip("/") + "/survival_predictions"
    accuracy = spark.createDataFrame([("validation_accuracy", float(survival_validation_accuracy(df)))],
                                     "metric string, value double")
    save_run(accuracy.coalesce(1), out_dir + "/metrics", "csv", header="true")
    return save_run(score_passengers(df).select("passenger_id", F.col("prediction").alias("survived")),
                    out_dir + "/predictions", "csv", header="true")


def passenger_batch_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score unlabelled passengers and name the outcome."""
    preds = score_passengers(passengers(spark, base_dir))
    return preds.withColumn("outcome", F.when(F.col("prediction") == 1, F.lit("Survived"))
                            .otherwise(F.lit("Died")))


def passenger_stream_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int = 1000) -> DataFrame:
    """Score unlabelled passengers as passenger files arrive.

    The survival model is fitted once on the labelled rows of the table; a
    file stream over the same table location then scores every unlabelled
    row it sees and appends (passenger_id, prediction, outcome) to a parquet
    sink.  New files landing in the location are scored by the next run of
    the query; the checkpoint keeps each file from being scored twice.
    """
    features, model = fit_survival_model(labelled(passengers(spark, base_dir)))

    def score(rows: DataFrame) -> DataFrame:
        todo = rows.where(F.col(LABEL).isNull())
        return model.transform(features.transform(todo)).select(
            "passenger_id", F.col("prediction").cast("int").alias("prediction"),
            F.when(F.col("prediction") == 1, F.lit("Survived")).otherwise(F.lit("Died")).alias("outcome"))

    out_dir = out_dir or fresh_subdir(spark, "passenger_stream")
    # A glob watches the table location whether it is one file or a folder of part files.
    score_file_stream(spark, table_path(base_dir, "passengers") + "*", SCHEMAS["passengers"], score,
                      out_dir + "/scored", out_dir + "/checkpoint", max_files_per_trigger)
    return spark.read.parquet(out_dir + "/scored")


def passenger_csv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the passenger table as headed CSV and read it back with inferred types.

    Names carry commas, quotes and stray outer spaces, and several columns
    have missing values, so the round trip exercises quoting, space keeping
    and empty-field handling; the rows read back equal the table's rows.
    """
    out_dir = out_dir or fresh_subdir(spark, "passengers_csv")
    write_csv(passengers(spark, base_dir), out_dir)
    return read_csv(spark, out_dir)


# ---------------------------------------------------------------- oracle SQL

_TITLE_SQL = r"NULLIF(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '')"
_COLLAPSE_SQL = """CASE WHEN t IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir',
                      'Jonkheer', 'Dona') THEN 'Rare'
          WHEN t IN ('Mlle', 'Ms') THEN 'Miss' WHEN t = 'Mme' THEN 'Mrs' ELSE t END"""
_BAND_SQL = """CASE WHEN a > -1 AND a <= 0 THEN 'Unknown' WHEN a > 0 AND a <= 5 THEN 'Baby'
          WHEN a > 5 AND a <= 12 THEN 'Child' WHEN a > 12 AND a <= 18 THEN 'Teenager'
          WHEN a > 18 AND a <= 24 THEN 'Student' WHEN a > 24 AND a <= 35 THEN 'Young Adult'
          WHEN a > 35 AND a <= 60 THEN 'Adult' WHEN a > 60 THEN 'Senior' END"""
_BASE_SQL = f"""
  SELECT p.*, {_TITLE_SQL.replace('name', 'p.name')} AS raw_title FROM passengers p"""
_FEATURES_SQL = f"""
  SELECT b.*, {_COLLAPSE_SQL.replace('t IN', 'raw_title IN').replace('t =', 'raw_title =').replace('ELSE t', 'ELSE raw_title')} AS title,
         {_BAND_SQL.replace('a >', 'coalesce(age, -0.5) >').replace('a <=', 'coalesce(age, -0.5) <=')} AS age_band
  FROM ({_BASE_SQL}) b"""

PASSENGER_TITLES_SQL = f"SELECT passenger_id, raw_title, title FROM ({_FEATURES_SQL})"

TITLE_SEX_CROSSTAB_SQL = f"""
WITH t AS (SELECT raw_title AS title, sex FROM ({_BASE_SQL})),
c AS (SELECT title, sex, count(*) AS n FROM t GROUP BY ALL),
ts AS (SELECT DISTINCT title FROM t), ss AS (SELECT DISTINCT sex FROM t)
SELECT ts.title, ss.sex, coalesce(c.n, 0)::BIGINT AS passengers
FROM ts CROSS JOIN ss
LEFT JOIN c ON c.title IS NOT DISTINCT FROM ts.title AND c.sex IS NOT DISTINCT FROM ss.sex
"""

SURVIVAL_RATE_BY_TITLE_SQL = f"""
SELECT title, count(*) AS passengers, avg(survived::DOUBLE) AS survival_rate
FROM ({_FEATURES_SQL}) WHERE survived IS NOT NULL AND title IS NOT NULL GROUP BY title
"""

SURVIVAL_BY_CATEGORY_SQL = """
WITH l AS (SELECT * FROM passengers WHERE survived IS NOT NULL),
u AS (SELECT 'sex' AS column_name, sex AS value, survived FROM l UNION ALL
      SELECT 'pclass', CAST(pclass AS VARCHAR), survived FROM l UNION ALL
      SELECT 'embarked', embarked, survived FROM l)
SELECT column_name, value, survived, count(*) AS passengers FROM u GROUP BY ALL
"""

PASSENGER_AGE_BANDS_SQL = f"SELECT passenger_id, age_band FROM ({_FEATURES_SQL})"

TITLE_AGE_MODES_SQL = f"""
WITH c AS (SELECT title, age_band, count(*) AS passengers FROM ({_FEATURES_SQL})
           WHERE title IS NOT NULL AND age_band IS NOT NULL GROUP BY ALL)
SELECT title, age_band, passengers FROM c
WHERE (title, passengers) IN (SELECT title, max(passengers) FROM c GROUP BY title)
"""

PASSENGER_AGE_IMPUTE_BY_TITLE_SQL = f"""
WITH f AS ({_FEATURES_SQL}),
c AS (SELECT title, age_band, count(*) AS n FROM f
      WHERE survived IS NOT NULL AND title IS NOT NULL AND age_band IS NOT NULL AND age_band <> 'Unknown'
      GROUP BY ALL),
m AS (SELECT title, arg_min(age_band, (-n, age_band)) AS band FROM c GROUP BY title)
SELECT f.passenger_id,
       CASE WHEN f.age_band = 'Unknown' THEN coalesce(m.band, 'Unknown') ELSE f.age_band END AS age_band
FROM f LEFT JOIN m ON f.title = m.title
"""

PASSENGER_FARE_IMPUTE_SQL = """
WITH m AS (SELECT pclass, avg(fare) AS mf FROM passengers
           WHERE survived IS NOT NULL AND fare IS NOT NULL GROUP BY pclass)
SELECT p.passenger_id, coalesce(p.fare, round(m.mf, 4)) AS fare
FROM passengers p LEFT JOIN m ON p.pclass = m.pclass
"""

PASSENGER_FARE_BANDS_SQL = """
WITH e AS (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS q2,
                  quantile_cont(fare, 0.75) AS q3
           FROM passengers WHERE survived IS NOT NULL AND fare IS NOT NULL)
SELECT p.passenger_id,
       CASE WHEN p.fare IS NULL THEN NULL
            ELSE (1 + (p.fare > e.q1)::INT + (p.fare > e.q2)::INT + (p.fare > e.q3)::INT) END::INTEGER
         AS fare_band
FROM passengers p CROSS JOIN e
"""

PASSENGER_FILL_CONSTANTS_SQL = """
SELECT passenger_id, coalesce(embarked, 'S') AS embarked, coalesce(cabin, 'U') AS cabin,
       coalesce(fare, -0.5) AS fare, coalesce(age, -0.5) AS age
FROM passengers
"""

_PASSENGER_COLUMNS = [
    ("passenger_id", "bigint"), ("survived", "bigint"), ("pclass", "bigint"), ("name", "string"),
    ("sex", "string"), ("age", "double"), ("sibsp", "bigint"), ("parch", "bigint"),
    ("ticket", "string"), ("fare", "double"), ("cabin", "string"), ("embarked", "string")]

PASSENGER_TABLE_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) AS rows, count({c}) AS non_null FROM passengers"
    for i, (c, t) in enumerate(_PASSENGER_COLUMNS))

PASSENGER_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS length, count({c}) AS present,
       count(*) - count({c}) AS missing,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * (count(*) - count({c})) / count(*) END AS missing_pct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE printf('%.1f%%', round_even(100.0 * (count(*) - count({c})) / count(*), 1)) END
         AS missing_text
FROM passengers""" for c, _ in _PASSENGER_COLUMNS)

# Jobs of this module, in the order a reader meets them.
PASSENGER_CSV_ROUND_TRIP_SQL = "SELECT * FROM passengers"

JOBS = ["passenger_table_info", "passenger_missing_profile", "passenger_titles", "title_sex_crosstab",
        "survival_rate_by_title", "survival_by_category", "passenger_age_bands", "title_age_modes",
        "passenger_age_impute_by_title", "passenger_fare_impute", "passenger_fare_bands",
        "passenger_fill_constants", "survival_prediction_file", "passenger_batch_scoring",
        "passenger_stream_scoring", "passenger_csv_round_trip"]

PASSENGER_SURVIVAL_RATE_BY_BAND_SQL = f"""
WITH b AS (
  SELECT 'age' AS kind, a.age_band AS band, p.survived
  FROM passengers p JOIN ({PASSENGER_AGE_BANDS_SQL}) a USING (passenger_id) WHERE p.survived IS NOT NULL
  UNION ALL
  SELECT 'fare', f.fare_band::VARCHAR, p.survived
  FROM passengers p JOIN ({PASSENGER_FARE_BANDS_SQL}) f USING (passenger_id) WHERE p.survived IS NOT NULL)
SELECT kind, band, count(*) AS passengers, avg(survived::DOUBLE) AS survival_rate
FROM b WHERE band IS NOT NULL GROUP BY kind, band
"""
