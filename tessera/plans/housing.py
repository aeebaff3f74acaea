"""Census-tract housing jobs: rebuild two-line text records, fit least-squares
lines and planes, and report fit quality on splits.

Fits are closed form: the simple line from SQL regression aggregates, the
multiple regression from MLlib's normal-equation solver; both reduce the
data to a few sufficient statistics in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics, models
from tessera.operators.sampling import split_random
from tessera.plans.common import load, persist_table
from tessera.sources.text_records import records_from_lines

PREAMBLE_LINES = 22
FIRST_LINE = [f"f{i}" for i in range(1, 12)]
SECOND_LINE = ["f12", "f13", "target"]
FEATURES = [f"f{i}" for i in range(1, 14)]
SEED = 42


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return records_from_lines(load(spark, base_dir, "housing_lines"), [FIRST_LINE, SECOND_LINE],
                              PREAMBLE_LINES)


def complete(df: DataFrame, cols) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fit_line(df: DataFrame, x: str, y: str) -> tuple[int, float | None, float | None]:
    """(rows, intercept, slope) of the least-squares line of y on x over complete rows."""
    row = df.agg(F.regr_count(y, x), F.regr_intercept(y, x), F.regr_slope(y, x)).first()
    return row[0], row[1], row[2]


def housing_text_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(spark, base_dir)


def housing_ols_simple(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line of median value (target) on average rooms (f6)."""
    agg = records(spark, base_dir).agg(
        F.regr_count("target", "f6").alias("records"),
        F.regr_intercept("target", "f6").alias("intercept"),
        F.regr_slope("target", "f6").alias("slope"))
    return agg


def housing_line_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    rec = records(spark, base_dir)
    _, b0, b1 = fit_line(rec, "f6", "target")
    fitted = F.lit(b0) + F.lit(b1) * F.col("f6")
    return rec.where(F.col("f6").isNotNull()).select(
        "file_id", "record_no", fitted.cast("double").alias("fitted"),
        (fitted - F.col("target")).cast("double").alias("residual"))


def housing_r2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line fitted on odd records, R squared on odd (train) and even (test) records."""
    rec = complete(records(spark, base_dir), ["f6", "target"]).withColumn(
        "split", F.when(F.col("record_no") % 2 == 1, F.lit("train")).otherwise(F.lit("test")))
    _, b0, b1 = fit_line(rec.where(F.col("split") == "train"), "f6", "target")
    scored = rec.withColumn("fitted", F.lit(b0) + F.lit(b1) * F.col("f6"))
    return metrics.r2_score(scored, "target", "fitted", ["split"])


def fit_ols(train: DataFrame):
    data = models.assemble(train, FEATURES)
    return models.ols().fit(data)


def housing_ols_multiple(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of target on f1..f13 with an intercept, and the fit's R squared."""
    rec = complete(records(spark, base_dir), FEATURES + ["target"]).withColumnRenamed("target", "label")
    model = fit_ols(rec)
    scored = model.transform(models.assemble(rec, FEATURES))
    r2 = metrics.r2_score(scored, "label", "prediction").first().r2
    terms = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(FEATURES, model.coefficients.toArray())]
    return spark.createDataFrame([(t, c, r2) for t, c in terms], "term string, coefficient double, r2 double")


def housing_regression_eval(spark: SparkSession, base_dir: str, train_fraction: float = 0.6,
                            seed: int = SEED) -> DataFrame:
    """Fit on a hashed 60% of complete records; R squared on train and test.

    Residuals (predicted minus actual) per record are persisted beside the
    result for inspection.
    """
    rec = complete(records(spark, base_dir), FEATURES + ["target"]).withColumnRenamed("target", "label") \
        .withColumn("key", F.concat_ws(":", "file_id", "record_no"))
    split = split_random(rec, "key", 1.0 - train_fraction, seed, test_label="test", train_label="train")
    split = split.cache()
    model = fit_ols(split.where(F.col("split") == "train"))
    scored = model.transform(models.assemble(split, FEATURES)) \
        .withColumn("residual", F.col("prediction") - F.col("label"))
    persist_table(scored.select("file_id", "record_no", "split", "prediction", "label", "residual"),
                  "housing_residuals")
    out = metrics.r2_score(scored, "label", "prediction", ["split"])
    result = spark.createDataFrame(out.collect(), "split string, records bigint, r2 double")
    split.unpersist()
    return result


def housing_residuals(spark: SparkSession, base_dir: str, train_fraction: float = 0.6, seed: int = SEED) -> DataFrame:
    """Predicted minus actual median value per complete record, fitted on the train part only."""
    rec = complete(records(spark, base_dir), FEATURES + ["target"]).withColumn(
        "key", F.concat_ws(":", "file_id", "record_no"))
    split = split_random(rec, "key", 1.0 - train_fraction, seed, test_label="test", train_label="train")
    split = persist_table(split, "housing-split")[0]
    model = fit_ols(split.where(F.col("split") == "train").withColumnRenamed("target", "label"))
    scored = model.transform(models.assemble(split, FEATURES))
    return scored.select("file_id", "record_no", "split", "target", F.col("prediction").alias("predicted"),
                         (F.col("prediction") - F.col("target")).alias("residual"))


# ---------------------------------------------------------------- oracle SQL

_FIELDS_SQL = ", ".join(
    [f"TRY_CAST(a[{i + 1}] AS DOUBLE) AS f{i + 1}" for i in range(11)]
    + [f"TRY_CAST(b[{j + 1}] AS DOUBLE) AS {n}" for j, n in enumerate(SECOND_LINE)])

HOUSING_TEXT_RECORDS_SQL = f"""
WITH body AS (
  SELECT file_id, (line_no - 23) // 2 + 1 AS record_no, (line_no - 23) % 2 AS part, line
  FROM housing_lines WHERE line_no > 22),
g AS (SELECT file_id, record_no, max(CASE WHEN part = 0 THEN line END) AS l0,
             max(CASE WHEN part = 1 THEN line END) AS l1 FROM body GROUP BY ALL),
s AS (SELECT file_id, record_no, string_split_regex(trim(l0), '\\s+') AS a,
             string_split_regex(trim(l1), '\\s+') AS b FROM g)
SELECT file_id, record_no::BIGINT AS record_no, {_FIELDS_SQL} FROM s
"""

HOUSING_OLS_SIMPLE_SQL = f"""
SELECT regr_count(target, f6)::BIGINT AS records, regr_intercept(target, f6) AS intercept,
       regr_slope(target, f6) AS slope FROM ({HOUSING_TEXT_RECORDS_SQL})
"""

HOUSING_LINE_PREDICTIONS_SQL = f"""
WITH r AS ({HOUSING_TEXT_RECORDS_SQL}),
l AS (SELECT regr_intercept(target, f6) AS b0, regr_slope(target, f6) AS b1 FROM r)
SELECT file_id, record_no, b0 + b1 * f6 AS fitted, b0 + b1 * f6 - target AS residual
FROM r, l WHERE f6 IS NOT NULL
"""

HOUSING_R2_SQL = f"""
WITH r AS (SELECT *, CASE WHEN record_no % 2 = 1 THEN 'train' ELSE 'test' END AS split
           FROM ({HOUSING_TEXT_RECORDS_SQL}) WHERE f6 IS NOT NULL AND target IS NOT NULL),
l AS (SELECT regr_intercept(target, f6) AS b0, regr_slope(target, f6) AS b1 FROM r WHERE split = 'train')
SELECT split, count(*) AS records,
       1 - sum((target - (b0 + b1 * f6)) ^ 2) / NULLIF(var_pop(target) * count(*), 0) AS r2
FROM r, l GROUP BY split
"""

# Jobs of this module, in the order a reader meets them.
JOBS = ["housing_text_records", "housing_ols_simple", "housing_line_predictions", "housing_r2",
        "housing_ols_multiple", "housing_regression_eval"]
