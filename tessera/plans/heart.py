"""Heart check cohort jobs: correlation and distribution profiles, outlier
removal, imputation, scaling, a hashed hold-out split and risk models.

Cleaning statistics (modes, means, deviations) are fitted on training rows
only and applied everywhere as literals.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_sql
from tessera.operators import relational, metrics, models, profile
from tessera.operators.boosting import fit_forest
from tessera.operators.features import (apply_fill, apply_standard_scaler, fit_most_frequent,
                                        fit_standard_scaler)
from tessera.operators.sampling import distributed_rank, split_random
from tessera.plans.common import load, persist_table

KEY = "record_id"
LABEL = "ten_year_chd"
SEED = 42
CAPS = {"sys_bp": 220.0, "bmi": 43.0, "heart_rate": 125.0, "glucose": 200.0, "tot_chol": 450.0}
DROPPED = ["current_smoker", "dia_bp"]
IMPUTED = ["education", "cigs_per_day", "bp_meds", "tot_chol", "bmi", "heart_rate", "glucose"]
SCALED = ["age", "cigs_per_day", "tot_chol", "sys_bp", "bmi", "heart_rate", "glucose"]


def checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "heart_checks")


def measurement_columns(df: DataFrame) -> list[str]:
    return profile.numeric_columns(df, exclude=[KEY])


def drop_outliers(df: DataFrame, caps: dict = CAPS) -> DataFrame:
    """Remove rows above any cap; a NULL never causes a drop."""
    cond = F.lit(True)
    for c, cap in caps.items():
        cond = cond & (F.col(c).isNull() | (F.col(c) <= F.lit(cap)))
    return df.where(cond)


def heart_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    df = checks(spark, base_dir)
    return profile.correlation_matrix(df, measurement_columns(df))


def heart_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    df = checks(spark, base_dir)
    return profile.box_stats(df, measurement_columns(df))


def heart_describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    df = checks(spark, base_dir)
    return profile.describe_numeric(df, measurement_columns(df))


def heart_outlier_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    df = drop_outliers(checks(spark, base_dir)).drop(*DROPPED)
    return df.select(KEY, "age", "sys_bp", "bmi", "heart_rate", "glucose", "tot_chol")


def heart_impute_most_frequent(spark: SparkSession, base_dir: str) -> DataFrame:
    df = checks(spark, base_dir)
    fills = fit_most_frequent(df, IMPUTED)
    return apply_fill(df, fills).select(KEY, *IMPUTED)


def heart_standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    df = checks(spark, base_dir)
    stats = fit_standard_scaler(df, SCALED)
    return apply_standard_scaler(df, stats).select(KEY, *SCALED)


def heart_split_random(spark: SparkSession, base_dir: str, fraction: float = 0.2,
                       seed: int = SEED) -> DataFrame:
    """Exactly ceil(fraction * n) test rows chosen by a seeded hash of record_id."""
    return split_random(checks(spark, base_dir).select(KEY), KEY, fraction, seed)


def heart_rule_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard-prediction AUC of the rule sys_bp >= 150 or age >= 60."""
    df = checks(spark, base_dir)
    pred = F.when((F.col("sys_bp") >= 150) | (F.col("age") >= 60), F.lit(1)).otherwise(F.lit(0))
    return metrics.hard_roc_auc(df.withColumn("prediction", pred), LABEL, "prediction")


# ---------------------------------------------------------------- risk models

class RiskFeatures:
    """Cleaning fitted on training rows: modes for imputation, mean and
    population deviation for scaling."""

    def __init__(self, train: DataFrame):
        self.fills = fit_most_frequent(train, IMPUTED)
        self.scale = fit_standard_scaler(apply_fill(train, self.fills), SCALED)

    def transform(self, df: DataFrame) -> DataFrame:
        out = apply_standard_scaler(apply_fill(df.drop(*DROPPED), self.fills), self.scale)
        feats = [c for c in out.columns if c not in (KEY, LABEL, "split")]
        out = out.withColumns({c: F.col(c).cast("double") for c in feats})
        out = out.withColumn("label", F.col(LABEL).cast("double"))
        return models.assemble(out.fillna(0.0, subset=feats), feats)


def risk_scorer(records: DataFrame, C: float = 1.0) -> Callable[[DataFrame], DataFrame]:
    """Fit an L2 logistic regression on ``records`` without their outliers.

    The result scores other records with the same columns: it adds
    ``probability``, the risk of heart disease within ten years.
    """
    clean = drop_outliers(records)
    feats = RiskFeatures(clean)
    train = feats.transform(clean)
    n = train.count()
    train = models.right_size(train, n, KEY, spread=True).cache()
    model = models.logistic_regression(C, n).fit(train)
    train.unpersist()

    def score(df: DataFrame) -> DataFrame:
        scored = model.transform(feats.transform(df))
        return scored.withColumn("probability", models.positive_probability(scored))

    return score


def heart_logistic(spark: SparkSession, base_dir: str, C: float = 1.0) -> DataFrame:
    """L2 logistic regression (C = 1) fitted on cleaned rows; probability for every record."""
    df = checks(spark, base_dir)
    return risk_scorer(df, C)(df).select(KEY, "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def heart_measurement_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each measurement alone tells patients who fall ill from the others."""
    df = checks(spark, base_dir)
    found = metrics.roc_auc(df, [c for c in df.columns if c not in (KEY, LABEL)], LABEL)
    return found.select("column_name", F.col("positives").alias("ill"), F.col("negatives").alias("healthy"),
                        F.col("roc_auc").alias("auc"))


def heart_risk_bands(spark: SparkSession, base_dir: str, bands: int = 10, seed: int = SEED) -> DataFrame:
    """Predicted and observed disease in ten equally large bands of held-out patients, the last with the highest risk.

    A fifth of the records is held out and takes no part in cleaning, scaling
    or fitting.
    """
    df = split_random(checks(spark, base_dir), KEY, 0.2, seed)
    score = risk_scorer(df.where(F.col("split") == "train").drop("split"))
    held_out = score(df.where(F.col("split") == "test").drop("split")).select(KEY, LABEL, "probability")
    held_out = persist_table(held_out, "held-out-risks")[0]
    ranked = distributed_rank(held_out, [], [F.col("probability"), F.col(KEY)], F.floor(F.col("probability") * 256))
    band = F.ceil(F.col("rank") * bands / held_out.count()).cast("int")
    return ranked.groupBy(band.alias("band")).agg(
        F.count("*").alias("patients"), F.avg("probability").alias("mean_risk"),
        F.avg((F.col(LABEL) == 1).cast("double")).alias("observed_rate"))


def heart_risk_best_model(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Hold out 20%, clean and fit on the rest, keep the most accurate of three models."""
    df = split_random(checks(spark, base_dir), KEY, 0.2, seed)
    train_raw = drop_outliers(df.where(F.col("split") == "train"))
    feats = RiskFeatures(train_raw)
    train = feats.transform(train_raw)
    n = train.count()
    train = models.right_size(train, n, KEY, spread=True).cache()
    test = feats.transform(df.where(F.col("split") == "test")).cache()
    candidates = [
        ("logistic_regression", models.logistic_regression(1.0, n).fit),
        ("decision_tree", models.decision_tree(max_depth=3).fit),
        ("random_forest", partial(fit_forest, models.random_forest(trees=100, max_depth=8, seed=seed))),
    ]
    rows = []
    for order, (name, fit) in enumerate(candidates, start=1):
        scored = fit(train).transform(test)
        acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        rows.append((name, order, float(acc)))
    best = max(rows, key=lambda r: (r[2], -r[1]))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame([(r[0], r[2], r[0] == best[0]) for r in rows],
                                 "model string, accuracy double, selected boolean")


FLAGS = ["male", "current_smoker", "bp_meds", "prevalent_stroke", "prevalent_hyp", "diabetes"]


def heart_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present and missing values of every column before imputation; NaN counts as missing."""
    df = checks(spark, base_dir)
    df = df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    return profile.missing_profile(df).select("column_name", "present", "missing", "missing_pct")


def melt_heart_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record and 0/1 flag, with the outcome repeated."""
    df = checks(spark, base_dir).select(KEY, LABEL, *[F.col(c).cast("double").alias(c) for c in FLAGS])
    return profile.melt(df, [KEY, LABEL], FLAGS, "flag", "value")


def heart_features_head(spark: SparkSession, base_dir: str, rows: int = 5) -> DataFrame:
    """The first records in key order, split by column position into features and label."""
    df = relational.head(checks(spark, base_dir).drop("education"), KEY, rows)
    features = relational.project_range(df, 1, len(df.columns) - 1).columns
    return df.select(KEY, F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
                     F.col(df.columns[-1]).alias("chd")).orderBy(KEY)


# ---------------------------------------------------------------- oracle SQL

_MEASURES = ["male", "age", "education", "current_smoker", "cigs_per_day", "bp_meds",
             "prevalent_stroke", "prevalent_hyp", "diabetes", "tot_chol", "sys_bp", "dia_bp", "bmi",
             "heart_rate", "glucose", "ten_year_chd"]


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        r = f"CASE WHEN regr_sxx({a}, {a}) > 0 THEN 1.0 END"
    else:
        r = (f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
             f"greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END")
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM heart_checks"


HEART_CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    _corr_sql(a, b) for a in _MEASURES for b in _MEASURES)

HEART_DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count({c}) AS "count", count(*) - count({c}) AS missing,
       min({c})::DOUBLE AS "min", max({c})::DOUBLE AS "max", avg({c}) AS mean,
       quantile_cont({c}, 0.5)::DOUBLE AS median,
       (SELECT arg_min(v, (-n, v)) FROM (SELECT {c}::DOUBLE AS v, count(*) AS n FROM heart_checks
                                        WHERE {c} IS NOT NULL GROUP BY 1)) AS mode,
       stddev_samp({c}) AS stddev, quantile_cont({c}, 0.25)::DOUBLE AS q1,
       quantile_cont({c}, 0.75)::DOUBLE AS q3
FROM heart_checks""" for c in _MEASURES)

HEART_BOX_STATS_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
  WITH q AS (SELECT quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median,
                    quantile_cont({c}, 0.75)::DOUBLE AS q3 FROM heart_checks),
  f AS (SELECT q.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
  SELECT '{c}' AS column_name, f.q1, f.median, f.q3,
         (SELECT min({c})::DOUBLE FROM heart_checks WHERE {c} >= f.lo) AS lower_whisker,
         (SELECT max({c})::DOUBLE FROM heart_checks WHERE {c} <= f.hi) AS upper_whisker,
         (SELECT count(*) FROM heart_checks WHERE {c} < f.lo OR {c} > f.hi) AS outliers
  FROM f)""" for c in _MEASURES)

HEART_OUTLIER_FILTER_SQL = """
SELECT record_id, age, sys_bp, bmi, heart_rate, glucose, tot_chol FROM heart_checks
WHERE (sys_bp IS NULL OR sys_bp <= 220) AND (bmi IS NULL OR bmi <= 43)
  AND (heart_rate IS NULL OR heart_rate <= 125) AND (glucose IS NULL OR glucose <= 200)
  AND (tot_chol IS NULL OR tot_chol <= 450)
"""

_MODE_SQL = ("(SELECT arg_min(v, (-n, v)) FROM (SELECT {c} AS v, count(*) AS n FROM heart_checks "
             "WHERE {c} IS NOT NULL GROUP BY 1))")
HEART_IMPUTE_MOST_FREQUENT_SQL = "SELECT record_id, " + ", ".join(
    f"coalesce({c}, {_MODE_SQL.format(c=c)}) AS {c}" for c in IMPUTED) + " FROM heart_checks"

HEART_STANDARD_SCALE_SQL = "SELECT record_id, " + ", ".join(
    f"""CASE WHEN {c} IS NULL THEN NULL
            WHEN (SELECT stddev_pop({c}) FROM heart_checks) = 0 THEN 0.0
            ELSE ({c} - (SELECT avg({c}) FROM heart_checks)) / (SELECT stddev_pop({c}) FROM heart_checks)
       END AS {c}""" for c in SCALED) + " FROM heart_checks"

HEART_SPLIT_RANDOM_SQL = f"""
WITH h AS (SELECT record_id, {hash_sql(SEED, 'record_id')} AS h FROM heart_checks),
r AS (SELECT record_id, row_number() OVER (ORDER BY h, record_id) AS rk, count(*) OVER () AS n FROM h)
SELECT record_id, CASE WHEN rk <= ceil(round(0.2 * n, 9)) THEN 'test' ELSE 'train' END AS split FROM r
"""

HEART_RULE_ROC_AUC_SQL = """
WITH p AS (SELECT ten_year_chd AS y, CASE WHEN sys_bp >= 150 OR age >= 60 THEN 1 ELSE 0 END AS p
           FROM heart_checks),
a AS (SELECT sum(CASE WHEN y = 1 AND p = 1 THEN 1 ELSE 0 END) AS tp, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN y = 0 AND p = 0 THEN 1 ELSE 0 END) AS tn, sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS neg
      FROM p)
SELECT (tp::DOUBLE / NULLIF(pos, 0) + tn::DOUBLE / NULLIF(neg, 0)) / 2 AS roc_auc,
       tp::DOUBLE / NULLIF(pos, 0) AS tpr, tn::DOUBLE / NULLIF(neg, 0) AS tnr FROM a
"""

# Jobs of this module, in the order a reader meets them.
JOBS = ["heart_correlation_matrix", "heart_box_stats", "heart_describe_numeric", "heart_outlier_filter",
        "heart_impute_most_frequent", "heart_standard_scale", "heart_split_random", "heart_rule_roc_auc",
        "heart_logistic", "heart_risk_best_model"]

HEART_MEASUREMENT_AUC_SQL = """
WITH v AS (
  SELECT column_name, value, ten_year_chd = 1 AS ill FROM (
    SELECT CAST(COLUMNS(* EXCLUDE record_id) AS DOUBLE) FROM heart_checks
  ) UNPIVOT (value FOR column_name IN (* EXCLUDE ten_year_chd))
), r AS (
  SELECT *, rank() OVER (PARTITION BY column_name ORDER BY value)
            + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2.0 AS place FROM v
), s AS (
  SELECT column_name, count(*) FILTER (WHERE ill) AS ill, count(*) FILTER (WHERE NOT ill) AS healthy,
         sum(place) FILTER (WHERE ill) AS places FROM r GROUP BY column_name
)
SELECT column_name, ill, healthy, (places - ill * (ill + 1) / 2.0) / nullif(ill * healthy, 0) AS auc FROM s"""

HEART_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count_if(x.{c} IS NOT NULL AND NOT isnan(x.{c}::DOUBLE))::BIGINT AS present,
       (count(*) - count_if(x.{c} IS NOT NULL AND NOT isnan(x.{c}::DOUBLE)))::BIGINT AS missing,
       100.0::DOUBLE * (count(*) - count_if(x.{c} IS NOT NULL AND NOT isnan(x.{c}::DOUBLE))) / nullif(count(*), 0)
         AS missing_pct
FROM heart_checks x""" for c in [KEY, *_MEASURES])

MELT_HEART_FLAGS_SQL = "\nUNION ALL\n".join(
    f"SELECT record_id, ten_year_chd, '{c}' AS flag, {c}::DOUBLE AS value FROM heart_checks" for c in FLAGS)
