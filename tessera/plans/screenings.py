"""Autism screening jobs: recoding and label encoding, derived features,
answer counts by class, correlation flags, minority oversampling and three
classifiers compared by ROC AUC.

About 1% of forms appear twice as exact copies; every job counts a form once
(``dropDuplicates`` over all columns - a shuffle keyed on the whole row, with
map-side de-duplication first).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.binning import AGE_GROUP_BOUNDS, AGE_GROUP_LABELS, left_closed_groups
from tessera.functions.hashing import hash_sql
from tessera.functions.text import yes_no_flag
from tessera.operators import metrics, models, profile
from tessera.operators.boosting import fit_boosted_trees
from tessera.operators.features import (apply_label_codes, apply_standard_scaler, fit_label_codes,
                                        fit_standard_scaler, recode_yes_no_unknown,
                                        wholly_numeric_columns)
from tessera.operators.features import math_row_sum
from tessera.operators.sampling import oversample_smallest, split_random
from tessera.plans.common import load
from tessera.session import fresh_subdir
from tessera.sources.tables import SCHEMAS, table_path
from tessera.streaming.scoring import score_file_stream

KEY = "screening_id"
LABEL = "class_asd"
SEED = 42
ANSWERS = [f"a{i}_score" for i in range(1, 11)]
NOT_FEATURES = [KEY, "age_desc", "used_app_before", "autism"]


def screenings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct forms: exact repeated rows count once."""
    return load(spark, base_dir, "screenings").dropDuplicates()


def text_columns(df: DataFrame) -> list[str]:
    return profile.string_columns(df)


def screening_age_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age group, answer total, yes-flag total and log age for forms with result > -5."""
    df = screenings(spark, base_dir).where(F.col("result") > -5)
    ind = yes_no_flag(F.col("autism")) + yes_no_flag(F.col("used_app_before")) + yes_no_flag(F.col("jaundice"))
    return df.select(
        KEY, left_closed_groups(F.col("age"), AGE_GROUP_BOUNDS, AGE_GROUP_LABELS).alias("age_group"),
        math_row_sum(ANSWERS).cast("bigint").alias("sum_scores"), ind.cast("bigint").alias("ind"),
        F.when(F.col("age") > 0, F.ln("age")).alias("log_age"))


def screening_answer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per (column, value as text, class) over answers and text columns."""
    df = screenings(spark, base_dir)
    return profile.count_by_class(df, ANSWERS + text_columns(df), LABEL, "screenings")


class Recoding:
    """yes/no/? recode in every text column, integers where wholly numeric,
    sorted label codes elsewhere; fitted once, on the rows given."""

    def __init__(self, fit_on: DataFrame):
        self.columns = text_columns(fit_on)
        recoded = self.recode(fit_on)
        self.numeric = wholly_numeric_columns(recoded, self.columns)
        self.codes = fit_label_codes(recoded, [c for c in self.columns if c not in self.numeric])

    def recode(self, df: DataFrame) -> DataFrame:
        return recode_yes_no_unknown(df, self.columns, unknown=("?", "others"))

    def encode(self, df: DataFrame) -> DataFrame:
        return apply_label_codes(self.recode(df).withColumns(
            {c: F.col(c).try_cast("bigint") for c in self.numeric}), self.codes)


def screening_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    df = screenings(spark, base_dir)
    return Recoding(df).encode(df).select(KEY, "gender", "ethnicity", "jaundice", "autism",
                                        "country_of_res", "used_app_before", "age_desc", "relation")


def screening_correlation_flags(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pearson r of every column pair after yes/no -> 1/0 and label encoding; high = r > 0.8."""
    df = screenings(spark, base_dir)
    cols = text_columns(df)
    flags = df.agg(*[F.max(~F.col(c).isin("yes", "no")).alias(c) for c in cols]).first()
    yes_no = [c for c in cols if flags[c] is False]
    other = [c for c in cols if c not in yes_no]
    enc = apply_label_codes(df.withColumns({c: yes_no_flag(F.col(c)) for c in yes_no}),
                            fit_label_codes(df, other))
    numeric = [c for c in df.columns if c != KEY]
    corr = profile.correlation_matrix(enc, numeric)
    return corr.withColumn("high", F.coalesce(F.col("r") > threshold, F.lit(False)))


def screening_oversample(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    df = screenings(spark, base_dir).select(KEY, LABEL)
    return oversample_smallest(df, KEY, LABEL, seed).select(KEY, "copy", LABEL)


# ---------------------------------------------------------------- models

class ScreeningFeatures:
    """Recode, encode and scale, all fitted on the training rows."""

    def __init__(self, train: DataFrame):
        self.recoding = Recoding(train)
        enc = self.recoding.encode(train)
        self.features = [c for c in enc.columns if c not in NOT_FEATURES + [LABEL, "split", "copy"]]
        self.scale = fit_standard_scaler(enc, self.features)

    def transform(self, df: DataFrame) -> DataFrame:
        enc = self.recoding.encode(df)
        scaled = apply_standard_scaler(enc, self.scale).fillna(0.0, subset=self.features)
        return models.assemble(scaled.withColumn("label", F.col(LABEL).cast("double")), self.features)


def prepared_split(spark: SparkSession, base_dir: str, seed: int = SEED):
    """Clean forms, 80/20 hashed split, oversampled training part, fitted features."""
    df = screenings(spark, base_dir).where(F.col("result") > -5)
    split = split_random(df, KEY, 0.2, seed).cache()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    balanced = oversample_smallest(train, KEY, LABEL, seed)
    feats = ScreeningFeatures(train.drop("split"))
    tr = feats.transform(balanced)
    n = tr.count()
    tr = models.right_size(tr.select(KEY, "copy", "features", "label"), n, [KEY, "copy"], spread=True)
    return feats, tr.cache(), feats.transform(test).select(KEY, "features", "label").cache(), n, split


def _auc(model, test: DataFrame) -> float:
    return metrics.hard_roc_auc(model.transform(test), "label", "prediction").first().roc_auc


def screening_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of hard predictions on held-out forms for three classifiers."""
    feats, train, test, n, split = prepared_split(spark, base_dir)
    from pyspark.ml.classification import LinearSVC

    candidates = [("logistic_regression", models.logistic_regression(1.0, n).fit),
                  ("boosted_trees", partial(fit_boosted_trees, models.boosted_trees(rounds=100, max_depth=6, step=0.3))),
                  ("support_vector", LinearSVC(regParam=1.0 / n, maxIter=50, standardization=False).fit)]
    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:  # side by side, as each fit mostly waits for small jobs
        scores = pool.map(lambda candidate: float(_auc(candidate[1](train), test)), candidates)
        rows = [(name, score) for (name, _), score in zip(candidates, scores)]
    for d in (train, test, split):
        d.unpersist()
    return spark.createDataFrame(rows, "model string, roc_auc double")


def screening_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees (100 rounds, depth 6, step 0.3) fitted on the balanced training part;
    a hard prediction for every distinct form."""
    feats, train, test, n, split = prepared_split(spark, base_dir)
    model = fit_boosted_trees(models.boosted_trees(rounds=100, max_depth=6, step=0.3), train)
    for d in (train, test, split):
        d.unpersist()
    every = feats.transform(screenings(spark, base_dir))
    out = model.transform(every).select(KEY, F.col("prediction").cast("int").alias("prediction"))
    return out


INTAKE = [KEY, "age", "gender", "ethnicity", "country_of_res", "relation", "result", LABEL]


def screening_describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, distinct values, most frequent value and its frequency of every text column, copies removed."""
    df = load(spark, base_dir, "screenings").dropDuplicates([KEY])
    out = profile.describe_categorical(df, text_columns(df))
    return out.withColumn("freq", F.coalesce("freq", F.lit(0)))


def screening_intake_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every arriving form once, even when it is sent again later.

    The stream remembers the ids it has stored for good, in its checkpoint
    under ``out_dir``; run again with the same folder it goes on where it
    stopped and takes in only forms that are new.
    """
    out_dir = out_dir or fresh_subdir(spark, "screening-intake")
    score_file_stream(spark, table_path(base_dir, "screenings") + "*", SCHEMAS["screenings"],
                      lambda forms: forms.dropDuplicates([KEY]).select(*INTAKE), out_dir + "/forms", out_dir + "/checkpoint")
    return spark.read.schema(StructType([SCHEMAS["screenings"][c] for c in INTAKE])).parquet(out_dir + "/forms")


# ---------------------------------------------------------------- oracle SQL

_DISTINCT = "(SELECT DISTINCT * FROM screenings)"
_TEXT = ["gender", "ethnicity", "jaundice", "autism", "country_of_res", "used_app_before", "age_desc",
         "relation"]

SCREENING_AGE_GROUPS_SQL = f"""
SELECT screening_id,
  CASE WHEN age IS NULL THEN NULL WHEN age < 4 THEN 'Toddler' WHEN age < 12 THEN 'Kid'
       WHEN age < 18 THEN 'Teenager' WHEN age < 65 THEN 'Adult' ELSE 'Senior' END AS age_group,
  ({" + ".join(ANSWERS)})::BIGINT AS sum_scores,
  ((CASE autism WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) + (CASE used_app_before WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)
   + (CASE jaundice WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END))::BIGINT AS ind,
  CASE WHEN age > 0 THEN ln(age) END AS log_age
FROM {_DISTINCT} WHERE result > -5
"""

SCREENING_ANSWER_COUNTS_SQL = f"""
WITH d AS {_DISTINCT},
u AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, class_asd FROM d"
                          for c in ANSWERS + _TEXT)})
SELECT column_name, value, class_asd, count(*) AS screenings FROM u GROUP BY ALL
"""

_RECODE = "CASE {c} WHEN 'yes' THEN '1' WHEN 'no' THEN '0' WHEN '?' THEN 'others' ELSE {c} END"


def _recode_sql() -> str:
    rec = ", ".join(f"{_RECODE.format(c=c)} AS {c}" for c in _TEXT)
    numeric = {c: f"(SELECT bool_and(TRY_CAST({c} AS BIGINT) IS NOT NULL) FROM r WHERE {c} IS NOT NULL)"
               for c in _TEXT}
    enc = ", ".join(
        f"CASE WHEN coalesce({numeric[c]}, true) THEN TRY_CAST({c} AS BIGINT) ELSE "
        f"(SELECT count(DISTINCT x.{c}) FROM r x WHERE x.{c} < r.{c}) + CASE WHEN r.{c} IS NULL THEN NULL ELSE 0 END END"
        f"::BIGINT AS {c}" for c in _TEXT)
    return f"""
WITH r AS (SELECT screening_id, {rec} FROM {_DISTINCT})
SELECT screening_id, {enc} FROM r
"""


SCREENING_RECODE_SQL = _recode_sql()

SCREENING_OVERSAMPLE_SQL = f"""
WITH d AS (SELECT DISTINCT screening_id, class_asd FROM (SELECT DISTINCT * FROM screenings)),
c AS (SELECT class_asd, count(*) AS n FROM d GROUP BY class_asd),
m AS (SELECT arg_min(class_asd, (n, CAST(class_asd AS VARCHAR))) AS cls, min(n) AS mn, max(n) AS mx FROM c),
ranked AS (SELECT d.screening_id, d.class_asd,
             row_number() OVER (ORDER BY {hash_sql(SEED, 'd.screening_id')}, d.screening_id) AS rank
           FROM d, m WHERE d.class_asd = m.cls),
draws AS (SELECT range AS copy, ({hash_sql(f'{SEED}:draw', 'range')} % m.mn) + 1 AS rank
          FROM m, range(1, m.mx - m.mn + 1))
SELECT screening_id, 0::BIGINT AS copy, class_asd FROM d
UNION ALL
SELECT r.screening_id, draws.copy::BIGINT, r.class_asd FROM draws JOIN ranked r USING (rank)
"""

# Jobs of this module, in the order a reader meets them.
JOBS = ["screening_age_groups", "screening_answer_counts", "screening_recode", "screening_correlation_flags",
        "screening_oversample", "screening_model_comparison", "screening_boosted_trees"]

SCREENING_INTAKE_STREAM_SQL = f"""
SELECT DISTINCT ON (screening_id) {", ".join(INTAKE)} FROM screenings ORDER BY screening_id
"""

SCREENING_DESCRIBE_CATEGORICAL_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, coalesce(sum(n), 0)::BIGINT AS "count", count(*) AS "unique",
       arg_min(v, (-n, encode(v))) AS top, coalesce(max(n), 0)::BIGINT AS freq
FROM (SELECT {c} AS v, count(*) AS n FROM (SELECT DISTINCT ON (screening_id) * FROM screenings)
      WHERE {c} IS NOT NULL GROUP BY 1)""" for c in _TEXT)
