"""Flower measurement jobs: class shares, rule-based scoring and its metrics,
distribution summaries, stratified splits and folds, six classifier families
and cross-validated searches over them.

Species are encoded once (sorted names -> 0..k-1) so every model shares the
same label space, and predictions are decoded back to names.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_sql
from tessera.functions.text import percent_text
from tessera.operators import metrics, models, profile, tuning
from tessera.operators.features import apply_label_codes, fit_label_codes
from tessera.operators.sampling import kfold_stratified, split_random, split_stratified
from tessera.plans.common import load, save_run
from tessera.session import shared_dir

KEY = "flower_id"
CLASS = "species"
SEED = 42
MEASURES = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]
SETOSA, VERSICOLOR, VIRGINICA = "Iris-setosa", "Iris-versicolor", "Iris-virginica"


def flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "flowers")


def rule_prediction(small: float = 2.5, large: float = 4.85) -> Column:
    """Stand-in classifier on petal length alone."""
    p = F.col("petal_length_cm")
    return (F.when(p < small, F.lit(SETOSA)).when(p < large, F.lit(VERSICOLOR))
            .otherwise(F.lit(VIRGINICA)))


def parity_split() -> Column:
    """Stand-in split: odd ids train, even ids test."""
    return F.when(F.col(KEY) % 2 == 1, F.lit("train")).otherwise(F.lit("test"))


# ---------------------------------------------------------------- profiles and rules

def flower_species_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.class_share(flowers(spark, base_dir), CLASS)


def flower_rule_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = flowers(spark, base_dir).withColumn("predicted", rule_prediction())
    acc = metrics.accuracy(scored, CLASS, "predicted")
    return acc.select(F.col("rows").alias("flowers"), F.col("correct").cast("bigint").alias("correct"),
                      "accuracy", percent_text(F.col("accuracy") * 100).alias("accuracy_pct"))


def flower_rule_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = flowers(spark, base_dir).withColumn("predicted", rule_prediction())
    return metrics.confusion_counts(scored, CLASS, "predicted") \
        .select("actual", "predicted", F.col("n").alias("flowers"))


def flower_rule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = flowers(spark, base_dir).withColumn("predicted", rule_prediction())
    return metrics.classification_report(metrics.confusion_counts(scored, CLASS, "predicted"))


def flower_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = flowers(spark, base_dir).withColumn("predicted", rule_prediction()) \
        .withColumn("split", parity_split())
    return metrics.weighted_scores(scored, CLASS, "predicted", ["split"]) \
        .select("split", "precision", "recall", "f1", "accuracy")


STAND_IN_MODELS = [(1, 2.5, 4.85), (2, 2.5, 4.75), (3, 2.5, 4.85), (4, 2.0, 5.5)]


def leaderboard(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Weighted train/test metrics per model_order, long: (model_order, split, metric, value)."""
    w = metrics.weighted_scores(scored, label, prediction, ["model_order", "split"])
    return w.unpivot(["model_order", "split"], ["precision", "recall", "f1", "accuracy"],
                     "metric", "value")


def select_best(board: DataFrame, overfit_recall: float = 0.98) -> DataFrame:
    """Drop models whose train recall >= threshold; best surviving model per test metric."""
    overfit = board.where((F.col("split") == "train") & (F.col("metric") == "recall")
                          & (F.col("value") >= overfit_recall)).select("model_order")
    test = board.where(F.col("split") == "test").join(overfit, "model_order", "left_anti")
    return test.groupBy("metric").agg(
        F.min_by(F.struct("model_order", "value"),
                 F.struct((-F.col("value")).alias("v"), F.col("model_order").alias("o"))).alias("b")) \
        .select("metric", F.col("b.model_order").cast("int").alias("model_order"), F.col("b.value").alias("value"))


def leaderboard_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score four stand-in rule models, drop overfit ones, best per test metric."""
    base = flowers(spark, base_dir).withColumn("split", parity_split())
    scored = None
    for order, small, large in STAND_IN_MODELS:
        part = base.select(F.lit(order).alias("model_order"), "split", CLASS,
                           rule_prediction(small, large).alias("predicted"))
        scored = part if scored is None else scored.unionByName(part)
    return select_best(leaderboard(scored, CLASS, "predicted"))


def flower_density_1d(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.density_1d(flowers(spark, base_dir), MEASURES, points=200)


def flower_density_2d(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.density_2d(flowers(spark, base_dir), "petal_length_cm", "petal_width_cm", grid=50)


def flower_pair_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.pair_grid(flowers(spark, base_dir), MEASURES, CLASS, bins=10, count_name="flowers")


def flower_gaussian_nb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian naive Bayes fitted on all flowers; predicted species per flower."""
    df = flowers(spark, base_dir)
    nb = models.GaussianNB(MEASURES, CLASS, var_smoothing=1e-9).fit(df)
    return df.select(KEY, nb.predict("predicted"))


def flower_split_stratified(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                            seed: int = SEED) -> DataFrame:
    return split_stratified(flowers(spark, base_dir).select(KEY, CLASS), KEY, CLASS, fraction, seed) \
        .select(KEY, "split")


def flower_kfold_stratified(spark: SparkSession, base_dir: str, folds: int = 3, repeats: int = 4,
                            seed: int = SEED) -> DataFrame:
    return kfold_stratified(flowers(spark, base_dir).select(KEY, CLASS), KEY, CLASS, folds, repeats,
                            seed).select(KEY, "repeat", "fold")


# ---------------------------------------------------------------- classifiers

class SpeciesData:
    """Encoded, assembled flowers with a hashed 70/30 split, cached once."""

    def __init__(self, df: DataFrame, test_fraction: float = 0.3, seed: int = SEED):
        self.codes = fit_label_codes(df, [CLASS])[CLASS]
        labelled = apply_label_codes(df.withColumn("label", F.col(CLASS)), {"label": self.codes}) \
            .withColumn("label", F.col("label").cast("double"))
        split = split_random(labelled, KEY, test_fraction, seed)
        assembled = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(split)
        self.rows = assembled.count()
        self.frame = models.right_size(assembled, self.rows, KEY).cache()
        self.train_rows = self.frame.where(F.col("split") == "train").count()
        self.train = self.frame.where(F.col("split") == "train").cache()
        self.test = self.frame.where(F.col("split") == "test")

    @cached_property
    def gamma(self) -> float:
        """Kernel width from the training measurements, computed once."""
        return models.scale_gamma(self.train, MEASURES)

    def decode(self, prediction: Column) -> Column:
        names = F.array(*[F.lit(c) for c in self.codes])
        return F.element_at(names, prediction.cast("int") + 1)

    def predict_all(self, model, extra=()) -> DataFrame:
        return model.transform(self.frame).select(KEY, self.decode(F.col("prediction")).alias("predicted"),
                                                  *extra)


def _fit_predict(spark: SparkSession, base_dir: str, make) -> DataFrame:
    data = SpeciesData(flowers(spark, base_dir))
    model = make(data).fit(data.train)
    return data.predict_all(model)


def flower_decision_tree(spark: SparkSession, base_dir: str, max_depth: int = 3) -> DataFrame:
    """Gini tree of depth 3, trained on the hashed 70% split; species per flower."""
    return _fit_predict(spark, base_dir, lambda d: models.decision_tree(max_depth=max_depth))


def flower_random_forest(spark: SparkSession, base_dir: str, trees: int = 100) -> DataFrame:
    """100-tree forest with square-root feature subsets."""
    return _fit_predict(spark, base_dir, lambda d: models.random_forest(trees=trees, max_depth=10))


def flower_svm_linear(spark: SparkSession, base_dir: str, C: float = 1.0) -> DataFrame:
    """One-vs-rest linear SVM with C = 1 on unscaled measurements."""
    return _fit_predict(spark, base_dir, lambda d: models.linear_svm(C, d.train_rows))


def flower_mlp(spark: SparkSession, base_dir: str, hidden: int = 20) -> DataFrame:
    """Perceptron with one hidden layer (sigmoid units, softmax output)."""
    return _fit_predict(spark, base_dir,
                        lambda d: models.mlp([len(MEASURES), hidden, len(d.codes)]))


def rbf_svm(data: SpeciesData, C: float = 1.0, dims: int = 64, seed: int = SEED,
            rows: int | None = None) -> Pipeline:
    """RBF-kernel SVM through random Fourier features and a one-vs-rest linear SVM."""
    from pyspark.ml.feature import SQLTransformer

    gamma = data.gamma
    feats = models.rbf_feature_sql(MEASURES, dims, gamma, seed)
    select = SQLTransformer(statement="SELECT *, " + ", ".join(feats) + " FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"rff_{k}" for k in range(dims)], outputCol="rff")
    svm = models.linear_svm(C, rows or data.train_rows)
    svm.setFeaturesCol("rff")
    return Pipeline(stages=[select, assembler, svm])


def flower_svm_kernel(spark: SparkSession, base_dir: str, C: float = 1.0) -> DataFrame:
    return _fit_predict(spark, base_dir, lambda d: rbf_svm(d, C))


# ---------------------------------------------------------------- searches

def fold_table(data: SpeciesData, folds: int, repeats: int, seed: int = SEED,
               rows: DataFrame | None = None) -> DataFrame:
    """All flowers, or ``rows``, with (repeat, fold) assignments, cached for the search."""
    assigned = kfold_stratified(data.frame if rows is None else rows, KEY, CLASS, folds, repeats, seed) \
        .select("repeat", "fold", "features", "label", KEY, *MEASURES)
    return models.right_size(assigned, data.rows * repeats, [KEY, "repeat"]).cache()


TREE_GRID = tuning.grid(max_depth=list(range(3, 9)), min_leaf=list(range(2, 8)))
FOREST_SPACE = tuning.grid(trees=[10, 50, 100, 200], max_depth=list(range(8, 16)))


def flower_tune_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree depth 3..8 x leaf size 2..7 by 3-fold x 3-repeat stratified accuracy."""
    data = SpeciesData(flowers(spark, base_dir))
    folds = fold_table(data, 3, 3)
    scores = tuning.cross_validated_trees(
        lambda p: models.decision_tree(max_depth=p["max_depth"], min_leaf=p["min_leaf"]),
        TREE_GRID, folds)
    best = tuning.best_index(scores)
    rows = [(p["max_depth"], p["min_leaf"], float(s), i == best)
            for i, (p, s) in enumerate(zip(TREE_GRID, scores))]
    folds.unpersist()
    return spark.createDataFrame(rows, "max_depth int, min_leaf int, mean_accuracy double, best boolean")


def flower_tune_random(spark: SparkSession, base_dir: str, draws: int = 10) -> DataFrame:
    """Ten distinct forest candidates by 3-fold x 3-repeat stratified accuracy."""
    data = SpeciesData(flowers(spark, base_dir))
    folds = fold_table(data, 3, 3)
    cands = tuning.random_draws(FOREST_SPACE, draws, SEED)
    scores = tuning.cross_validated_trees(
        lambda p: models.random_forest(trees=p["trees"], max_depth=p["max_depth"]), cands, folds)
    best = tuning.best_index(scores)
    rows = [(i + 1, p["trees"], p["max_depth"], float(s), i == best)
            for i, (p, s) in enumerate(zip(cands, scores))]
    folds.unpersist()
    return spark.createDataFrame(rows, "candidate int, trees int, max_depth int, "
                                       "mean_accuracy double, best boolean")


# Petal length limits of three simple rules: below the first is setosa, below the second versicolor.
SHEET_RULES = {"model_1": (2.5, 4.85), "model_2": (2.5, 4.75), "model_3": (2.0, 5.5)}


def flower_score_sheet(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of three rules on odd (Train) and even (Test) flower ids, one column
    per model, saved as a table and read back; a rerun replaces the table."""
    df = flowers(spark, base_dir)
    length = F.col("petal_length_cm")
    scored = df.select(CLASS, F.when(F.col(KEY) % 2 != 0, "Train").otherwise("Test").alias("split"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), F.when(length < a, SETOSA).when(length < b, VERSICOLOR)
                 .otherwise(VIRGINICA).alias("predicted")) for name, (a, b) in SHEET_RULES.items()])))
    table = metrics.weighted_scores(scored, CLASS, "predicted", ["model", "split"])
    names = {"Precision": "precision", "Recall": "recall", "Accuracy": "accuracy", "F1": "f1"}
    long = table.select("model", F.inline(F.array(*[F.struct(
        F.concat(F.lit(f"{title} "), "split").alias("score"), F.col(c).alias("value")) for title, c in names.items()])))
    wide = long.groupBy("score").pivot("model", list(SHEET_RULES)).agg(F.first("value"))
    rows = spark.createDataFrame([(f"{t} {part}",) for t in names for part in ("Train", "Test")], "score string")
    out_dir = out_dir or shared_dir(spark).rstrip("/") + "/flower_score_sheet"
    return save_run(rows.join(wide, "score", "left"), out_dir)


# ---------------------------------------------------------------- oracle SQL

_RULE_SQL = ("CASE WHEN petal_length_cm < {s} THEN 'Iris-setosa' WHEN petal_length_cm < {l} "
             "THEN 'Iris-versicolor' ELSE 'Iris-virginica' END")
_RULE = _RULE_SQL.format(s=2.5, l=4.85)

FLOWER_SPECIES_SHARE_SQL = """
SELECT species, count(*) AS rows, 100.0 * count(*) / (SELECT count(*) FROM flowers) AS share
FROM flowers GROUP BY species
"""

FLOWER_RULE_ACCURACY_SQL = f"""
WITH s AS (SELECT count(*) AS flowers, sum(CASE WHEN species = {_RULE} THEN 1 ELSE 0 END)::BIGINT AS correct
           FROM flowers)
SELECT flowers, correct, correct::DOUBLE / flowers AS accuracy,
       printf('%.1f%%', round_even(100.0 * correct / flowers, 1)) AS accuracy_pct FROM s
"""

_CONFUSION = f"""
WITH p AS (SELECT species AS actual, {_RULE} AS predicted FROM flowers),
c AS (SELECT actual AS cls FROM p UNION SELECT predicted FROM p),
n AS (SELECT actual, predicted, count(*) AS flowers FROM p GROUP BY ALL)
SELECT a.cls AS actual, b.cls AS predicted, coalesce(n.flowers, 0)::BIGINT AS flowers
FROM c a CROSS JOIN c b LEFT JOIN n ON n.actual = a.cls AND n.predicted = b.cls
"""

FLOWER_RULE_CONFUSION_SQL = _CONFUSION


def _report_sql(pairs_sql: str, group: str | None) -> str:
    """Classification report over (g, actual, predicted) rows; g is a constant when ungrouped."""
    g = group or "'all'"
    return f"""
WITH p AS ({pairs_sql}),
cls AS (SELECT DISTINCT g, actual AS cls FROM p UNION SELECT DISTINCT g, predicted FROM p),
per AS (
  SELECT c.g, c.cls,
    (SELECT count(*) FROM p WHERE p.g = c.g AND p.actual = c.cls AND p.predicted = c.cls) AS tp,
    (SELECT count(*) FROM p WHERE p.g = c.g AND p.actual = c.cls) AS support,
    (SELECT count(*) FROM p WHERE p.g = c.g AND p.predicted = c.cls) AS pred
  FROM cls c),
m AS (
  SELECT g, cls, tp, support,
    coalesce(tp::DOUBLE / NULLIF(pred, 0), 0) AS precision,
    coalesce(tp::DOUBLE / NULLIF(support, 0), 0) AS recall FROM per),
f AS (SELECT *, coalesce(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1 FROM m),
t AS (SELECT g, sum(support) AS total, sum(tp) AS correct, avg(precision) AS mp, avg(recall) AS mr,
             avg(f1) AS mf, sum(precision * support) / sum(support) AS wp,
             sum(recall * support) / sum(support) AS wr, sum(f1 * support) / sum(support) AS wf
      FROM f GROUP BY g)
SELECT g, cls AS row_label, precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT g, 'accuracy', correct / total, correct / total, correct / total, total::BIGINT FROM t
UNION ALL SELECT g, 'macro', mp, mr, mf, total::BIGINT FROM t
UNION ALL SELECT g, 'weighted', wp, wr, wf, total::BIGINT FROM t
"""


FLOWER_RULE_REPORT_SQL = ("SELECT row_label, precision, recall, f1, support FROM ("
                          + _report_sql(f"SELECT 'all' AS g, species AS actual, {_RULE} AS predicted FROM flowers",
                                        None) + ")")

_SPLIT_SQL = "CASE WHEN flower_id % 2 = 1 THEN 'train' ELSE 'test' END"

FLOWER_SCORECARD_SQL = f"""
WITH r AS ({_report_sql(f"SELECT {_SPLIT_SQL} AS g, species AS actual, {_RULE} AS predicted FROM flowers", "g")})
SELECT w.g AS split, w.precision, w.recall, w.f1, a.f1 AS accuracy
FROM r w JOIN r a ON w.g = a.g AND w.row_label = 'weighted' AND a.row_label = 'accuracy'
"""

_MODELS_SQL = " UNION ALL ".join(
    f"SELECT '{o}:' || {_SPLIT_SQL} AS g, species AS actual, {_RULE_SQL.format(s=s, l=l)} AS predicted "
    f"FROM flowers" for o, s, l in STAND_IN_MODELS)

LEADERBOARD_SELECTION_SQL = f"""
WITH r AS ({_report_sql(_MODELS_SQL, "g")}),
s AS (SELECT CAST(split_part(w.g, ':', 1) AS INTEGER) AS model_order, split_part(w.g, ':', 2) AS split,
             w.precision, w.recall, w.f1, a.f1 AS accuracy
      FROM r w JOIN r a ON w.g = a.g AND w.row_label = 'weighted' AND a.row_label = 'accuracy'),
keep AS (SELECT model_order FROM s WHERE split = 'train' AND recall < 0.98),
t AS (SELECT s.* FROM s JOIN keep USING (model_order) WHERE split = 'test'),
l AS (UNPIVOT t ON precision, recall, f1, accuracy INTO NAME metric VALUE value)
SELECT metric, arg_min(model_order, (-value, model_order)) AS model_order, max(value) AS value
FROM l GROUP BY metric
"""

FLOWER_DENSITY_1D_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
  WITH s AS (SELECT count({c}) AS n, stddev_samp({c}) * pow(count({c}), -0.2) AS h,
                    min({c}) AS lo, max({c}) AS hi FROM flowers),
  g AS (SELECT range AS point, s.lo - 3 * s.h + range * ((s.hi + 3 * s.h - (s.lo - 3 * s.h)) / 199.0) AS x
        FROM range(0, 200), s)
  SELECT '{c}' AS column_name, CAST(g.point AS INTEGER) AS point, g.x,
         avg(exp(-pow((g.x - f.{c}) / s.h, 2) / 2)) / (s.h * sqrt(2 * pi())) AS density
  FROM g, s, flowers f WHERE f.{c} IS NOT NULL GROUP BY g.point, g.x, s.h)""" for c in MEASURES)

FLOWER_DENSITY_2D_SQL = """
WITH s0 AS (SELECT count(*) AS n, var_samp(petal_length_cm) AS vx, var_samp(petal_width_cm) AS vy,
                   covar_samp(petal_length_cm, petal_width_cm) AS cxy,
                   min(petal_length_cm) AS x_lo, max(petal_length_cm) AS x_hi,
                   min(petal_width_cm) AS y_lo, max(petal_width_cm) AS y_hi FROM flowers),
s AS (SELECT *, vx * pow(n, -1.0 / 3) AS kxx, vy * pow(n, -1.0 / 3) AS kyy, cxy * pow(n, -1.0 / 3) AS kxy FROM s0),
k AS (SELECT *, kxx * kyy - kxy * kxy AS det, x_lo - 3 * sqrt(kxx) AS gx0, y_lo - 3 * sqrt(kyy) AS gy0 FROM s),
q AS (SELECT *, (x_hi + 3 * sqrt(kxx) - gx0) / 49.0 AS sx, (y_hi + 3 * sqrt(kyy) - gy0) / 49.0 AS sy FROM k),
g AS (SELECT CAST(a.range AS INTEGER) AS i, CAST(b.range AS INTEGER) AS j, q.gx0 + a.range * q.sx AS x,
             q.gy0 + b.range * q.sy AS y FROM range(0, 50) a, range(0, 50) b, q)
SELECT g.i, g.j, g.x, g.y,
       avg(exp(-(q.kyy * (g.x - f.petal_length_cm) ^ 2
                 - 2 * q.kxy * (g.x - f.petal_length_cm) * (g.y - f.petal_width_cm)
                 + q.kxx * (g.y - f.petal_width_cm) ^ 2) / q.det / 2)) / (2 * pi() * sqrt(q.det)) AS density
FROM g, q, flowers f GROUP BY g.i, g.j, g.x, g.y, q.det
"""


def _bin_sql(c: str) -> str:
    return (f"CASE WHEN r.{c}_hi = r.{c}_lo THEN 1 ELSE least(CAST(floor((f.{c} - r.{c}_lo) * 10 / "
            f"(r.{c}_hi - r.{c}_lo)) AS INTEGER) + 1, 10) END")


FLOWER_PAIR_GRID_SQL = f"""
WITH r AS (SELECT {", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in MEASURES)} FROM flowers),
b AS (SELECT f.species, {", ".join(f"{_bin_sql(c)} AS {c}" for c in MEASURES)} FROM flowers f, r),
p AS ({" UNION ALL ".join(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {a} AS bin_a, {b} AS bin_b, species FROM b"
                          for a in MEASURES for b in MEASURES if a != b)})
SELECT col_a, col_b, bin_a, bin_b, species, count(*) AS flowers FROM p GROUP BY ALL
"""

_NB_PARTS = " + ".join(
    f"- 0.5 * ln(2 * pi() * v{i}) - ({c} - m{i}) ^ 2 / (2 * v{i})" for i, c in enumerate(MEASURES))
FLOWER_GAUSSIAN_NB_SQL = f"""
WITH e AS (SELECT 1e-9 * greatest({", ".join(f"var_pop({c})" for c in MEASURES)}) AS eps FROM flowers),
s AS (SELECT species AS cls, ln(count(*)::DOUBLE / (SELECT count(*) FROM flowers)) AS lp,
             {", ".join(f"avg({c}) AS m{i}, var_pop({c}) + any_value(e.eps) AS v{i}" for i, c in enumerate(MEASURES))}
      FROM flowers, e GROUP BY species),
sc AS (SELECT f.flower_id, s.cls, s.lp {_NB_PARTS.replace("- 0.5", "- 0.5")} AS score FROM flowers f, s)
SELECT flower_id, cls AS predicted FROM (
  SELECT *, row_number() OVER (PARTITION BY flower_id ORDER BY score DESC, cls) AS rk FROM sc) WHERE rk = 1
"""

FLOWER_KFOLD_STRATIFIED_SQL = f"""
WITH r AS (SELECT f.flower_id, f.species, CAST(rep.range AS INTEGER) AS "repeat" FROM flowers f, range(1, 5) rep),
h AS (SELECT *, {hash_sql(SEED, "\"repeat\" || ':' || flower_id")} AS h FROM r)
SELECT flower_id, "repeat",
       CAST((row_number() OVER (PARTITION BY "repeat", species ORDER BY h, flower_id) - 1) % 3 AS INTEGER) AS fold
FROM h
"""

FLOWER_SPLIT_STRATIFIED_SQL = f"""
WITH c AS (SELECT species, count(*) AS n FROM flowers GROUP BY species),
t AS (SELECT floor(0.1 * sum(n) + 0.5) AS total, sum(n) AS n_all FROM c),
q0 AS (SELECT c.species, t.total * c.n / t.n_all AS exact, floor(t.total * c.n / t.n_all) AS base FROM c, t),
q1 AS (SELECT *, row_number() OVER (ORDER BY exact - base DESC, species) AS rr FROM q0),
q AS (SELECT q1.species, base + CASE WHEN rr <= (SELECT total FROM t) - (SELECT sum(base) FROM q0) THEN 1 ELSE 0 END
        AS quota FROM q1),
h AS (SELECT flower_id, species, {hash_sql(SEED, "flower_id")} AS h FROM flowers),
k AS (SELECT h.*, row_number() OVER (PARTITION BY species ORDER BY h, flower_id) AS rk FROM h)
SELECT k.flower_id, CASE WHEN k.rk <= q.quota THEN 'test' ELSE 'train' END AS split
FROM k JOIN q USING (species)
"""

# Jobs of this module, in the order a reader meets them.
JOBS = ["flower_species_share", "flower_rule_accuracy", "flower_rule_confusion", "flower_rule_report",
        "flower_scorecard", "leaderboard_selection", "flower_density_1d", "flower_density_2d",
        "flower_pair_grid", "flower_gaussian_nb", "flower_split_stratified", "flower_kfold_stratified",
        "flower_decision_tree", "flower_random_forest", "flower_svm_linear", "flower_svm_kernel",
        "flower_mlp", "flower_tune_grid", "flower_tune_random"]
