"""Model fitting and scoring on Spark: MLlib estimators configured to the
intended objective, plus closed-form fits (least squares, Gaussian naive
Bayes) whose sufficient statistics are one distributed aggregate.

Only model-sized values (coefficients, per-class means) reach the driver;
applying a closed-form model is a projection built from literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       OneVsRest, RandomForestClassifier)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Histogram memory per task for tree learners (MLlib's default).  A larger
# budget splits more nodes per pass over the data, which helps deep trees on
# large data, but every task then allocates larger buffers; on small trees
# in model searches it was slower.  The trees are the same either way.
TREE_MEMORY_MB = 256


def right_size(df: DataFrame, rows: int, key: str | list[str], rows_per_partition: int = 100_000,
               spread: bool = False, most_spread: int = 64) -> DataFrame:
    """Lay out a training frame by its key, the same way on every cluster.

    Tree learners draw their samples partition by partition, so a model
    depends on which rows share a partition and on their order.  Rows are
    placed by a hash of ``key`` and sorted by it; the number of partitions
    follows from ``rows`` alone, never from the cores at hand.

    Iterative learners launch one job per iteration or level, so tiny tasks
    waste time: by default each task gets ``rows_per_partition`` rows.  A
    single large fit passes ``spread=True`` to use up to ``most_spread``
    tasks of 5,000 rows before that.
    """
    want = -(-rows // rows_per_partition)
    if spread:
        want = max(want, min(most_spread, rows // 5_000))
    keys = [key] if isinstance(key, str) else key
    return df.repartition(max(1, want), *keys).sortWithinPartitions(*keys)


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Feature vector from numeric columns; the label and keys stay on the row."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def logistic_regression(C: float, rows: int, penalty: str = "l2", max_iter: int = 100,
                        family: str = "auto", tol: float = 1e-4) -> LogisticRegression:
    """Logistic regression minimising C * sum(loss) + penalty, as an MLlib estimator.

    MLlib minimises mean(loss) + regParam * penalty, so regParam = 1 / (C n);
    features are used as given (no internal standardisation).  The stopping
    rule (100 iterations, tolerance 1e-4) is the common default for this
    model; every iteration is one pass over the data.
    """
    return LogisticRegression(regParam=1.0 / (C * max(rows, 1)),
                              elasticNetParam=1.0 if penalty == "l1" else 0.0,
                              standardization=False, maxIter=max_iter, family=family, tol=tol)


def decision_tree(max_depth: int = 5, min_leaf: int = 1, seed: int = 42) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=max_depth, minInstancesPerNode=min_leaf,
                                  impurity="gini", seed=seed, maxMemoryInMB=TREE_MEMORY_MB)


def random_forest(trees: int = 100, max_depth: int = 10, seed: int = 42,
                  min_leaf: int = 1) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=seed,
                                  featureSubsetStrategy="sqrt", minInstancesPerNode=min_leaf,
                                  impurity="gini", cacheNodeIds=True, maxMemoryInMB=TREE_MEMORY_MB)


def boosted_trees(rounds: int = 100, max_depth: int = 6, step: float = 0.3,
                  seed: int = 42) -> GBTClassifier:
    """Gradient-boosted trees.

    Each round grows a single shallow tree.  Finding a row's node in it takes
    less time than keeping the nodes of all rows from level to level.
    """
    return GBTClassifier(maxIter=rounds, maxDepth=max_depth, stepSize=step, seed=seed,
                         maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=False)


def linear_svm(C: float, rows: int, max_iter: int = 30, parallelism: int = 4,
               tol: float = 1e-3) -> OneVsRest:
    """Multiclass linear SVM (one-vs-rest hinge loss), regParam = 1 / (C n).

    The per-class binary fits run concurrently; tolerance 1e-3 is the usual
    SVM stopping rule.
    """
    return OneVsRest(classifier=LinearSVC(regParam=1.0 / (C * max(rows, 1)), maxIter=max_iter,
                                          standardization=False, tol=tol), parallelism=parallelism)


def mlp(layers: Sequence[int], max_iter: int = 100, seed: int = 42, block: int = 128,
        step: float = 0.03, solver: str = "l-bfgs", tol: float = 1e-4) -> MultilayerPerceptronClassifier:
    """Perceptron with sigmoid hidden layers and a softmax output; tolerance 1e-4 on the loss."""
    return MultilayerPerceptronClassifier(layers=list(layers), maxIter=max_iter, seed=seed,
                                          blockSize=block, stepSize=step, solver=solver, tol=tol)


def ols(fit_intercept: bool = True) -> LinearRegression:
    """Unpenalised least squares through MLlib's normal-equation solver."""
    return LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=fit_intercept, standardization=False)


def positive_probability(df: DataFrame, col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


# ---------------------------------------------------------------- Gaussian naive Bayes

class GaussianNB:
    """Gaussian naive Bayes with variance smoothing.

    ``fit`` runs one grouped aggregate (count, mean, population variance per
    class and feature) and one global variance aggregate; every variance is
    increased by ``var_smoothing`` times the largest feature variance.
    """

    def __init__(self, features: Sequence[str], label: str, var_smoothing: float = 1e-9):
        self.features = list(features)
        self.label = label
        self.var_smoothing = var_smoothing
        self.classes: list = []
        self.log_prior: dict = {}
        self.means: dict = {}
        self.vars: dict = {}

    def fit(self, df: DataFrame) -> "GaussianNB":
        glob = df.agg(*[F.var_pop(F.col(f).cast("double")).alias(f) for f in self.features]).first()
        eps = self.var_smoothing * max([v for v in glob if v is not None] or [0.0])
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, f in enumerate(self.features):
            x = F.col(f).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
        rows = df.groupBy(self.label).agg(*aggs).collect()
        total = sum(r["_n"] for r in rows)
        self.classes = sorted(r[self.label] for r in rows)
        for r in rows:
            c = r[self.label]
            self.log_prior[c] = math.log(r["_n"] / total)
            self.means[c] = [r[f"m{i}"] for i in range(len(self.features))]
            self.vars[c] = [r[f"v{i}"] + eps for i in range(len(self.features))]
        return self

    def log_likelihood(self, c) -> Column:
        total = F.lit(self.log_prior[c])
        for i, f in enumerate(self.features):
            m, v = self.means[c][i], self.vars[c][i]
            d = F.col(f).cast("double") - F.lit(m)
            total = total - F.lit(0.5 * math.log(2 * math.pi * v)) - d * d / F.lit(2 * v)
        return total

    def predict(self, out: str = "predicted") -> Column:
        """Class with the largest joint log-likelihood; ties go to the first class in order."""
        scored = [F.struct(self.log_likelihood(c).alias("s"), F.lit(-i).alias("o"), F.lit(c).alias("c"))
                  for i, c in enumerate(self.classes)]
        return F.greatest(*scored)["c"].alias(out) if len(scored) > 1 else scored[0]["c"].alias(out)

    def stage(self, out: str = "prediction") -> SQLTransformer:
        """The fitted model for numeric classes as a pipeline stage, which can be saved."""
        scored = []
        for i, c in enumerate(self.classes):
            score = f"{self.log_prior[c]!r}D"
            for f, m, v in zip(self.features, self.means[c], self.vars[c]):
                score += (f" - {0.5 * math.log(2 * math.pi * v)!r}D"
                          f" - ({f} - {m!r}D) * ({f} - {m!r}D) / {2 * v!r}D")
            scored.append(f"named_struct('s', {score}, 'o', {-i}, 'c', {float(c)!r}D)")
        best = f"greatest({', '.join(scored)})" if len(scored) > 1 else scored[0]
        return SQLTransformer(statement=f"SELECT *, ({best}).c AS {out} FROM __THIS__")


# ---------------------------------------------------------------- kernel feature maps

def fourier_weights(features: int, dims: int, gamma: float, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Frequencies and phases of random Fourier features, the same for the same seed."""
    rng = np.random.default_rng(seed)
    return rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dims, features)), rng.uniform(0.0, 2.0 * math.pi, size=dims)


def rbf_feature_sql(cols: Sequence[str], dims: int, gamma: float, seed: int = 42) -> list[str]:
    """Random Fourier features approximating the RBF kernel exp(-gamma |x - y|^2).

    z_k(x) = sqrt(2 / D) cos(w_k . x + b_k), w_k ~ N(0, 2 gamma I), b_k ~ U(0, 2 pi)
    (Rahimi and Recht, 2007).  The weights are model parameters drawn once on
    the driver; each feature is a plain SQL arithmetic expression, so the map
    runs inside generated code and can be saved with a pipeline.
    """
    w, b = fourier_weights(len(cols), dims, gamma, seed)
    scale = math.sqrt(2.0 / dims)
    out = []
    for k in range(dims):
        lin = " + ".join(f"({float(w[k, j])!r} * CAST({c} AS DOUBLE))" for j, c in enumerate(cols))
        out.append(f"{scale!r} * cos({float(b[k])!r} + {lin}) AS rff_{k}")
    return out


def scale_gamma(df: DataFrame, cols: Sequence[str]) -> float:
    """gamma = 1 / (d * variance of all feature values), the usual 'scale' default."""
    long = df.select(F.explode(F.array(*[F.col(c).cast("double") for c in cols])).alias("v"))
    var = long.agg(F.var_pop("v")).first()[0] or 1.0
    return 1.0 / (len(cols) * var)
