"""Classification and regression metrics as aggregates over (label, prediction).

Everything reduces the scored rows to confusion counts per (group, actual,
predicted) first - a tiny table - and derives the metrics from it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.common import persist_table


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction",
             group_cols: Sequence[str] = ()) -> DataFrame:
    """rows, correct and accuracy (correct / rows) per group."""
    correct = (F.col(label) == F.col(prediction)).cast("int")
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"),
                                       F.coalesce(F.sum(correct), F.lit(0)).alias("correct")) \
        .withColumn("accuracy", F.col("correct") / F.col("rows"))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """(groups..., actual, predicted, n) over every class pair seen in the group, zeros included.

    The class grid is built per group by exploding the collected class set
    (bounded by the number of classes), not by joining rows.
    """
    counts = df.groupBy(*group_cols, F.col(label).alias("actual"),
                        F.col(prediction).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    classes = counts.groupBy(*group_cols).agg(
        F.array_union(F.collect_set("actual"), F.collect_set("predicted")).alias("classes"))
    grid = classes.select(*group_cols, F.explode("classes").alias("actual"), "classes") \
        .select(*group_cols, "actual", F.explode("classes").alias("predicted"))
    return grid.join(counts, on=[*group_cols, "actual", "predicted"], how="left") \
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


def per_class_report(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """precision, recall, f1 and support per class; 0/0 counts as 0."""
    g = list(group_cols)
    tp = confusion.where(F.col("actual") == F.col("predicted")) \
        .select(*g, F.col("actual").alias("cls"), F.col("n").alias("tp"))
    actual = confusion.groupBy(*g, F.col("actual").alias("cls")).agg(F.sum("n").alias("support"))
    predicted = confusion.groupBy(*g, F.col("predicted").alias("cls")).agg(F.sum("n").alias("pred"))
    j = actual.join(predicted, on=[*g, "cls"], how="full").join(tp, on=[*g, "cls"], how="left") \
        .fillna(0, subset=["support", "pred", "tp"])
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pred")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    out = j.select(*g, "cls", precision.alias("precision"), recall.alias("recall"),
                   F.col("support").cast("bigint").alias("support"), "tp")
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.withColumn("f1", f1)


def classification_report(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per-class rows plus accuracy, macro and weighted rows.

    Columns: groups..., row_label, precision, recall, f1, support.
    """
    g = list(group_cols)
    per = per_class_report(confusion, g)
    totals = per.groupBy(*g).agg(
        F.sum("support").alias("total"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f"),
        F.sum(F.col("precision") * F.col("support")).alias("w_p"),
        F.sum(F.col("recall") * F.col("support")).alias("w_r"),
        F.sum(F.col("f1") * F.col("support")).alias("w_f"))
    acc = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("total")), F.lit(0.0))

    def wavg(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c), F.col("total")), F.lit(0.0))

    summary = totals.select(*g, F.inline(F.array(
        F.struct(F.lit("accuracy").alias("row_label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("total").alias("support")),
        F.struct(F.lit("macro").alias("row_label"), F.col("m_p").alias("precision"),
                 F.col("m_r").alias("recall"), F.col("m_f").alias("f1"),
                 F.col("total").alias("support")),
        F.struct(F.lit("weighted").alias("row_label"), wavg("w_p").alias("precision"),
                 wavg("w_r").alias("recall"), wavg("w_f").alias("f1"),
                 F.col("total").alias("support")))))
    classes = per.select(*g, F.col("cls").cast("string").alias("row_label"), "precision", "recall",
                         "f1", "support")
    return classes.unionByName(summary.select(*g, "row_label", "precision", "recall", "f1",
                                              F.col("support").cast("bigint").alias("support")))


def weighted_scores(df: DataFrame, label: str = "label", prediction: str = "prediction",
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Weighted precision, recall, f1 and accuracy per group (one row per group)."""
    report = classification_report(confusion_counts(df, label, prediction, group_cols), group_cols)
    w = report.where(F.col("row_label") == "weighted").select(*group_cols, "precision", "recall", "f1")
    a = report.where(F.col("row_label") == "accuracy").select(*group_cols, F.col("f1").alias("accuracy"))
    if group_cols:
        return w.join(a, on=list(group_cols), how="inner")
    acc = a.first()
    return w.withColumn("accuracy", F.lit(acc.accuracy if acc else None).cast("double"))


def hard_roc_auc(df: DataFrame, label: str = "label", prediction: str = "prediction",
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """AUC of 0/1 predictions: (TPR + TNR) / 2; NULL when a class is absent."""
    y, p = F.col(label), F.col(prediction)
    agg = df.groupBy(*group_cols).agg(
        F.sum(((y == 1) & (p == 1)).cast("int")).alias("tp"),
        F.sum((y == 1).cast("int")).alias("pos"),
        F.sum(((y == 0) & (p == 0)).cast("int")).alias("tn"),
        F.sum((y == 0).cast("int")).alias("neg"))
    tpr = F.try_divide(F.col("tp").cast("double"), F.col("pos"))
    tnr = F.try_divide(F.col("tn").cast("double"), F.col("neg"))
    return agg.select(*group_cols, ((tpr + tnr) / 2).alias("roc_auc"), tpr.alias("tpr"), tnr.alias("tnr"))


def roc_auc(df: DataFrame, scores: Sequence[str], label: str = "label") -> DataFrame:
    """Area under the ROC curve of each numeric column of ``scores``: column_name, positives, negatives, roc_auc.

    The area is the share of (positive, negative) pairs in which the positive
    row has the larger score; equal scores count half, so all rows of a tie
    share one rank.  Rows without a score or with another label than 0 or 1 are
    left out of that column; the area is NULL when a class is absent.

    Rows are counted per value first.  Values are then sorted in ranges over all
    tasks, and only the counts per range are added up across them.
    """
    values = df.where(F.col(label).isin(0, 1)).select(F.col(label).alias("_y"), *[F.col(c).cast("double") for c in scores]) \
        .unpivot(["_y"], list(scores), "column_name", "value").where("value is not null")
    counts = values.groupBy("column_name", "value").agg(F.sum((F.col("_y") == 1).cast("bigint")).alias("pos"),
                                                        F.sum((F.col("_y") == 0).cast("bigint")).alias("neg"))
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_counts = counts.repartitionByRange(ranges, "column_name", "value").withColumn("range", F.spark_partition_id())
    sorted_counts = persist_table(sorted_counts, "score-counts")[0]
    part = Window.partitionBy("column_name").orderBy("range")
    below = sorted_counts.groupBy("column_name", "range").agg(F.sum("neg").alias("_n")).select(
        "column_name", "range", (F.sum("_n").over(part) - F.col("_n")).alias("_below"))
    within = Window.partitionBy("column_name", "range").orderBy("value")
    lower = F.col("_below") + F.sum("neg").over(within) - F.col("neg") / 2  # negatives below, half of those equal
    area = sorted_counts.join(below, ["column_name", "range"]).withColumn("_won", F.col("pos") * lower) \
        .groupBy("column_name").agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("_won").alias("_won"))
    names = df.sparkSession.createDataFrame([(c,) for c in scores], "column_name string")
    found = names.join(area, "column_name", "left").fillna(0, ["positives", "negatives"])
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return found.select("column_name", "positives", "negatives", F.try_divide(F.col("_won"), pairs).alias("roc_auc"))


def r2_score(df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """records and 1 - SSres / SStot per group; NULL when SStot is 0."""
    y, p = F.col(label), F.col(prediction)
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((y - p) * (y - p)).alias("ss_res"),
        (F.var_pop(y) * F.count(y)).alias("ss_tot"))
    return agg.select(*group_cols, "records",
                      (F.lit(1.0) - F.try_divide(F.col("ss_res"), F.col("ss_tot"))).alias("r2"))


def cross_entropy_from_logits(logits: Column, label: Column, floor: float = 1e-15) -> Column:
    """-ln(max(softmax(logits)[label], floor)) with a stable log-sum-exp."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))
    log_p = F.element_at(logits, (label + 1).cast("int")) - lse
    return -F.greatest(log_p, F.lit(math.log(floor)))
