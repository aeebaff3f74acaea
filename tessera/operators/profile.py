"""Descriptive statistics and distribution summaries as Spark aggregates.

Every operator reads its input once or twice, aggregates with map-side
partial aggregation and returns a small long table (one row per column, per
column pair or per bin).  Frequency-based statistics (modes, top values,
densities) first group by (column, value), which collapses repeated
measurements before anything is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.binning import equal_width_bin

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def scalar_row(one_row: DataFrame) -> tuple:
    """Collect a one-row aggregate (fitted statistics) as a tuple."""
    row = one_row.first()
    return tuple(row) if row is not None else tuple()


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str],
         var_name: str = "column_name", value_name: str = "value",
         value_type: str | None = "double") -> DataFrame:
    """Wide to long, keeping id columns (pandas ``melt``)."""
    cols = [F.col(c).cast(value_type).alias(c) if value_type else F.col(c) for c in values]
    return df.select(*ids, *cols).unpivot(list(ids), list(values), var_name, value_name)


def _rows_per_column(aggregated: DataFrame, cols: Sequence[str],
                     fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Turn a one-row wide aggregate ``{col}__{stat}`` into one row per column."""
    structs = []
    for c in cols:
        structs.append(F.struct(F.lit(c).alias("column_name"),
                                *[F.col(f"`{c}__{s}`").alias(s) for s, _ in fields]))
    return aggregated.select(F.inline(F.array(*structs)))


def column_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, frequency) over the non-null values of ``cols``."""
    long = melt(df, [], cols).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))


def smallest_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, mode): the smallest of the most frequent values per column."""
    freq = column_frequencies(df, cols)
    return freq.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("frequency")).alias("f"), F.col("value").alias("v")))
        .alias("mode"))


def all_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, frequency) for every value tied at the top frequency."""
    freq = column_frequencies(df, cols)
    top = freq.groupBy("column_name").agg(F.max("frequency").alias("frequency"))
    return freq.join(F.broadcast(top), on=["column_name", "frequency"], how="inner") \
        .select("column_name", "value", "frequency")


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    buckets: int = 64) -> dict[str, list[float] | None]:
    """Exact quantiles with linear interpolation, None for a column without values.

    Rows are counted per value.  A sketch cuts each column into ranges of
    about equal size, whose row counts tell which range holds each wanted
    rank; only those ranges are sorted, each in a task of its own.
    """
    number = {c: F.col(c).cast("double").alias(c) for c in cols}
    steps = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(*[F.percentile_approx(x, steps, 1000).alias(c) for c, x in number.items()]).first()
    cut_map = F.create_map(*[x for c in cols for x in (
        F.lit(c), F.array(*[F.lit(v) for v in sorted(set(cuts[c] or []))]).cast("array<double>"))])
    counts = melt(df.select(*number.values()), [], cols).where(F.col("value").isNotNull()).groupBy(
        "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("bucket", F.size(F.filter(
        cut_map[F.col("column_name")], lambda cut: cut < F.col("value"))))
    sizes = {(r.column_name, r.bucket): r.n for r in counts.groupBy("column_name", "bucket").agg(
        F.sum("n").alias("n")).collect()}

    totals = {c: sum(n for (name, _), n in sizes.items() if name == c) for c in cols}
    wanted = []
    for c in cols:
        ranks = {r for p in probs if totals[c] for r in (math.floor(p * (totals[c] - 1)), math.ceil(p * (totals[c] - 1)))}
        before = 0
        for b in range(buckets):
            size = sizes.get((c, b), 0)
            wanted += [(c, b, r, r - before) for r in ranks if before <= r < before + size]
            before += size
    found: dict[tuple[str, int], float] = {}
    if wanted:
        places = df.sparkSession.createDataFrame(wanted, "column_name string, bucket int, rank long, place long")
        inside = counts.join(F.broadcast(places.select("column_name", "bucket").distinct()), ["column_name", "bucket"])
        upto = F.sum("n").over(Window.partitionBy("column_name", "bucket").orderBy("value"))
        hits = inside.withColumn("upto", upto).join(F.broadcast(places), ["column_name", "bucket"]).where(
            (F.col("place") < F.col("upto")) & (F.col("place") >= F.col("upto") - F.col("n")))
        found = {(r.column_name, r["rank"]): r.value for r in hits.collect()}

    def at(c: str, p: float) -> float:
        place = p * (totals[c] - 1)
        low, high = found[c, math.floor(place)], found[c, math.ceil(place)]
        return low if low == high else low + (place - math.floor(place)) * (high - low)

    return {c: [at(c, p) for p in probs] if totals[c] else None for c in cols}


def numeric_summary(df: DataFrame, cols: Sequence[str],
                    quantiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """One row per column: count, missing, min, max, mean, stddev and exact quantiles.

    Moments come from one wide aggregate, quantiles from ``exact_quantiles``.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            (F.count(F.lit(1)) - F.count(x)).alias(f"{c}__missing"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
        ]
    fields = [("count", "bigint"), ("missing", "bigint"), ("min", "double"), ("max", "double"),
              ("mean", "double"), ("stddev", "double"), ("q", "array<double>")]
    exact = exact_quantiles(df, cols, quantiles)
    wide = df.agg(*aggs).withColumns({f"{c}__q": F.lit(exact[c]).cast("array<double>") for c in cols})
    return _rows_per_column(wide, cols, fields)


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, missing, min, max, mean, median, mode, stddev (n-1), q1, q3 per column."""
    summary = numeric_summary(df, cols)
    modes = smallest_modes(df, cols)
    out = summary.join(F.broadcast(modes), on="column_name", how="left")
    return out.select(
        "column_name", "count", "missing", "min", "max", "mean",
        F.col("q")[1].alias("median"), "mode",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        F.col("q")[0].alias("q1"), F.col("q")[2].alias("q3"))


def describe_long(described: DataFrame,
                  statistics: Sequence[str] = ("count", "missing", "min", "max", "mean",
                                               "median", "mode", "stddev", "q1", "q3")) -> DataFrame:
    """(column_name, statistic, value) view of ``describe_numeric``."""
    cast = described.select("column_name", *[F.col(s).cast("double").alias(s) for s in statistics])
    return cast.unpivot(["column_name"], list(statistics), "statistic", "value")


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, unique, top (smallest on a tie), freq for each text column."""
    long = df.select(*cols).unpivot([], list(cols), "column_name", "value") \
        .where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = freq.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("f"), F.col("value").alias("v"))).alias("top"),
        F.max("n").alias("freq"))
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(stats, on="column_name", how="left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
                    "top", F.col("freq").cast("bigint").alias("freq")))


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-null value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias(count_name))


def class_share(df: DataFrame, col: str) -> DataFrame:
    """Rows and percentage share per value, against the table's row count."""
    total = df.count()
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(col, "rows",
                         (F.lit(100.0) * F.col("rows") / F.lit(float(total))).alias("share"))


def count_by_class(df: DataFrame, cols: Sequence[str], class_col: str,
                   count_name: str = "count") -> DataFrame:
    """(column_name, value as text, class, count) for many columns at once; NULL is a value."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols], class_col) \
        .unpivot([class_col], list(cols), "column_name", "value")
    return long.groupBy("column_name", "value", class_col).agg(F.count(F.lit(1)).alias(count_name))


def crosstab_filled(df: DataFrame, row_col: str, col_col: str, count_name: str = "count") -> DataFrame:
    """Zero-filled contingency table in long form over all seen values (NULL included).

    The value grid is built from the two distinct-value lists with explode,
    not a join, so no product of the input is formed.
    """
    counts = df.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias(count_name))
    grid = counts.agg(F.collect_set(F.struct(F.col(row_col).alias("v"))).alias("rs"),
                      F.collect_set(F.struct(F.col(col_col).alias("v"))).alias("cs")) \
        .select(F.explode("rs").alias("r"), "cs") \
        .select(F.col("r.v").alias("_gr"), F.explode("cs").alias("c")) \
        .select("_gr", F.col("c.v").alias("_gc")).alias("g")
    found = counts.select(F.col(row_col).alias("_fr"), F.col(col_col).alias("_fc"),
                          F.col(count_name).alias("_n")).alias("f")
    cond = F.col("g._gr").eqNullSafe(F.col("f._fr")) & F.col("g._gc").eqNullSafe(F.col("f._fc"))
    return (grid.join(found, cond, "left")
            .select(F.col("_gr").alias(row_col), F.col("_gc").alias(col_col),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(count_name)))


def _pair_comoments(cols: Sequence[str]):
    """A ``mapInPandas`` function: pairwise-complete co-moments of one partition.

    For every pair (a, b) of columns and the rows where both are present it
    keeps the row count, the two means and the centred sums of squares and
    cross products.  Each Arrow batch is reduced with four matrix products
    (values shifted by the batch's first present value, so a constant column
    gives exact zeros) and batches are merged exactly (Chan et al.), so a
    task emits one row per pair however many rows it read.
    """
    p = len(cols)
    iu, ju = np.triu_indices(p)

    def batch_stats(pdf: pd.DataFrame):
        x = pdf[list(cols)].to_numpy(dtype="float64", na_value=np.nan)
        m = ~np.isnan(x)
        first = np.where(m.any(axis=0), x[np.argmax(m, axis=0), np.arange(p)], 0.0)
        z = np.where(m, x - first, 0.0)
        mf = m.astype("float64")
        n = mf.T @ mf
        sx = z.T @ mf
        sxx = (z * z).T @ mf
        sxy = z.T @ z
        with np.errstate(invalid="ignore", divide="ignore"):
            mean = np.where(n > 0, sx / n, 0.0)
        saa = np.where(n > 0, sxx - mean * sx, 0.0)
        sab = np.where(n > 0, sxy - mean * sx.T, 0.0)
        return n, mean + first[:, None], saa, sab

    def merge(a, b):
        n1, m1, s1, c1 = a
        n2, m2, s2, c2 = b
        n = n1 + n2
        with np.errstate(invalid="ignore", divide="ignore"):
            w = np.where(n > 0, n1 * n2 / n, 0.0)
            d = m2 - m1
            mean = np.where(n > 0, m1 + d * np.where(n > 0, n2 / n, 0.0), 0.0)
        return n, mean, s1 + s2 + d * d * w, c1 + c2 + d * d.T * w

    def run(batches):
        acc = None
        for pdf in batches:
            if len(pdf):
                st = batch_stats(pdf)
                acc = st if acc is None else merge(acc, st)
        if acc is None:
            return
        n, mean, saa, sab = acc
        keep = n[iu, ju] > 0
        i, j = iu[keep], ju[keep]
        yield pd.DataFrame({
            "i": i.astype("int32"), "j": j.astype("int32"), "n": n[i, j],
            "mean_a": mean[i, j], "mean_b": mean[j, i],
            "saa": saa[i, j], "sbb": saa[j, i], "sab": sab[i, j]})

    return run


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows.

    Each task reduces its rows to one co-moment row per column pair (see
    ``_pair_comoments``); the partition rows are then merged exactly: the
    pooled mean per pair first, then within-partition sums plus the
    between-partition term n (mean - pooled mean) products.  Only p * (p+1) / 2
    rows per task are shuffled.  A constant column, or a pair with no
    complete row, gives NULL.
    """
    cols = list(cols)
    parts = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(
        _pair_comoments(cols), "i int, j int, n double, mean_a double, mean_b double, saa double, "
                               "sbb double, sab double")
    pooled = parts.groupBy("i", "j").agg(
        (F.sum(F.col("n") * F.col("mean_a")) / F.sum("n")).alias("pooled_a"),
        (F.sum(F.col("n") * F.col("mean_b")) / F.sum("n")).alias("pooled_b"))
    da, db = F.col("mean_a") - F.col("pooled_a"), F.col("mean_b") - F.col("pooled_b")
    # ``pooled`` holds at most one row per column pair, a size fixed by the schema.
    stats = parts.join(F.broadcast(pooled), ["i", "j"]).groupBy("i", "j").agg(
        F.sum(F.col("saa") + F.col("n") * da * da).alias("saa"),
        F.sum(F.col("sbb") + F.col("n") * db * db).alias("sbb"),
        F.sum(F.col("sab") + F.col("n") * da * db).alias("sab"))
    r = F.try_divide(F.col("sab"), F.sqrt(F.col("saa") * F.col("sbb")))
    r = F.when(F.col("i") == F.col("j"), F.when(F.col("saa") > 0, F.lit(1.0))) \
        .when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    # Pairs with no complete row have no group; the full grid keeps them with a NULL r.
    pairs = [(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    grid = df.sparkSession.createDataFrame(pairs, "i int, j int, col_a string, col_b string")
    found = grid.join(F.broadcast(stats.select("i", "j", r.alias("r"))), ["i", "j"], "left")
    both = F.array(F.struct("col_a", "col_b", "r"),
                   F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r"))
    one = F.array(F.struct("col_a", "col_b", "r"))
    return found.select(F.inline(F.when(F.col("i") == F.col("j"), one).otherwise(both)))


def histogram(df: DataFrame, col: str, k: int = 20, count_name: str = "count") -> DataFrame:
    """k equal-width bins over [min, max] of the non-null values, empty bins included."""
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    lo, hi = scalar_row(vals.agg(F.min("x"), F.max("x")))
    spark = df.sparkSession
    schema = f"bin int, lower double, upper double, {count_name} bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    binned = vals.select(equal_width_bin(F.col("x"), F.lit(lo), F.lit(hi), k).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    bins = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    width = (F.lit(hi) - F.lit(lo)) / F.lit(float(k))
    return (bins.join(counts, on="bin", how="left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * width).alias("lower"),
                    (F.lit(lo) + F.col("bin") * width).alias("upper"),
                    F.coalesce(count_name, F.lit(0)).cast("bigint").alias(count_name)))


#: Standard deviations beyond which a Gaussian kernel is below double precision.
KERNEL_REACH = 9.0


def _near(value: Column, start: Column, step: Column, sd: Column, points: int) -> Column:
    """Indexes of the grid points that the kernel around ``value`` reaches."""
    low = F.ceil(F.try_divide(value - KERNEL_REACH * sd - start, step))
    high = F.floor(F.try_divide(value + KERNEL_REACH * sd - start, step))
    return F.when(low <= high, F.sequence(F.greatest(low, F.lit(0)), F.least(high, F.lit(points - 1))))


def density_1d(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density per column on an evenly spaced grid.

    Bandwidth h = sample stddev * n^(-1/5); grid from min - 3h to max + 3h.
    Values are first reduced to (value, count), then each distinct value
    emits its weighted contribution to the grid points within the kernel's
    reach, found by index arithmetic, and the grid sums are aggregated.  The
    density of a column without spread is null.
    """
    freq = column_frequencies(df, cols)
    stats = melt(df, [], cols).where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))) \
        .withColumn("g0", F.col("lo") - 3 * F.col("h")) \
        .withColumn("step", ((F.col("hi") + 3 * F.col("h")) - F.col("g0")) / F.lit(float(points - 1)))
    joined = freq.join(F.broadcast(stats), on="column_name", how="inner").select(
        "column_name", "value", "frequency", "h", "g0", "step",
        F.explode(_near(F.col("value"), F.col("g0"), F.col("step"), F.col("h"), points)).alias("point"))
    away = (F.col("g0") + F.col("point") * F.col("step") - F.col("value")) / F.col("h")
    sums = joined.select("column_name", "point", (F.col("frequency") * F.exp(-F.pow(away, 2) / 2)).alias("w")) \
        .groupBy("column_name", "point").agg(F.sum("w").alias("w"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(points - 1).cast("bigint"))).alias("point"))
    return grid.join(sums, on=["column_name", "point"], how="left").select(
        "column_name", F.col("point").cast("int").alias("point"),
        (F.col("g0") + F.col("point") * F.col("step")).alias("x"),
        F.try_divide(F.coalesce("w", F.lit(0.0)), F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))).alias("density"))


def density_2d(df: DataFrame, xcol: str, ycol: str, grid: int = 50) -> DataFrame:
    """Bivariate Gaussian kernel density on a grid x grid lattice.

    Kernel covariance = sample covariance * n^(-1/3); the lattice spans
    min - 3 sd to max + 3 sd of each axis.  (x, y) pairs are reduced to
    counts first; each distinct pair emits its contribution to the cells
    within the kernel's reach, and the cell sums are aggregated.  Without
    spread on an axis, or with both on one line, there is no density and no
    row.
    """
    pts = df.select(F.col(xcol).cast("double").alias("x"), F.col(ycol).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    n, vx, vy, cxy, x_lo, x_hi, y_lo, y_hi = scalar_row(pts.agg(
        F.count(F.lit(1)), F.var_samp("x"), F.var_samp("y"), F.covar_samp("x", "y"),
        F.min("x"), F.max("x"), F.min("y"), F.max("y")))
    schema = "i int, j int, x double, y double, density double"
    if not n or x_lo == x_hi or y_lo == y_hi or vx * vy - cxy * cxy <= 1e-12 * vx * vy:
        return df.sparkSession.createDataFrame([], schema)
    f = n ** (-1.0 / 3.0)
    kxx, kyy, kxy = vx * f, vy * f, cxy * f
    det = kxx * kyy - kxy * kxy
    gx0, gy0 = x_lo - 3 * math.sqrt(kxx), y_lo - 3 * math.sqrt(kyy)
    sx = (x_hi + 3 * math.sqrt(kxx) - gx0) / (grid - 1)
    sy = (y_hi + 3 * math.sqrt(kyy) - gy0) / (grid - 1)
    freq = pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))

    near = freq
    for axis, value, start, step, var in (("i", "x", gx0, sx, kxx), ("j", "y", gy0, sy, kyy)):
        near = near.withColumn(axis, F.explode(_near(F.col(value), F.lit(start), F.lit(step), F.lit(math.sqrt(var)), grid)))
    dx = F.lit(gx0) + F.col("i") * F.lit(sx) - F.col("x")
    dy = F.lit(gy0) + F.col("j") * F.lit(sy) - F.col("y")
    q = (F.lit(kyy) * dx * dx - 2 * F.lit(kxy) * dx * dy + F.lit(kxx) * dy * dy) / F.lit(det)
    sums = near.select("i", "j", (F.col("w") * F.exp(-q / 2)).alias("v")).groupBy("i", "j").agg(F.sum("v").alias("v"))
    cells = df.sparkSession.range(grid * grid).select((F.col("id") % grid).alias("i"), F.floor(F.col("id") / grid).alias("j"))
    return cells.join(sums, on=["i", "j"], how="left").select(
        F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"),
        (F.lit(gx0) + F.col("i") * F.lit(sx)).alias("x"),
        (F.lit(gy0) + F.col("j") * F.lit(sy)).alias("y"),
        (F.coalesce("v", F.lit(0.0)) / F.lit(n * 2 * math.pi * math.sqrt(det))).alias("density"))


def pair_grid(df: DataFrame, cols: Sequence[str], class_col: str, bins: int = 10,
              count_name: str = "count") -> DataFrame:
    """Counts per ordered column pair, 2-D equal-width cell and class.

    Each row is binned once per column, rows are pre-counted by (bins...,
    class), and only then expanded into the column pairs.
    """
    rng = scalar_row(df.agg(*[F.min(F.col(c).cast("double")) for c in cols],
                            *[F.max(F.col(c).cast("double")) for c in cols]))
    lo, hi = rng[:len(cols)], rng[len(cols):]
    binned = df.select(
        class_col, *[equal_width_bin(F.col(c).cast("double"), F.lit(lo[i]).cast("double"),
                                     F.lit(hi[i]).cast("double"), bins).alias(c)
                     for i, c in enumerate(cols)])
    cells = binned.groupBy(class_col, *cols).agg(F.count(F.lit(1)).alias("_n"))
    pairs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                      F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
             for a in cols for b in cols if a != b]
    exploded = cells.select(class_col, "_n", F.inline(F.array(*pairs)))
    return exploded.where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull()) \
        .groupBy("col_a", "col_b", "bin_a", "bin_b", class_col) \
        .agg(F.sum("_n").alias(count_name))


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and the outlier count."""
    q = numeric_summary(df, cols).select(
        "column_name", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    long = melt(df, [], cols).where(F.col("value").isNotNull())
    fences = q.select("column_name", (F.col("q1") - 1.5 * F.col("iqr")).alias("lo_f"),
                      (F.col("q3") + 1.5 * F.col("iqr")).alias("hi_f"))
    w = long.join(F.broadcast(fences), on="column_name", how="inner").groupBy("column_name").agg(
        F.min(F.when(F.col("value") >= F.col("lo_f"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("hi_f"), F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < F.col("lo_f")) | (F.col("value") > F.col("hi_f")))
        .alias("outliers"))
    return q.join(w, on="column_name", how="left").select(
        "column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def distinct_with_null(c: Column) -> Column:
    """Distinct values, with NULL counted as one value when present."""
    return F.count_distinct(c) + F.max(c.isNull().cast("int"))


def column_kinds(df: DataFrame) -> DataFrame:
    """Numeric, Date, Text (Unique) or Categorical per column, with distinct counts."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        aggs.append(distinct_with_null(F.col(f"`{f.name}`")).alias(f"d{i}"))
    wide = df.agg(*aggs)
    structs = []
    for i, f in enumerate(fields):
        if isinstance(f.dataType, NUMERIC_TYPES):
            kind = F.lit("Numeric")
        elif isinstance(f.dataType, DATE_TYPES):
            kind = F.lit("Date")
        else:
            kind = F.when(F.col(f"d{i}") == F.col("__rows"), F.lit("Text (Unique)")) \
                .otherwise(F.lit("Categorical"))
        structs.append(F.struct(F.lit(f.name).alias("column_name"), kind.alias("kind"),
                                F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("bigint").alias("distinct")))
    return wide.select(F.inline(F.array(*structs)))


def missing_profile(df: DataFrame) -> DataFrame:
    """length, present, missing and missing percentage (number and text) per column."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count(F.col(f"`{c}`")).alias(f"p{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("length"),
                        F.col(f"p{i}").alias("present")) for i, c in enumerate(cols)]
    long = wide.select(F.inline(F.array(*structs)))
    pct = F.try_divide(F.lit(100.0) * (F.col("length") - F.col("present")), F.col("length"))
    return long.select("column_name", "length", "present",
                       (F.col("length") - F.col("present")).alias("missing"),
                       pct.alias("missing_pct"),
                       F.when(pct.isNotNull(), F.format_string("%.1f%%", F.bround(pct, 1)))
                       .alias("missing_text"))


def table_info(df: DataFrame) -> DataFrame:
    """Position, name, simple type name, row count and non-null count per column."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count(F.col(f"`{f.name}`")).alias(f"p{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("__rows").alias("rows"), F.col(f"p{i}").alias("non_null"))
               for i, f in enumerate(fields)]
    return wide.select(F.inline(F.array(*structs)))
