"""Imputation, encoding, scaling and recoding with separate fit and apply steps.

``fit_*`` functions run one distributed aggregate and return a small,
model-sized result (one value per column or per category); ``apply_*``
functions turn it into literal expressions, so applying a fitted step is a
pure projection that never joins back to the training data.  Test rows
never influence fitted statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.profile import exact_quantiles
from tessera.operators.relational import broadcast_if_small
from tessera.plans.common import persist_table

# With more categories than this in all columns, code tables stay distributed and are joined.
INLINE_CATEGORY_LIMIT = 10_000


def fill_constants(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULLs per column with a constant (widening the type when needed)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def fit_group_means(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Mean of ``value_col`` per group over non-null values (one row per group)."""
    return df.where(F.col(value_col).isNotNull()).groupBy(group_col) \
        .agg(F.avg(value_col).alias("_group_mean"))


def apply_group_means(df: DataFrame, means: DataFrame, group_col: str, value_col: str,
                      places: int | None = 4) -> DataFrame:
    """Fill NULLs with their group's fitted mean (rounded); groups without a mean stay NULL."""
    fill = F.round("_group_mean", places) if places is not None else F.col("_group_mean")
    return (df.join(broadcast_if_small(means), on=group_col, how="left")
            .withColumn(value_col, F.coalesce(F.col(value_col), fill))
            .drop("_group_mean"))


def fit_most_frequent(df: DataFrame, cols: Sequence[str]) -> dict:
    """Most frequent non-null value per column, the smallest on a tie."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot([], list(cols), "column_name", "value").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    modes = freq.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("f"), F.col("value").alias("v"))).alias("mode"))
    return {r.column_name: r.mode for r in modes.collect()}


def apply_fill(df: DataFrame, fills: dict) -> DataFrame:
    """Coalesce each column with its fitted fill value, keeping the column type."""
    out = {}
    for c, v in fills.items():
        if v is None:
            continue
        out[c] = F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
    return df.withColumns(out) if out else df


def fit_standard_scaler(df: DataFrame, cols: Sequence[str]) -> dict:
    """(mean, population stddev) per column over non-null values."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def apply_standard_scaler(df: DataFrame, stats: dict) -> DataFrame:
    """(x - mean) / stddev; 0 when the deviation is 0; NULL stays NULL."""
    out = {}
    for c, (m, s) in stats.items():
        x = F.col(c).cast("double")
        if m is None:
            out[c] = F.lit(None).cast("double")
        elif not s:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def number_in_order(values: DataFrame) -> DataFrame:
    """``value`` and ``code``, its 0-based place in the sorted order, for distinct values.

    The values are sorted by range.  Each range numbers its own, and only the
    ranges' sizes are summed up in one place.
    """
    ranges = persist_table(values.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "value-ranges")[0]
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("range").orderBy("value")) - 1
    numbered = ranges.withColumn("inside", inside).join(F.broadcast(offsets), "range")
    return persist_table(numbered.select("value", (F.col("offset") + F.col("inside")).alias("code")), "label-codes")[0]


def fit_label_codes(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str] | DataFrame]:
    """Sorted distinct non-null values per string column (binary UTF-8 order).

    Codes are positions in these lists, as with a sorted label encoder.
    Columns with very many values get a table of ``value`` and ``code``
    instead, which never leaves the executors.
    """
    long = df.select(*cols).unpivot([], list(cols), "column_name", "value") \
        .where(F.col("value").isNotNull()).distinct()
    found, large = long.limit(INLINE_CATEGORY_LIMIT + 1).collect(), []
    if len(found) > INLINE_CATEGORY_LIMIT:
        most = INLINE_CATEGORY_LIMIT // len(cols)
        large = [r.column_name for r in long.groupBy("column_name").count().where(F.col("count") > most).collect()]
        found = long.where(~F.col("column_name").isin(large)).collect()
    out: dict[str, list[str] | DataFrame] = {c: [] for c in cols}
    for r in found:
        out[r.column_name].append(r.value)
    out = {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in out.items()}
    return out | {c: number_in_order(long.where(F.col("column_name") == c).select("value")) for c in large}


def apply_label_codes(df: DataFrame, codes: dict[str, list[str] | DataFrame]) -> DataFrame:
    """Replace each string column by its 0-based code (NULL for unseen values)."""
    out = df
    for c, values in codes.items():
        if isinstance(values, DataFrame):
            table = values.select(F.col("value").alias("_v"), F.col("code").cast("bigint").alias("_code"))
            out = (out.join(table, out[c] == table["_v"], "left")
                   .withColumn(c, F.col("_code")).drop("_v", "_code"))
        elif values:
            mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])
            out = out.withColumn(c, F.try_element_at(mapping, F.col(c)).cast("bigint"))
        else:
            out = out.withColumn(c, F.lit(None).cast("bigint"))
    return out


def recode_yes_no_unknown(df: DataFrame, cols: Sequence[str],
                          unknown: Sequence[str] = ("?",), unknown_to: str = "others") -> DataFrame:
    """Whole-cell recode in text columns: yes -> "1", no -> "0", unknown markers -> others."""
    out = {}
    for c in cols:
        x = F.col(c)
        out[c] = (F.when(x == "yes", F.lit("1")).when(x == "no", F.lit("0"))
                  .when(x.isin(list(unknown)), F.lit(unknown_to)).otherwise(x))
    return df.withColumns(out)


def wholly_numeric_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Text columns whose every non-null value parses as an integer (one aggregate)."""
    if not cols:
        return []
    row = df.agg(*[F.sum((F.col(c).isNotNull() & F.col(c).try_cast("bigint").isNull())
                         .cast("int")).alias(c) for c in cols]).first()
    return [c for c in cols if not row[c]]


def one_hot(label: Column, k: int) -> Column:
    """Class index to a dense k-long 0/1 vector; NULL label gives NULL."""
    return F.when(label.isNotNull(), F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                                                 lambda i: (i == label).cast("int")))


def quantile_band(x: Column, inner_edges: Sequence[float]) -> Column:
    """1 + number of inner edges strictly below x; repeated edges are an error."""
    if len(set(inner_edges)) != len(inner_edges):
        raise ValueError(f"repeated quantile edges: {list(inner_edges)}")
    total = F.lit(1)
    for e in inner_edges:
        total = total + (x > F.lit(e)).cast("int")
    return F.when(x.isNotNull(), total).cast("int")


def fit_quantile_edges(df: DataFrame, col: str, probs: Sequence[float] = (0.25, 0.5, 0.75)) -> list:
    """Exact quantiles (linear interpolation) of the non-null values."""
    return exact_quantiles(df, [col], probs)[col] or []


def math_row_sum(cols: Sequence[str]) -> Column:
    """Sum across a row; a NULL anywhere gives NULL."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def cast_columns(df: DataFrame, cols: Sequence[str], dtype: T.DataType | str) -> DataFrame:
    return df.withColumns({c: F.col(c).cast(dtype) for c in cols})
