"""Projection, joins and reshaping with pandas-like naming rules made explicit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def broadcast_if_small(df: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows, which is counted first."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def project_range(df: DataFrame, start: int | str, end: int | str | None = None) -> DataFrame:
    """Columns by position (end excluded) or by name range (end included)."""
    cols = df.columns
    if isinstance(start, str):
        i = cols.index(start)
        j = cols.index(end) + 1 if end is not None else len(cols)
    else:
        i, j = start, (end if end is not None else len(cols))
    return df.select(*[F.col(f"`{c}`") for c in cols[i:j]])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, refusing names the frame does not have (Spark would ignore them)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    return df.drop(*cols)


def select_by_dtype(df: DataFrame, exclude: Sequence[str] = ()) -> dict[str, list[str]]:
    """Group column names into integer, string and other kinds (schema only, no job)."""
    out: dict[str, list[str]] = {"integer": [], "string": [], "other": []}
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            out["integer"].append(f.name)
        elif isinstance(f.dataType, T.StringType):
            out["string"].append(f.name)
        else:
            out["other"].append(f.name)
    return out


def join_suffixed(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                  suffixes: tuple[str, str] = ("_x", "_y"), how: str = "inner",
                  key_name: str | None = None) -> DataFrame:
    """Equi-join that suffixes every clashing non-key column name.

    When both keys share a name (or ``key_name`` is given) the key is
    emitted once under that name; otherwise both keys are kept.
    """
    same_key = left_on == right_on or key_name is not None
    keys = {left_on, right_on}
    clashes = (set(left.columns) & set(right.columns)) - (keys if same_key else set())
    lsel = [F.col(f"`{c}`").alias(c + suffixes[0] if c in clashes else c) for c in left.columns]
    rsel = [F.col(f"`{c}`").alias(c + suffixes[1] if c in clashes else c) for c in right.columns]
    lq, rq = left.select(*lsel), right.select(*rsel)
    if same_key:
        name = key_name or left_on
        lq = lq.withColumnRenamed(left_on, name)
        rq = rq.withColumnRenamed(right_on, name)
        return lq.join(rq, on=name, how=how)
    return lq.join(rq, lq[left_on] == rq[right_on], how)


def join_anti(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``keys``."""
    return df.join(keys, on=on, how="left_anti")


def union_splits(parts: dict[str, DataFrame], split_col: str = "split") -> DataFrame:
    """Tag each frame with its split name and union by column name."""
    out = None
    for name, part in parts.items():
        tagged = part.withColumn(split_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def top_k(df: DataFrame, score: str, key: str, k: int, offset: int = 0,
          group_cols: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Stable descending top-k (ties by key), optionally per group, after skipping ``offset``."""
    if not group_cols:
        ordered = df.orderBy(F.col(score).desc(), F.col(key).asc())
        return ordered.offset(offset).limit(k) if offset else ordered.limit(k)
    w = Window.partitionBy(*group_cols).orderBy(F.col(score).desc(), F.col(key).asc())
    ranked = df.withColumn(rank_col, F.row_number().over(w) - offset)
    return ranked.where((F.col(rank_col) >= 1) & (F.col(rank_col) <= k))


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """First n rows in key order (Spark frames have no row order of their own)."""
    return df.orderBy(key).limit(n)


def transpose_summary(df: DataFrame, id_col: str, name_col: str = "field") -> DataFrame:
    """Swap rows and columns of a small summary table: values of ``id_col`` become columns."""
    value_cols = [c for c in df.columns if c != id_col]
    long = df.select(id_col, *[F.col(c).cast("string").alias(c) for c in value_cols]) \
        .unpivot([id_col], value_cols, name_col, "_v")
    return long.groupBy(name_col).pivot(id_col).agg(F.first("_v"))


def map_values(c: Column, mapping: dict, default=None) -> Column:
    """Dictionary encode: unmatched values become NULL, or ``default``."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr
