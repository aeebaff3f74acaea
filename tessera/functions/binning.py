"""Binning expressions: labelled right-closed and left-closed bands,
equal-width bins and quantile bands."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Passenger age bands: right-closed (a, b] on these edges, with these labels.
AGE_BAND_EDGES = [-1, 0, 5, 12, 18, 24, 35, 60, math.inf]
AGE_BAND_LABELS = ["Unknown", "Baby", "Child", "Teenager", "Student",
                   "Young Adult", "Adult", "Senior"]

# Screening age groups: left-closed upper bounds and labels; the rest is Senior.
AGE_GROUP_BOUNDS = [4, 12, 18, 65]
AGE_GROUP_LABELS = ["Toddler", "Kid", "Teenager", "Adult", "Senior"]


def right_closed_bands(x: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the (a, b] band holding x; NULL outside every band."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) if math.isinf(hi) else ((x > F.lit(lo)) & (x <= F.lit(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def left_closed_groups(x: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """First label whose bound x is below; the last label otherwise; NULL stays NULL."""
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for bound, label in zip(bounds, labels):
        expr = expr.when(x < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[len(bounds)]))


def equal_width_bin(x: Column, lo: Column, hi: Column, k: int) -> Column:
    """1-based bin of x among k equal widths of [lo, hi]; the last bin is closed.

    A constant column (lo = hi) puts every value in bin 1.
    """
    raw = F.floor((x - lo) * F.lit(k) / (hi - lo)).cast("int") + F.lit(1)
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(k)))


def count_edges_below(x: Column, edges: Sequence[float]) -> Column:
    """1 + number of edges strictly below x (quantile band from inner edges)."""
    total = F.lit(1)
    for e in edges:
        total = total + F.when(x > F.lit(e), F.lit(1)).otherwise(F.lit(0))
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(total)
