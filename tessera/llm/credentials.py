"""Secrets in texts: strong patterns, and weak parts that only count together.

A lone 40-character string, a login name or a service address proves little.
Found close to each other in the same paragraph they make up a credential, so
the operator joins the parts of a text by interval and reports a weak part
only where its complement lies within reach.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.text import map_rows

#: Kinds in the order in which spans with equal starts are listed.
STRONG = ("assign", "access", "hex")
WEAK = ("login", "bare", "endpoint")
KINDS = STRONG + WEAK

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LOGIN = re.compile(r"""\b(?:user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.I | re.A)
LOGIN_WORDS = ("user", "login", "account", "client_id")
BARE = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])")
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+]{1,11}://[^\s"'<>]+""", re.I | re.A)
BREAK = re.compile(r"\n[ \t\r]*\n")

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def strong_spans(text: str, folded: str) -> dict[str, list[tuple[int, int]]]:
    found: dict[str, list[tuple[int, int]]] = {"assign": []}
    if any(word in folded for word in ASSIGN_WORDS):
        found["assign"] = [m.span() for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found["access"] = [m.span() for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found["hex"] = [m.span() for m in HEX.finditer(text)]
    return found


def touches(spans: list[tuple[int, int]], low: int, high: int) -> bool:
    """Whether one of the sorted, disjoint spans overlaps [low, high)."""
    at = bisect_right(spans, (low, -1))
    return (at > 0 and spans[at - 1][1] > low) or (at < len(spans) and spans[at][0] < high)


def linked_spans(text: str, folded: str, found: dict[str, list[tuple[int, int]]],
                 reach: int) -> dict[str, list[tuple[int, int]]]:
    """Weak parts whose complement lies in the same paragraph, ``reach``
    characters away at most."""
    logins = [m.span() for m in LOGIN.finditer(text)] if any(w in folded for w in LOGIN_WORDS) else []
    if not logins and not found["access"]:
        return {}
    strong = [found[kind] for kind in STRONG]
    bare = [m.span() for m in BARE.finditer(text)
            if re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])]
    bare = [s for s in bare if not any(touches(spans, *s) for spans in strong)]
    ends = [m.span() for m in ENDPOINT.finditer(text)] if "://" in text else []
    breaks = [m.start() for m in BREAK.finditer(text)]
    names, secrets = (found["access"], logins), (found["assign"], found["hex"], bare)

    def near(span: tuple[int, int], parts: tuple[list[tuple[int, int]], ...]) -> bool:
        at = bisect_right(breaks, span[0])
        low = max(span[0] - reach, breaks[at - 1] if at else 0)
        high = min(span[1] + reach, breaks[at] if at < len(breaks) else len(text))
        return any(touches(spans, low, high) for spans in parts)

    return {
        "login": [s for s in logins if near(s, secrets)],
        "bare": [s for s in bare if near(s, names)],
        "endpoint": [s for s in ends if near(s, names) and near(s, secrets)],
    }


def credential_spans(text: str | None, reach: int = 300) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of one text, by start and then kind."""
    if not text:
        return []
    folded = text.lower()
    found = strong_spans(text, folded)
    found |= linked_spans(text, folded, found, reach)
    return sorted(((kind, *span) for kind, spans in found.items() for span in spans),
                  key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_credentials(df: DataFrame, key: str, text: str = "text", reach: int = 300) -> DataFrame:
    """One row per input row: ``key`` and ``spans``, an array of (kind, start, end).

    Offsets count code points and ends are exclusive.  Strong kinds are always
    reported: ``assign`` (a named secret with a value), ``access`` (a cloud
    access identifier) and ``hex`` (a long hexadecimal key).  ``login``,
    ``bare`` and ``endpoint`` are weak and need a complement within ``reach``
    characters of the same paragraph.  A null or empty text has no spans;
    repeated rows each get their row; other columns are not read.
    """
    schema = T.StructType([T.StructField("row_key", df.schema[key].dataType), T.StructField("spans", SPANS)])

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in credential_spans(t, reach)] for t in pdf["body"]]
        return pd.DataFrame({"row_key": pdf["row_key"], "spans": spans})

    rows = df.select(F.col(key).alias("row_key"), F.col(text).cast("string").alias("body"))
    return map_rows(rows, scan, schema).select(F.col("row_key").alias(key), "spans")
