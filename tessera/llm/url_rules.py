"""Verdicts on web addresses from pattern rules, looked up by literal token.

Trying every rule on every address does not scale with the rule list.  Each
rule is indexed under its rarest literal token; an address fetches only the
rules filed under its own tokens, and only those run their regular
expression.  Everything is a join or a built-in function.

Rule patterns are matched against the lower-case host followed by the rest of
the address:

- ``||host/path`` fits the host, its subdomains, and paths that start so;
- ``*`` stands for any text without ``/``, ``?`` or ``#``, ``^`` for a separator
  or an end.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What ends the host is not consumed, so a rule about hosts cannot reach into the path or query.
SEPARATOR = r"(?:[^a-zA-Z0-9%/?#]|(?=[/?#])|^|$)"


class UrlRule(NamedTuple):
    name: str
    verdict: str
    pattern: str


#: Rule lists up to this length are broadcast; the length is the caller's, not the data's.
BROADCAST_RULES = 100_000

#: Words that name unwanted sites when they stand alone in a host.
UNWANTED = ("ads", "adserver", "adult", "bets", "casino", "pills", "poker", "porn", "spam", "torrent", "tracker",
            "viagra", "warez", "xxx")
UNWANTED_RULES = tuple(UrlRule(word, "block", f"||*^{word}^") for word in UNWANTED)


def host_rule(host: str, path: str, verdict: str) -> UrlRule:
    return UrlRule(host + path, verdict, f"||{host}{path}")


def rule_regex(pattern: str) -> str:
    """The regular expression of a rule pattern."""
    head, body = (r"^(?:[^/?#]*\.)?", pattern[2:]) if pattern.startswith("||") else ("", pattern)
    parts = {"*": "[^/?#]*", "^": SEPARATOR}
    return head + "".join(parts.get(c) or re.sub(r"([^\w/-])", r"\\\1", c) for c in body)


def rule_tokens(pattern: str) -> list[str]:
    """Literal tokens that every fitting address holds whole: those between
    separators, not next to a wildcard or an open end."""
    text = re.sub(r"^\|\|", "^", pattern)
    return sorted({m[0].lower() for m in re.finditer(r"(?<![a-zA-Z0-9*])[a-zA-Z0-9]+(?=[^a-zA-Z0-9*])", text)
                   if m.start() > 0})


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, key: str, host_rules: list[UrlRule], url: str = "url",
               pattern_rules: tuple[UrlRule, ...] = UNWANTED_RULES) -> DataFrame:
    """One row per input row: ``key``, ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``.

    Host rules come first and the longest wins; without one, the longest
    fitting pattern rule decides; without any, the address is allowed.
    ``rule`` names the host rule that decided, ``pattern`` the pattern rule.
    A null address, or one without ``://``, has an empty host and path, fits
    no rule and is allowed.  Repeated rows each get their row; other columns
    are not read.
    """
    spark = df.sparkSession
    rules = [(r.name, r.verdict, rule_regex(r.pattern), rank, len(r.name), token)
             for rank, group in ((1, host_rules), (0, pattern_rules)) for r in group for token in rule_tokens(r.pattern)]
    for group in (host_rules, pattern_rules):
        for r in group:
            if not rule_tokens(r.pattern):
                raise ValueError(f"rule {r.name!r} has no whole literal token to be indexed by")
    listed = spark.createDataFrame(
        rules, "name string, verdict string, regex string, rank int, length int, token string")

    rows = df.select(F.col(key).alias("row_key"), F.col(url).cast("string").alias("url"))
    parts = rows.select("row_key", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    address = F.concat("host", F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(.*)$", 1))
    tokens = parts.filter("host <> ''").select("url", address.alias("address")).distinct().select(
        "url", "address", F.explode(F.array_distinct(F.split(lower_ascii(F.col("address")), "[^a-z0-9]+"))).alias("token"))

    # The rarest token of each rule among the addresses at hand; one that no address holds is rarest of all.
    near = F.broadcast if len(rules) <= BROADCAST_RULES else lambda frame: frame
    seen = tokens.join(near(listed.select("token").distinct()), "token").groupBy("token").agg(
        F.count("*").alias("seen"))
    counts = {r["token"]: r["seen"] for r in seen.collect()}
    rarest: dict[tuple, tuple] = {}
    for rule in rules:
        order = (counts.get(rule[-1], 0), rule[-1])
        rarest[rule[:-1]] = min(rarest.get(rule[:-1], order), order)
    index = spark.createDataFrame([(*rule, token) for rule, (_, token) in rarest.items()], listed.schema)

    fits = tokens.join(near(index), "token").filter(F.regexp_like("address", F.col("regex")))
    best = fits.groupBy(F.col("url").alias("judged")).agg(
        F.max(F.struct("rank", "length", "name", "verdict")).alias("best"))
    return parts.join(best, F.col("url") == F.col("judged"), "left").select(
        F.col("row_key").alias(key), "host", "path",
        F.when(F.col("best.rank") == 1, F.col("best.name")).alias("rule"),
        F.when(F.col("best.rank") == 0, F.col("best.name")).alias("pattern"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
