"""Beer catalogue jobs: join beers to breweries, profile columns, count styles,
and summarise alcohol and bitterness exactly or approximately.

``beers`` is the large table and one brewery holds about a tenth of it, so
joins rely on adaptive execution to split the hot brewery's partition, and
per-brewery aggregates are partial (map-side) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import profile
from tessera.operators.relational import join_suffixed
from tessera.plans.common import load, persist_table

MEASURES = ["abv", "ibu", "ounces"]


def beers_with_breweries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inner join on brewery_id; clashing ``name`` becomes name_beer / name_brewery."""
    beers = load(spark, base_dir, "beers")
    breweries = load(spark, base_dir, "breweries")
    joined = join_suffixed(beers, breweries, "brewery_id", "brewery_id",
                           suffixes=("_beer", "_brewery"))
    return joined.select("beer_id", "name_beer", "style", "abv", "ibu", "ounces", "brewery_id",
                         "name_brewery", "city", "state")


def beer_brewery_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every beer with its brewery's columns, ordered by brewery then beer."""
    return beers_with_breweries(spark, base_dir).orderBy("brewery_id", "beer_id")


def beer_catalogue_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, missing, min, max, mean, median, mode, stddev, q1, q3 of abv, ibu and
    ounces over the joined catalogue, persisted as a table and returned long."""
    joined = beers_with_breweries(spark, base_dir)
    described = profile.describe_long(profile.describe_numeric(joined, MEASURES))
    table, _ = persist_table(described, "beer_catalogue_profile")
    return table


def beer_abv_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of abv, empty bins included."""
    beers = load(spark, base_dir, "beers")
    return profile.histogram(beers, "abv", bins, count_name="beers")


def beer_abv_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value tied for most frequent in abv, ibu and ounces."""
    return profile.all_modes(load(spark, base_dir, "beers"), MEASURES)


def beer_style_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beers per non-null style, most frequent first."""
    counts = profile.value_counts(load(spark, base_dir, "beers"), "style", "beers")
    return counts.orderBy(F.col("beers").desc(), F.col("style"))


def beer_text_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, unique, top and freq of the beer name and style columns."""
    return profile.describe_categorical(load(spark, base_dir, "beers"), ["name", "style"])


def brewery_column_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric / Date / Text (Unique) / Categorical per column of the joined catalogue."""
    return profile.column_kinds(beers_with_breweries(spark, base_dir))


def beer_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of abv and ibu with bounded rank error (1 / accuracy).

    ``percentile_approx`` keeps a fixed-size sketch per task, so memory does
    not grow with the table.
    """
    beers = load(spark, base_dir, "beers")
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    wide = beers.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in ["abv", "ibu"]])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c)[0].alias("q1"),
                     F.col(c)[1].alias("median"), F.col(c)[2].alias("q3")) for c in ["abv", "ibu"]]
    return wide.select(F.inline(F.array(*rows)))


def beer_name_distinct_approx(spark: SparkSession, base_dir: str, min_beers: int = 100,
                              rsd: float = 0.01) -> DataFrame:
    """Exact beers and HyperLogLog++ distinct names per brewery with >= min_beers beers."""
    beers = load(spark, base_dir, "beers")
    per = beers.groupBy("brewery_id").agg(
        F.count(F.lit(1)).alias("beers"),
        F.approx_count_distinct("name", rsd).cast("bigint").alias("names"))
    return per.where(F.col("beers") >= min_beers)


def beer_state_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breweries, beers, mean alcohol, median bitterness and commonest style per state."""
    df = beers_with_breweries(spark, base_dir).withColumn("state", F.trim("state"))
    styles = df.where(F.col("style").isNotNull()).groupBy("state", "style").agg(F.count(F.lit(1)).alias("n"))
    top = styles.groupBy("state").agg(F.min_by("style", F.struct((-F.col("n")).alias("f"), "style")).alias("top_style"))
    # Equal bitterness values are counted first: a state's median then weighs distinct values, not beers.
    ibu = df.where(F.col("ibu").isNotNull()).groupBy("state", "ibu").agg(F.count(F.lit(1)).alias("n"))
    median = ibu.groupBy("state").agg(F.percentile("ibu", F.lit(0.5), F.col("n")).alias("median_ibu"))
    sizes = df.groupBy("state").agg(F.count_distinct("brewery_id").alias("breweries"),
                                    F.count(F.lit(1)).alias("beers"), F.avg("abv").alias("mean_abv"))
    return sizes.join(median, "state", "left").join(top, "state", "left").select(
        "state", "breweries", "beers", "mean_abv", "median_ibu", "top_style")


_JOINED_SQL = """
  SELECT b.beer_id, b.name AS name_beer, b.style, b.abv, b.ibu, b.ounces, b.brewery_id,
         w.name AS name_brewery, w.city, w.state
  FROM beers b JOIN breweries w ON b.brewery_id = w.brewery_id
"""

BEER_BREWERY_JOIN_SQL = _JOINED_SQL

BEER_CATALOGUE_PROFILE_SQL = f"""
WITH j AS ({_JOINED_SQL}),
long AS (
  SELECT 'abv' AS column_name, abv AS v FROM j UNION ALL
  SELECT 'ibu', ibu FROM j UNION ALL
  SELECT 'ounces', ounces FROM j),
f AS (SELECT column_name, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL),
m AS (SELECT column_name, min(v) AS mode FROM f
      WHERE (column_name, n) IN (SELECT column_name, max(n) FROM f GROUP BY ALL) GROUP BY ALL),
s AS (
  SELECT column_name, count(v)::DOUBLE AS "count", (count(*) - count(v))::DOUBLE AS missing,
         min(v) AS "min", max(v) AS "max", avg(v) AS mean,
         quantile_cont(v, 0.5) AS median, stddev_samp(v) AS stddev,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY ALL),
w AS (SELECT s.*, m.mode FROM s LEFT JOIN m USING (column_name))
SELECT column_name, 'count' AS statistic, "count"::DOUBLE AS value FROM w
UNION ALL
SELECT column_name, 'missing' AS statistic, "missing"::DOUBLE AS value FROM w
UNION ALL
SELECT column_name, 'min' AS statistic, "min"::DOUBLE AS value FROM w
UNION ALL
SELECT column_name, 'max' AS statistic, "max"::DOUBLE AS value FROM w
UNION ALL
SELECT column_name, 'mean' AS statistic, "mean"::DOUBLE AS value FROM w
UNION ALL
SELECT column_name, 'median' AS statistic, "median"::DOUBLE AS value FROM w
UNION ALL
SELECT column_name, 'mode' AS statistic, "mode"::DOUBLE AS value FROM w
UNION ALL
SELECT column_name, 'stddev' AS statistic, "stddev"::DOUBLE AS value FROM w
UNION ALL
SELECT column_name, 'q1' AS statistic, "q1"::DOUBLE AS value FROM w
UNION ALL
SELECT column_name, 'q3' AS statistic, "q3"::DOUBLE AS value FROM w
"""

BEER_ABV_HISTOGRAM_SQL = """
WITH v AS (SELECT abv AS x FROM beers WHERE abv IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 1
                  ELSE least(CAST(floor((x - r.lo) * 20 / (r.hi - r.lo)) AS INTEGER) + 1, 20) END AS bin
      FROM v, r),
c AS (SELECT bin, count(*) AS beers FROM b GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT g.bin, r.lo + (g.bin - 1) * ((r.hi - r.lo) / 20.0) AS lower,
       r.lo + g.bin * ((r.hi - r.lo) / 20.0) AS upper, coalesce(c.beers, 0)::BIGINT AS beers
FROM g CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
WHERE r.lo IS NOT NULL
"""

BEER_ABV_MODES_SQL = """
WITH long AS (
  SELECT 'abv' AS column_name, abv AS value FROM beers UNION ALL
  SELECT 'ibu', ibu FROM beers UNION ALL
  SELECT 'ounces', ounces FROM beers),
f AS (SELECT column_name, value, count(*) AS frequency FROM long WHERE value IS NOT NULL GROUP BY ALL),
m AS (SELECT column_name, max(frequency) AS mx FROM f GROUP BY ALL)
SELECT f.column_name, f.value, f.frequency
FROM f JOIN m ON f.column_name = m.column_name AND f.frequency = m.mx
"""

BEER_STYLE_COUNTS_SQL = """
SELECT style, count(*) AS beers FROM beers WHERE style IS NOT NULL GROUP BY style
"""

BEER_TEXT_DESCRIBE_SQL = """
WITH long AS (
  SELECT 'name' AS column_name, name AS v FROM beers UNION ALL
  SELECT 'style', style FROM beers),
f AS (SELECT column_name, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL),
t AS (SELECT column_name, sum(n)::BIGINT AS "count", count(*)::BIGINT AS "unique",
             arg_min(v, (-n, v)) AS top, max(n)::BIGINT AS freq FROM f GROUP BY ALL),
c AS (SELECT * FROM (VALUES ('name'), ('style')) AS c(column_name))
SELECT c.column_name, coalesce(t."count", 0)::BIGINT AS "count", coalesce(t."unique", 0)::BIGINT AS "unique",
       t.top, t.freq
FROM c LEFT JOIN t USING (column_name)
"""

BREWERY_COLUMN_KINDS_SQL = f"""
WITH j AS ({_JOINED_SQL}),
n AS (SELECT count(*) AS rows_,
        count(DISTINCT beer_id) + max(CASE WHEN beer_id IS NULL THEN 1 ELSE 0 END) AS beer_id,
        count(DISTINCT name_beer) + max(CASE WHEN name_beer IS NULL THEN 1 ELSE 0 END) AS name_beer,
        count(DISTINCT style) + max(CASE WHEN style IS NULL THEN 1 ELSE 0 END) AS style,
        count(DISTINCT abv) + max(CASE WHEN abv IS NULL THEN 1 ELSE 0 END) AS abv,
        count(DISTINCT ibu) + max(CASE WHEN ibu IS NULL THEN 1 ELSE 0 END) AS ibu,
        count(DISTINCT ounces) + max(CASE WHEN ounces IS NULL THEN 1 ELSE 0 END) AS ounces,
        count(DISTINCT brewery_id) + max(CASE WHEN brewery_id IS NULL THEN 1 ELSE 0 END) AS brewery_id,
        count(DISTINCT name_brewery) + max(CASE WHEN name_brewery IS NULL THEN 1 ELSE 0 END) AS name_brewery,
        count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) AS city,
        count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS state
      FROM j),
u AS (UNPIVOT n ON beer_id, name_beer, style, abv, ibu, ounces, brewery_id, name_brewery, city, state
      INTO NAME column_name VALUE d)
SELECT column_name,
       CASE WHEN column_name IN ('beer_id', 'abv', 'ibu', 'ounces', 'brewery_id') THEN 'Numeric'
            WHEN d = rows_ THEN 'Text (Unique)' ELSE 'Categorical' END AS kind,
       coalesce(d, 0)::BIGINT AS "distinct"
FROM u
"""

# Jobs of this module, in the order a reader meets them.
JOBS = ["beer_brewery_join", "beer_catalogue_profile", "beer_abv_histogram", "beer_abv_modes",
        "beer_style_counts", "beer_text_describe", "brewery_column_kinds", "beer_quantiles_approx",
        "beer_name_distinct_approx"]

BEER_STATE_PROFILE_SQL = """
WITH j AS (SELECT trim(w.state) AS state, b.* FROM beers b JOIN breweries w USING (brewery_id)),
t AS (SELECT state, arg_min(style, (-n, encode(style))) AS top_style
      FROM (SELECT state, style, count(*) AS n FROM j WHERE style IS NOT NULL GROUP BY ALL) GROUP BY state)
SELECT j.state, count(DISTINCT brewery_id) AS breweries, count(*) AS beers, avg(abv) AS mean_abv,
       median(ibu) AS median_ibu, any_value(t.top_style) AS top_style
FROM j LEFT JOIN t USING (state) GROUP BY j.state
"""
