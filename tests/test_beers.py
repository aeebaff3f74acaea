import pytest
from pyspark.sql import functions as F

from tessera.plans import beers
from tests.support import assert_matches_sql, duck

EXACT = [
    (beers.beer_brewery_join, beers.BEER_BREWERY_JOIN_SQL, ["beer_id"]),
    (beers.beer_catalogue_profile, beers.BEER_CATALOGUE_PROFILE_SQL, ["column_name", "statistic"]),
    (beers.beer_abv_histogram, beers.BEER_ABV_HISTOGRAM_SQL, ["bin"]),
    (beers.beer_abv_modes, beers.BEER_ABV_MODES_SQL, ["column_name", "value"]),
    (beers.beer_style_counts, beers.BEER_STYLE_COUNTS_SQL, ["style"]),
    (beers.beer_text_describe, beers.BEER_TEXT_DESCRIBE_SQL, ["column_name"]),
    (beers.beer_state_profile, beers.BEER_STATE_PROFILE_SQL, ["state"]),
    (beers.brewery_column_kinds, beers.BREWERY_COLUMN_KINDS_SQL, ["column_name"]),
]


@pytest.mark.parametrize("job,sql,keys", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_beer_jobs_match_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql, keys)


def test_histogram_counts_sum_to_non_null(spark, sf001):
    hist = beers.beer_abv_histogram(spark, sf001)
    total = hist.agg(F.sum("beers")).first()[0]
    assert total == duck(sf001).execute("select count(abv) from beers").fetchone()[0]
    assert hist.count() == 20


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r.column_name: r for r in beers.beer_quantiles_approx(spark, sf001).collect()}
    con = duck(sf001)
    for c in ["abv", "ibu"]:
        vals = sorted(v for (v,) in con.execute(f"select {c} from beers where {c} is not null").fetchall())
        n = len(vals)
        for p, v in [(0.25, got[c].q1), (0.5, got[c].median), (0.75, got[c].q3)]:
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_names_within_five_percent(spark, sf001):
    got = beers.beer_name_distinct_approx(spark, sf001).collect()
    exact = dict(duck(sf001).execute(
        "select brewery_id, count(distinct name) from beers group by 1 having count(*) >= 100").fetchall())
    assert {r.brewery_id for r in got} == set(exact)
    for r in got:
        assert abs(r.names - exact[r.brewery_id]) <= 0.05 * exact[r.brewery_id]
