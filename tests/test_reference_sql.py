"""Silver jobs against their reference SQL, run by DuckDB over the same sf0.01 tables."""

import math
import os

import duckdb
import pytest

from newslake.plans import silver_reports as sr

CASES = [
    (sr.gold_totals, sr.GOLD_TOTALS_SQL, ()),
    (sr.source_sentiment, sr.SOURCE_SENTIMENT_SQL, ("source",)),
    (sr.daily_source_activity, sr.DAILY_SOURCE_ACTIVITY_SQL, ("source", "day")),
    (sr.article_id_collisions, sr.ARTICLE_ID_COLLISIONS_SQL, ("article_id",)),
    (sr.keep_first_per_article, sr.KEEP_FIRST_PER_ARTICLE_SQL, ("article_id",)),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row, cols):
    return tuple("" if row[c] is None else str(row[c]) for c in cols) if cols else ()


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, job, sql, key):
    root = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW silver_articles AS SELECT * FROM '{root}/silver_articles.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [dict(zip(names, r)) for r in cur.fetchall()]
    got = [r.asDict() for r in job(spark, root).collect()]
    assert len(got) == len(expected)
    e_by = {_key(r, key): r for r in expected}
    for g in got:
        e = e_by[_key(g, key)]
        for c, v in g.items():
            ev, gv = _norm(e[c]), _norm(v)
            if isinstance(gv, float) and isinstance(ev, float):
                assert math.isclose(gv, ev, rel_tol=1e-9, abs_tol=1e-9), (c, g, e)
            else:
                assert gv == ev, (c, g, e)
