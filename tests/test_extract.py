"""Page parsing on a hand-built page: JSON-LD nodes, tag-stack text, meta tags, excerpt."""

import pandas as pd
from pyspark.sql import functions as F

from newslake import session

# A made-up page for the test: a broken JSON-LD block, an @graph with a list @type,
# a script holding "<p>", a comment, and bold text inside a paragraph.
PAGE = (
    '<html><head><script type="application/ld+json">{bad</script>'
    '<script type="application/ld+json">{"@graph":[{"@type":"WebPage"},{"@type":["NewsArticle"],'
    '"headline":"H1 &amp; x","author":[{"name":"Ann"},{"name":"Bo"}],"datePublished":"2026-01-02T03:04:05Z",'
    '"articleSection":"Markets"}]}</script><script>var t = "<p>promo</p>";</script>'
    '<meta property="og:title" content="OG"><meta name="OG:Title" content="later"></head>'
    "<body><!-- <p>old</p> --><h1>Head</h1><p>Hello <b>bold</b> world</p><p>caf&eacute;</p></body></html>"
)


def test_python_gets_large_pages_in_small_batches(spark):
    @F.pandas_udf("long")
    def batch_bytes(texts: pd.Series) -> pd.Series:
        return pd.Series([int(texts.str.len().sum())] * len(texts))

    pages = session.prepare(spark).range(0, 64, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    assert pages.select(batch_bytes("text").alias("n")).agg(F.max("n")).first()[0] <= 8 << 20
