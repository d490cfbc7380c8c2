"""Finding article URLs: each step on a few made-up documents with the expected rows written out."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from newslake.functions import urls
from newslake.operators import frontier

AT = datetime(2026, 1, 5)
SOURCES = "source string, country string, language string, homepage_url string, default_author string, url_rule string, sitemap_rule string"
DOCS = "fetch_id long, source string, endpoint_pos int, fetched_at timestamp, body binary"


@pytest.fixture(scope="module")
def sources(spark):
    rows = [("A", "FR", "fr", "https://www.a.example/", "Desk", "news_slug", "A"), ("B", "MA", "ar", "https://b.example", "", "articles_html", "B"),
            ("C", "US", "en", "https://c.example", None, "dated_business", None)]
    return spark.createDataFrame(rows, SOURCES)


@pytest.fixture(scope="module")
def docs(spark):
    return lambda *rows: spark.createDataFrame([(i, source, 0, AT, body.encode()) for i, (source, body) in enumerate(rows)], DOCS)


def rows_of(df, *columns):
    return [tuple(r) for r in df.orderBy(*columns[:2]).select(*columns).collect()]


def test_sources_are_attached(spark, sources):
    found = frontier.attach_source(spark.createDataFrame([("A",), ("B",), ("?",)], "source string"), sources)
    assert {r.source: (r.country, r.author_default) for r in found.collect()} == {"A": ("FR", "Desk"), "B": ("MA", "B"), "?": (None, "?")}


def test_feed_items_need_title_and_link(docs):
    feed = """<rss><channel><title>Feed</title>
      <item><title><![CDATA[ One &amp; two ]]></title><link>https://a.example/1</link><pubDate>Mon, 05 Jan 2026 10:00:00 +0100</pubDate></item>
      <item><title>No link</title></item>
      <item><title>Second</title><link> https://a.example/2 </link></item>
      <item><title>Third</title><link>https://a.example/3</link></item></channel></rss>"""
    found = frontier.feed_items(docs(("A", feed)), max_items=2)
    assert rows_of(found, "fetch_id", "item_pos", "title", "url", "publication_timestamp") == [
        (0, 0, "One & two", "https://a.example/1", datetime(2026, 1, 5, 9)), (0, 1, "Second", "https://a.example/2", None)]


def test_links_and_listing_items(docs, sources):
    page = """<!-- <a href="/hidden/x/y-z">no</a> --><a class=k href='/news/x/first-story'> First <b>story</b> </a><a href="">empty</a>
      <a href=/news/x/first-story>again</a><A HREF="https://A.example/news/x/second-story?a=1&amp;b=2">Second</A><a name=n>none</a>
      <a href="https://other.example/news/x/third-story">off site</a><a href="/about">About</a><a href="/news/x/open-ended">open"""
    links = frontier.page_links(docs(("A", page), ("?", page)))
    assert rows_of(links.where("fetch_id = 0"), "link_pos", "href", "text") == [
        (0, "/news/x/first-story", "First story"), (1, "/news/x/first-story", "again"), (2, "https://A.example/news/x/second-story?a=1&b=2", "Second"),
        (3, "https://other.example/news/x/third-story", "off site"), (4, "/about", "About")]
    items = frontier.listing_items(links, sources)
    assert rows_of(items, "fetch_id", "item_pos", "url", "title") == [
        (0, 0, "https://www.a.example/news/x/first-story", "First story"), (0, 1, "https://A.example/news/x/second-story?a=1&b=2", "Second")]
    assert frontier.listing_items(links, sources, max_items=1).count() == 1


def test_sitemaps_are_chosen_by_rule(docs, sources):
    index = "<sitemapindex>" + "".join(
        f"<sitemap><loc> https://x.example/{name}.xml </loc>{mod}</sitemap>"
        for name, mod in [("post-sitemap1", "<lastmod>2026-01-01</lastmod>"), ("page-sitemap", ""), ("post-sitemap2", "<lastmod>2026-01-03T00:00:00Z</lastmod>"), ("post-sitemap3", "")]
    ) + "</sitemapindex>"
    found = frontier.select_sitemaps(docs(("A", index), ("B", index), ("C", index)), sources)
    names = [(r[0], r[1], r[2].rpartition("/")[2]) for r in rows_of(found, "fetch_id", "rank", "sitemap_url")]
    assert names == [(0, 0, "post-sitemap1.xml"), (0, 1, "page-sitemap.xml"), (0, 2, "post-sitemap2.xml"), (0, 3, "post-sitemap3.xml"),
                     (1, 0, "post-sitemap2.xml"), (1, 1, "post-sitemap1.xml"), (1, 2, "post-sitemap3.xml")]


def test_sitemap_items_by_rule(docs, sources):
    def urlset(*entries):
        return "<urlset>" + "".join(f"<url><loc>{loc}</loc><lastmod>{mod}</lastmod></url>" for loc, mod in entries) + "</urlset>"

    a = urlset(("https://a.example/news/x/big-story-2026-01-04", ""), ("https://a.example/about", ""), ("https://a.example/news/x/big-story-2026-01-04", ""))
    b = urlset(("https://b.example/old-one", "2026-01-01"), ("https://www.b.example/new-one", "2026-01-02"), ("https://b.example/tag/x", "2026-01-03"),
               ("https://else.example/y", "2026-01-03"))
    found = frontier.sitemap_items(docs(("A", a), ("B", b), ("C", a)), sources)
    assert rows_of(found, "fetch_id", "item_pos", "url", "title", "publication_timestamp") == [
        (0, 0, "https://a.example/news/x/big-story-2026-01-04", "Big Story", datetime(2026, 1, 4)),
        (1, 0, "https://www.b.example/new-one", "New One", None), (1, 1, "https://b.example/old-one", "Old One", None)]


def test_article_rules(spark, sources):
    cases = {
        "A": {"https://a.example/news/x/a-b": True, "https://a.example/news/x/123": False, "https://a.example/news/a-b": False},
        "B": {"https://b.example/articles/x.html": True, "https://b.example/NEWS/x/y": True, "https://b.example/news/": False, "https://b.example/x.html": False},
        "C": {"https://c.example/business/x-2026-01-02/": True, "https://c.example/business/x": False},
        "?": {"https://a.example/news/x/a-b": False},
    }
    table = spark.createDataFrame([(s, u) for s, known in cases.items() for u in known], "source string, url string")
    kept = {(r.source, r.url) for r in frontier.filter_article_urls(table, sources).collect()}
    assert kept == {(s, u) for s, known in cases.items() for u, fits in known.items() if fits}


def test_url_metadata_and_fetch_form(spark):
    table = spark.createDataFrame([("https://c.example/business/oil-up-2026-02-03/",), ("https://c.example/x-2026-02-31",), ("https://c.example",)], "url string")
    assert {tuple(r)[1:] for r in frontier.url_metadata(table).collect()} == {("Oil Up", datetime(2026, 2, 3)), ("X", None), ("", None)}
    spelled = {" https://Bücher.example:80/é t?q=a b&c#f é ": "https://xn--bcher-kva.example:80/%C3%A9%20t?q=a%20b&c#f%20%C3%A9", "https://a.example/%20": "https://a.example/%20"}
    found = spark.createDataFrame([(u,) for u in spelled], "u string").select("u", urls.fetch_url("u").alias("v")).collect()
    assert {r.u: r.v for r in found} == spelled


def test_channels_merge_by_priority_and_skip_seen_urls(spark):
    schema = "source string, url string, title string, publication_timestamp timestamp, endpoint_pos int, fetched_at timestamp, fetch_id long, item_pos int"

    def items(*rows):
        return spark.createDataFrame([("A", u, t, None, pos, AT, 1, i) for i, (u, t, pos) in enumerate(rows)], schema)

    merged = frontier.merge_candidates(items(("u1", "feed", 1), ("u2", "feed", 0)), items(("u1", "list", 0), ("u3", "list", 0)), items(("u4", "map", 0)), 3)
    assert rows_of(merged, "rank", "url", "title", "channel") == [(0, "u2", "feed", 0), (1, "u1", "feed", 0), (2, "u3", "list", 1)]
    seen = spark.createDataFrame([("u1",), ("u1",), ("",), (None,), ("U3",)], "url string")
    assert rows_of(frontier.unseen(merged, frontier.seen_set(seen)), "url", "rank") == [("u2", 0), ("u3", 2)]
    assert rows_of(frontier.update_seen(seen, merged), "url") == [("U3",), ("u1",), ("u2",), ("u3",)]
