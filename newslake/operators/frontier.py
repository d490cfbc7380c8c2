"""Building the URL frontier from fetched feeds, listing pages and sitemaps.

Every document is parsed within its row (``from_xml`` for feeds and
sitemaps, regular expressions for links); order inside a document is kept as
explicit position columns, so caps and first-wins rules survive any
repartitioning. The source registry is tiny and fixed, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.functions import urls
from newslake.functions.text import clean_text, title_case, unescape_html
from newslake.functions.timestamps import parse_iso8601, parse_timestamp

SOURCE_COLS = ("source", "country", "language", "homepage_url", "default_author", "url_rule", "sitemap_rule")


def attach_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds country, language, homepage_url and author_default (default author, else the source name)."""
    reg = F.broadcast(sources.select("source", "country", "language", "homepage_url", "default_author", "url_rule", "sitemap_rule"))
    joined = docs.join(reg, "source", "left")
    return joined.withColumn(
        "author_default", F.coalesce(F.nullif(F.col("default_author"), F.lit("")), F.col("source"))
    )


def filter_article_urls(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows whose URL fits the article-URL rule of their source; unknown sources keep nothing."""
    rules = F.broadcast(sources.select("source", F.col("url_rule").alias("__rule")))
    return df.join(rules, "source", "inner").where(urls.article_rule_match(F.col("__rule"), F.col("url"))).drop("__rule")


def url_metadata(df: DataFrame, url: str = "url") -> DataFrame:
    """Adds url_title (last path segment, date suffix removed, title-cased) and url_date."""
    last = F.element_at(F.split(F.regexp_replace(urls.path(F.col(url)), "/+$", ""), "/"), -1)
    stem = F.regexp_replace(F.coalesce(last, F.lit("")), r"-\d{4}-\d{2}-\d{2}$", "")
    title = clean_text(title_case(F.regexp_replace(stem, "-", " ")))
    date_re = r"-(\d{4})-(\d{2})-(\d{2})/?$"
    has_date = F.col(url).rlike(date_re)
    y, m, d = (F.regexp_extract(F.col(url), date_re, i).cast("int") for i in (1, 2, 3))
    date = F.when(has_date, F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"), F.lit("UTC")))
    return df.withColumn("url_title", title).withColumn("url_date", date)


def _decoded(docs: DataFrame) -> Column:
    return F.col("body").cast("string")


def feed_items(feeds: DataFrame, max_items: int = 50) -> DataFrame:
    """(fetch_id, source, item_pos, url, title, publication_timestamp) per RSS item with title and link."""
    rss = F.from_xml(_decoded(feeds), "channel struct<item array<struct<title string, link string, pubDate string>>>")
    items = feeds.select("fetch_id", "source", "endpoint_pos", "fetched_at", F.posexplode(rss["channel"]["item"]).alias("p", "it"))
    cleaned = items.select(
        "fetch_id", "source", "endpoint_pos", "fetched_at", "p",
        clean_text(F.col("it.title")).alias("title"),
        clean_text(F.col("it.link")).alias("url"),
        parse_timestamp(F.col("it.pubDate")).alias("publication_timestamp"),
    ).where((F.col("title") != "") & (F.col("url") != ""))
    w = Window.partitionBy("fetch_id").orderBy("p")
    ranked = cleaned.withColumn("item_pos", (F.row_number().over(w) - 1).cast("int"))
    return ranked.where(F.col("item_pos") < max_items).drop("p")


HREF = r"""(?is)\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
ANCHOR = r"(?is)<a\b([^>]*)>((?:(?!<a\b|</a\s*>).)*)</a\s*>"
STRIP_BLOCKS = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"


def page_links(pages: DataFrame) -> DataFrame:
    """(fetch_id, link_pos, href, text) for each closed anchor with a non-empty href, in page order."""
    body = F.regexp_replace(_decoded(pages), STRIP_BLOCKS, " ")
    anchors = F.regexp_extract_all(body, F.lit(ANCHOR), 0)
    staged = pages.select("fetch_id", "source", "endpoint_pos", "fetched_at", F.posexplode(anchors).alias("p", "a"))
    attrs = F.regexp_extract(F.col("a"), ANCHOR, 1)
    inner = F.regexp_extract(F.col("a"), ANCHOR, 2)
    raw_href = F.coalesce(
        F.nullif(F.regexp_extract(attrs, HREF, 1), F.lit("")),
        F.nullif(F.regexp_extract(attrs, HREF, 2), F.lit("")),
        F.regexp_extract(attrs, HREF, 3),
    )
    links = staged.select(
        "fetch_id", "source", "endpoint_pos", "fetched_at", "p",
        unescape_html(raw_href).alias("href"),
        clean_text(F.regexp_replace(inner, r"<[^>]*>", " ")).alias("text"),
    ).where(F.trim(F.col("href")) != "")
    w = Window.partitionBy("fetch_id").orderBy("p")
    return links.withColumn("link_pos", (F.row_number().over(w) - 1).cast("int")).drop("p")


def listing_items(links: DataFrame, sources: DataFrame, max_items: int = 50) -> DataFrame:
    """Same-site article links resolved against the homepage, first per URL, first ``max_items`` per page."""
    reg = F.broadcast(sources.select("source", "homepage_url", F.col("url_rule").alias("__rule")))
    resolved = links.join(reg, "source", "inner").withColumn("url", urls.resolve(F.col("homepage_url"), F.col("href")))
    kept = resolved.where(
        (urls.site(F.col("url")) == urls.site(F.col("homepage_url")))
        & urls.article_rule_match(F.col("__rule"), F.col("url"))
    )
    first = kept.groupBy("fetch_id", "url").agg(
        F.min_by(F.struct("source", "endpoint_pos", "fetched_at", "link_pos", "text"), "link_pos").alias("r")
    ).select("fetch_id", "url", "r.*")
    w = Window.partitionBy("fetch_id").orderBy("link_pos")
    ranked = first.withColumn("item_pos", (F.row_number().over(w) - 1).cast("int")).where(F.col("item_pos") < max_items)
    return ranked.select("fetch_id", "source", "endpoint_pos", "fetched_at", "item_pos", "url", F.col("text").alias("title"))


def _ordered_by_lastmod(df: DataFrame, part_col: str, pos_col: str) -> Window:
    return Window.partitionBy(part_col).orderBy(F.col("__lm").desc_nulls_last(), F.col(pos_col))


def select_sitemaps(indexes: DataFrame, sources: DataFrame, max_items: int = 100) -> DataFrame:
    """(fetch_id, source, rank, sitemap_url, lastmod): child sitemaps chosen by the source's rule."""
    reg = F.broadcast(sources.select("source", "sitemap_rule"))
    xml = F.from_xml(_decoded(indexes), "sitemap array<struct<loc string, lastmod string>>")
    kids = indexes.join(reg, "source", "inner").where(F.col("sitemap_rule").isNotNull()).select(
        "fetch_id", "source", "sitemap_rule", F.posexplode(xml["sitemap"]).alias("p", "s")
    ).select(
        "fetch_id", "source", "sitemap_rule", "p",
        F.trim(F.coalesce(F.col("s.loc"), F.lit(""))).alias("sitemap_url"),
        parse_iso8601(F.col("s.lastmod")).alias("__lm"),
    )
    a = kids.where(F.col("sitemap_rule") == "A").withColumn("rank", (F.row_number().over(Window.partitionBy("fetch_id").orderBy("p")) - 1).cast("int"))
    a = a.where(F.col("rank") < max_items // 20 + 8)
    b = kids.where((F.col("sitemap_rule") == "B") & F.col("sitemap_url").contains("post-sitemap"))
    b = b.withColumn("rank", (F.row_number().over(_ordered_by_lastmod(b, "fetch_id", "p")) - 1).cast("int")).where(F.col("rank") < 10)
    return a.unionByName(b).select("fetch_id", "source", "rank", "sitemap_url", F.col("__lm").alias("lastmod"))


SKIP_PATHS = ("/wp-content/", "/author/", "/tag/", "/category/")


def sitemap_items(sitemaps: DataFrame, sources: DataFrame, max_items: int = 100) -> DataFrame:
    """(fetch_id, source, item_pos, url, title, publication_timestamp) from sitemaps by the source's rule."""
    reg = F.broadcast(sources.select("source", "homepage_url", "sitemap_rule", F.col("url_rule").alias("__rule")))
    xml = F.from_xml(_decoded(sitemaps), "url array<struct<loc string, lastmod string>>")
    entries = sitemaps.join(reg, "source", "inner").select(
        "fetch_id", "source", "endpoint_pos", "fetched_at", "homepage_url", "sitemap_rule", "__rule",
        F.posexplode(xml["url"]).alias("p", "u"),
    ).select(
        "fetch_id", "source", "endpoint_pos", "fetched_at", "homepage_url", "sitemap_rule", "__rule", "p",
        F.trim(F.coalesce(F.col("u.loc"), F.lit(""))).alias("url"),
        parse_iso8601(F.col("u.lastmod")).alias("__lm"),
    ).where(F.col("url") != "")
    lower_path = F.lower(urls.path(F.col("url")))
    a = entries.where((F.col("sitemap_rule") == "A") & urls.article_rule_match(F.col("__rule"), F.col("url")))
    a = a.withColumn("__order", F.struct(F.lit(0).alias("lm"), F.col("p")))
    b = entries.where(
        (F.col("sitemap_rule") == "B")
        & (urls.site(F.col("url")) == urls.site(F.col("homepage_url")))
        & ~F.exists(F.array(*[F.lit(s) for s in SKIP_PATHS]), lambda s: F.instr(lower_path, s) > 0)
    )
    b = b.withColumn("__order", F.struct((-F.coalesce(F.unix_micros("__lm"), F.lit(-(2 ** 62)))).alias("lm"), F.col("p")))
    both = a.unionByName(b)
    first = both.groupBy("fetch_id", "url").agg(
        F.min_by(F.struct("source", "endpoint_pos", "fetched_at", "__order"), "__order").alias("r")
    ).select("fetch_id", "url", "r.*")
    w = Window.partitionBy("fetch_id").orderBy("__order")
    ranked = first.withColumn("item_pos", (F.row_number().over(w) - 1).cast("int")).where(F.col("item_pos") < max_items)
    meta = url_metadata(ranked)
    return meta.select(
        "fetch_id", "source", "endpoint_pos", "fetched_at", "item_pos", "url",
        F.col("url_title").alias("title"), F.col("url_date").alias("publication_timestamp"),
    )


CANDIDATE_COLS = ("source", "url", "title", "publication_timestamp", "channel", "endpoint_pos", "fetched_at", "fetch_id", "item_pos")


def merge_candidates(feed: DataFrame, listing: DataFrame, sitemap: DataFrame, max_per_source: int = 100) -> DataFrame:
    """Channel-priority union: first row per (source, URL), then the first ``max_per_source`` per source."""
    def prep(df: DataFrame, channel: int) -> DataFrame:
        cols = df.columns
        pub = F.col("publication_timestamp") if "publication_timestamp" in cols else F.lit(None).cast("timestamp")
        return df.select("source", "url", "title", pub.alias("publication_timestamp"), F.lit(channel).alias("channel"),
                         "endpoint_pos", "fetched_at", "fetch_id", "item_pos")
    allc = prep(feed, 0).unionByName(prep(listing, 1)).unionByName(prep(sitemap, 2))
    order = F.struct("channel", F.col("endpoint_pos").isNull().alias("__epn"), "endpoint_pos", "fetched_at", "fetch_id", "item_pos")
    allc = allc.withColumn("__order", order)
    first = allc.groupBy("source", "url").agg(F.min_by(F.struct("title", "publication_timestamp", "channel", "__order"), "__order").alias("r"))
    first = first.select("source", "url", "r.*")
    w = Window.partitionBy("source").orderBy("__order")
    ranked = first.withColumn("rank", (F.row_number().over(w) - 1).cast("int")).where(F.col("rank") < max_per_source)
    return ranked.select("source", "rank", "url", "title", "publication_timestamp", F.col("channel").cast("int").alias("channel"))


def unseen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Candidates whose URL is not in the seen set."""
    return candidates.join(seen.select("url"), "url", "left_anti")


def seen_set(seen: DataFrame) -> DataFrame:
    """Distinct non-empty seen URLs (exact strings)."""
    return seen.select("url").where(F.col("url").isNotNull() & (F.col("url") != "")).distinct()


def update_seen(seen: DataFrame, emitted: DataFrame) -> DataFrame:
    """The seen set plus the newly emitted URLs."""
    return seen_set(seen.select("url").unionByName(emitted.select("url")))


def latest_fetch_per_url(articles: DataFrame) -> DataFrame:
    """The latest fetch (fetched_at, then fetch_id) of each article URL."""
    cols = [c for c in articles.columns if c != "url"]
    return articles.groupBy("url").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("f")
    ).select("url", "f.*")


def join_fetched(candidates: DataFrame, articles: DataFrame, sources: DataFrame) -> DataFrame:
    """Each candidate with its latest fetch; failed or missing fetches keep candidate title, date and default author.

    ``failed`` is true without a fetch, without a body or with an error. Page bodies aren't shuffled:
    read them by ``fetch_id``.
    """
    broken = F.col("body").isNull() | F.col("error").isNotNull()
    fetched = latest_fetch_per_url(articles.select("url", "fetch_id", "fetched_at", broken.alias("broken"), "error"))
    authors = F.broadcast(sources.select("source", F.coalesce(F.nullif(F.col("default_author"), F.lit("")), F.col("source")).alias("__author")))
    j = candidates.join(fetched, "url", "left").join(authors, "source", "left")
    failed = F.coalesce(F.col("broken"), F.lit(True))
    fetch_error = F.when(F.col("fetch_id").isNull(), F.lit("not_fetched")).otherwise(F.col("error"))
    author = F.coalesce(F.col("__author"), F.col("source"))
    return j.select(
        "source", "rank", "url", "fetch_id", fetch_error.alias("fetch_error"), failed.alias("failed"),
        F.when(failed, F.col("title")).alias("title"),
        F.when(failed, author).alias("author"),
        F.when(failed, F.col("publication_timestamp")).alias("publication_timestamp"),
    )


