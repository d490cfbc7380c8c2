"""Jobs over fetched documents: source lookup, URL frontier, seen state and fetch reports."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions import urls
from newslake.operators import enrich, frontier
from newslake.session import new_work_dir
from newslake.sources.tables import read_optional_table, read_table


def _fetch(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_log")


def _sources(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_sources")


def _kind(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return _fetch(spark, root).where((F.col("kind") == kind) & F.col("body").isNotNull())


def attach_source_info(spark: SparkSession, root: str) -> DataFrame:
    """Each fetched document with its source's country, language, homepage and default author."""
    docs = frontier.attach_source(_fetch(spark, root).select("fetch_id", "source"), _sources(spark, root))
    return docs.select("fetch_id", "source", "country", "language", "homepage_url", "author_default")


def filter_article_urls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (source, url) pairs of fetched documents whose path fits the source's article rule."""
    pairs = _fetch(spark, root).select("source", "url").distinct()
    return frontier.filter_article_urls(pairs, _sources(spark, root)).select("source", "url")


def url_title_and_date(spark: SparkSession, root: str) -> DataFrame:
    """Title and publication date derived from each fetched article URL."""
    u = _fetch(spark, root).where(F.col("kind") == "article").select("url").distinct()
    return frontier.url_metadata(u).select("url", F.col("url_title").alias("title"), F.col("url_date").alias("publication_timestamp"))


def normalize_fetch_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct fetched URL made safe to fetch."""
    u = _fetch(spark, root).select("url").distinct()
    return u.select("url", urls.fetch_url(F.col("url")).alias("fetch_url"))


def _seen(spark: SparkSession, root: str) -> DataFrame:
    return frontier.seen_set(read_optional_table(spark, root, "seen_urls", "url string, saved_at timestamp"))


def read_seen_state(spark: SparkSession, root: str) -> DataFrame:
    """URLs the collector has already emitted."""
    return _seen(spark, root)


def update_seen_set(spark: SparkSession, root: str) -> DataFrame:
    """Seen set after a run that emitted every fetched article URL; saved as sorted URL arrays."""
    emitted = _fetch(spark, root).where(F.col("kind") == "article").select("url")
    updated = frontier.update_seen(_seen(spark, root), emitted)
    out = new_work_dir(spark, "seen")
    save_seen_arrays(updated, out)
    return updated


def save_seen_arrays(seen: DataFrame, path: str) -> None:
    """Write the seen set as JSON arrays of URLs, globally sorted across range-partitioned files."""
    ranged = seen.repartitionByRange("url").sortWithinPartitions("url")
    arrays = ranged.select(F.spark_partition_id().alias("part"), "url").groupBy("part").agg(
        F.to_json(F.sort_array(F.collect_list("url"))).alias("value")
    )
    arrays.select("value").write.mode("overwrite").text(path)


def article_ids(spark: SparkSession, root: str, digest_chars: int = 6) -> DataFrame:
    """Article ID of each fetched article: source slug, fetch day and a short URL hash."""
    a = _fetch(spark, root).where(F.col("kind") == "article")
    return a.select("fetch_id", enrich.article_id(F.col("source"), F.col("url"), F.col("fetched_at"), digest_chars).alias("article_id"))


def fetch_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source and kind: attempts, failures, failure share, commonest error and distinct URLs."""
    f = _fetch(spark, root).select("source", "kind", "url", "error", F.col("body").isNull().alias("no_body"))
    failed = F.col("error").isNotNull() | F.col("no_body")
    base = f.groupBy("source", "kind").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(failed).alias("failures"),
        F.count_distinct("url").alias("distinct_urls"),
    )
    errors = (
        f.where(F.col("error").isNotNull()).groupBy("source", "kind", "error").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("source", "kind").agg(F.min_by("error", F.struct(-F.col("n"), F.col("error"))).alias("top_error"))
    )
    joined = base.join(errors, ["source", "kind"], "left")
    return joined.select(
        "source", "kind", "fetches", "failures",
        (F.col("failures") / F.col("fetches")).alias("failure_share"), "top_error", "distinct_urls",
    )


def url_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """URLs naming the same page in different spellings, grouped by canonical form."""
    u = _fetch(spark, root).select("url").distinct().withColumn("canonical", urls.canonical(F.col("url")))
    return u.groupBy("canonical").agg(
        F.count(F.lit(1)).alias("variant_count"), F.sort_array(F.collect_list("url")).alias("variants")
    ).where(F.col("variant_count") >= 2)


def _feed(spark, root, max_items=50):
    return frontier.feed_items(_kind(spark, root, "feed"), max_items)


def _links(spark, root):
    return frontier.page_links(_kind(spark, root, "listing"))


def _listing(spark, root, max_items=50):
    return frontier.listing_items(_links(spark, root), _sources(spark, root), max_items)


def _sitemap(spark, root, max_items=100):
    return frontier.sitemap_items(_kind(spark, root, "sitemap"), _sources(spark, root), max_items)


def feed_items(spark: SparkSession, root: str) -> DataFrame:
    """Candidate articles of every RSS feed document."""
    return _feed(spark, root).select("fetch_id", "source", "item_pos", "url", "title", "publication_timestamp")


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """Hyperlinks of every listing page in page order."""
    return _links(spark, root).select("fetch_id", "link_pos", "href", "text")


def listing_items(spark: SparkSession, root: str) -> DataFrame:
    """Same-site article candidates of every listing page."""
    return _listing(spark, root).select("fetch_id", "source", "item_pos", "url", "title")


def select_sitemaps(spark: SparkSession, root: str) -> DataFrame:
    """Child sitemaps chosen from each sitemap index."""
    return frontier.select_sitemaps(_kind(spark, root, "sitemap_index"), _sources(spark, root))


def sitemap_items(spark: SparkSession, root: str) -> DataFrame:
    """Candidate article URLs of every sitemap."""
    return _sitemap(spark, root).select("fetch_id", "source", "item_pos", "url", "title", "publication_timestamp")


def _merged(spark, root, max_per_source=100):
    return frontier.merge_candidates(_feed(spark, root), _listing(spark, root), _sitemap(spark, root), max_per_source)


def merge_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of all channels merged by priority, one per URL, capped per source."""
    return _merged(spark, root)


def unseen_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Merged candidates the collector has not emitted before."""
    return frontier.unseen(_merged(spark, root), _seen(spark, root)).select("source", "rank", "url", "channel")


def join_fetched_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Each merged candidate with its fetched page, failed and missing fetches flagged."""
    articles = _fetch(spark, root).where(F.col("kind") == "article")
    j = frontier.join_fetched(_merged(spark, root), articles, _sources(spark, root))
    return j.select("source", "rank", "url", "fetch_id", "fetch_error", "title", "author", "publication_timestamp")


def frontier_channel_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per source and channel: URLs found, URLs shared with another channel, URLs the merge kept from it."""
    names = {0: "feed", 1: "listing", 2: "sitemap"}
    found = (
        _feed(spark, root).select("source", "url", F.lit(0).alias("channel"))
        .unionByName(_listing(spark, root).select("source", "url", F.lit(1).alias("channel")))
        .unionByName(_sitemap(spark, root).select("source", "url", F.lit(2).alias("channel")))
        .distinct()
    )
    per_url = found.groupBy("source", "url").agg(F.count(F.lit(1)).alias("channels"))
    kept = _merged(spark, root).select("source", "url", F.col("channel").alias("kept_channel"))
    j = found.join(per_url, ["source", "url"]).join(kept, ["source", "url"], "left")
    name = F.element_at(F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))]), F.col("channel"))
    return j.groupBy("source", name.alias("channel")).agg(
        F.count(F.lit(1)).alias("urls"),
        F.count_if(F.col("channels") > 1).alias("shared"),
        F.count_if(F.col("kept_channel") == F.col("channel")).alias("kept"),
    )


