"""Enrichment, event filters, flattening and messages on a few made-up texts, with the results written out."""

import hashlib
import json
from datetime import datetime

from pyspark.sql import functions as F

from newslake.operators import enrich

TEXT = "Atlas Bank and Big Oil Group met Jane Smith in the united states. Jane Smith likes USD, euros and usd; Maroc gains, risk falls, profit gains."


def test_entities_sentiment_topic_and_importance(spark):
    df = spark.createDataFrame([(1, TEXT), (2, ""), (3, "oil bank"), (4, "Prices fall and crisis")], "i int, text string")
    for add in (enrich.with_countries, enrich.with_currencies, enrich.with_companies, enrich.with_people, enrich.with_sentiment, enrich.with_topic, enrich.with_importance):
        df = add(df, "text")
    rows = {r.i: r for r in df.collect()}
    full = rows[1]
    assert full.countries_mentioned == ["Maroc", "United States"] and full.currencies_mentioned == ["EUROS", "USD"]
    assert full.companies_mentioned == ["Atlas Bank", "Big Oil Group"] and full.people_mentioned == ["Jane Smith"]
    assert (full.positive_hits, full.negative_hits, full.sentiment_score, full.sentiment) == (3, 2, 0.2, "positive")
    assert (rows[2].sentiment, rows[2].topic, rows[2].tokens, rows[2].importance_score) == ("neutral", "Business", 0, 0.25)
    assert (rows[3].topic, rows[3].topic_score) == ("Oil Market", 1)
    assert (rows[4].sentiment, rows[4].sentiment_score, rows[4].topic, rows[4].importance_score) == ("negative", -1.0, "Inflation", 0.35)


def test_quality_identifiers_and_lineage(spark):
    schema = "title string, publication_timestamp timestamp, url string, content string, source string, scraping_timestamp timestamp"
    at = datetime(2026, 1, 2, 3)
    df = spark.createDataFrame([("t", at, "https://s.example/a", "x" * 750, "L'Écho 24", at), ("", None, "https://s.example/b", None, "S", at)], schema)
    scored = enrich.with_quality(df).withColumn("article_id", enrich.article_id("source", "url", "scraping_timestamp"))
    good, bad = enrich.with_governance(scored).orderBy("url").collect()
    assert (good.missing_fields, good.is_valid, good.content_length, good.quality_score) == ([], True, 750, 0.8)
    assert (bad.missing_fields, bad.is_valid, bad.quality_score) == (["content", "publication_timestamp", "title"], False, 0.24)
    assert good.article_id == f"l_cho_24_20260102_{hashlib.sha1(b'https://s.example/a').hexdigest()[:6]}"
    assert good.raw_storage_path == f"/bronze/l_cho_24/2026/01/02/03/{good.article_id}.json"
    assert len(good.lineage_id) == 20 and good.silver_processed and not bad.silver_processed and good.retention_policy == "365_days"


def event(**groups):
    whole = {"metadata": {"article_id": "a", "source": "S"}, "article": {"url": "u", "title": "t"}, "quality": {"is_valid": True}}
    return json.dumps({**whole, **groups})
