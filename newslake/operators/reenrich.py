"""Enriching stored articles anew, and telling which columns that changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions import lexicons as lx
from newslake.functions.text import joined_text
from newslake.operators import enrich

#: The columns that are made from an article's words.
ENRICHED = (
    "tags", "keyword_frequency", "countries_mentioned", "currencies_mentioned", "companies_mentioned",
    "people_mentioned", "sentiment", "sentiment_score", "topic", "importance_score",
)


@dataclass(frozen=True)
class WordLists:
    """The vocabularies of all enrichment steps."""

    stopwords: tuple = lx.STOPWORDS
    countries: tuple = lx.COUNTRIES
    currencies: tuple = lx.CURRENCIES
    company_suffixes: tuple = lx.COMPANY_SUFFIXES
    positive: tuple = lx.POSITIVE_WORDS
    negative: tuple = lx.NEGATIVE_WORDS
    topics: tuple = lx.TOPICS


def _comparable(column: Column, kind: str) -> Column:
    """Maps can't be compared, but their sorted entries can."""
    return F.array_sort(F.map_entries(column)) if kind.startswith("map") else column


def reenriched(articles: DataFrame, words: WordLists = WordLists()) -> DataFrame:
    """``articles`` with the enrichment columns made anew from title, subtitle and content.

    ``changed_columns`` lists those that differ from before, by name: lists in elements or order, maps in
    any entry; null equals only null. All other columns, and repeated rows, stay as they are.
    """
    kinds = dict(articles.dtypes)
    old = articles.withColumn("__old", F.struct(*ENRICHED)).withColumn("__text", joined_text("title", "subtitle", "content"))
    new = enrich.with_tags(old, "__text", stopwords=words.stopwords)
    new = enrich.with_keywords(new, "__text", stopwords=words.stopwords)
    new = enrich.with_countries(new, "__text", countries=words.countries)
    new = enrich.with_currencies(new, "__text", currencies=words.currencies)
    new = enrich.with_companies(new, "__text", suffixes=words.company_suffixes)
    new = enrich.with_people(new, "__text", suffixes=words.company_suffixes, countries=words.countries)
    new = enrich.with_sentiment(new, "__text", words.positive, words.negative, stopwords=words.stopwords)
    new = enrich.with_topic(new, "__text", words.topics)
    new = enrich.with_importance(new, "__text", words.positive, words.negative)
    changed = [
        F.when(~_comparable(F.col(c), kinds[c]).eqNullSafe(_comparable(F.col("__old")[c], kinds[c])), F.lit(c))
        for c in sorted(ENRICHED)
    ]
    return new.select(*articles.columns, F.array_compact(F.array(*changed)).alias("changed_columns"))
