"""Full-text search: a word index kept as Parquet, and relevance ranking of its articles.

The index is written once and serves any number of searches. Its entries lie in buckets by word, in the
order of the words, so a search reads only the buckets and row groups of its own words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.functions.tokens import top_terms

#: Buckets of an index; a search of a few words reads a few of them.
BUCKETS = 64
#: How soon more occurrences of a word stop to matter, and how much long articles are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
WORD = r"(?U)[\p{L}\p{N}]+"
ENTRIES_SCHEMA = "word string, article_id string, occurrences int, article_words int, bucket int"
SIZE_SCHEMA = "articles long, mean_words double"


def words_of(text) -> F.Column:
    """The maximal runs of letters and digits of a lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _bucket(word) -> F.Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(articles: DataFrame, text: str, folder: str) -> None:
    """Index ``articles`` (article_id and a text column) in a new ``folder``.

    ``entries`` holds how often each article has each word, ``size`` the number of articles and their mean
    length. Words are counted inside each row. A null text has no words but its article counts.
    """
    counted = articles.select("article_id", words_of(F.coalesce(text, F.lit(""))).alias("words"))
    entries = counted.select("article_id", F.size("words").alias("article_words"), F.explode(top_terms("words", None)).alias("t")).select(
        F.col("t.word").alias("word"), "article_id", F.col("t.count").alias("occurrences"), "article_words", _bucket(F.col("t.word")).alias("bucket")
    )
    # A bucket that holds a very common word is divided by size.
    by_bucket = entries.hint("rebalance", "bucket").sortWithinPartitions("bucket", "word", "article_id")
    by_bucket.write.partitionBy("bucket").parquet(f"{folder}/entries")
    size = counted.agg(F.count(F.lit(1)).alias("articles"), F.avg(F.size("words")).alias("mean_words"))
    size.write.parquet(f"{folder}/size")


def search_index(spark: SparkSession, folder: str, searches: dict[str, list[str]], k: int = 10) -> DataFrame:
    """(search, rank, article_id, score): each search's ``k`` most relevant articles of the index in ``folder``.

    A search is a list of keywords; its terms are their distinct words. An article scores for each term
    that it holds: more for a rare term, for several occurrences and for a short article (Okapi BM25).
    Scores are rounded to 6 places, ties go to the smaller article_id. Searches without a word, or with
    none that occurs, have no rows.
    """
    saved = spark.createDataFrame([(name, " ".join(keywords)) for name, keywords in searches.items()], "search string, keywords string")
    terms = saved.select("search", F.explode(F.array_distinct(words_of("keywords"))).alias("word"))
    asked = [(r.word, r.bucket) for r in terms.select("word", _bucket(F.col("word")).alias("bucket")).distinct().collect()]
    entries = spark.read.schema(ENTRIES_SCHEMA).parquet(f"{folder}/entries")
    found = entries.where(F.col("bucket").isin(sorted({b for _, b in asked})) & F.col("word").isin(sorted(w for w, _ in asked)))
    size = spark.read.schema(SIZE_SCHEMA).parquet(f"{folder}/size").first()
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log1p((size.articles - F.col("n") + 0.5) / (F.col("n") + 0.5))
    # A row for each term of each search.
    weighted = F.broadcast(terms.join(holders, "word").select("search", "word", rarity.alias("rarity")))
    length = F.lit(1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * F.col("article_words") / F.lit(size.mean_words or 1.0)
    gain = F.col("rarity") * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + SATURATION * length)
    scores = found.join(weighted, "word").groupBy("search", "article_id").agg(F.round(F.sum(gain), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "article_id")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("search", "rank", "article_id", "score")
