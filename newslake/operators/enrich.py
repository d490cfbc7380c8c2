"""Enriching articles: tags, keywords, entities, sentiment, topic, scores, IDs, lineage.

All functions take a DataFrame and the name of a text column (or the columns
to join into one) and add columns. Lexicons are parameters; the defaults are
in :mod:`newslake.functions.lexicons`. Everything runs as Spark SQL
expressions within the row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.functions import lexicons as lx
from newslake.functions.text import WS, round_half_even, slug
from newslake.functions.tokens import letter_words, with_top_terms, without


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_tags(df: DataFrame, text: str, out: str = "tags", stopwords=lx.STOPWORDS, limit: int = 8) -> DataFrame:
    """``out``: the ``limit`` most frequent non-stopword words of 4+ letters, ties by first occurrence."""
    tmp = f"__{out}_words"
    staged = df.withColumn(tmp, without(letter_words(text, 4), stopwords))
    ranked = with_top_terms(staged, tmp, f"__{out}_top", limit)
    return ranked.withColumn(out, F.transform(F.col(f"__{out}_top"), lambda t: t["word"])).drop(tmp, f"__{out}_top")


def with_keyword_terms(df: DataFrame, text: str, out: str = "keyword_terms", stopwords=lx.STOPWORDS, limit: int = 15) -> DataFrame:
    """``out``: array<struct<word, count>> of the top non-stopword words of 3+ letters, in rank order."""
    tmp = f"__{out}_words"
    staged = df.withColumn(tmp, without(letter_words(text, 3), stopwords))
    return with_top_terms(staged, tmp, out, limit).drop(tmp)


def with_keywords(df: DataFrame, text: str, out: str = "keyword_frequency", stopwords=lx.STOPWORDS, limit: int = 15) -> DataFrame:
    """``out``: word-to-count map of the top non-stopword words of 3+ letters."""
    tmp = f"__{out}_terms"
    staged = with_keyword_terms(df, text, tmp, stopwords, limit)
    pairs = F.transform(F.col(tmp), lambda t: F.struct(t["word"], t["count"]))
    return staged.withColumn(out, F.map_from_entries(pairs)).drop(tmp)


def _term_lookup(text, terms, out_case) -> Column:
    """Distinct whole-word, case-insensitive matches of ``terms``, sorted, at most 20."""
    ordered = sorted(terms, key=len, reverse=True)
    alternation = "|".join(_escape(t) for t in ordered)
    pattern = rf"(?iU)(?<![\w])({alternation})(?![\w])"
    canon = F.create_map(*[x for t in terms for x in (F.lit(t.lower()), F.lit(out_case(t)))])
    found = F.regexp_extract_all(_col(text), F.lit(pattern), 1)
    mapped = F.transform(found, lambda m: F.try_element_at(canon, F.lower(m)))
    return F.slice(F.array_sort(F.array_distinct(mapped)), 1, 20)


def _escape(term: str) -> str:
    out = []
    for ch in term:
        out.append("\\" + ch if not ch.isalnum() and ch != " " else ch)
    return "".join(out).replace(" ", r"\ ")


def with_countries(df: DataFrame, text: str, out: str = "countries_mentioned", countries=lx.COUNTRIES) -> DataFrame:
    """``out``: country terms found as whole words in any case, in the list's spelling."""
    return df.withColumn(out, _term_lookup(text, countries, lambda t: t))


def with_currencies(df: DataFrame, text: str, out: str = "currencies_mentioned", currencies=lx.CURRENCIES) -> DataFrame:
    """``out``: currency terms found as whole words in any case, upper-cased."""
    return df.withColumn(out, _term_lookup(text, currencies, lambda t: t.upper()))


def company_pattern(suffixes=lx.COMPANY_SUFFIXES) -> str:
    """One to four capitalised words, then a suffix word, bounded by word boundaries."""
    word = r"[A-Z][A-Za-z&.\-]+"
    alternation = "|".join(_escape(s) for s in suffixes)
    return rf"(?U)\b({word}(?:{WS}+{word}){{0,3}}{WS}+(?:{alternation}))\b"


PEOPLE_PATTERN = rf"(?U)\b([A-Z][a-z]+(?:{WS}+[A-Z][a-z]+){{1,2}})\b"


def with_companies(df: DataFrame, text: str, out: str = "companies_mentioned", suffixes=lx.COMPANY_SUFFIXES, all_out: str | None = None) -> DataFrame:
    """``out``: distinct company names (sorted, at most 20); ``all_out`` keeps every distinct one."""
    found = F.array_sort(F.array_distinct(F.regexp_extract_all(_col(text), F.lit(company_pattern(suffixes)), 1)))
    if all_out:
        return df.withColumn(all_out, found).withColumn(out, F.slice(F.col(all_out), 1, 20))
    return df.withColumn(out, F.slice(found, 1, 20))


def with_people(
    df: DataFrame, text: str, out: str = "people_mentioned", suffixes=lx.COMPANY_SUFFIXES,
    countries=lx.COUNTRIES,
) -> DataFrame:
    """``out``: runs of 2-3 capitalised words that are not companies, countries or suffix-bearing."""
    tmp = f"__{out}_companies"
    staged = with_companies(df, text, f"__{out}_c20", suffixes, all_out=tmp)
    found = F.regexp_extract_all(_col(text), F.lit(PEOPLE_PATTERN), 1)
    suffix_words = F.array(*[F.lit(s) for s in suffixes])

    def suffix_hit(p: Column) -> Column:
        return F.exists(suffix_words, lambda s: F.instr(p, s) > 0)

    kept = F.filter(
        found,
        lambda p: ~F.array_contains(F.col(tmp), p) & ~p.isin(*countries) & ~suffix_hit(p),
    )
    return staged.withColumn(out, F.slice(F.array_sort(F.array_distinct(kept)), 1, 20)).drop(tmp, f"__{out}_c20")


def with_sentiment(
    df: DataFrame, text: str, positive=lx.POSITIVE_WORDS, negative=lx.NEGATIVE_WORDS,
    threshold: float = lx.SENTIMENT_THRESHOLD, stopwords=lx.STOPWORDS,
) -> DataFrame:
    """Adds positive_hits, negative_hits, sentiment_score (2 places) and sentiment label."""
    words = without(letter_words(text, 3), stopwords)
    staged = df.withColumn("__sent_words", words)
    w = F.col("__sent_words")
    p = F.size(F.filter(w, lambda x: x.isin(*positive))).cast("int")
    n = F.size(F.filter(w, lambda x: x.isin(*negative))).cast("int")
    staged = staged.withColumn("positive_hits", p).withColumn("negative_hits", n).drop("__sent_words")
    pc, nc = F.col("positive_hits"), F.col("negative_hits")
    total = pc + nc
    raw = (pc - nc).cast("double") / total.cast("double")
    score = F.when(total == 0, F.lit(0.0)).otherwise(round_half_even(raw, 2))
    staged = staged.withColumn("sentiment_score", score)
    label = (
        F.when(F.col("sentiment_score") > threshold, F.lit("positive"))
        .when(F.col("sentiment_score") < -threshold, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )
    return staged.withColumn("sentiment", label)


def with_topic(df: DataFrame, text: str, topics=lx.TOPICS, default: str = lx.DEFAULT_TOPIC) -> DataFrame:
    """Adds topic (the topic with most keyword substrings, earlier wins ties) and topic_score."""
    lower = F.lower(_col(text))
    scored = []
    for pos, (name, keywords) in enumerate(topics):
        score = sum((F.instr(lower, kw) > 0).cast("int") for kw in keywords)
        scored.append(F.struct(score.alias("score"), F.lit(-pos).alias("neg_pos"), F.lit(name).alias("topic")))
    best = F.array_max(F.array(*scored))
    staged = df.withColumn("__topic_best", best)
    b = F.col("__topic_best")
    return (
        staged.withColumn("topic", F.when(b["score"] > 0, b["topic"]).otherwise(F.lit(default)))
        .withColumn("topic_score", b["score"].cast("int"))
        .drop("__topic_best")
    )


def with_importance(df: DataFrame, text: str, positive=lx.POSITIVE_WORDS, negative=lx.NEGATIVE_WORDS) -> DataFrame:
    """Adds tokens (3+ letter words, stopwords kept) and importance_score (2 places)."""
    staged = df.withColumn("__imp_words", letter_words(text, 3))
    w = F.col("__imp_words")
    hits = F.size(F.filter(w, lambda x: x.isin(*positive, *negative)))
    staged = staged.withColumn("tokens", F.size(w).cast("int")).withColumn("__imp_hits", hits)
    raw = F.least(
        F.lit(1.0),
        F.lit(0.25) + F.col("tokens").cast("double") / F.lit(1200.0) + F.col("__imp_hits").cast("double") / F.lit(20.0),
    )
    return staged.withColumn("importance_score", round_half_even(raw, 2)).drop("__imp_words", "__imp_hits")


REQUIRED_FIELDS = ("title", "publication_timestamp", "url", "content")


def with_quality(df: DataFrame, content: str = "content", fetch_error=None) -> DataFrame:
    """Adds missing_fields, is_valid, content_length and quality_score.

    A required field is missing when null or ''. ``fetch_error`` is a boolean
    column; when true, 'fetch_error' counts as a missing field too.
    """
    missing = []
    for name in REQUIRED_FIELDS:
        c = F.col(name)
        if dict(df.dtypes).get(name) == "string":
            absent = c.isNull() | (c == "")
        else:
            absent = c.isNull()
        missing.append(F.when(absent, F.lit(name)))
    if fetch_error is not None:
        missing.append(F.when(fetch_error, F.lit("fetch_error")))
    arr = F.array_sort(F.array_distinct(F.array_compact(F.array(*missing))))
    staged = df.withColumn("missing_fields", arr)
    staged = staged.withColumn("content_length", F.coalesce(F.length(F.col(content)), F.lit(0)).cast("int"))
    staged = staged.withColumn("is_valid", F.size("missing_fields") == 0)
    n = F.size("missing_fields").cast("double")
    length_score = F.least(F.lit(1.0), F.col("content_length").cast("double") / F.lit(1500.0))
    raw = F.greatest(F.lit(0.0), F.lit(0.6) * (F.lit(1.0) - n / F.lit(5.0)) + F.lit(0.4) * length_score)
    return staged.withColumn("quality_score", round_half_even(raw, 2))


def article_id(source, url, scraped_at, digest_chars: int = 6) -> Column:
    """``<source slug>_<scrape yyyyMMdd>_<first digest_chars hex of sha1(url)>``."""
    digest = F.substring(F.sha1(F.encode(_col(url), "UTF-8")), 1, digest_chars)
    return F.concat_ws("_", slug(source), F.date_format(_col(scraped_at), "yyyyMMdd"), digest)


def with_governance(df: DataFrame, retention: str = lx.RETENTION_POLICY) -> DataFrame:
    """Adds lineage_id, raw_storage_path, silver_processed, gold_aggregated, retention_policy."""
    lineage = F.concat(F.lit("lineage_"), F.substring(F.sha1(F.encode(F.col("article_id"), "UTF-8")), 1, 12))
    path = F.concat(
        F.lit("/bronze/"), slug(F.col("source")), F.lit("/"),
        F.date_format(F.col("scraping_timestamp"), "yyyy/MM/dd/HH"), F.lit("/"),
        F.col("article_id"), F.lit(".json"),
    )
    return (
        df.withColumn("lineage_id", lineage)
        .withColumn("raw_storage_path", path)
        .withColumn("silver_processed", F.col("is_valid"))
        .withColumn("gold_aggregated", F.lit(False))
        .withColumn("retention_policy", F.lit(retention))
    )


def reading_minutes(words: Column, wpm: int = 220) -> Column:
    """0 with no words, else max(1, words / wpm rounded half to even)."""
    return F.when(words == 0, F.lit(0)).otherwise(
        F.greatest(F.lit(1), F.bround(words.cast("double") / F.lit(float(wpm)), 0).cast("int"))
    ).cast("int")


def word_count(c) -> Column:
    """Number of maximal runs of Unicode word characters."""
    return F.regexp_count(_col(c), F.lit(r"(?U)\w+")).cast("int")
