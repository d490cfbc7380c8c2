"""Trends, relevance search, snapshot history and line fates, on small made-up rows."""

import json
import math
import shutil
from datetime import date, datetime, timedelta

from newslake.operators import search, trends
from newslake.operators.cube import DIMENSIONS, article_cube
from newslake.operators.revisions import revision_history
from newslake.plans.publish import build_gold

DAY = datetime(2026, 1, 10, 12)


def test_trends_count_absent_days_as_zero(spark, silver_table):
    def article(day, *tags, sentiment=None, **more):
        return {"article_id": "x", "publication_timestamp": DAY + timedelta(days=day), "tags": list(tags), "sentiment": sentiment, **more}

    rows = [article(-8, "old"), article(-7, "oil", "oil"), article(-1, "oil"), article(0, "oil", "oil", "gas", None, " ", sentiment="negative"),
            article(0, "oil", "bonds", sentiment="positive"), article(0, "old", "Oil", sentiment="Positive"), article(8, "oil"),
            {"article_id": "undated", "tags": ["gas"]}, article(0, publication_timestamp=None, scraping_timestamp=DAY, tags=["gas"])]
    found = trends.daily_trends(silver_table(*rows), k=3, days=7).where("metric = 'tags'").orderBy("day", "rank").collect()
    today = [tuple(r)[2:] for r in found if r.day == date(2026, 1, 10)]
    assert today == [(1, "gas", 2, 0, 2.0, 0, 1), (2, "oil", 2, 2, 2 - 2 / 7, 1, 1), (3, "Oil", 1, 0, 1.0, 0, 0)]
    assert [tuple(r)[2:] for r in found if r.day == date(2026, 1, 18)] == [(1, "oil", 1, 0, 1.0, 0, 0)]
    assert [tuple(r)[3:7] for r in found if r.day == date(2026, 1, 9)] == [("oil", 1, 1, 1 - 1 / 7)]
    assert trends.daily_trends(silver_table()).count() == 0


TEXTS = {"a": "Oil prices, oil and OIL.", "b": "prices of bonds", "c": "", "d": None, "e": "Pétrole 2026: oil " + "filler " * 30, "f": "oil prices, oil and oil"}


def brute_scores(words):
    split = {i: "".join(ch if ch.isalnum() else " " for ch in (t or "").lower()).split() for i, t in TEXTS.items()}
    mean, scores = sum(map(len, split.values())) / len(split), {}
    for word in words:
        n = sum(word in s for s in split.values())
        for i, s in split.items():
            if f := s.count(word):
                rarity = math.log(1 + (len(split) - n + 0.5) / (n + 0.5))
                scores[i] = scores.get(i, 0) + rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(s) / mean))
    return [(i, round(s, 6)) for i, s in sorted(scores.items(), key=lambda x: (-round(x[1], 6), x[0]))]


def test_search_ranks_and_reads_only_the_words_asked_for(spark, tmp_path):
    folder = str(tmp_path / "index")
    search.write_index(spark.createDataFrame(list(TEXTS.items()), "article_id string, body string"), "body", folder)
    asked = {"energy": ["Oil prices", "oil", "pétrole"], "none": ["absent", "?"], "debt": ["bonds"]}
    found = search.search_index(spark, folder, asked, k=3).orderBy("search", "rank").collect()
    expected = [("debt", 1, *brute_scores(["bonds"])[0])]
    expected += [("energy", rank, *row) for rank, row in enumerate(brute_scores(["oil", "prices", "pétrole"])[:3], 1)]
    assert [tuple(r) for r in found] == expected
    # Without the other buckets a later search still finds everything.
    kept = spark.range(1).select(search._bucket(search.F.lit("bonds")).alias("b")).first().b
    for part in (tmp_path / "index" / "entries").glob("bucket=*"):
        if part.name != f"bucket={kept}":
            shutil.rmtree(part)
    assert [tuple(r)[2:] for r in search.search_index(spark, folder, {"debt": ["bonds"]}).collect()] == brute_scores(["bonds"])


def test_an_empty_index_finds_nothing(spark, tmp_path):
    search.write_index(spark.createDataFrame([], "article_id string, body string"), "body", str(tmp_path / "index"))
    assert search.search_index(spark, str(tmp_path / "index"), {"s": ["oil"]}).count() == 0


def history_rows():
    def article(i, day, source, **more):
        return {"article_id": i, "silver_processed_at": DAY + timedelta(days=day), "bronze_object": "o", "url": i, "title": i, "source": source, **more}

    return [
        article("a", 0, "S1", tags=["x", "x", " ", None], quality_score=0.5, sentiment_score=0.1, publication_timestamp=DAY),
        article("b", 0, None, tags=["y"], topic="T", scraping_timestamp=DAY),
        article("c", 1, "S2", tags=["y", "z"], quality_score=0.75, publication_timestamp=DAY + timedelta(days=1)),
        article("a", 1, "later copy"), article("", 1, "no ID"),
        article("d", 4, "S1", quality_score=1.0, sentiment_score=-0.3, publication_timestamp=DAY - timedelta(days=9)),
        article("c", 5, "later copy"),
    ]


def test_cube_covers_every_subset(spark, silver_table):
    rows = [{"source": "S", "topic": "T", "sentiment_score": 0.1, "publication_timestamp": DAY}, {"source": "S", "sentiment_score": -0.1, "scraping_timestamp": DAY},
            {"source": None, "quality_score": 0.5}]
    found = {(r.grouped_by, *[r[d] for d in DIMENSIONS]): tuple(r)[7:] for r in article_cube(silver_table(*rows)).collect()}
    assert len({key[0] for key in found}) == 64
    for subset in {key[0] for key in found}:
        assert sum(counts[0] for key, counts in found.items() if key[0] == subset) == 3
    blank = (None,) * 6
    assert found[("", *blank)] == (3, 0.0, 0.5) and str(found[("", *blank)][1]) == "0.0"
    assert found[("day", *blank)] == (1, None, 0.5) and found[("day", DAY.date(), *blank[1:])] == (2, 0.0, None)
    assert found[("source", None, "unknown", *blank[2:])] == (1, None, 0.5)
    assert found[("source,topic", None, "S", None, None, "unknown", None)] == (1, -0.1, None)
    assert article_cube(silver_table()).count() == 0


def test_revisions_hold_until_the_next_change(spark, silver_table):
    def row(hour, title, content="c", i="a", url="u", obj="o"):
        return {"article_id": i, "url": url, "title": title, "content": content, "bronze_object": obj, "silver_processed_at": DAY + timedelta(hours=hour)}

    rows = [row(0, "one"), row(0, "one"), row(1, "one"), row(2, "two", None), row(3, "two", None), row(4, "one"), row(4, None, obj="p"), row(0, "x", url="v"), row(0, "y", i="")]
    found = revision_history(silver_table(*rows)).orderBy("url", "version").collect()
    hours = [None if r.valid_to is None else (r.valid_to - DAY).seconds // 3600 for r in found]
    assert [(r.url, r.version, r.title, r.changed_columns) for r in found] == [
        ("u", 1, "one", []), ("u", 2, "two", ["content", "title"]), ("u", 3, "one", ["content", "title"]), ("u", 4, None, ["title"]), ("v", 1, "x", [])]
    assert hours == [2, 4, 4, None, None]
