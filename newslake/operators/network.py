"""The network of entities that articles name together, and who stands at its centre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.session import stored

ENTITY_COLUMNS = ("companies_mentioned", "people_mentioned", "countries_mentioned", "currencies_mentioned")
#: A value with anything but white space.
TEXT = r"(?U)\S"
#: Share of a score that follows the links; the rest is spread evenly.
DAMPING = 0.85
#: Steps between two tests of the accuracy.
STEPS = 4


def article_entities(articles: DataFrame) -> DataFrame:
    """Each article's distinct entities as an array ``entities`` of (kind, value); null and blank values are dropped."""

    def of_kind(kind: str) -> Column:
        named = F.filter(F.coalesce(kind, F.array()), lambda v: v.rlike(TEXT))
        return F.transform(named, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    return articles.select(F.array_sort(F.array_distinct(F.concat(*map(of_kind, ENTITY_COLUMNS)))).alias("entities"))


def partner_weights(entities: DataFrame) -> DataFrame:
    """(a, b, weight): how many articles name both entities, each pair in both directions."""
    first = entities.select("entities", F.posexplode("entities").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("entities", F.col("at") + 2, F.size("entities"))).alias("b"))
    # A pair is counted in one direction and turned round afterwards, which halves the shuffle.
    counted = stored(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight")))
    return counted.union(counted.select("b", "a", "weight"))


def entity_ranks(articles: DataFrame, accuracy: float = 5e-4) -> DataFrame:
    """(kind, value, article_count, partner_count, score) of every entity that an article names with another.

    An entity's score is an even share of 0.15, and 0.85 of what its partners pass on: each shares its
    score among its own partners by the number of common articles. Scores sum to 1 and differ from the
    exact solution by at most the share ``accuracy``. Articles must be unique. Without partners there
    are no rows.
    """
    entities = article_entities(articles)
    links = partner_weights(entities)
    counts = entities.select(F.explode("entities").alias("a")).groupBy("a").agg(F.count(F.lit(1)).alias("article_count"))
    nodes = links.groupBy("a").agg(F.count(F.lit(1)).alias("partner_count"), F.sum("weight").alias("total"))
    nodes = stored(nodes.join(counts, "a"))
    base = (1 - DAMPING) / max(nodes.count(), 1)
    scores = nodes.select("a", "total", F.lit(base / (1 - DAMPING)).alias("score"), F.lit(0.0).alias("before"))
    weight = 1.0
    while True:
        for _ in range(STEPS):
            passed = links.join(scores.select("a", (F.col("score") / F.col("total")).alias("share")), "a")
            received = passed.groupBy(F.col("b").alias("a")).agg(F.sum(F.col("share") * F.col("weight")).alias("received"))
            follows = base + DAMPING * F.col("received")
            # Chebyshev's iteration: each step goes on from the last two, which takes a third of the steps.
            scores = scores.join(received, "a").select(
                "a", "total", (weight * (follows - F.col("before")) + F.col("before")).alias("score"), F.col("score").alias("before"),
                (F.abs(follows - F.col("score")) / F.col("total")).alias("moved"),
            )
            weight = 1 / (1 - DAMPING**2 / (2 if weight == 1 else 4) * weight)
        scores = stored(scores)
        # Links pass on at most the share DAMPING of an error in score / total, so all of it is at most this sum.
        moved, least = scores.agg(F.max("moved") / (1 - DAMPING), F.min(F.col("before") / F.col("total"))).first()
        if moved is None or moved <= accuracy * least:
            break
    ranked = nodes.join(scores.select("a", F.col("before").alias("score")), "a")
    return ranked.select("a.kind", "a.value", "article_count", "partner_count", "score")
