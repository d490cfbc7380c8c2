"""Near-duplicate articles: word-shingle sets, an exact Jaccard similarity join, and clusters.

The join is exact for a similarity threshold ``t`` without comparing all pairs: shingles are ordered
globally from rarest to commonest, and two sets with Jaccard >= t must share one of the first
``n - ceil(t * n) + 1`` shingles of each set (prefix filtering). Sets with such a shingle in common are
compared with one representative first. Those that are similar to the same one are linked already, so
a family of near copies costs a few pairs for each member; only the others are compared with all.
Articles with identical shingle sets count as one. Clusters are the connected components of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.operators.components import connected_components
from newslake.session import stored


def with_shingles(df: DataFrame, text: str = "content", size: int = 5) -> DataFrame:
    """Adds ``shingles``: distinct 64-bit hashes of every run of ``size`` consecutive words."""
    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(?U)[\p{L}\p{N}]+"), 0)
    staged = df.withColumn("__w", F.coalesce(words, F.array().cast("array<string>")))
    n = F.size("__w") - size
    grams = F.transform(
        F.sequence(F.lit(0), F.greatest(n, F.lit(-1))),
        lambda i: F.xxhash64(F.array_join(F.slice(F.col("__w"), i + 1, size), " ")),
    )
    shingles = F.when(n >= 0, F.array_sort(F.array_distinct(grams))).otherwise(F.array().cast("array<bigint>"))
    return staged.withColumn("shingles", shingles).drop("__w")


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of sets with Jaccard >= threshold."""
    both = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa")), "a")
    both = both.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb")), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(shared / (F.size("sa") + F.size("sb") - shared) >= threshold).select("a", "b")


def prefix_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """(set_id, n, sh): the rarest shingles of each set of ``n``, enough that similar sets share one."""
    flat = sets.select("set_id", F.explode("shingles").alias("sh"))
    frequency = flat.groupBy("sh").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    # A shingle of one set only can't be shared, so it takes its place in the prefix without a row.
    common = flat.join(frequency, "sh").groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("sets", "sh"))).alias("keys"))
    sized = common.join(sets.select("set_id", F.size("shingles").alias("n")), "set_id")
    length = F.col("n") - F.ceil(F.col("n") * F.lit(threshold)).cast("int") + 1
    rest = F.greatest(length - (F.col("n") - F.size("keys")), F.lit(0))
    return sized.select("set_id", "n", F.explode(F.slice("keys", 1, rest)).alias("key")).select("set_id", "n", F.col("key.sh").alias("sh"))


def similarity_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of similar sets, enough of them to connect all that are connected.

    ``sets`` holds distinct sets (set_id, shingles). Not every similar pair is listed: two sets that are
    both similar to a representative are linked through it.
    """
    prefixes = stored(prefix_shingles(sets, threshold))
    fits = (F.col("n") >= F.col("m") * threshold) & (F.col("m") >= F.col("n") * threshold)
    first = prefixes.groupBy("sh").agg(F.min(F.struct(F.xxhash64("set_id").alias("h"), "set_id", F.col("n").alias("m"))).alias("r"))
    grouped = prefixes.join(first, "sh").select("sh", "set_id", "n", F.col("r.set_id").alias("rep"), F.col("r.m").alias("m"))
    members = grouped.where("set_id <> rep")
    direct = stored(_similar(members.where(fits).select(F.col("set_id").alias("a"), F.col("rep").alias("b")).distinct(), sets, threshold))
    # Sets of one label are linked through the representative it names.
    label = direct.groupBy(F.col("a").alias("set_id")).agg(F.min("b").alias("label"))
    labelled = stored(members.join(label, "set_id", "left").select("sh", "set_id", "n", F.coalesce("label", "set_id").alias("label")))
    sizes = labelled.groupBy("sh", "label").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("sh").agg(F.max_by("label", F.struct("size", "label")).alias("largest"), F.count(F.lit(1)).alias("labels"))
    apart = labelled.join(largest.where("labels > 1"), "sh").where("label <> largest")
    others = labelled.select("sh", F.col("set_id").alias("other"), F.col("n").alias("m"), F.col("label").alias("other_label"))
    rest = apart.join(others, "sh").where(fits & (F.col("label") != F.col("other_label")))
    rest = rest.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()
    return direct.unionByName(_similar(rest, sets, threshold))


def near_duplicate_clusters(articles: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """(article_id, cluster_id, cluster_size) for articles in clusters of two or more near copies."""
    sh = with_shingles(articles.select("article_id", "content"), "content", size).where(F.size("shingles") > 0)
    keyed = stored(sh.select("article_id", "shingles", F.xxhash64(F.col("shingles"), F.size("shingles")).alias("set_key")))
    groups = stored(keyed.groupBy("set_key").agg(F.min("article_id").alias("set_id"), F.first("shingles").alias("shingles")))
    members = stored(keyed.select("article_id", "set_key").join(groups.select("set_key", "set_id"), "set_key").select("article_id", "set_id"))
    same_set = members.where("article_id <> set_id").select(F.col("set_id").alias("a"), F.col("article_id").alias("b"))
    edges = stored(similarity_links(groups.select("set_id", "shingles"), threshold).unionByName(same_set))
    clusters = stored(connected_components(edges).select(F.col("node").alias("article_id"), F.col("component").alias("cluster_id")))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").where("cluster_size >= 2").select("article_id", "cluster_id", "cluster_size")
