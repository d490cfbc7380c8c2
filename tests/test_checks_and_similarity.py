"""Snapshot checks on hand-built snapshots, and near-duplicate clusters against brute force."""

import itertools
import random
import re


from newslake.operators import similarity
from newslake.operators.gold import GOLD_SCHEMA
from newslake.session import checkpoint_root

SNAP_SCHEMA = "snapshot_path string, " + GOLD_SCHEMA


def _snapshot(path, record_count=3, latest=None, sentiment=None, languages=None, quality=0.5):
    vc = [("A", 2), ("B", 1)]
    latest = latest if latest is not None else [
        ("a1", "A", "t", "https://x/1", "2026-01-01T00:00:00Z", "positive", "Banking", 0.5),
        ("a1", "B", "", "ftp://x", "", "Positive", "Banking", 1.5),
    ]
    sentiment = sentiment if sentiment is not None else [("A", 0.2, 2), ("C", 2.0, 1)]
    return (path, "2026-01-01T00:00:00Z", "spark", record_count, quality, vc, vc, vc,
            languages if languages is not None else [("en", 2), ("EN", 1)], vc, vc, vc, vc, vc, sentiment, latest)


def _brute_clusters(texts, size=5, threshold=0.8):
    def shingles(t):
        w = re.findall(r"[^\W_]+", (t or "").lower())
        return {" ".join(w[i:i + size]) for i in range(len(w) - size + 1)}

    sets = {k: shingles(v) for k, v in texts.items()}
    parent = {k: k for k in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = sets[a], sets[b]
        if sa and sb and len(sa & sb) / len(sa | sb) >= threshold:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in sets:
        if sets[k]:
            groups.setdefault(find(k), []).append(k)
    return {k: (min(g), len(g)) for g in groups.values() if len(g) > 1 for k in g}


def test_near_duplicates_match_brute_force(spark):
    base = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma"
    texts = {
        "a": base, "b": base, "c": base + " tau", "d": "one two three four five six seven",
        "e": "one two three four five six seven eight", "f": "short text", "g": None,
        "h": base.replace("gamma", "GAMMA"), "i": "totally different words in this row of text here",
    }
    checkpoint_root(spark)
    df = spark.createDataFrame(list(texts.items()), "article_id string, content string")
    got = {r.article_id: (r.cluster_id, r.cluster_size) for r in similarity.near_duplicate_clusters(df).collect()}
    assert got == _brute_clusters(texts)


def test_chains_and_families_match_brute_force_with_few_links(spark):
    chance = random.Random(2)
    family = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(150):
        copy = list(family)
        copy[chance.randrange(60)] = f"changed{i}"
        texts[f"f{i:03}"] = " ".join(copy)
    # Each link of the chain is similar to the next only.
    for i in range(0, 60, 4):
        texts[f"c{i:02}"] = " ".join(f"v{j}" for j in range(i, i + 60))
    df = spark.createDataFrame(list(texts.items()), "article_id string, content string")
    got = {r.article_id: (r.cluster_id, r.cluster_size) for r in similarity.near_duplicate_clusters(df).collect()}
    assert got == _brute_clusters(texts) and {size for _, size in got.values()} == {150, 15}
    sets = similarity.with_shingles(df).select(similarity.F.col("article_id").alias("set_id"), "shingles")
    assert similarity.similarity_links(sets, 0.8).where("a like 'f%'").count() < 12 * 150
