"""Learned topic clusters separate articles written from two disjoint vocabularies."""

import random

from newslake.operators.clustering import topic_clusters


def test_two_vocabularies_form_two_clusters(spark):
    rng = random.Random(11)
    oil = ["crude", "brent", "barrel", "refinery", "pipeline", "opec", "drilling", "tanker"]
    chips = ["semiconductor", "wafer", "foundry", "transistor", "lithography", "silicon", "fabless", "node"]
    rows = []
    for i in range(40):
        vocab, label = (oil, 0) if i % 2 == 0 else (chips, 1)
        rows.append((f"a{i:02d}", " ".join(rng.choice(vocab) for _ in range(30)), label))
    df = spark.createDataFrame(rows, "article_id string, __text string, label int")
    got = topic_clusters(df, "__text", k=2, seed=3).collect()
    by_label = {}
    for r in got:
        by_label.setdefault(r.label, set()).add(r.cluster)
    assert len(by_label[0]) == 1 and len(by_label[1]) == 1
    assert by_label[0] != by_label[1]
