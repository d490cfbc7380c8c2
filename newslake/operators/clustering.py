"""Learned topic clusters: TF-IDF word vectors and k-means, as an alternative to the keyword rule."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.functions import lexicons as lx
from newslake.functions.tokens import letter_words, without


def topic_clusters(articles: DataFrame, text: str = "__text", k: int = 8, seed: int = 7,
                   num_features: int = 1 << 18, max_iter: int = 30) -> DataFrame:
    """Adds ``cluster``: the k-means cluster of each article's L2-normalised TF-IDF vector.

    Words are the keyword tokens (3+ letters, stopwords dropped); vectors are
    hashed, so the model size is fixed whatever the vocabulary. Fitting and
    assignment are distributed Spark ML stages.
    """
    staged = articles.withColumn("__words", without(letter_words(text, 3), lx.STOPWORDS))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="__words", outputCol="__tf", numFeatures=num_features),
        IDF(inputCol="__tf", outputCol="__tfidf"),
        Normalizer(inputCol="__tfidf", outputCol="__vec", p=2.0),
        KMeans(featuresCol="__vec", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
    ])
    model = pipeline.fit(staged)
    return model.transform(staged).drop("__words", "__tf", "__tfidf", "__vec").withColumn("cluster", F.col("cluster").cast("int"))
