"""Unsupervised topic modelling of call transcripts.

Uses spectral clustering on the bipartite call-word graph. Words that frequently co-occur share
a principal direction, even if no two calls have the same wording. Every word of every transcript
is included as a sparse TF-IDF entry in a hashed vocabulary.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.models.clustering import fit_best_kmeans
from loanlake.models.word_graph import WORD_HASH_BUCKETS, WordGraph
from loanlake.operators.joins import join_lookup
from loanlake.scratch import materialize

KEYWORDS = 6
RESTARTS = 3
# Downweight agent speech so that variants of the call script aren't mistaken for topics.
BACKGROUND_WEIGHT = 0.05
_AGENT_TURN = r"(?s)\bagent:.*?(?=\bcustomer:|\z)"
_WORD = r"[\p{L}\p{M}\p{N}]+"


def extract_weighted_words(transcript: Column) -> Column:
    """Return each distinct ``word`` and its ``weight``, downweighting stop words and agent speech.

    An empty-string token is added to every call so that calls with no words still get an embedding.
    """
    text = F.lower(transcript)
    stop_words = " ".join(
        ["customer", *StopWordsRemover.loadDefaultStopWords("english")]
    )
    customer_words = F.regexp_extract_all(
        F.regexp_replace(text, _AGENT_TURN, " "), F.lit(_WORD), 0
    )
    content_words = F.array_except(customer_words, F.split(F.lit(stop_words), " "))
    background_words = F.array_append(
        F.array_except(F.regexp_extract_all(text, F.lit(_WORD), 0), content_words), ""
    )

    def with_weight(words: Column, weight: float) -> Column:
        weight_col = F.lit(weight).alias("weight")
        return F.transform(words, lambda word: F.struct(word.alias("word"), weight_col))

    return F.concat(
        with_weight(content_words, 1.0),
        with_weight(background_words, BACKGROUND_WEIGHT),
    )


def tag_topics(calls: DataFrame, max_topics: int) -> DataFrame:
    """Return each transcribed call with its ``topic``, the topic's ``keywords`` and ``fit``.

    ``fit`` is the cosine similarity between the call and its topic centroid. Low values flag calls
    for manual review, such as those in which only the agent spoke.
    """
    words = extract_weighted_words(F.col("transcript")).alias("words")
    transcribed = calls.filter("transcript IS NOT NULL")
    tokenized = materialize(
        transcribed.select("call_id", "loan_id", "agent_id", words), "words"
    )
    buckets = F.transform(
        "words.word", lambda word: F.pmod(F.xxhash64(word), F.lit(WORD_HASH_BUCKETS))
    )
    graph = WordGraph(tokenized, buckets, F.col("words.weight"))

    # Eigengap heuristic: n topics produce n dominant directions, then a gap in the spectrum.
    spectrum, directions = graph.principal_directions(max_topics + 1)
    num_topics = int(np.argmax(-np.diff(spectrum)[1:])) + 2 if len(spectrum) > 2 else 1
    embedded = tokenized.withColumn(
        "position", graph.positions(directions[:, :num_topics])
    )
    tagged = materialize(
        _assign_clusters(materialize(embedded, "positions"), num_topics), "topics"
    )
    labelled = join_lookup(tagged, _extract_keywords(tagged), "topic")
    return labelled.select("call_id", "loan_id", "agent_id", "topic", "keywords", "fit")


def _assign_clusters(embedded: DataFrame, num_topics: int) -> DataFrame:
    points = embedded.withColumn("features", array_to_vector(F.col("position")))
    model = fit_best_kmeans(points, num_topics, RESTARTS)
    if model is None:
        return embedded.withColumns({"topic": F.lit(0), "fit": F.lit(1.0)})

    centroids = (
        centroid / (np.linalg.norm(centroid) or 1)
        for centroid in model.clusterCenters()
    )
    assigned_centroid = F.array(*(F.lit(centroid.tolist()) for centroid in centroids))[
        F.col("prediction")
    ]
    cosine_similarity = F.aggregate(
        F.zip_with("position", assigned_centroid, lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    topic = F.col("prediction").alias("topic")
    return model.transform(points).select(
        *embedded.columns, topic, cosine_similarity.alias("fit")
    )


def _extract_keywords(tagged: DataFrame) -> DataFrame:
    """Return each topic's keywords: words that are frequent in the topic and rare elsewhere."""
    keyword_score = F.col("uses") ** 2 / F.sum("uses").over(Window.partitionBy("word"))
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("typicality"), "word")
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return (
        tagged.select("topic", F.inline("words"))
        .filter("word != ''")
        .groupBy("topic", "word")
        .agg(F.sum("weight").alias("uses"))
        .withColumn("typicality", keyword_score)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= KEYWORDS)
        .groupBy("topic")
        .agg(F.array_join(ranked_words["word"], ", ").alias("keywords"))
    )
