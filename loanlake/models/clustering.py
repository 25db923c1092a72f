"""K-means with restarts."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.session import cached, run_concurrently


def fit_best_kmeans(points: DataFrame, k: int, restarts: int) -> KMeansModel | None:
    """Fit k-means on ``features`` with several seeds and return the lowest-cost model.

    Restarts guard against poor local optima. ``k`` is capped at the approximate number of distinct
    points. Returns ``None`` if that leaves fewer than two clusters, e.g. all points are identical.
    """
    vectors = points.select("features")
    with cached(vectors):
        distinct_count_df = vectors.agg(
            F.approx_count_distinct(F.xxhash64(vector_to_array("features")))
        )
        k = min(k, distinct_count_df.first()[0])
        if k < 2:
            return None
        fit_tasks = [
            partial(KMeans(k=k, seed=seed, maxIter=60, tol=1e-2).fit, vectors)
            for seed in range(restarts)
        ]
        models = run_concurrently(points.sparkSession, fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost)
