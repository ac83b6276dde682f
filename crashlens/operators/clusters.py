"""Clusters of rows by a few measures, with the least squared distances to the cluster means.

The rows are folded into distinct points with weights first. A search from one start
can end in a poor solution, so several run side by side and the best one counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STARTS = 16
CONCURRENT_STARTS = 8


def standard_scores(rows: DataFrame, measures: Sequence[str]) -> dict[str, Column]:
    """Each measure scaled to mean 0 and variance 1 over ``rows``; 0 where it is constant or there are no rows."""
    facts = rows.agg(*[f(name) for name in measures for f in (F.avg, F.stddev_pop)]).first()
    pairs = zip(measures, facts[::2], facts[1::2], strict=True)
    return {name: (F.col(name) - mean) / deviation if deviation else F.lit(0.0) for name, mean, deviation in pairs}


def cluster_means(rows: DataFrame, measures: Sequence[str], clusters: int, starts: int = STARTS) -> list[list[float]]:
    """The means of the best clusters found from ``starts`` seeded starts; fewer where there are fewer distinct rows.

    The measures must not be null. No rows give no clusters.
    """
    points = rows.groupBy(*measures).agg(F.count("*").cast("double").alias("_weight"))
    points = VectorAssembler(inputCols=list(measures), outputCol="_point").transform(points).select("_point", "_weight")
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        few = points.select("_point").limit(clusters + 1).collect()
        if len(few) <= clusters:
            return sorted(row["_point"].toArray().tolist() for row in few)

        def best_from(seed: int) -> tuple[float, list[list[float]]]:
            # Starts at random points, which are distinct here.
            search = KMeans(k=clusters, initMode="random", seed=seed, maxIter=100, tol=1e-6, featuresCol="_point", weightCol="_weight")
            model = search.fit(points)
            return model.summary.trainingCost, [center.tolist() for center in model.clusterCenters()]

        with ThreadPool(CONCURRENT_STARTS) as pool:
            return min(pool.map(best_from, range(1, starts + 1)))[1]
    finally:
        points.unpersist()


def nearest_mean(values: Sequence[Column], means: Sequence[Sequence[float]]) -> Column:
    """Number, from 0, of the mean nearest to a row's values; the first of equally near ones. Null if a value is."""
    distances = [sum(((value - part) * (value - part) for value, part in zip(values, mean, strict=True)), F.lit(0.0)) for mean in means]
    together = F.array(*distances)
    return (F.array_position(together, F.array_min(together)) - 1).cast("int")
