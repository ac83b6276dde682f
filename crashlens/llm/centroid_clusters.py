"""Clusters of vectors around centroids, found by the threshold algorithm.

Every component has a list of the centroids sorted by their value there. For a
vector, all lists are walked outward from the vector's own value, nearest centroid
first, and each centroid met is measured exactly. A centroid not met yet is at least
as far off in every component as the walk has come, so the walk ends once the squared
distances of its frontier add up to more than the best exact distance. All numbers
are integers, so results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.bytehash import bound_batches
from crashlens.llm.tables import settled

#: Larger components could make a squared distance leave 64 bits.
LARGEST = 1 << 27
BLOCK_ROWS = 2048
FAR = np.iinfo(np.int64).max


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each vector; the smaller number of equally near ones."""
    n, width = vectors.shape
    k = len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    # A far value at either end stands for the end of a list.
    lists = np.vstack([np.full(width, -4 * LARGEST), np.take_along_axis(centroids, order, 0), np.full(width, 4 * LARGEST)])
    below = np.stack([np.searchsorted(lists[:, i], vectors[:, i]) - 1 for i in range(width)], axis=1) if n else np.zeros((0, width), np.int64)
    above = below + 1
    best, number = np.full(n, FAR), np.zeros(n, np.int64)
    met = np.zeros((n, k), bool)
    component, open_rows = np.arange(width), np.arange(n)
    while len(open_rows):
        own, low, high = vectors[open_rows], below[open_rows], above[open_rows]
        to_low, to_high = own - lists[low, component], lists[high, component] - own
        down = to_low <= to_high
        frontier = np.where(down, to_low, to_high)
        found = order[np.where(down, low, high) - 1, component]
        below[open_rows], above[open_rows] = low - down, high + ~down
        new = np.zeros((len(open_rows), k), bool)
        new[np.arange(len(open_rows))[:, None], found] = True
        new &= ~met[open_rows]
        met[open_rows] |= new
        row, centroid = np.nonzero(new)
        exact = np.full(new.shape, FAR)
        exact[row, centroid] = ((own[row] - centroids[centroid]) ** 2).sum(1)
        candidate = exact.argmin(1)
        distance = exact[np.arange(len(open_rows)), candidate]
        best_now, number_now = best[open_rows], number[open_rows]
        nearer = (distance < best_now) | ((distance == best_now) & (candidate < number_now))
        best[open_rows] = np.where(nearer, distance, best_now)
        number[open_rows] = np.where(nearer, candidate, number_now)
        going = ((frontier**2).sum(1) <= best[open_rows]) & ~met[open_rows].all(1)
        open_rows = open_rows[going]
    return number, best


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and components of a batch of (vec_id, parts), a block of rows at a time."""
    for at in range(0, batch.num_rows, BLOCK_ROWS):
        ids, parts = (column.slice(at, BLOCK_ROWS) for column in batch.columns)
        vectors = parts.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        if len(vectors) and max(int(vectors.max()), -int(vectors.min())) > LARGEST:
            raise ValueError(f"components beyond {LARGEST} can't be compared exactly")
        yield ids, vectors


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Rows and componentwise sums of each centroid's vectors. The driver gets one number per centroid and component."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, own in blocks(batch):
                number, _ = nearest_centroids(own, centroids)
                np.add.at(total, number, own)
                count += np.bincount(number, minlength=len(centroids))
        used = np.flatnonzero(count)
        yield pa.record_batch([pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    partial = vectors.mapInArrow(add_up, "cluster long, n long, total array<long>")
    exact = F.sum(F.col("value").cast("decimal(38,0)"))
    rows = partial.select("cluster", "n", F.posexplode("total").alias("part", "value")).groupBy("cluster", "part").agg(F.sum("n").alias("n"), exact.alias("sum"))
    sums: dict[int, tuple[int, list[int]]] = {}
    for row in sorted(rows.collect()):
        sums.setdefault(row["cluster"], (row["n"], []))[1].append(int(row["sum"]))
    return sums


def cluster_vectors(rows: DataFrame, width: int = 64, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Groups the vectors of (vec_id, embedding) around ``clusters`` centroids.

    Vectors with another number of components than ``width``, or with a null or
    non-finite one, are left out; so are null vectors. Each component x counts as the
    integer floor(``scale`` * x). The first centroids are the vectors whose seeded
    hash of vec_id is smallest. In each round every vector goes to its nearest
    centroid, and a centroid moves to the rounded-down mean of its vectors, or stays
    where it has none. Ties go to the centroid with the smaller number.

    Returns one row per vector kept: vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distances added up over the cluster and over all
    vectors) and centroid (its components). With fewer vectors than clusters there are
    fewer clusters; an empty table gives no rows. Repeated rows stay, and each counts.
    Other columns are ignored. Components beyond 2**27 after scaling stop the job.
    """
    bound_batches(rows.sparkSession)
    x = lambda c: c.cast("double")
    sound = (F.size("embedding") == width) & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(x(c)) < float("inf")))
    kept = rows.where(F.coalesce(sound, F.lit(False)))
    whole = settled(kept.select("vec_id", F.transform("embedding", lambda c: F.floor(F.lit(float(scale)) * x(c)).cast("long")).alias("parts")))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(draw, "parts").limit(clusters).collect()
    centroids = np.array([row["parts"] for row in first], np.int64).reshape(-1, width)
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        for number, (n, total) in cluster_sums(whole, centroids).items():
            centroids[number] = [part // n for part in total]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, own in blocks(batch):
                number, distance = nearest_centroids(own, centroids)
                yield pa.record_batch([ids, pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = settled(whole.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {row["cluster"]: row["inertia"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(number, own, sum(inertia.values()), centroids[number].tolist()) for number, own in inertia.items()]
    table = rows.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per cluster.
    return placed.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
