"""Rider clusters against a plain search from many starts, and odd inputs."""

from __future__ import annotations

import numpy as np
import pytest

from crashlens.operators.clusters import cluster_means, standard_scores
from crashlens.plans.rider_clusters import MEASURES, cluster_profile, place_riders
from crashlens.plans.riders import prepared_riders
from tests.conftest import data_root


def spread(points: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Squared distances to the means of the labelled groups, and those means."""
    means = np.array([points[labels == label].mean(0) for label in np.unique(labels)])
    return ((points - means[np.searchsorted(np.unique(labels), labels)]) ** 2).sum(), means


def least_spread(points: np.ndarray, clusters: int, starts: int = 60) -> float:
    random, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        means = points[random.choice(len(points), clusters, replace=False)]
        for _ in range(60):
            labels = ((points[:, None] - means) ** 2).sum(2).argmin(1)
            total, means = spread(points, labels)
        best = min(best, total)
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_are_as_tight_as_the_best_of_many_starts(spark, folder):
    riders = prepared_riders(spark, f"{data_root()}/{folder}")
    placed = place_riders(riders).persist()
    rows = placed.collect()
    assert len(rows) == riders.select("record_id").distinct().count()
    complete = [r for r in rows if all(r[m] is not None for m in MEASURES)]
    assert all((r["cluster"] is None) == any(r[m] is None for m in MEASURES) for r in rows)
    points = np.array([[r[m] for m in MEASURES] for r in complete])
    points = (points - points.mean(0)) / points.std(0)
    labels = np.array([r["cluster"] for r in complete])
    total, means = spread(points, labels)
    assert total <= 1.02 * least_spread(points, 3)
    nearest = ((points[:, None] - means) ** 2).sum(2).argmin(1) + 1
    assert (nearest != labels).mean() <= 0.01
    severe = np.array([r["severe"] for r in complete])
    shares = [severe[labels == label].mean() for label in (1, 2, 3)]
    assert shares == sorted(shares)
    profile = {r["cluster"]: r for r in cluster_profile(placed).collect()}
    assert abs(sum(r["share"] for r in profile.values()) - 100) < 1e-9
    assert all(abs(profile[label]["severe_rate"] - 100 * shares[label - 1]) < 1e-9 for label in (1, 2, 3))


def test_records_without_a_complete_one_have_no_cluster(spark):
    riders = prepared_riders(spark, f"{data_root()}/sf0.001").where("Biker_Age IS NULL")
    assert {r["cluster"] for r in place_riders(riders).collect()} == {None}
    assert place_riders(riders.limit(0)).collect() == []


def test_equal_riders_form_one_cluster(spark):
    one = prepared_riders(spark, f"{data_root()}/sf0.001").dropna().orderBy("record_id").limit(1)
    equal = one.drop("record_id").crossJoin(spark.range(5).withColumnRenamed("id", "record_id"))
    assert [r["cluster"] for r in place_riders(equal).collect()] == [1] * 5


def test_a_constant_measure_counts_as_nothing(spark):
    rows = spark.createDataFrame([(float(x), 7.0) for x in (0, 0, 1, 10, 11)], "x double, same double")
    scores = standard_scores(rows, ["x", "same"])
    scaled = rows.select(*[score.alias(name) for name, score in scores.items()])
    assert {r["same"] for r in scaled.collect()} == {0.0}
    assert len(cluster_means(scaled, ["x", "same"], 2, starts=4)) == 2
