"""Groups of riders found in the data, to hold against the study's rule-based risk segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.clusters import cluster_means, nearest_mean, standard_scores
from crashlens.operators.dedup import one_per_key
from crashlens.operators.rates import rate
from crashlens.plans.domains import NUMBER_RANGES, RIDER_CATEGORIES
from crashlens.plans.riders import prepared_riders, severe
from crashlens.session import checkpoint_root, job_folder
from crashlens.sources.sinks import write_table

CLUSTERED_NUMBERS = ["Biker_Age", "Riding_Experience", "Biker_Alcohol"]
# Categories whose levels count as 0, 1, 2 in their listed order.
CLUSTERED_CATEGORIES = ["Valid_Driving_License", "Talk_While_Riding", "Smoke_While_Riding"]
MEASURES = CLUSTERED_NUMBERS + CLUSTERED_CATEGORIES
CLUSTERS = 3


def measure(name: str) -> Column:
    """A clustered column as a number; null where it is missing, out of its range or not a listed level."""
    if name in CLUSTERED_NUMBERS:
        return F.when(F.col(name).between(*NUMBER_RANGES["rider_crashes", name]), F.col(name))
    place = F.array_position(F.array(*map(F.lit, RIDER_CATEGORIES[name])), F.col(name))
    return F.when(place > 0, (place - 1).cast("double"))


def place_riders(riders: DataFrame) -> DataFrame:
    """One row per record of prepared riders: record_id, the measures, severe, and cluster (null if a measure is).

    Clusters are numbered from 1 by their share of severe accidents.
    """
    checkpoint_root(riders.sparkSession)
    measured = riders.select("record_id", *[measure(name).alias(name) for name in MEASURES], severe().alias("severe"))
    records = one_per_key(measured, "record_id").checkpoint()
    complete = records.dropna(subset=MEASURES)
    scores = standard_scores(complete, MEASURES)
    means = cluster_means(complete.select(*[score.alias(name) for name, score in scores.items()]), MEASURES, CLUSTERS)
    if not means:
        return records.withColumn("cluster", F.lit(None).cast("int"))
    found = F.when(~F.exists(F.array(*MEASURES), F.isnull), nearest_mean(list(scores.values()), means))
    placed = records.withColumn("_found", found)
    shares = placed.dropna(subset=["_found"]).groupBy("_found").agg(F.avg(F.col("severe").cast("int")).alias("share"))
    order = [row["_found"] for row in shares.orderBy("share", "_found").collect()]
    number = F.array_position(F.array(*map(F.lit, order)), F.col("_found")).cast("int")
    return placed.withColumn("cluster", number).drop("_found")


def cluster_profile(placed: DataFrame) -> DataFrame:
    """Riders, share of all placed riders, mean age, drinking rate and severe rate of each cluster."""
    counts = placed.where("cluster IS NOT NULL").groupBy("cluster").agg(
        F.count("*").alias("riders"),
        F.avg("Biker_Age").alias("mean_age"),
        (100 * F.avg("Biker_Alcohol")).alias("drinking_rate"),
        (100 * F.avg(F.col("severe").cast("int"))).alias("severe_rate"),
    )
    # One row per cluster, so the total is a single small row.
    total = counts.agg(F.sum("riders").alias("all_riders"))
    share = rate(F.col("riders"), F.col("all_riders")).alias("share")
    return counts.join(F.broadcast(total)).select("cluster", "riders", share, "mean_age", "drinking_rate", "severe_rate")


def rider_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every rider record, by age, experience, drinking, licence, talking and smoking.

    Writes the placed records and, beside them, a profile of each cluster.
    """
    root = job_folder(spark, "rider_clusters", data_dir)
    placed = spark.read.parquet(write_table(place_riders(prepared_riders(spark, data_dir)), f"{root}/riders"))
    write_table(cluster_profile(placed), f"{root}/profile")
    return placed.select("record_id", "cluster")
