"""Whole crashes instead of single reports: the register, and what lies behind the death rates.

Several sources report the same crash. Here their reports become one record, and
districts and stretches of road are compared by crashes that are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.dedup import one_per_key
from crashlens.operators.rates import rate
from crashlens.plans.reports import SAME_CRASH_KEYS, deduplicated_reports, motorcycle_reports, typed_reports
from crashlens.session import checkpoint_root, job_folder
from crashlens.sources.sinks import write_table

# Length of the road stretches compared, in kilometres.
STRETCH_KM = 5
KM_MARK = r"\(km ([0-9]{1,4})\)"


def merged_crashes(reports: DataFrame) -> DataFrame:
    """One row per crash from typed reports with their narratives.

    Reports whose district, year, vehicles, intensity and narrative are all present
    and equal are one crash; any other report is a crash of its own. The crash takes
    the number of its earliest report (ties: the smaller one). Copies of a report fold
    inside each task, and so do the reports of a crash that very many rows describe.
    """
    reports = reports.withColumn("narrative", F.sha2("narrative", 256))
    single = one_per_key(reports, "report_id")
    comparable = F.concat(*[F.col(c).cast("string") for c in SAME_CRASH_KEYS]).isNotNull()
    alone = F.when(~comparable, F.col("report_id"))
    crashes = single.withColumn("alone", alone).groupBy(*SAME_CRASH_KEYS, "alone", "is_motorcycle", "is_death").agg(
        F.min(F.struct("received_at", "report_id")).alias("first"),
        F.count("*").alias("reports"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.max("received_at").alias("last_received_at"),
    )
    return crashes.select(
        F.col("first.report_id").alias("crash_id"),
        "district", "year", "vehicle_info", "intensity", "is_motorcycle", "is_death", "reports", "sources",
        F.col("first.received_at").alias("first_received_at"),
        "last_received_at",
    )


def crash_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per real crash, with the sources that confirm it, and return the register."""
    path = job_folder(spark, "crash_register", data_dir)
    write_table(merged_crashes(typed_reports(spark, data_dir, with_narrative=True)), path)
    return spark.read.parquet(path)


def death_rate_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the change in the motorcycle death rate from the first to the last year by collision type.

    The mix effect is what a type's larger or smaller share of the crashes did, at its
    mean death rate; the rate effect is what its own change in deadliness did, at its
    mean share. A type that one year lacks takes its rate from the other. All effects
    add up to the change in the overall rate, in percentage points.
    """
    checkpoint_root(spark)
    crashes = motorcycle_reports(spark, data_dir).where("year IS NOT NULL AND intensity IS NOT NULL")
    counts = crashes.groupBy(F.lower("vehicle_info").alias("collision_type"), "year").agg(
        F.count("*").alias("crashes"), F.count_if("is_death").alias("deaths")
    )
    counts = counts.checkpoint()
    years = counts.groupBy("year").agg(F.sum("crashes").alias("total")).agg(F.min(F.struct("year", "total")), F.max(F.struct("year", "total"))).first()
    (first, first_total), (last, last_total) = years[0] or (None, None), years[1] or (None, None)

    def of(year: int | None, column: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("year") == F.lit(year), F.col(column))), F.lit(0))

    types = counts.where(F.col("year").isin(first, last)).groupBy("collision_type").agg(
        of(first, "crashes").alias("first_crashes"), of(last, "crashes").alias("last_crashes"),
        of(first, "deaths").alias("first_deaths"), of(last, "deaths").alias("last_deaths"),
    )
    rates = types.select(
        "collision_type", "first_crashes", "last_crashes",
        rate(F.col("first_deaths"), F.col("first_crashes")).alias("first_death_rate"),
        rate(F.col("last_deaths"), F.col("last_crashes")).alias("last_death_rate"),
    )
    share_before, share_after = F.col("first_crashes") / F.lit(first_total), F.col("last_crashes") / F.lit(last_total)
    rate_before, rate_after = F.coalesce("first_death_rate", "last_death_rate"), F.coalesce("last_death_rate", "first_death_rate")
    return rates.select(
        "*",
        ((share_after - share_before) * (rate_before + rate_after) / 2).alias("mix_effect"),
        ((rate_after - rate_before) * (share_before + share_after) / 2).alias("rate_effect"),
    )


def motorcycle_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle crashes with a known district and intensity, each counted once."""
    known = F.col("is_motorcycle") & F.col("district").isNotNull() & F.col("intensity").isNotNull()
    return deduplicated_reports(spark, data_dir).where(known)


def district_excess_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per district beside those that its collision types and years explain.

    Expected deaths take, for every crash, the death rate of its collision type and
    year over all districts. The interval is Byar's approximation for a Poisson count,
    divided by the expected deaths. Only counts per district, type and year reach the
    windows.
    """
    crashes = motorcycle_crashes(spark, data_dir).where("year IS NOT NULL")
    cells = crashes.groupBy("district", F.lower("vehicle_info").alias("collision_type"), "year").agg(
        F.count("*").alias("crashes"), F.count_if("is_death").alias("deaths")
    )
    everywhere = Window.partitionBy("collision_type", "year")
    expected = F.col("crashes") * F.sum("deaths").over(everywhere) / F.sum("crashes").over(everywhere)
    districts = cells.withColumn("expected", expected).groupBy("district").agg(
        F.sum("crashes").alias("crashes"), F.sum("deaths").alias("deaths"), F.sum("expected").alias("expected_deaths")
    )

    def bound(count: F.Column, side: int) -> F.Column:
        return count * F.pow(1 - 1 / (9 * count) + side * 1.96 / (3 * F.sqrt(count)), F.lit(3))

    relative = lambda deaths: F.when(F.col("expected_deaths") > 0, deaths / F.col("expected_deaths"))
    return districts.select(
        "*",
        relative(F.col("deaths")).alias("ratio"),
        relative(F.when(F.col("deaths") == 0, 0.0).otherwise(bound(F.col("deaths"), -1))).alias("ci_low"),
        relative(bound(F.col("deaths") + 1, 1)).alias("ci_high"),
    )


def deadliest_road_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five kilometres of road in each district with the most deadly motorcycle crashes.

    The place of a crash is the first kilometre mark in its narrative. Stretches start
    at a mark with a crash; ties go to more crashes, then to the smaller mark.
    """
    mark = F.regexp_extract("narrative", KM_MARK, 1)
    placed = motorcycle_crashes(spark, data_dir).withColumn("start_km", F.when(mark != "", mark.cast("int"))).where("start_km IS NOT NULL")
    marks = placed.groupBy("district", "start_km").agg(F.count("*").alias("crashes"), F.count_if("is_death").alias("deaths"))
    stretch = Window.partitionBy("district").orderBy("start_km").rangeBetween(0, STRETCH_KM - 1)
    sums = marks.select(
        "district", "start_km", F.col("deaths").alias("here"),
        F.sum("crashes").over(stretch).alias("crashes"), F.sum("deaths").over(stretch).alias("deaths"),
    )
    best = sums.groupBy("district").agg(
        F.max(F.struct("deaths", "crashes", (-F.col("start_km")).alias("back"))).alias("best"), F.sum("here").alias("all_deaths")
    )
    return best.select(
        "district", (-F.col("best.back")).alias("start_km"), "best.crashes", "best.deaths",
        rate(F.col("best.deaths"), F.col("all_deaths")).alias("death_share"),
    )
