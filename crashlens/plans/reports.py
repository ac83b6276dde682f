"""Multi-source collision reports: yearly trends, collision types, districts, duplicates.

``typed_reports`` parses the crash year (text such as ``2014.0`` or `` 2014 ``
truncated to int; junk gives null), copies the vehicle and intensity text, and
marks motorcycle collisions (``Motorcycle``/``motorcycle``, case-sensitive) and
deaths (intensity exactly ``Death``). One district holds about a tenth of the
reports and one collision type about a third: every grouping here aggregates
map-side first, and every ranking runs on the aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.parsing import null_if_token, truncate_to_int
from crashlens.functions.predicates import contains_any, flag
from crashlens.operators.dedup import one_per_key
from crashlens.operators.rates import crosstab_percent, in_domain, period_trend, rate, supported_rate
from crashlens.operators.ranking import position, tag_extremes, top_by_metric
from crashlens.plans.domains import DEATH, INTENSITY_LEVELS, MOTORCYCLE_WORDS, REPORT_REQUIRED
from crashlens.plans.shared import shared_path
from crashlens.session import job_folder
from crashlens.sources.sinks import write_table
from crashlens.sources.tables import read_table

REPORT_COLUMNS = [
    "report_id", "source", "district", "year", "vehicle_info", "intensity",
    "is_motorcycle", "is_death", "received_at",
]


def type_reports(raw: DataFrame, with_narrative: bool = False) -> DataFrame:
    """Typed collision reports, one row per input row."""
    vehicle = null_if_token(F.col("vehicle_info"))
    intensity = null_if_token(F.col("accident_intensity"))
    cols = [
        F.col("report_id").cast("bigint").alias("report_id"),
        F.col("source"),
        F.col("district"),
        truncate_to_int(F.col("year")).alias("year"),
        vehicle.alias("vehicle_info"),
        intensity.alias("intensity"),
        contains_any(vehicle, MOTORCYCLE_WORDS).alias("is_motorcycle"),
        flag(intensity == F.lit(DEATH)).alias("is_death"),
        F.col("received_at"),
    ]
    if with_narrative:
        cols.append(F.col("narrative"))
    return raw.select(*cols)


def typed_reports(spark: SparkSession, data_dir: str, with_narrative: bool = False) -> DataFrame:
    """Typed rows of ``crash_reports``; fails when year, vehicle or intensity is missing."""
    path = shared_path(data_dir, "crash_reports")
    if path:
        shared = spark.read.parquet(path)
        return shared if with_narrative else shared.select(*REPORT_COLUMNS)
    required = REPORT_REQUIRED + (["narrative"] if with_narrative else [])
    raw = read_table(spark, data_dir, "crash_reports", required)
    return type_reports(raw, with_narrative)


def motorcycle_reports(spark: SparkSession, data_dir: str, with_narrative: bool = False) -> DataFrame:
    return typed_reports(spark, data_dir, with_narrative).where(F.col("is_motorcycle"))


def load_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed report table and return it."""
    path = job_folder(spark, "typed_reports", data_dir)
    write_table(typed_reports(spark, data_dir), path)
    return spark.read.parquet(path)


def yearly_trend(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: reports with a known intensity, deaths and the death rate (motorcycle rows in)."""
    return period_trend(df, keys, F.col("intensity"), F.col("is_death"))


def yearly_fatality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle crashes, deaths and death rate per crash year."""
    return yearly_trend(motorcycle_reports(spark, data_dir), ["year"])


def district_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle crashes, deaths and death rate per district and crash year."""
    return yearly_trend(motorcycle_reports(spark, data_dir), ["district", "year"])


def yearly_collision_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle crashes, deaths and death rate per collision type and crash year."""
    return yearly_trend(motorcycle_reports(spark, data_dir), ["vehicle_info", "year"])


def district_fatality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle reports, crashes with known intensity, deaths and death rate per district."""
    df = motorcycle_reports(spark, data_dir)
    out = period_trend(df, ["district"], F.col("intensity"), F.col("is_death"), extra_counts=True)
    return out.select("district", "reports", "crashes", "deaths", "death_rate")


def fatality_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in motorcycle volume and death rate from the first to the last crash year."""
    trend = yearly_fatality_trend(spark, data_dir)
    one = trend.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("crashes", "year").alias("first_crashes"),
        F.max_by("crashes", "year").alias("last_crashes"),
        F.min_by("death_rate", "year").alias("first_death_rate"),
        F.max_by("death_rate", "year").alias("last_death_rate"),
    ).where(F.col("first_year").isNotNull())
    return one.select(
        "*",
        (F.col("last_crashes") - F.col("first_crashes")).alias("crash_change"),
        (F.col("last_death_rate") - F.col("first_death_rate")).alias("rate_change"),
    )


def _partner_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collision_partners", ["vehicle_info", "short_label"]).select(
        "vehicle_info", F.col("short_label").alias("_label")
    )


def deadliest_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten motorcycle collision types by death rate among those with at least 50 reports."""
    rates = supported_rate(motorcycle_reports(spark, data_dir), "vehicle_info", F.col("is_death"), 50)
    top = top_by_metric(rates, [F.col("death_rate").desc(), F.col("vehicle_info").asc()], 10)
    labelled = top.join(_partner_labels(spark, data_dir), "vehicle_info", "left")
    return labelled.select(
        "rank",
        "vehicle_info",
        "total",
        "deaths",
        "death_rate",
        F.coalesce(F.col("_label"), F.substring("vehicle_info", 1, 8)).alias("label"),
    )


def district_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts with at least 50 motorcycle reports by death rate, extremes tagged."""
    rates = supported_rate(motorcycle_reports(spark, data_dir), "district", F.col("is_death"), 50)
    rates = rates.select("district", F.col("total").alias("reports"), "deaths", "death_rate")
    ranked = position(rates, [F.col("death_rate").desc(), F.col("district").asc()])
    return tag_extremes(ranked, "death_rate", first="highest")


def collision_intensity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intensity mix of each motorcycle collision type, as row percentages."""
    df = motorcycle_reports(spark, data_dir)
    out = crosstab_percent(
        df, [("vehicle_info", F.col("vehicle_info"))], F.col("intensity"), INTENSITY_LEVELS, "intensity"
    )
    return out.select(F.col("level").alias("vehicle_info"), "intensity", "rows", "percent")


def report_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years between crash year and arrival, per crash year, with each lag's share."""
    df = typed_reports(spark, data_dir).where(F.col("year").isNotNull())
    lag = (F.year("received_at") - F.col("year")).cast("int")
    counts = df.groupBy("year", lag.alias("lag_years")).agg(F.count(F.lit(1)).alias("reports"))
    total = F.sum("reports").over(Window.partitionBy("year"))
    return counts.withColumn("share", rate(F.col("reports"), total))


def source_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per source and crash year, with motorcycle share and death share."""
    df = typed_reports(spark, data_dir).where(F.col("year").isNotNull())
    out = df.groupBy("source", "year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("is_motorcycle")).alias("_m"),
        F.count_if(F.col("is_death")).alias("_d"),
        F.count("intensity").alias("_k"),
    )
    return out.select(
        "source",
        "year",
        "reports",
        rate(F.col("_m"), F.col("reports")).alias("motorcycle_share"),
        rate(F.col("_d"), F.col("_k")).alias("death_share"),
    )


SAME_CRASH_KEYS = ["district", "year", "vehicle_info", "intensity", "narrative"]


def repeat_report_links(reports: DataFrame) -> DataFrame:
    """Link second reports of one crash to the report kept for it.

    Reports are the same crash when district, year, vehicle, intensity and
    narrative are all present and equal. The keeper of each group is the
    earliest received report (ties to the smaller report_id). The keeper per
    group is a grouped ``min`` of a struct, combined map-side, then joined back
    on the group key: no window over a possibly large group, and each group
    contributes one keeper row to the join. What makes reports the same crash is
    compared by one digest, so no shuffle carries the narrative or the other keys.
    """
    present = F.col(SAME_CRASH_KEYS[0]).isNotNull()
    for k in SAME_CRASH_KEYS[1:]:
        present = present & F.col(k).isNotNull()
    crash = F.when(present, F.unhex(F.md5(F.to_json(F.struct(*SAME_CRASH_KEYS)))))
    digests = reports.select("report_id", "received_at", "source", crash.alias("_crash"))
    distinct = one_per_key(digests, "report_id").where(F.col("_crash").isNotNull())
    keepers = distinct.groupBy("_crash").agg(
        F.min(F.struct("received_at", "report_id", "source")).alias("_k"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 1)
    keepers = keepers.select(
        "_crash",
        F.col("_k.report_id").alias("kept_report_id"),
        F.col("_k.source").alias("_kept_source"),
    )
    linked = distinct.join(keepers, "_crash").where(F.col("report_id") != F.col("kept_report_id"))
    return linked.select(
        "report_id",
        "kept_report_id",
        F.coalesce(F.col("source") == F.col("_kept_source"), F.lit(False)).alias("same_source"),
    )


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that describe an already reported crash again, with the report kept for it."""
    return repeat_report_links(typed_reports(spark, data_dir, with_narrative=True))


def deduplicated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report_id, without the reports linked to a keeper (lazy)."""
    reports = typed_reports(spark, data_dir, with_narrative=True)
    links = repeat_report_links(reports).select("report_id")
    return one_per_key(reports, "report_id").join(links, "report_id", "left_anti")


def deduplicated_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle yearly trend counting each crash once; writes the deduplicated table."""
    path = job_folder(spark, "deduplicated_reports", data_dir)
    write_table(deduplicated_reports(spark, data_dir), path)
    dedup = spark.read.parquet(path)
    return yearly_trend(dedup.where(F.col("is_motorcycle")), ["year"])


# Circumstance rules over the narrative, ignoring case: the first match wins.
CIRCUMSTANCE_RULES = [
    ("fled", ["fled"]),
    ("rain", ["rain", "wet"]),
    ("dark", ["midnight", "dusk", "street lights"]),
    ("overtaking", ["overtaking"]),
]


def circumstance(narrative: Column) -> Column:
    out = None
    for name, words in CIRCUMSTANCE_RULES:
        cond = contains_any(narrative, words, ignore_case=True)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return F.when(narrative.isNull(), F.lit("unknown")).otherwise(out.otherwise(F.lit("other")))


def narrative_circumstance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle death rates per narrative circumstance (fled, rain, dark, overtaking, other)."""
    df = motorcycle_reports(spark, data_dir, with_narrative=True).withColumn(
        "circumstance", circumstance(F.col("narrative"))
    )
    out = period_trend(df, ["circumstance"], F.col("intensity"), F.col("is_death"), extra_counts=True)
    return out.select("circumstance", "reports", "crashes", "deaths", "death_rate")


def late_report_trend_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crash year's motorcycle figures as known at the end of every later arrival year.

    Counts per (crash year, arrival year) are aggregated once; the grid of
    (year, as_of) is generated per crash year with ``sequence`` up to the last
    arrival year of the whole table (one scalar), and the running totals are a
    window over that small grid.
    """
    df = one_per_key(typed_reports(spark, data_dir), "report_id").where(
        F.col("is_motorcycle") & F.col("year").isNotNull()
    )
    last = typed_reports(spark, data_dir).agg(F.max(F.year("received_at"))).first()[0]
    if last is None:
        last = 0
    arrival = F.greatest(F.year("received_at"), F.col("year"))
    per_arrival = df.groupBy("year", arrival.alias("as_of")).agg(
        F.count("intensity").alias("_c"), F.count_if(F.col("is_death")).alias("_d")
    )
    grid = (
        df.groupBy("year")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("year") <= F.lit(last))
        .select("year", F.explode(F.sequence(F.col("year"), F.lit(last))).alias("as_of"))
    )
    filled = grid.join(per_arrival, ["year", "as_of"], "left").fillna(0, ["_c", "_d"])
    w = Window.partitionBy("year").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    out = filled.select(
        "year",
        F.col("as_of").cast("int"),
        F.sum("_c").over(w).cast("bigint").alias("crashes"),
        F.sum("_d").over(w).cast("bigint").alias("deaths"),
    )
    return out.withColumn("death_rate", rate(F.col("deaths"), F.col("crashes")))


def approx_collision_type_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct collision-type spellings per crash year (HyperLogLog++)."""
    df = typed_reports(spark, data_dir).where(F.col("year").isNotNull() & F.col("vehicle_info").isNotNull())
    return df.groupBy("year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("vehicle_info", 0.01).alias("distinct_types"),
    )


def source_intensity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intensity mix of motorcycle reports per reporting source, to expose source reporting bias."""
    df = motorcycle_reports(spark, data_dir)
    out = crosstab_percent(df, [("source", F.col("source"))], F.col("intensity"), INTENSITY_LEVELS, "intensity")
    return out.select(F.col("level").alias("source"), "intensity", "rows", "percent")
