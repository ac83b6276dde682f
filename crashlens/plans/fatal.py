"""Fatal-crash person records: motorcycle persons against everyone else.

``typed_fatal_persons`` types the raw file once (numbers parsed, missing tokens
nulled, ``is_motorcycle`` from the body type). The motorcycle cohort is a lazy
filter on it; the other cohort is its exact complement, null body types
included. The two small lookup joins (road classes) are left to the planner,
which broadcasts them after checking their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import round_half_even
from crashlens.functions.parsing import is_finite, null_if_token, parse_number
from crashlens.functions.predicates import contains_any, flag
from crashlens.operators.distributions import approx_quantiles, exact_median, histogram
from crashlens.operators.profile import cohort_profile, value_shares
from crashlens.operators.rates import crosstab_percent, domain_frame, in_domain, rate
from crashlens.operators.ranking import top_values
from crashlens.plans.domains import (
    AREAS,
    DRIVER_FACTORS,
    FATAL_AGE_BANDS,
    FATAL_AGE_EDGES,
    FATAL_NUMBERS,
    FATAL_REQUIRED,
    MOTORCYCLE_BODIES,
)
from crashlens.plans.riders import bin_values
from crashlens.plans.shared import shared_path
from crashlens.session import job_folder
from crashlens.sources.sinks import write_table
from crashlens.sources.tables import read_table

FATAL_TEXT = ["a_body", "a_roadfc", "driver_factor", "a_ru", "sex", "a_ptype"]
FATAL_COLUMNS = [
    "person_id", "st_case", "veh_no", "per_no", "a_body", "age", "hour", "month",
    "a_roadfc", "driver_factor", "a_ru", "sex", "a_ptype", "is_motorcycle",
]
COHORTS = ["motorcycle", "other"]


def type_fatal_persons(raw: DataFrame) -> DataFrame:
    """Typed fatal-crash person rows, one per input row."""
    cols = []
    for c in FATAL_COLUMNS:
        if c in ("person_id", "st_case"):
            cols.append(F.col(c).cast("bigint").alias(c))
        elif c in ("veh_no", "per_no"):
            cols.append(F.col(c).cast("int").alias(c))
        elif c in FATAL_NUMBERS:
            cols.append(parse_number(F.col(c)).alias(c))
        elif c == "is_motorcycle":
            cols.append(contains_any(F.col("a_body"), MOTORCYCLE_BODIES, ignore_case=True).alias(c))
        elif c in raw.columns:
            cols.append(null_if_token(F.col(c)).alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return raw.select(*cols)


def typed_fatal_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of ``fatal_persons``; fails when a required column is missing."""
    path = shared_path(data_dir, "fatal_persons")
    if path:
        return spark.read.parquet(path)
    raw = read_table(spark, data_dir, "fatal_persons", FATAL_REQUIRED)
    return type_fatal_persons(raw)


def motorcycle_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_fatal_persons(spark, data_dir).where(F.col("is_motorcycle"))


def cohort() -> Column:
    return F.when(F.col("is_motorcycle"), F.lit("motorcycle")).otherwise(F.lit("other"))


def load_fatal_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the motorcycle and other-vehicle cohorts as two tables; return all typed rows."""
    typed = typed_fatal_persons(spark, data_dir)
    root = job_folder(spark, "fatal_cohorts", data_dir)
    write_table(typed.where(F.col("is_motorcycle")), root + "/motorcycle")
    write_table(typed.where(~F.col("is_motorcycle")), root + "/other")
    return spark.read.parquet(root + "/motorcycle").unionByName(spark.read.parquet(root + "/other"))


def _road_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_function_classes", ["a_roadfc", "label", "class_rank"]).select(
        "a_roadfc", F.col("label").alias("_label"), F.col("class_rank").cast("int").alias("_rank")
    )


def _whole_number(c: Column, lo: int, hi: int) -> Column:
    """The value as int when it is a whole number in ``[lo, hi]``, else null."""
    return F.when(is_finite(c) & (c == F.floor(c)) & (c >= lo) & (c <= hi), c.cast("int"))


def fatal_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age distribution of motorcycle persons in 30 equal-width bins."""
    out = histogram(motorcycle_persons(spark, data_dir), [("age", F.col("age"))], 30)
    return out.select("bin", "lower", "upper", "rows")


def fatal_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day distribution of motorcycle persons in 24 equal-width bins."""
    out = histogram(motorcycle_persons(spark, data_dir), [("hour", F.col("hour"))], 24)
    return out.select("bin", "lower", "upper", "rows")


def fatal_median_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median age of motorcycle persons (codes such as 998 are ordinary values)."""
    out = exact_median(motorcycle_persons(spark, data_dir), F.col("age"))
    return out.select("n", F.col("median").alias("median_age"))


def fatal_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle persons per non-null month value."""
    df = motorcycle_persons(spark, data_dir).where(F.col("month").isNotNull())
    return df.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


def fatal_road_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight road classes with the most motorcycle persons, with display labels."""
    top = top_values(motorcycle_persons(spark, data_dir), "a_roadfc", 8)
    labelled = top.join(_road_classes(spark, data_dir), "a_roadfc", "left")
    return labelled.select(
        F.col("rank").cast("int"),
        "a_roadfc",
        "rows",
        F.coalesce(F.col("_label"), F.substring("a_roadfc", 1, 6)).alias("label"),
    )


def fatal_driver_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of the three listed driver factors among motorcycle persons."""
    df = motorcycle_persons(spark, data_dir)
    return value_shares(df, F.col("driver_factor"), DRIVER_FACTORS, "driver_factor")


def fatal_area_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver-factor mix of motorcycle persons in rural and urban areas, as row percentages."""
    df = motorcycle_persons(spark, data_dir)
    out = crosstab_percent(
        df, [("a_ru", in_domain("a_ru", AREAS))], F.col("driver_factor"), DRIVER_FACTORS, "driver_factor"
    )
    return out.select(F.col("level").alias("a_ru"), "driver_factor", "rows", "percent")


def fatal_factor_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver-factor mix of motorcycle persons for each whole hour 0 to 23."""
    df = motorcycle_persons(spark, data_dir)
    out = crosstab_percent(
        df, [("hour", _whole_number(F.col("hour"), 0, 23))], F.col("driver_factor"), DRIVER_FACTORS,
        "driver_factor",
    )
    return out.select(F.col("level").cast("int").alias("hour"), "driver_factor", "rows", "percent")


def fatal_age_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-band shares of motorcycle persons beside all others, to one decimal (ties to even)."""
    df = typed_fatal_persons(spark, data_dir)
    band = bin_values(F.col("age"), FATAL_AGE_EDGES, FATAL_AGE_BANDS)
    aggs = []
    for i, c in enumerate(COHORTS):
        in_c = cohort() == F.lit(c)
        for j, b in enumerate(FATAL_AGE_BANDS):
            aggs.append(F.count_if(in_c & flag(band == F.lit(b))).alias(f"_n{i}_{j}"))
    one = df.agg(*aggs)
    cells = []
    for i, c in enumerate(COHORTS):
        total = sum((F.col(f"_n{i}_{j}") for j in range(len(FATAL_AGE_BANDS))), F.lit(0))
        for j, b in enumerate(FATAL_AGE_BANDS):
            cells.append(
                F.struct(
                    F.lit(c).alias("cohort"),
                    F.lit(b).alias("age_band"),
                    F.col(f"_n{i}_{j}").alias("rows"),
                    round_half_even(rate(F.col(f"_n{i}_{j}"), total), 1).alias("percent"),
                )
            )
    return one.select(F.inline(F.array(*cells)))


def vehicle_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age and speeding, drunk and rural shares of motorcycle persons against the rest."""
    df = typed_fatal_persons(spark, data_dir)
    return cohort_profile(
        df,
        cohort(),
        COHORTS,
        means=[("mean_age", F.when(is_finite(F.col("age")), F.col("age")))],
        shares=[
            ("speeding_share", F.col("driver_factor") == F.lit("speeding_driver_involved")),
            ("drunk_share", F.col("driver_factor") == F.lit("drunk_driver_involved")),
            ("rural_share", F.col("a_ru") == F.lit("Rural")),
        ],
    )


def fatal_case_involvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often fatal cases of each size (distinct persons) involve a motorcycle person."""
    df = typed_fatal_persons(spark, data_dir)
    persons = df.groupBy("st_case", "person_id").agg(F.max(F.col("is_motorcycle").cast("int")).alias("_m"))
    cases = persons.groupBy("st_case").agg(F.count(F.lit(1)).alias("persons"), F.max("_m").alias("_m"))
    out = cases.groupBy("persons").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("_m") == 1).alias("motorcycle_cases")
    )
    return out.withColumn("motorcycle_share", rate(F.col("motorcycle_cases"), F.col("cases")))


def fatal_road_class_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle persons by road class and area, with class labels and rank."""
    df = motorcycle_persons(spark, data_dir).where(
        F.col("a_ru").isin(*AREAS) & F.col("a_roadfc").isNotNull()
    )
    counts = df.groupBy("a_roadfc", "a_ru").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("a_roadfc").agg(F.sum("rows").alias("_total"))
    out = counts.join(totals, "a_roadfc").join(_road_classes(spark, data_dir), "a_roadfc", "left")
    return out.select(
        "a_roadfc",
        "a_ru",
        "rows",
        rate(F.col("rows"), F.col("_total")).alias("percent"),
        F.coalesce(F.col("_label"), F.substring("a_roadfc", 1, 6)).alias("label"),
        F.col("_rank").alias("class_rank"),
    )


def fatal_hour_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorcycle persons per (hour 0-23, month 1-12): all 288 cells, zero where none."""
    df = motorcycle_persons(spark, data_dir)
    cells = df.select(
        _whole_number(F.col("hour"), 0, 23).alias("hour"), _whole_number(F.col("month"), 1, 12).alias("month")
    ).na.drop()
    counts = cells.groupBy("hour", "month").agg(F.count(F.lit(1)).alias("rows"))
    grid = domain_frame(spark, [(h, m) for h in range(24) for m in range(1, 13)], "hour int, month int")
    return grid.join(counts, ["hour", "month"], "left").select(
        "hour", "month", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def approx_fatal_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age deciles and quartiles per cohort from mergeable sketches."""
    df = typed_fatal_persons(spark, data_dir).withColumn("cohort", cohort())
    out = approx_quantiles(df, ["cohort"], F.col("age"), [0.1, 0.25, 0.5, 0.75, 0.9])
    return out.select("cohort", "p", "n", "value")


PERSON_TYPES = ["Driver", "Passenger", "Pedestrian", "Cyclist"]


def fatal_person_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-type mix (driver, passenger, pedestrian, cyclist) of motorcycle persons beside all others.

    Rows need a person type exactly as listed; both cohorts show all four types.
    """
    df = typed_fatal_persons(spark, data_dir)
    out = crosstab_percent(
        df, [("cohort", cohort())], F.col("a_ptype"), PERSON_TYPES, "a_ptype", complete={"cohort": COHORTS}
    )
    return out.select(F.col("level").alias("cohort"), "a_ptype", "rows", "percent")
