"""Severity study over rider crash records.

``prepared_riders`` types the raw rider table once (a single projection that
Catalyst fuses into the scan's codegen stage); every severity analysis reads
that lazy frame. ``prepare_riders`` also writes it as the shared prepared table.

Rules common to the analyses: ``severe`` means the prepared severity is exactly
``Severe Accident``; a missing severity counts as not severe unless an analysis
says otherwise; factor levels are compared exactly (``highway`` and
``Highway `` are not ``Highway``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.parsing import null_if_token, parse_number
from crashlens.functions.predicates import flag, relative_excess_flag
from crashlens.operators.association import cramers_v_pairs
from crashlens.operators.distributions import (
    approx_quantiles,
    box_summary,
    grouped_density,
    histogram,
)
from crashlens.operators.profile import column_summary, value_counts
from crashlens.operators.rates import (
    crosstab_percent,
    exposure_contrast,
    in_domain,
    interaction_rate,
    listed_rates,
    outcome_rate,
    rate,
)
from crashlens.operators.ranking import position, tag_extremes
from crashlens.plans.domains import (
    AGE_BANDS,
    AGE_EDGES,
    NOVICE_YEARS,
    RIDER_CATEGORIES,
    RIDER_NUMBERS,
    SEVERE,
    SEVERITY_LEVELS,
    SPEEDING_TOLERANCE,
)
from crashlens.plans.shared import shared_path
from crashlens.session import compile_long_projections, job_folder
from crashlens.sources.csv import csv_scan
from crashlens.sources.sinks import write_table
from crashlens.sources.tables import read_table

RIDER_COLUMNS = ["record_id"] + RIDER_NUMBERS + list(RIDER_CATEGORIES) + ["Accident_Severity"]


def bin_values(c: Column, edges: list[float], labels: list[str]) -> Column:
    """Label right-closed intervals ``(edges[i], edges[i+1]]``; values outside give null."""
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(float(lo))) & (c <= F.lit(float(hi)))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def type_riders(raw: DataFrame) -> DataFrame:
    """The typed projection of raw rider rows (one output row per input row)."""
    cols = [F.col("record_id").cast("bigint").alias("record_id")]
    cols += [parse_number(F.col(c)).alias(c) for c in RIDER_NUMBERS]
    cols += [null_if_token(F.col(c)).alias(c) for c in RIDER_CATEGORIES]
    sev = in_domain(F.col("Accident_Severity"), SEVERITY_LEVELS)
    cols += [sev.alias("Accident_Severity")]
    typed = raw.select(*cols)
    return typed.select(
        "*",
        F.when(
            F.col("Accident_Severity").isNotNull(),
            F.array_position(F.array(*[F.lit(s) for s in SEVERITY_LEVELS]), F.col("Accident_Severity")).cast("int"),
        ).alias("severity_rank"),
        F.nanvl(F.col("Bike_Speed") - F.col("Speed_Limit"), F.lit(None).cast("double")).alias("Speed_Over_Limit"),
        bin_values(F.col("Biker_Age"), AGE_EDGES, AGE_BANDS).alias("Age_Group"),
    )


def read_raw_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rider rows by column name; fails before any output if a column is missing."""
    return read_table(spark, data_dir, "rider_crashes", RIDER_COLUMNS).select(*RIDER_COLUMNS)


def prepared_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rider rows, lazily: every severity analysis starts here.

    Inside a shared-inputs scope this is the written prepared table instead.
    """
    compile_long_projections(spark)
    path = shared_path(data_dir, "riders")
    if path:
        return spark.read.parquet(path)
    return type_riders(read_raw_riders(spark, data_dir))


def prepare_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared rider table (replacing the previous run's copy) and return it."""
    path = job_folder(spark, "prepared_riders", data_dir)
    write_table(prepared_riders(spark, data_dir), path)
    return spark.read.parquet(path)


def prepare_riders_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Write the prepared rider table from landed CSV files and return it.

    The CSV files (one header row, fields as text) are read by header name and
    typed by the same projection as the Parquet table, so landing the same
    records either way gives the same prepared rows. Large files are split
    across tasks (records are single-line).
    """
    raw = csv_scan(spark, csv_path, RIDER_COLUMNS).select(*RIDER_COLUMNS)
    path = job_folder(spark, "prepared_riders_csv", csv_path)
    write_table(type_riders(raw), path)
    return spark.read.parquet(path)


# Shared row predicates ----------------------------------------------------


def severe() -> Column:
    return flag(F.col("Accident_Severity") == F.lit(SEVERE))


def speeding() -> Column:
    return relative_excess_flag(F.col("Speed_Over_Limit"), F.col("Speed_Limit"), SPEEDING_TOLERANCE)


def novice() -> Column:
    return flag(F.col("Riding_Experience") < NOVICE_YEARS)


def alcohol_level() -> Column:
    """Biker_Alcohol written as the level '0' or '1'; other numbers give null."""
    a = F.col("Biker_Alcohol")
    return F.when(a == 0, F.lit("0")).when(a == 1, F.lit("1"))


def level(name: str) -> Column:
    """A rider category restricted to its listed levels."""
    if name == "Age_Group":
        return F.col("Age_Group")
    return in_domain(F.col(name), RIDER_CATEGORIES[name])


def _riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_riders(spark, data_dir)


# Severity mixes -----------------------------------------------------------


def _mix(df: DataFrame, factors: list[tuple[str, Column]], complete=None) -> DataFrame:
    return crosstab_percent(df, factors, F.col("Accident_Severity"), SEVERITY_LEVELS, complete=complete)


def rider_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity mix by education, occupation and licence status, as row percentages."""
    names = ["Biker_Education_Level", "Biker_Occupation", "Valid_Driving_License"]
    return _mix(_riders(spark, data_dir), [(n, level(n)) for n in names])


def behaviour_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity mix by alcohol, helmet, talking and smoking; alcohol and helmet show every level."""
    factors = [
        ("Biker_Alcohol", alcohol_level()),
        ("Wearing_Helmet", level("Wearing_Helmet")),
        ("Talk_While_Riding", level("Talk_While_Riding")),
        ("Smoke_While_Riding", level("Smoke_While_Riding")),
    ]
    complete = {"Biker_Alcohol": ["0", "1"], "Wearing_Helmet": RIDER_CATEGORIES["Wearing_Helmet"]}
    return _mix(_riders(spark, data_dir), factors, complete)


def environment_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity mix by road type, weather, road surface and time of day."""
    names = ["Road_Type", "Weather", "Road_condition", "Time_of_Day"]
    return _mix(_riders(spark, data_dir), [(n, level(n)) for n in names])


def age_group_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity mix of each rider age band."""
    out = _mix(_riders(spark, data_dir), [("Age_Group", F.col("Age_Group"))])
    return out.select(F.col("level").alias("Age_Group"), "Accident_Severity", "rows", "percent")


# Rates ---------------------------------------------------------------------


def licence_by_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe rate by licence status for students beside non-students."""
    df = _riders(spark, data_dir)
    return outcome_rate(
        df,
        [
            flag(F.col("Biker_Occupation") == F.lit("Student")).alias("is_student"),
            level("Valid_Driving_License").alias("Valid_Driving_License"),
        ],
        severe(),
    )


def key_behaviour_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe rate with and without alcohol, and without and with a valid licence."""
    df = _riders(spark, data_dir)
    specs = [
        ("Biker_Alcohol", alcohol_level(), ["1", "0"]),
        ("Valid_Driving_License", F.col("Valid_Driving_License"), ["No", "Yes"]),
    ]
    return listed_rates(df, specs, severe()).select("factor", "level", "rows", "severe_rate")


def traffic_density_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe rate for traffic densities 1 to 8; absent densities show rows 0 and rate 0."""
    df = _riders(spark, data_dir)
    out = listed_rates(df, [("Traffic_Density", F.col("Traffic_Density"), list(range(1, 9)))], severe())
    return out.select(F.col("level").cast("int").alias("Traffic_Density"), "rows", "severe_rate")


def road_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road types by severe rate ascending, with the safest and most dangerous tagged."""
    df = _riders(spark, data_dir)
    rates = outcome_rate(df, [level("Road_Type").alias("Road_Type")], severe()).select(
        "Road_Type", "rows", "severe_rate"
    )
    ranked = position(rates, [F.col("severe_rate").asc(), F.col("Road_Type").asc()])
    return tag_extremes(ranked, "severe_rate", first="lowest")


def risk_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe rate over four two-factor grids, every cell of listed levels shown."""
    df = _riders(spark, data_dir)
    flags = ["true", "false"]
    grids = [
        ("age_helmet", F.col("Age_Group"), AGE_BANDS, F.col("Wearing_Helmet"), RIDER_CATEGORIES["Wearing_Helmet"]),
        ("age_novice", F.col("Age_Group"), AGE_BANDS, novice().cast("string"), flags),
        ("alcohol_time", alcohol_level(), ["0", "1"], F.col("Time_of_Day"), RIDER_CATEGORIES["Time_of_Day"]),
        ("speeding_surface", speeding().cast("string"), flags, F.col("Road_condition"),
         RIDER_CATEGORIES["Road_condition"]),
    ]
    return interaction_rate(df, grids, severe())


def risk_factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe rate at an exposed level beside its baseline; rows without a valid severity skipped."""
    df = _riders(spark, data_dir)
    contrasts = [
        ("alcohol", F.col("Biker_Alcohol"), 1.0, 0.0),
        ("speeding", speeding(), True, False),
        ("no_licence", F.col("Valid_Driving_License"), "No", "Yes"),
        ("highway", F.col("Road_Type"), "Highway", "Village Road"),
        ("old_bike", F.col("Bike_Condition"), "Old", "New"),
    ]
    return exposure_contrast(df, contrasts, severe(), valid=F.col("Accident_Severity").isNotNull())


def novice_uplift_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Novices' extra severe risk over experienced riders within each age band."""
    df = _riders(spark, data_dir)
    specs = []
    for band in AGE_BANDS:
        in_band = F.col("Age_Group") == F.lit(band)
        specs.append((band + "|n", F.when(in_band & novice(), F.lit(1)), [1]))
        specs.append((band + "|e", F.when(in_band & ~novice(), F.lit(1)), [1]))
    cells = listed_rates(df, specs, severe(), empty_rate=None)
    parts = cells.select(
        F.split(F.col("factor"), r"\|")[0].alias("Age_Group"),
        F.split(F.col("factor"), r"\|")[1].alias("_kind"),
        "rows",
        "severe_rate",
    )
    wide = parts.groupBy("Age_Group").agg(
        F.max(F.when(F.col("_kind") == "n", F.col("rows"))).alias("novice_rows"),
        F.max(F.when(F.col("_kind") == "e", F.col("rows"))).alias("experienced_rows"),
        F.max(F.when(F.col("_kind") == "n", F.col("severe_rate"))).alias("novice_rate"),
        F.max(F.when(F.col("_kind") == "e", F.col("severe_rate"))).alias("experienced_rate"),
    )
    return wide.select(
        "*",
        (F.col("novice_rate") - F.col("experienced_rate")).alias("difference"),
        F.try_divide(F.col("novice_rate"), F.col("experienced_rate")).alias("ratio"),
    )


FACTOR_NAMES = list(RIDER_CATEGORIES) + ["Age_Group"]


def factor_severe_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe rate for every listed level of the 13 rider factors, ranked within each factor."""
    df = _riders(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(n).alias("factor"), level(n).alias("level")) for n in FACTOR_NAMES])
    long = df.select(F.explode(pairs).alias("_f"), severe().alias("_hit")).select("_f.*", "_hit")
    rates = outcome_rate(long, ["factor", "level"], F.col("_hit"))
    return position(
        rates, [F.col("severe_rate").desc(), F.col("level").asc()], "rank_in_factor", partition=["factor"]
    )


def talk_smoke_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramér's V between talking and smoking while riding."""
    df = _riders(spark, data_dir)
    out = cramers_v_pairs(
        df,
        [("Talk_While_Riding", level("Talk_While_Riding")), ("Smoke_While_Riding", level("Smoke_While_Riding"))],
    )
    return out.select("n", "chi2", "v")


def factor_association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramér's V between every pair of the 13 rider factors and severity (91 pairs)."""
    df = _riders(spark, data_dir)
    factors = [(n, level(n)) for n in FACTOR_NAMES] + [("Accident_Severity", F.col("Accident_Severity"))]
    return cramers_v_pairs(df, factors)


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based risk segments from smoking and talking habits, with their profiles."""
    df = _riders(spark, data_dir)
    smoke, talk = F.col("Smoke_While_Riding"), F.col("Talk_While_Riding")
    never_or_regular = talk.isin("Never", "Regularly")
    segment = (
        F.when((smoke == "Never") & (talk == "Sometimes"), "safe")
        .when((smoke == "Sometimes") & never_or_regular, "risky")
        .when((smoke == "Regularly") & never_or_regular, "extreme")
        .otherwise("other")
    )
    names = ["safe", "risky", "extreme", "other"]
    aggs = [F.count(F.lit(1)).alias("_all")]
    seg = F.coalesce(segment, F.lit("other"))
    for i, s in enumerate(names):
        inside = seg == F.lit(s)
        aggs += [
            F.count_if(inside).alias(f"_n{i}"),
            F.avg(F.when(inside, F.col("Biker_Age"))).alias(f"_a{i}"),
            F.avg(F.when(inside, F.col("Biker_Alcohol"))).alias(f"_d{i}"),
            F.count_if(inside & severe()).alias(f"_s{i}"),
        ]
    one = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(s).alias("segment"),
                F.col(f"_n{i}").alias("rows"),
                F.coalesce(rate(F.col(f"_n{i}"), F.col("_all")), F.lit(0.0)).alias("share"),
                F.col(f"_a{i}").alias("mean_age"),
                (F.col(f"_d{i}") * 100.0).alias("drinking_rate"),
                rate(F.col(f"_s{i}"), F.col(f"_n{i}")).alias("severe_rate"),
            )
            for i, s in enumerate(names)
        ]
    )
    return one.select(F.inline(cells))


def confounder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drinking, speed and speeding by road type, surface, and age band with helmet."""
    df = _riders(spark, data_dir)
    band_helmet = F.when(
        F.col("Age_Group").isNotNull() & level("Wearing_Helmet").isNotNull(),
        F.concat_ws("|", F.col("Age_Group"), F.col("Wearing_Helmet")),
    )
    groupings = F.array(
        F.struct(F.lit("Road_Type").alias("grouping"), level("Road_Type").alias("level")),
        F.struct(F.lit("Road_condition").alias("grouping"), level("Road_condition").alias("level")),
        F.struct(F.lit("Age_Group x Wearing_Helmet").alias("grouping"), band_helmet.alias("level")),
    )
    long = df.select(
        F.explode(groupings).alias("_g"),
        "Biker_Alcohol",
        "Bike_Speed",
        "Speed_Limit",
        "Speed_Over_Limit",
        speeding().alias("_speeding"),
    ).select("_g.*", "*").drop("_g").where(F.col("level").isNotNull())
    out = long.groupBy("grouping", "level").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.avg("Biker_Alcohol") * 100.0).alias("drinking_rate"),
        F.avg("Bike_Speed").alias("mean_speed"),
        F.avg("Speed_Limit").alias("mean_limit"),
        F.avg("Speed_Over_Limit").alias("mean_excess"),
        F.count_if(F.col("_speeding")).alias("_sp"),
    )
    return out.withColumn("speeding_rate", rate(F.col("_sp"), F.col("rows"))).drop("_sp")


# Distributions and profiles ------------------------------------------------


def excess_speed_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of speed over the limit for each valid severity."""
    df = _riders(spark, data_dir).where(F.col("Accident_Severity").isNotNull())
    return box_summary(df, ["Accident_Severity"], F.col("Speed_Over_Limit"))


def rider_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curves of age and riding experience for each valid severity."""
    df = _riders(spark, data_dir).where(F.col("Accident_Severity").isNotNull())
    pairs = F.array(
        F.struct(F.lit("Biker_Age").alias("variable"), F.col("Biker_Age").alias("value")),
        F.struct(F.lit("Riding_Experience").alias("variable"), F.col("Riding_Experience").alias("value")),
    )
    long = df.select(F.explode(pairs).alias("_p"), "Accident_Severity").select("_p.*", "Accident_Severity")
    out = grouped_density(long, ["variable", "Accident_Severity"], F.col("value"))
    return out.select("variable", "Accident_Severity", F.col("point_index").cast("int"), "x", "density")


def rider_numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms of the eight rider measures and the speed over the limit."""
    df = _riders(spark, data_dir)
    cols = RIDER_NUMBERS + ["Speed_Over_Limit"]
    return histogram(df, [(c, F.col(c)) for c in cols], 30)


def rider_numeric_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, present values, range and mean of each rider measure."""
    return column_summary(_riders(spark, data_dir), RIDER_NUMBERS)


def rider_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every raw value (null included) in every rider column but record_id."""
    raw = read_raw_riders(spark, data_dir)
    return value_counts(raw, [c for c in RIDER_COLUMNS if c != "record_id"])


def approx_speed_quantiles_by_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of bike speed and speed over the limit per road type."""
    df = _riders(spark, data_dir)
    pairs = F.array(
        F.struct(F.lit("Bike_Speed").alias("measure"), F.col("Bike_Speed").alias("value")),
        F.struct(F.lit("Speed_Over_Limit").alias("measure"), F.col("Speed_Over_Limit").alias("value")),
    )
    long = df.select(level("Road_Type").alias("Road_Type"), F.explode(pairs).alias("_p")).select(
        "Road_Type", "_p.*"
    ).where(F.col("Road_Type").isNotNull())
    out = approx_quantiles(long, ["Road_Type", "measure"], F.col("value"), [0.25, 0.5, 0.75])
    return out.select("Road_Type", "measure", "p", "n", "value")


# Bands of speed over the limit (km/h), right-closed: at or under the limit, then 10 km/h steps.
EXCESS_BANDS = [
    ("at_or_under", None, 0.0),
    ("over_0_10", 0.0, 10.0),
    ("over_10_20", 10.0, 20.0),
    ("over_20_30", 20.0, 30.0),
    ("over_30", 30.0, None),
]


def excess_speed_band(c: Column) -> Column:
    """The band of a finite speed over the limit; missing or non-finite gives null."""
    out = None
    for name, lo, hi in EXCESS_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c > F.lit(lo))
        if hi is not None:
            cond = cond & (c <= F.lit(hi))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return F.when(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), out)


def excess_speed_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe-accident rate per band of speed over the limit, every band shown (dose-response of speeding)."""
    df = _riders(spark, data_dir)
    names = [b for b, _, _ in EXCESS_BANDS]
    out = listed_rates(df, [("excess", excess_speed_band(F.col("Speed_Over_Limit")), names)], severe())
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("level")).cast("int")
    return out.select(F.col("level").alias("band"), order.alias("band_order"), "rows", "severe", "severe_rate")
