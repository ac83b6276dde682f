"""Figures that the study's report states in its text, beside what the data gives now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.dedup import union_all
from crashlens.plans.audits import dataset_overview
from crashlens.plans.fatal import vehicle_comparison
from crashlens.plans.reports import fatality_rate_change
from crashlens.plans.riders import confounder_profile, rider_segments, risk_factor_table, risk_interactions, talk_smoke_association

# The stated figures by analysis, row and column, as text: their last digit tells how exact they are.
STATED_FIGURES = {
    "risk_factor_table": {
        "alcohol": {"exposed_rate": "92"},
        "speeding": {"exposed_rate": "34", "baseline_rate": "24"},
        "no_licence": {"exposed_rate": "47", "baseline_rate": "17"},
        "highway": {"exposed_rate": "49", "baseline_rate": "22"},
        "old_bike": {"exposed_rate": "37", "baseline_rate": "25"},
    },
    "confounder_profile": {
        "Highway": {"drinking_rate": "26", "speeding_rate": "54"},
        "Village Road": {"drinking_rate": "13", "speeding_rate": "84"},
        "Dry": {"drinking_rate": "19"},
        "Wet": {"drinking_rate": "13"},
    },
    "rider_segments": {
        "safe": {"share": "30", "drinking_rate": "2", "severe_rate": "0"},
        "risky": {"share": "39", "drinking_rate": "31", "severe_rate": "61"},
        "extreme": {"share": "7", "drinking_rate": "52", "severe_rate": "100"},
    },
    "risk_interactions": {
        "<20|Yes": {"severe_rate": "63.5"},
        "<20|No": {"severe_rate": "30.0"},
        "<20|true": {"severe_rate": "53"},
        "true|Dry": {"severe_rate": "38"},
        "false|Wet": {"severe_rate": "19"},
    },
    "vehicle_comparison": {"motorcycle": {"speeding_share": "24.6", "drunk_share": "35.9", "rural_share": "53"}},
    "talk_smoke_association": {"all": {"v": "0.338"}},
    "fatality_rate_change": {"all": {"first_death_rate": "33", "last_death_rate": "15.6"}},
    "dataset_overview": {"report_motorcycle_share": {"value": "96.5"}},
}

# Each analysis with the SQL expression that names its rows.
ANALYSES = {
    "risk_factor_table": (risk_factor_table, "factor"),
    "confounder_profile": (confounder_profile, "level"),
    "rider_segments": (rider_segments, "segment"),
    "risk_interactions": (risk_interactions, "concat_ws('|', row_level, col_level)"),
    "vehicle_comparison": (vehicle_comparison, "cohort"),
    "talk_smoke_association": (talk_smoke_association, "'all'"),
    "fatality_rate_change": (fatality_rate_change, "'all'"),
    "dataset_overview": (dataset_overview, "metric"),
}


def half_unit(stated: str) -> float:
    """Half a unit of the last digit of a number written as text."""
    return 0.5 / 10 ** len(stated.partition(".")[2])


def long_figures(result: str, rows: DataFrame, item: str, measures: list[str]) -> DataFrame:
    """The given columns of a result table as (result, item, measure, computed)."""
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("computed")) for m in measures])
    return rows.select(F.lit(result).alias("result"), F.expr(item).alias("item"), F.inline(cells))


def stated_figures_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stated figure; ``stale`` where the data no longer rounds to it or gives no value."""
    figures = [
        (result, item, measure, float(stated), half_unit(stated))
        for result, items in STATED_FIGURES.items()
        for item, measures in items.items()
        for measure, stated in measures.items()
    ]
    stated = spark.createDataFrame(figures, "result string, item string, measure string, stated double, allowed double")
    computed = []
    for result, (analysis, item) in ANALYSES.items():
        measures = sorted({measure for of_item in STATED_FIGURES[result].values() for measure in of_item})
        computed.append(long_figures(result, analysis(spark, data_dir), item, measures))
    both = stated.join(union_all(computed), ["result", "item", "measure"], "left")
    off = F.abs(F.col("computed") - F.col("stated")) > F.col("allowed")
    return both.select("result", "item", "measure", "stated", "computed", F.coalesce(off, F.lit(True)).alias("stale"))
