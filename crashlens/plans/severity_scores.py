"""Estimates for rider records whose severity is missing or unusable.

A forest is fitted on the records with a severity and saved. Later deliveries are
scored with the saved one, without a fit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.parsing import is_finite
from crashlens.operators.dedup import one_per_key
from crashlens.operators.forest import ForestModel
from crashlens.plans.riders import prepared_riders
from crashlens.plans.severity_model import MODEL_NUMBERS, ForestSettings, design_rows, fit_forest, forest_rows, numbered_design
from crashlens.session import checkpoint_root, job_folder


def save_severity_model(spark: SparkSession, riders: DataFrame, path: str, settings: ForestSettings | None = None) -> None:
    """Fits the severity forest on the prepared riders with a severity and saves it at ``path``.

    Fails if no such rider has all numbers. An earlier model at ``path`` is replaced.
    """
    rows, names = numbered_design(riders.where("Accident_Severity IS NOT NULL"))
    fit_forest(forest_rows(rows), names, settings or ForestSettings()).save(path)


def score_severity(spark: SparkSession, riders: DataFrame, path: str) -> DataFrame:
    """What the model saved at ``path`` makes of prepared riders: one row per record.

    ``severe_probability`` runs from 0 to 1, and ``prediction`` is 1 above one half.
    Both are null for a record with a missing or infinite number.
    """
    checkpoint_root(spark)
    records = one_per_key(riders, "record_id").checkpoint()
    rows, _ = design_rows(records, ["record_id"])
    scored = ForestModel.load(path).transform(rows).select("record_id", F.col("probability").alias("severe_probability"))
    complete = reduce(lambda a, b: a & b, [is_finite(F.col(c)) for c in MODEL_NUMBERS])
    unscored = records.where(~complete).select("record_id", F.lit(None).cast("double").alias("severe_probability"))
    return scored.union(unscored).withColumn("prediction", (F.col("severe_probability") > 0.5).cast("int"))


def unlabelled_rider_scores(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None) -> DataFrame:
    """How likely each record without a usable severity was severe, by a model of the others."""
    riders = prepared_riders(spark, data_dir)
    path = job_folder(spark, "severity_model", data_dir)
    save_severity_model(spark, riders, path, settings)
    return score_severity(spark, riders.where("Accident_Severity IS NULL"), path)
