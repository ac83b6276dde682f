"""Column expressions: missing tokens, number parsing, bins, flags, labels, rounding."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from crashlens.functions.parsing import is_null_token, null_if_token, parse_number, truncate_to_int
from crashlens.functions.predicates import contains_any, relative_excess_flag
from crashlens.plans.domains import MOTORCYCLE_BODIES
from crashlens.plans.riders import bin_values


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_parse_number_accepts_decimals_and_infinities(spark):
    got = _one_column(spark, ["12", " 7 ", "1e2", "abc", "NaN", "1d", "1_000", "inf", "-Infinity", "41.0", ".5",
                              "+3", "12a", "yes", None, ""], parse_number)
    assert got[:3] == [12.0, 7.0, 100.0]
    assert got[3:7] == [None, None, None, None]
    assert got[7] == math.inf and got[8] == -math.inf
    assert got[9:12] == [41.0, 0.5, 3.0]
    assert got[12:] == [None, None, None, None]


def test_missing_tokens_are_trimmed_and_exact(spark):
    values = ["NA", " N/A ", "None", "null", "nan", "-NaN", "<NA>", "#N/A", "#NA", "", "  ", "n/a", "NULL",
              "Highway ", "highway", "NAN"]
    got = _one_column(spark, values, null_if_token)
    assert got[:13] == [None] * 13
    assert got[13:] == ["Highway ", "highway", "NAN"]
    flags = _one_column(spark, [None, "x"], is_null_token)
    assert flags == [True, False]


def test_year_truncates_toward_zero(spark):
    got = _one_column(spark, ["2014", "2014.0", " 2014 ", "20O9", "n.d.", "2014.9", "-3.5", "inf", None],
                      truncate_to_int)
    assert got == [2014, 2014, 2014, None, None, 2014, -3, None, None]


def test_bins_are_right_closed(spark):
    got = _one_column(spark, [0.0, 1.0, 20.0, 21.0, 30.0, 100.0, 101.0, None],
                      lambda c: bin_values(c, [0, 20, 30, 100], ["a", "b", "c"]), "double")
    assert got == [None, "a", "a", "b", "b", "c", None, None]


def test_motorcycle_bodies_ignore_case_and_missing(spark):
    got = _one_column(spark, ["MOPED", "Motorcycle", "Car", None, "all-terrain cycle", "Motor Scooter"],
                      lambda c: contains_any(c, MOTORCYCLE_BODIES, ignore_case=True))
    assert got == [True, True, False, False, True, False]


def test_speeding_flag_with_zero_and_missing_limits(spark):
    rows = [(5.0, 50.0), (6.0, 50.0), (5.0, 0.0), (0.0, 0.0), (-5.0, 0.0), (None, 50.0), (float("nan"), 50.0)]
    df = spark.createDataFrame(rows, "e double, l double")
    got = [r[0] for r in df.select(relative_excess_flag(F.col("e"), F.col("l"))).collect()]
    assert got == [False, True, True, False, False, False, False]
