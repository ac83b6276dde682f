"""Generic operators on small hand-built tables, including the awkward rows."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from crashlens.operators.association import cramers_v_pairs
from crashlens.operators.dedup import delivery_audit, number_copies
from crashlens.operators.rates import crosstab_percent, exposure_contrast, outcome_rate, supported_rate
from crashlens.plans.combinations import count_combinations


def test_missing_outcome_counts_as_non_event_in_rates(spark):
    df = spark.createDataFrame([("g", "hit"), ("g", "hit"), ("g", "hit"), ("g", None)], "k string, o string")
    r = outcome_rate(df, ["k"], F.col("o") == "hit").collect()[0]
    assert (r["rows"], r["severe"]) == (4, 3) and math.isclose(r["severe_rate"], 75.0)
    mix = crosstab_percent(df, [("k", F.col("k"))], F.col("o"), ["hit", "miss"], "o").collect()
    cells = {row["o"]: (row["rows"], row["percent"]) for row in mix}
    assert cells == {"hit": (3, 100.0), "miss": (0, 0.0)}
    valid = exposure_contrast(df, [("k", F.col("k"), "g", "h")], F.col("o") == "hit", F.col("o").isNotNull())
    row = valid.collect()[0]
    assert row["exposed_rows"] == 3 and row["exposed_rate"] == 100.0 and row["baseline_rate"] is None


def test_supported_rate_keeps_groups_at_the_minimum(spark):
    rows = [("a", True)] * 49 + [("b", False)] * 50
    df = spark.createDataFrame(rows, "k string, d boolean")
    out = supported_rate(df, "k", F.col("d"), 50).collect()
    assert [r["k"] for r in out] == ["b"]


def test_crosstab_completes_listed_levels(spark):
    df = spark.createDataFrame([("x", "s")], "f string, o string")
    out = crosstab_percent(df, [("f", F.col("f"))], F.col("o"), ["s", "t"], "o", complete={"f": ["x", "y"]})
    got = {(r["level"], r["o"]): (r["rows"], r["percent"]) for r in out.collect()}
    assert got[("y", "s")] == (0, None) and got[("x", "s")] == (1, 100.0)


def test_cramers_v_extremes(spark):
    perfect = [("a", "x")] * 10 + [("b", "y")] * 10
    flat = [("a", "x"), ("a", "y"), ("b", "x"), ("b", "y")] * 5
    for rows, v in [(perfect, 1.0), (flat, 0.0)]:
        df = spark.createDataFrame(rows, "p string, q string")
        r = cramers_v_pairs(df, [("p", F.col("p")), ("q", F.col("q"))]).collect()[0]
        assert math.isclose(r["v"], v, abs_tol=1e-12) and r["n"] == 20


def test_cramers_v_has_a_row_for_a_pair_without_common_rows(spark):
    df = spark.createDataFrame([("x", None, "p"), (None, "y", "p")], "a string, b string, c string")
    out = cramers_v_pairs(df, [(n, F.col(n)) for n in "abc"]).orderBy("factor_a", "factor_b").collect()
    assert [tuple(r) for r in out] == [("a", "b", 0, 0.0, None), ("a", "c", 1, 0.0, None), ("b", "c", 1, 0.0, None)]


def test_copies_and_delivery_audit(spark):
    rows = [(1, "x"), (1, "x"), (2, None), (2, None), (2, None), (3, "y")]
    df = spark.createDataFrame(rows, "id long, v string")
    numbered = sorted((r["id"], r["copy_index"]) for r in number_copies(df, "id").collect())
    assert numbered == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1)]
    r = delivery_audit(df, "id", "t").collect()[0]
    assert (r["rows"], r["distinct_ids"], r["distinct_rows"], r["extra_copies"], r["ids_with_copies"]) == (6, 3, 3, 3, 2)


def test_hot_key_copies_are_numbered_in_chunks_across_tasks(spark):
    # One key holds most rows; with chunks of 7 its copies are regenerated by several tasks.
    rows = [(7, "hot")] * 60 + [(1, "a"), (1, "a"), (2, None)] + [(9, "warm")] * 7 + [(8, "eight")] * 8
    df = spark.createDataFrame(rows, "id long, v string").repartition(3)
    out = number_copies(df, "id", chunk=7)
    got = sorted((r["id"], r["v"], r["copy_index"]) for r in out.collect())
    expected = sorted(
        [(7, "hot", i) for i in range(1, 61)] + [(1, "a", 1), (1, "a", 2), (2, None, 1)]
        + [(9, "warm", i) for i in range(1, 8)] + [(8, "eight", i) for i in range(1, 9)]
    )
    assert got == expected
    hot_tasks = out.where("id = 7").select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot_tasks > 1


def test_combinations_are_counted_without_a_row_for_each(spark):
    rows = [("x", "u", "1", True), ("x", "v", None, False), ("y", "u", "1", None), ("x", "u", "other", True), (None, "v", "2", True)] * 3
    df = spark.createDataFrame(rows, "a string, b string, c string, hit boolean").repartition(4)
    levels = {"c": (F.col("c"), ["1", "2"]), "a": (F.col("a"), ["x", "y"]), "b": (F.col("b"), ["u", "v"])}
    counts = count_combinations(df, levels, F.col("hit"))
    assert "Generate" not in counts._jdf.queryExecution().executedPlan().toString()
    expected = {}
    for *values, hit in rows:
        held = [f"{name}={value}" for name, value in zip("abc", values) if value in levels[name][1]]
        for n in (1, 2, 3):
            for parts in combinations(held, n):
                total, hits = expected.get(parts, (0, 0))
                expected[parts] = total + 1, hits + bool(hit)
    assert {tuple(r["parts"]): (r["rows"], r["hits"]) for r in counts.collect()} == expected
