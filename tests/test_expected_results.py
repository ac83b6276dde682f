"""Analyses against results worked out apart from the library: typed in by hand, or computed with numpy and pandas."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest

from crashlens.operators.association import cramers_v_pairs
from crashlens.plans import fatal, reports, riders
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return data_root() + "/odd"


def folder_with(spark, like: str, table: str, rows: list[dict]) -> str:
    """A table folder that holds these rows; columns that a row leaves out are null."""
    schema = spark.read.parquet(f"{like}/{table}.parquet").schema
    out = tempfile.mkdtemp(prefix="crashlens-rows-")
    full = [tuple(row.get(name) for name in schema.names) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{out}/{table}.parquet")
    return out


def test_yearly_trend_of_typed_in_reports(spark, base):
    # Made-up reports: a death, an injury, a repeat, a missing intensity, another vehicle, a wrong case.
    crash = "Truck - motorcycle collision"
    rows = [
        {"report_id": 1, "year": "2013", "vehicle_info": crash, "accident_intensity": "Death"},
        {"report_id": 2, "year": "2013.0", "vehicle_info": crash, "accident_intensity": "Simple Injury"},
        {"report_id": 2, "year": "2013.0", "vehicle_info": crash, "accident_intensity": "Simple Injury"},
        {"report_id": 3, "year": "2013", "vehicle_info": crash, "accident_intensity": None},
        {"report_id": 4, "year": "2013", "vehicle_info": "Bus - truck collision", "accident_intensity": "Death"},
        {"report_id": 5, "year": "2014", "vehicle_info": crash, "accident_intensity": "death"},
    ]
    out = reports.yearly_fatality_trend(spark, folder_with(spark, base, "crash_reports", rows)).collect()
    found = {r.year: (r.crashes, r.deaths, round(r.death_rate, 4)) for r in out}
    assert found == {2013: (3, 1, 33.3333), 2014: (1, 0, 0.0)}


def test_rates_of_typed_in_riders(spark, base):
    # Made-up riders: three on highways, one of them severe; one level in wrong case and one missing token.
    roads = [("Highway", "Severe Accident"), ("Highway", "No Accident"), ("Highway", None), ("highway", "Severe Accident"), ("NA", "Severe Accident"), ("City Road", "Severe Accident")]
    rows = [{"record_id": i, "Road_Type": road, "Accident_Severity": severity} for i, (road, severity) in enumerate(roads)]
    out = riders.factor_severe_rates(spark, folder_with(spark, base, "rider_crashes", rows)).where("factor = 'Road_Type'").collect()
    assert {r.level: round(r.severe_rate, 4) for r in out} == {"Highway": 33.3333, "City Road": 100.0}


def chi_square(a: pd.Series, b: pd.Series) -> tuple[int, float, float]:
    seen = pd.crosstab(a, b).to_numpy().astype(float)
    n = seen.sum()
    expected = seen.sum(1, keepdims=True) * seen.sum(0, keepdims=True) / n
    chi2 = ((seen - expected) ** 2 / expected).sum()
    return int(n), chi2, np.sqrt(chi2 / (n * (min(seen.shape) - 1)))


def test_association_of_every_factor_pair(spark, base):
    typed = riders.prepared_riders(spark, base)
    names = [*riders.FACTOR_NAMES, "Accident_Severity"]
    rows = typed.select(*[riders.level(n).alias(n) for n in riders.FACTOR_NAMES], "Accident_Severity").toPandas()
    out = riders.factor_association_matrix(spark, base).collect()
    assert {(r.factor_a, r.factor_b) for r in out} == {(a, b) for a in names for b in names if a < b}
    for r in out:
        assert (r.n, r.chi2, r.v) == pytest.approx(chi_square(rows[r.factor_a], rows[r.factor_b]), abs=1e-6)


def test_association_shuffles_counts_only(spark, base, capsys):
    frame = spark.createDataFrame([("x", "y", "z")], "a string, b string, c string")
    cramers_v_pairs(frame, [(c, frame[c]) for c in frame.columns]).explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode") > plan.rindex("Exchange hashpartitioning(factor_a")


def test_histograms_match_numpy(spark, base):
    rows = riders.prepared_riders(spark, base).toPandas()
    found = riders.rider_numeric_histograms(spark, base).toPandas()
    for name, bins in found.groupby("column_name"):
        values = rows[name].astype(float)
        expected, _ = np.histogram(values[np.isfinite(values)], 30)
        assert bins.sort_values("bin")["rows"].tolist() == expected.tolist()
    assert found["column_name"].nunique() == 9


def in_rank(values: pd.Series, p: float, value: float) -> bool:
    """Whether a value stands at the share p of the ordered values, within one place."""
    return (values < value).sum() <= p * len(values) + 1 and (values <= value).sum() >= p * len(values) - 1


def test_approximate_quantiles_have_their_rank(spark, base):
    speeds = riders.prepared_riders(spark, base).toPandas()
    for r in riders.approx_speed_quantiles_by_road(spark, base).collect():
        values = speeds.loc[speeds["Road_Type"] == r.Road_Type, r.measure].astype(float)
        values = values[np.isfinite(values)]
        assert r.n == len(values) and in_rank(values, r.p, r.value)
    people = fatal.typed_fatal_persons(spark, base).select("age", fatal.cohort().alias("cohort")).toPandas()
    for r in fatal.approx_fatal_age_quantiles(spark, base).collect():
        values = people.loc[people["cohort"] == r.cohort, "age"].astype(float)
        values = values[np.isfinite(values)]
        assert r.n == len(values) and in_rank(values, r.p, r.value)


def test_approximate_collision_types(spark, base):
    rows = reports.typed_reports(spark, base).select("year", "vehicle_info").toPandas().dropna()
    expected = rows.groupby("year")["vehicle_info"].agg(["size", "nunique"])
    found = {r.year: (r.reports, r.distinct_types) for r in reports.approx_collision_type_count(spark, base).collect()}
    assert set(found) == set(expected.index)
    for year, (n, kinds) in found.items():
        assert n == expected.loc[year, "size"]
        assert kinds == pytest.approx(expected.loc[year, "nunique"], rel=0.05)
