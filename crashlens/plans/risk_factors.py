"""What each rider factor adds to the risk of a severe accident, with all others held equal.

Comparing raw rates mixes a factor's effect with those of the factors it goes along
with: riders who drink also speed. One logistic regression over all design rows
separates them, and also tells how many severe accidents there would have been
without a factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.logistic import LogisticModel, fit_logistic
from crashlens.operators.rates import rate
from crashlens.plans.riders import prepared_riders
from crashlens.plans.severity_model import design_rows

# Features that restate others: the excess is speed less limit, and the band follows from the age.
RESTATED = ("Speed_Over_Limit", "Age_Group_")

# Two-sided 95% of a normal distribution, in standard errors.
NORMAL_95 = 1.96


def severity_regression(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], LogisticModel | None]:
    """The design rows, the features of the regression and the fitted model."""
    rows, names = design_rows(prepared_riders(spark, data_dir))
    features = [name for name in names if not name.startswith(RESTATED)]
    return rows, features, fit_logistic(rows, features)


def independent_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of a severe accident for one unit more of each feature, with its 95% interval.

    A level's feature compares that level with the column's first one. The figures of
    a feature that is constant or that others determine are null; so are all figures
    where no row or every row is severe.
    """
    _, features, model = severity_regression(spark, data_dir)
    effects = [(name, model and model.coefficients.get(name), model and model.errors.get(name)) for name in features]
    found = spark.createDataFrame(effects, "feature string, effect double, error double")
    low, high = (F.exp(F.col("effect") + F.lit(side * NORMAL_95) * F.col("error")) for side in (-1, 1))
    return found.select("feature", F.exp("effect").alias("odds_ratio"), low.alias("ci_low"), high.alias("ci_high"))


def preventable_severe_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe accidents that would not have happened without a risk, all else held equal.

    Each change is made to every design row, and the regression's probabilities are
    added up again: no drinking, no riding above the limit, a licence, a helmet, a new
    bike, and all of these. ``prevented`` is the severe accidents less that sum.
    """
    rows, _, model = severity_regression(spark, data_dir)
    changes = {
        "alcohol": {"Biker_Alcohol": F.lit(0.0)},
        "speeding": {"Bike_Speed": F.least("Bike_Speed", "Speed_Limit")},
        "no_licence": {"Valid_Driving_License_Yes": F.lit(1.0)},
        "no_helmet": {"Wearing_Helmet_Yes": F.lit(1.0)},
        "old_bike": {"Bike_Condition_Old": F.lit(0.0)},
    }
    changes["all"] = {feature: value for change in changes.values() for feature, value in change.items()}
    sums = [F.sum(1 / (1 + F.exp(-model.log_odds(values)))) if model else F.lit(None).cast("double") for values in changes.values()]
    totals = rows.agg(F.count_if(F.col("label") == 1).alias("severe"), *[x.alias(name) for name, x in zip(changes, sums, strict=True)])
    cells = F.array(*[F.struct(F.lit(name).alias("change"), "severe", F.col(name).alias("expected_severe")) for name in changes])
    prevented = F.col("severe") - F.col("expected_severe")
    return totals.select(F.inline(cells)).select("*", prevented.alias("prevented"), rate(prevented, F.col("severe")).alias("prevented_share"))
