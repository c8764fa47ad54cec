"""Detecting daily cost anomalies relative to each employer's trend and weekend effect."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    log,
    sqrt,
    try_divide,
    unix_date,
    zeroifnull,
)

from benefold.functions.dates import is_weekend
from benefold.functions.money import as_total
from benefold.plans.claims.costs import DAY_KEYS, daily_costs
from benefold.plans.claims.staging import get_distinct_dated_claims
from benefold.sources.inputs import Inputs

# Below this residual standard deviation the fit is perfect and scores only amplify rounding noise.
MIN_SPREAD = 1e-6


def score_daily_costs(claims: DataFrame, min_days: int = 60) -> DataFrame:
    """Compute `expected_cost` and a standardized residual `score` for each day with positive cost.

    Log cost is fitted by least squares on the date and a weekend indicator. Demeaning log cost and
    date within weekdays and within weekends gives a univariate regression with the same residuals
    (the Frisch-Waugh theorem), which can be solved with window sums per employer.
    """
    by_company = Window.partitionBy("company_ein")
    by_day_type = Window.partitionBy("company_ein", "is_weekend")
    x = col("x")
    y = col("y")
    residual = col("residual")
    slope = zeroifnull(
        try_divide(F.sum(x * y).over(by_company), F.sum(x * x).over(by_company))
    )
    return (
        daily_costs(
            get_distinct_dated_claims(claims.filter(col("company_ein").isNotNull()))
        )
        .filter(col("day_cost") > 0)
        .withColumn("n_days", count("*").over(by_company))
        .filter(col("n_days") >= min_days)
        .withColumn("is_weekend", is_weekend(col("service_date")))
        .withColumns({"x": unix_date("service_date"), "y": log("day_cost")})
        .withColumns(
            {"x": x - avg(x).over(by_day_type), "y": y - avg(y).over(by_day_type)}
        )
        .withColumn("residual", y - slope * x)
        .withColumn("spread", sqrt(avg(residual * residual).over(by_company)))
        .filter(col("spread") >= MIN_SPREAD)
        .select(
            *DAY_KEYS,
            as_total(col("day_cost")).alias("day_cost"),
            exp(log("day_cost") - residual).alias("expected_cost"),
            (residual / col("spread")).alias("score"),
        )
    )


def daily_cost_anomalies(
    spark: SparkSession, data_dir: str, *, limit: float = 3.0
) -> DataFrame:
    """Return each employer's days whose absolute standardized cost residual exceeds `limit`."""
    return score_daily_costs(Inputs(spark, data_dir).claims()).filter(
        F.abs("score") > limit
    )
