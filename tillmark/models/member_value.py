"""Forecast each buyer's spend as expected purchase days times average spend per purchase day."""

from datetime import date, timedelta
from math import log

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from tillmark.functions.measures import money_total, safe_divide
from tillmark.plans.lines import member_daily_sales
from tillmark.plans.people import earliest_member_records
from tillmark.scratch import materialize

_FEATURES = [
    "log_recency",
    "recency_years",
    "log_visits",
    "log_recent_visits",
    "log_buyer_age",
    "log_member_age",
]
_RECENT_HALF_LIFE_DAYS = 60
# Very frequent buyers are rare in training, so their own visit rate outweighs the model above this many recent visits.
_MODEL_VISITS = 30
# Pseudo-count of visits used to shrink a buyer's spend per visit towards the mean across buyers.
_PRIOR_VISITS = 3


def forecast_member_value(
    order_lines: DataFrame, members: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each buyer's net sales for ``horizon_days`` starting at ``cutoff``, using only earlier data.

    A Poisson regression for purchase days is trained on a snapshot from one horizon earlier. Modeling
    days instead of sales keeps house cards and bulk orders from dominating the fit. A few synthetic buyers
    with constant visit rates act as a prior, so even a very short history produces a usable model.
    ``actual_sales`` is included for evaluation and does not affect the prediction.
    """
    daily_sales = materialize(member_daily_sales(order_lines), "member-days")
    signups = earliest_member_records(members).select(
        "member_number", col("join_time").cast("date").alias("join_date")
    )
    train_df = materialize(
        _build_buyer_snapshot(
            daily_sales, signups, cutoff - timedelta(days=horizon_days), horizon_days
        ),
        "past-buyers",
    )
    buyers = materialize(
        _build_buyer_snapshot(daily_sales, signups, cutoff, horizon_days), "buyers"
    )

    recent_visits = col("recent_visits")
    extrapolated_visits = recent_visits * horizon_days * log(2) / _RECENT_HALF_LIFE_DAYS
    prior = _build_synthetic_buyers(daily_sales.sparkSession).withColumn(
        "later_visits", extrapolated_visits
    )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    regression = GeneralizedLinearRegression(
        family="poisson", labelCol="later_visits", regParam=1e-3
    )
    model = Pipeline(stages=[assembler, regression]).fit(
        _with_features(train_df.select(*prior.columns).union(prior))
    )
    expected_visits = (
        extrapolated_visits * recent_visits + col("prediction") * _MODEL_VISITS
    ) / (recent_visits + _MODEL_VISITS)

    mean_spend = buyers.agg(
        safe_divide(F.sum(col("sales") / col("visits")), count("*"))
    ).scalar()
    spend_per_visit = greatest(col("sales") + mean_spend * _PRIOR_VISITS, lit(0)) / (
        col("visits") + _PRIOR_VISITS
    )
    predicted_sales = F.round(
        least(expected_visits, lit(horizon_days)) * spend_per_visit, 4
    )
    scored = model.transform(_with_features(buyers))
    return scored.select(
        "member_number", "actual_sales", predicted_sales.alias("predicted_sales")
    )


def _build_buyer_snapshot(
    daily_sales: DataFrame, signups: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build features as of ``cutoff`` and outcomes over the horizon for each member with an earlier purchase."""
    days_ago = datediff(lit(cutoff), "date_id")
    bought = col("bought")
    before_cutoff = days_ago > 0
    in_horizon = days_ago.between(1 - horizon_days, 0)
    days_since_visit = when(before_cutoff & bought, days_ago)
    buyers = daily_sales.groupBy("member_number").agg(
        count(days_since_visit).alias("visits"),
        F.min(days_since_visit).alias("recency"),
        F.max(days_since_visit).alias("buyer_age"),
        F.sum(F.pow(0.5, days_since_visit / _RECENT_HALF_LIFE_DAYS)).alias(
            "recent_visits"
        ),
        money_total(when(before_cutoff, col("sales"))).alias("sales"),
        count_if(in_horizon & bought).alias("later_visits"),
        money_total(when(in_horizon, col("sales"))).alias("actual_sales"),
    )
    return (
        buyers.filter(col("visits") > 0)
        .join(signups.filter(col("join_date") < cutoff), "member_number", "left")
        .withColumn(
            "member_age", greatest(datediff(lit(cutoff), "join_date"), "buyer_age")
        )
    )


def _build_synthetic_buyers(spark: SparkSession) -> DataFrame:
    """Build a grid of synthetic buyers with 1 to 8 visits, one or four weeks apart, and recency of 5 to 135 days."""
    grid = spark.range(32, numPartitions=1).selectExpr(
        "pow(2, id % 4) AS visits",
        "5 * pow(3, id div 4 % 4) AS recency",
        "7 * pow(4, id div 16) AS gap",
    )
    buyer_age = col("recency") + (col("visits") - 1) * col("gap")
    recent_visits = col("visits") * F.pow(
        0.5, (col("recency") + buyer_age) / 2 / _RECENT_HALF_LIFE_DAYS
    )
    derived_cols = {
        "buyer_age": buyer_age,
        "member_age": buyer_age + col("gap"),
        "recent_visits": recent_visits,
    }
    return grid.withColumns(derived_cols).drop("gap")


def _with_features(buyers: DataFrame) -> DataFrame:
    return buyers.withColumns(
        {
            "log_recency": log1p("recency"),
            "recency_years": col("recency") / 365,
            "log_visits": F.log("visits"),
            "log_recent_visits": F.log(col("recent_visits") + 0.1),
            "log_buyer_age": log1p("buyer_age"),
            "log_member_age": log1p("member_age"),
        }
    )
