"""Segment buyers by recency, frequency, volume and campaign purchase share."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    log1p,
)

from tillmark.functions.measures import safe_divide
from tillmark.operators.calendar import campaign_windows, with_in_window_flag
from tillmark.plans.lines import POS_JOIN_KEYS, member_purchases
from tillmark.scratch import materialize


def build_buyer_features(
    order_lines: DataFrame, calendar: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute each buyer's recency, purchase days, units and campaign share of order lines before ``as_of_date``."""
    purchases = member_purchases(order_lines).filter(col("date_id") < as_of_date)
    return (
        with_in_window_flag(
            purchases,
            campaign_windows(calendar),
            POS_JOIN_KEYS,
            "date_id",
            "in_campaign",
        )
        .groupBy("member_number")
        .agg(
            datediff(lit(as_of_date), F.max("date_id")).alias("recency_days"),
            count_distinct("date_id").alias("purchase_days"),
            F.sum("sales_qty").alias("units"),
            safe_divide(count_if("in_campaign"), count("*")).alias("campaign_share"),
        )
    )


def segment_buyers(
    features: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Assign a ``segment`` using k-means on standardized features, with the three counts log-transformed."""
    features = materialize(features, "habits")
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    feature_array = array(
        log1p("recency_days"), log1p("purchase_days"), log1p("units"), "campaign_share"
    )
    assembled = features.withColumn("point", array_to_vector(feature_array))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", seed=seed, maxIter=60, tol=5e-3
    )
    return (
        Pipeline(stages=[scaler, kmeans])
        .fit(assembled)
        .transform(assembled)
        .select(*features.columns, "segment")
    )
