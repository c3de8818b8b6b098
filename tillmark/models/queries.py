"""Model jobs that run on a directory of source tables. The default cutoffs hold out recent data for evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.models import propensity
from tillmark.models.counterfactual import counterfactual_traffic
from tillmark.models.journeys import count_journey_transitions, removal_effects
from tillmark.models.member_value import forecast_member_value
from tillmark.models.segments import build_buyer_features, segment_buyers
from tillmark.models.suggestions import recommend_products
from tillmark.models.traffic_forecast import forecast_traffic
from tillmark.models.uplift import member_uplift
from tillmark.models.venues import infer_venues
from tillmark.run import Run
from tillmark.scratch import output_folder
from tillmark.sources.tables import Sources


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    target: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Return the two-week conversion probability and observed outcome for new members since ``cutoff``.

    The model is trained on members whose conversion window ended before ``cutoff`` (default: four
    full months ago) and is published as the current model at ``target``.
    """
    run = run or Run()
    cutoff = cutoff or run.month_start(4)
    features = propensity.build_new_member_features(Sources(spark, data_dir))
    model_path = output_folder(spark, target)
    propensity.fit_propensity(features, cutoff, model_path)
    holdout_df = features.filter(
        (col("join_time").cast("date") >= cutoff)
        & propensity.is_outcome_observed(run.day)
    )
    return propensity.score_new_members(holdout_df, model_path)


def contact_venue_inference(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict the probability that each contact add came from an off-site venue, including for untagged people.

    The model is trained on contact adds before ``cutoff`` (default: four full months ago).
    """
    sources = Sources(spark, data_dir)
    run = run or Run()
    cutoff = cutoff or run.month_start(4)
    return infer_venues(
        sources.event_log, sources.contact_tags, sources.campaign_calendar, cutoff, run
    )


def member_value_forecast(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Return each buyer's predicted and actual net sales for the 90 days from ``cutoff`` (default: 90 days ago)."""
    sources = Sources(spark, data_dir)
    cutoff = cutoff or (run or Run()).day - timedelta(days=90)
    return forecast_member_value(sources.order_lines, sources.members, cutoff)


def member_segments(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Cluster buyers into six segments by recency, frequency, volume and campaign purchase share."""
    sources = Sources(spark, data_dir)
    run = run or Run()
    return segment_buyers(
        build_buyer_features(sources.order_lines, sources.campaign_calendar, run.day)
    )


def member_product_suggestions(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Recommend ten products per member based on purchases before ``cutoff`` (default: two full months ago)."""
    return recommend_products(
        Sources(spark, data_dir).order_lines, cutoff or (run or Run()).month_start(2)
    )


def member_campaign_uplift(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Estimate the uplift in each member's daily spend from a campaign at their store, and its uncertainty."""
    sources = Sources(spark, data_dir)
    run = run or Run()
    return member_uplift(
        sources.order_lines, sources.members, sources.campaign_calendar, run.day
    )


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Forecast four weeks of daily store traffic from ``cutoff`` (default: four weeks ago), given the campaigns."""
    sources = Sources(spark, data_dir)
    cutoff = cutoff or (run or Run()).day - timedelta(weeks=4)
    return forecast_traffic(sources.store_daily, sources.campaign_calendar, cutoff)


def traffic_counterfactual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the traffic that each sub-campaign's stores would have had without the campaign."""
    sources = Sources(spark, data_dir)
    return counterfactual_traffic(sources.store_daily, sources.campaign_calendar)


def journey_removal_effects(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Estimate the share of registrations that would remain after removing each event type."""
    return removal_effects(
        count_journey_transitions(Sources(spark, data_dir).event_log, run or Run())
    )
