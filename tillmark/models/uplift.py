"""Estimate each member's spend uplift from campaigns at their home store.

Each member is their own control: their visits on campaign days are compared with their visits on
other days. To adjust for weekday and seasonal effects, each date is weighted by the visit rate of
members whose store had no campaign that day. Per-member data is sparse, so estimates are shrunk
towards the distribution of lift across all members (empirical Bayes).
"""

from datetime import date, timedelta
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    sequence,
    sqrt,
    unix_date,
    upper,
    when,
)

from tillmark.functions.measures import safe_divide, total
from tillmark.functions.vectors import vector_literal, build_vector, vector_sum
from tillmark.models.mixture import fit_mixture_weights
from tillmark.operators.calendar import campaign_windows
from tillmark.operators.joins import lookup_join
from tillmark.plans.lines import member_daily_sales
from tillmark.plans.people import earliest_member_records
from tillmark.plans.traffic import with_campaign_flag
from tillmark.scratch import materialize
from tillmark.vocabulary import IN_STORE

_POST_SIGNUP_EXCLUSION_DAYS = 28
# Candidate multipliers for a member's visit rate during campaigns.
_LIFT_GRID = (0.5, 0.75, 1, 1.25, 1.5, 2, 3, 4.5)
# Pseudo-counts for each lift, so the estimate defaults to "no effect" when there is no data.
_PRIOR_COUNTS = [1 if lift == 1 else 0.001 for lift in _LIFT_GRID]
# Prior weights, in visits, for a date's visit rate, a member's relative visit rate and their spend per visit.
_DATE_PRIOR = 2.0
_PACE_PRIOR = 0.5
_SPEND_PRIOR = 3.0
_INTERVAL_QUANTILES = {"lift_low": 0.05, "lift_high": 0.95}
_VISIT_STAT_COLUMNS = (
    "campaign_visits",
    "ordinary_visits",
    "campaign_exposure",
    "ordinary_exposure",
)


def member_uplift(
    order_lines: DataFrame, members: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Return one row per member with ``uplift_per_day``, the expected incremental spend per campaign day.

    Uses all history before ``today`` except the first four weeks after signup: members often sign up
    while buying during a campaign, which would bias its estimated effect. Members whose store never
    ran a campaign get the population mean lift.

    ``lift_low`` and ``lift_high`` bound a 90% credible interval for the member's ``lift_ratio``.
    ``ranking_z`` is a z-score, identical on all rows, for how well lifts estimated from the earlier
    half of history predict the response in the later half. Below about 2, members' lifts are
    indistinguishable and ``uplift_per_day`` only ranks them by baseline spend.
    """
    visit_stats = materialize(
        _compute_member_visit_stats(order_lines, members, calendar, today),
        "uplift-evidence",
    )
    member_stats = _with_likelihoods(visit_stats).withColumn(
        "spend", col("campaign_sales") + col("ordinary_sales")
    )
    basket_lift, mean_spend_per_visit = (
        member_stats.agg(_basket_lift(), avg(safe_divide("spend", "visits")))
        .fillna(0)
        .first()
    )
    informative = member_stats.filter(isnotnull("exposure_odds") & (col("visits") > 0))
    mixture_weights = fit_mixture_weights(informative, "likelihoods", _PRIOR_COUNTS)

    visits = col("visits")
    visit_lift = col("visit_lift")
    relative_rate = (visits + _PACE_PRIOR) / (
        col("campaign_exposure") * visit_lift + col("ordinary_exposure") + _PACE_PRIOR
    )
    spend_per_visit = (col("spend") + mean_spend_per_visit * _SPEND_PRIOR) / (
        visits + _SPEND_PRIOR
    )
    baseline_spend = relative_rate * col("daily_rate") * spend_per_visit
    lift = visit_lift * basket_lift
    return _with_visit_lift(member_stats, mixture_weights).select(
        "member_number",
        "store",
        "campaign_days",
        "ordinary_days",
        "campaign_visits",
        "ordinary_visits",
        baseline_spend.alias("usual_spend_per_day"),
        lift.alias("lift_ratio"),
        (baseline_spend * (lift - 1)).alias("uplift_per_day"),
        *(
            (_lift_quantile(quantile) * basket_lift).alias(name)
            for name, quantile in _INTERVAL_QUANTILES.items()
        ),
        lit(_ranking_z_score(visit_stats, mixture_weights)).alias("ranking_z"),
    )


def _basket_lift() -> Column:
    """Return the ratio of campaign to non-campaign spend per visit, normalised by each member's own average."""

    def relative_basket_value(day_type: str) -> Column:
        return (
            total(safe_divide(col(f"{day_type}_sales") * col("visits"), "spend")) + 1
        ) / (total(f"{day_type}_visits") + 1)

    return relative_basket_value("campaign") / relative_basket_value("ordinary")


def _with_exposure_odds(visit_stats: DataFrame) -> DataFrame:
    campaign_exposure = col("campaign_exposure")
    odds = when(
        campaign_exposure > 0, safe_divide(campaign_exposure, "ordinary_exposure")
    )
    return visit_stats.withColumns(
        {
            "visits": col("campaign_visits") + col("ordinary_visits"),
            "exposure_odds": odds,
        }
    )


def _with_likelihoods(visit_stats: DataFrame) -> DataFrame:
    """Add the likelihood of a member's visits under each lift in ``_LIFT_GRID``, relative to the maximum.

    Conditional on the visit count, the odds that a visit falls on a campaign day are the lift times
    the member's ``exposure_odds``, regardless of their baseline visit rate.
    """
    odds_expr = "exposure_odds * lifts[{i}]"
    log_likelihood_expr = (
        f"coalesce(campaign_visits * ln({odds_expr}) - visits * log1p({odds_expr}), 0)"
    )
    return (
        _with_exposure_odds(visit_stats)
        .withColumn("lifts", vector_literal(_LIFT_GRID))
        .withColumn("fits", build_vector(log_likelihood_expr, len(_LIFT_GRID)))
        .withColumn(
            "likelihoods",
            build_vector("exp(fits[{i}] - array_max(fits))", len(_LIFT_GRID)),
        )
    )


def _with_visit_lift(member_stats: DataFrame, mixture_weights: np.ndarray) -> DataFrame:
    """Add each member's posterior lift probabilities (``chances``) and posterior mean (``visit_lift``)."""
    return (
        member_stats.withColumn("shares", vector_literal(mixture_weights))
        .withColumn(
            "weights", build_vector("likelihoods[{i}] * shares[{i}]", len(_LIFT_GRID))
        )
        .withColumn("all_weights", vector_sum("weights"))
        .withColumn(
            "chances", build_vector("weights[{i}] / all_weights", len(_LIFT_GRID))
        )
        .withColumn(
            "visit_lift",
            sum(col("chances")[index] * lift for index, lift in enumerate(_LIFT_GRID)),
        )
    )


def _lift_quantile(quantile: float) -> Column:
    cdf = accumulate(col("chances")[index] for index in range(len(_LIFT_GRID)))
    return coalesce(
        *(
            when(cumulative_prob >= quantile, float(lift))
            for cumulative_prob, lift in zip(cdf, _LIFT_GRID)
        )
    )


def _ranking_z_score(visit_stats: DataFrame, mixture_weights: np.ndarray) -> float:
    """Run a score test of whether higher lift in the earlier half predicts above-average lift in the later half."""

    def with_period_stats(df: DataFrame, period: str) -> DataFrame:
        return df.withColumns(
            {measure: col(f"{period}_{measure}") for measure in _VISIT_STAT_COLUMNS}
        )

    estimates = _with_visit_lift(
        _with_likelihoods(with_period_stats(visit_stats, "earlier")), mixture_weights
    )
    campaign_prob = 1 - 1 / (
        1 + col("exposure_odds") * float(mixture_weights @ _LIFT_GRID)
    )
    holdout = _with_exposure_odds(with_period_stats(estimates, "later")).select(
        log("visit_lift").alias("claim"),
        (col("campaign_visits") - col("visits") * campaign_prob).alias("excess"),
        (col("visits") * campaign_prob * (1 - campaign_prob)).alias("variance"),
    )
    holdout = materialize(holdout.filter(col("variance") > 0), "held-out")
    mean_log_lift = holdout.agg(
        safe_divide(F.sum(col("claim") * col("variance")), F.sum("variance"))
    ).scalar()
    scores = holdout.select(
        ((col("claim") - mean_log_lift) * col("excess")).alias("score")
    )
    # The epsilon prevents rounding differences between lift estimates from appearing significant.
    return scores.agg(total("score") / sqrt(total(F.pow("score", 2)) + 1e-6)).first()[0]


def _compute_member_visit_stats(
    order_lines: DataFrame, members: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Compute observed days, visits, sales and exposure (an average member's visits) per member and day type."""
    last_day = today - timedelta(days=1)
    member_days = materialize(
        member_daily_sales(order_lines).filter(col("date_id") <= last_day),
        "member-days",
    )
    mean_day = date_from_unix_date(avg(unix_date("date_id")).cast("int"))
    first_day, split_day = (
        day or last_day for day in member_days.agg(F.min("date_id"), mean_day).first()
    )

    # Stores that never run a campaign share an empty store code, so the grid's size is bounded by the calendar.
    campaign_stores = (
        campaign_windows(calendar, IN_STORE)
        .select(upper("event_original_store_code").alias("home"))
        .distinct()
    )
    enrolments = earliest_member_records(members).select(
        "member_number",
        upper("eff_reg_store").alias("home"),
        greatest(
            date_add(col("join_time").cast("date"), _POST_SIGNUP_EXCLUSION_DAYS),
            lit(first_day),
        ).alias("since"),
    )
    enrolments = lookup_join(
        enrolments, campaign_stores.withColumn("store", col("home")), ["home"], "left"
    ).fillna({"store": ""})
    enrolments = materialize(enrolments, "members")
    observations = with_campaign_flag(
        member_days.join(enrolments, "member_number").filter(
            col("date_id") >= col("since")
        ),
        calendar,
    )

    day_filters = {"campaign": col("in_campaign"), "ordinary": ~col("in_campaign")}
    period_filters = {
        "earlier": col("date_id") < split_day,
        "later": col("date_id") >= split_day,
    }
    day_filters |= {
        f"{period}_{name}": condition & period_filters[period]
        for name, condition in day_filters.items()
        for period in period_filters
    }
    sales = col("sales").cast("double")
    member_totals = observations.groupBy("member_number").agg(
        *(
            count_if(condition & col("bought")).alias(f"{name}_visits")
            for name, condition in day_filters.items()
        ),
        *(
            greatest(total(when(condition, sales)), lit(0)).alias(f"{name}_sales")
            for name, condition in day_filters.items()
        ),
    )
    grid, daily_rate = _baseline_visit_rates(
        enrolments, observations, calendar, first_day, last_day
    )
    remaining_days_window = Window.partitionBy("store").orderBy(desc("date_id"))
    exposures = grid.select(
        "store",
        col("date_id").alias("since"),
        *(
            count_if(condition).over(remaining_days_window).alias(f"{name}_days")
            for name, condition in day_filters.items()
        ),
        *(
            F.sum(when(condition, col("rate")))
            .over(remaining_days_window)
            .alias(f"{name}_exposure")
            for name, condition in day_filters.items()
        ),
    )
    visit_stats = lookup_join(enrolments, exposures, ["since", "store"], "left").join(
        member_totals, "member_number", "left"
    )
    return visit_stats.fillna(0).withColumns(
        {"store": col("home"), "daily_rate": lit(daily_rate)}
    )


def _baseline_visit_rates(
    enrolments: DataFrame,
    observations: DataFrame,
    calendar: DataFrame,
    first_day: date,
    last_day: date,
) -> tuple[DataFrame, float]:
    """Return a store-date grid with each date's non-campaign visits per member (``rate``), and the mean rate."""
    dates = explode(sequence(lit(first_day), lit(last_day)))
    grid = (
        enrolments.select("store")
        .distinct()
        .withColumn("date_id", dates)
        .join(
            enrolments.groupBy("store", col("since").alias("date_id")).count(),
            ["store", "date_id"],
            "left",
        )
        .join(
            observations.groupBy("store", "date_id").agg(
                count_if("bought").alias("visits")
            ),
            ["store", "date_id"],
            "left",
        )
        .fillna(0)
        .withColumn(
            "enrolled",
            F.sum("count").over(Window.partitionBy("store").orderBy("date_id")),
        )
    )
    grid = materialize(with_campaign_flag(grid, calendar), "store-days")
    visits, enrolled = (
        total(when(~col("in_campaign"), col(name))) for name in ("visits", "enrolled")
    )
    mean_rate = grid.agg(safe_divide(visits + 1, enrolled + 1)).first()[0]
    rate = (visits + _DATE_PRIOR) / (enrolled + _DATE_PRIOR / mean_rate)
    return (
        grid.join(grid.groupBy("date_id").agg(rate.alias("rate")), "date_id"),
        mean_rate,
    )
