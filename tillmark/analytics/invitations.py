"""Analysis of randomised invitation A/B tests, in which members are assigned to an invited or a holdout arm."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    lit,
    sqrt,
    struct,
    var_samp,
    when,
)

from tillmark.functions.ids import member_number
from tillmark.functions.measures import money_total, safe_divide
from tillmark.operators.joins import lookup_join
from tillmark.plans.lines import member_daily_sales
from tillmark.vocabulary import HOLDOUT, INVITED

SPEND_DAYS = 14


def get_first_assignments(invitations: DataFrame) -> DataFrame:
    """Return the first valid assignment per member and campaign. Later assignments may be to a different arm."""
    valid = (
        invitations.filter(col("arm").isin(INVITED, HOLDOUT))
        .withColumn("member_number", member_number("crm_member_id"))
        .dropna(subset=["event_name", "member_number", "drawn_on"])
    )
    first = F.min(struct("invitation_id", "drawn_on", "arm", "contact_route")).alias(
        "first"
    )
    return (
        valid.groupBy("member_number", "event_name")
        .agg(first)
        .select("member_number", "event_name", "first.*")
    )


def compute_trial_outcomes(
    invitations: DataFrame, order_lines: DataFrame, today: date
) -> DataFrame:
    """Compute ``spend`` and pre-period ``earlier_spend`` for each two-week trial that ended before ``today``."""
    completed = get_first_assignments(invitations).filter(
        datediff(lit(today), "drawn_on") >= SPEND_DAYS
    )
    day_offset = datediff("date_id", "drawn_on")
    sales = col("sales")
    in_window = day_offset.between(-SPEND_DAYS, SPEND_DAYS - 1)
    members = invitations.select(member_number("crm_member_id").alias("member_number"))
    return (
        lookup_join(
            completed,
            member_daily_sales(order_lines),
            ["member_number"],
            "left",
            in_window,
            skew_probe=members,
        )
        .groupBy(*completed.columns)
        .agg(
            money_total(when(day_offset >= 0, sales)).alias("spend"),
            money_total(when(day_offset < 0, sales)).alias("earlier_spend"),
        )
    )


def estimate_invitation_effects(outcomes: DataFrame, *group_cols: str) -> DataFrame:
    """Estimate each group's incremental spend per invited member, its standard error and the pre-period difference.

    An ``earlier_gap`` as large as the ``effect`` suggests that the arms were imbalanced before the test.
    """
    arms = {"invited": col("arm") == INVITED, "held_out": col("arm") == HOLDOUT}

    def mean_difference(metric: str) -> Column:
        invited, holdout = (
            safe_divide(F.sum(when(arm, col(metric))), count_if(arm))
            for arm in arms.values()
        )
        return invited - holdout

    variance = sum(
        safe_divide(var_samp(when(arm, col("spend"))), count_if(arm))
        for arm in arms.values()
    )
    return outcomes.groupBy(*group_cols).agg(
        *(count_if(arm).alias(name) for name, arm in arms.items()),
        *(
            money_total(when(arm, col("spend"))).alias(f"{name}_sales")
            for name, arm in arms.items()
        ),
        mean_difference("spend").alias("effect"),
        sqrt(variance).alias("standard_error"),
        mean_difference("earlier_spend").alias("earlier_gap"),
    )
