"""Product recommendations from preference groups: a multinomial mixture fitted by expectation-maximisation (EM).

There are no pairwise comparisons of members or products, so the cost is linear in the purchase history.
Products are deduplicated per member, so even a house card's history is bounded by the catalogue size.
"""

from datetime import date
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_position,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    log,
    posexplode,
    sequence,
    tanh,
)

from tillmark.functions.measures import total
from tillmark.functions.vectors import vector_literal, build_vector, vector_sum
from tillmark.operators.joins import lookup_join
from tillmark.operators.sequences import with_row_number
from tillmark.plans.lines import member_purchases
from tillmark.scratch import materialize
from tillmark.session import shuffle_partitions

# Soft cap, in products, on a member's total weight, so that no single member dominates a group.
_FULL_HISTORY = 50
# Weight of global popularity in each group's product distribution, which smooths rare products.
_POPULARITY_SHARE = 0.3


def recommend_products(
    order_lines: DataFrame,
    cutoff_date: date,
    top_n: int = 10,
    num_groups: int = 24,
    tolerance: float = 0.01,
) -> DataFrame:
    """Recommend the top products in each member's preference group that they have not yet purchased.

    Uses purchases before ``cutoff_date``. Fitting stops when an iteration improves the log
    likelihood per purchase by no more than ``tolerance``.
    """
    history = _purchase_history(order_lines, cutoff_date)
    preferences = _fit_preference_groups(history, num_groups, tolerance)
    scores = preferences.select(
        "sku_code", posexplode("log_taste").alias("group", "liking")
    )
    rankings = with_row_number(
        scores.withColumn("liking", -col("liking")),
        ["group"],
        ["liking", "sku_code"],
        "place",
    )
    rankings = materialize(rankings.drop("liking"), "charts")

    best_group = (array_position("fit", array_max("fit")) - 1).cast("int")
    assignments = _group_log_likelihoods(history, preferences, num_groups).select(
        "member_number", best_group.alias("group")
    )
    purchases = history.select("member_number", "sku_code").join(
        assignments, "member_number"
    )
    # If a member has purchased k products, their top_n unpurchased products are within the first k + top_n ranks.
    candidate_ranks = array_except(
        sequence(lit(1).cast("bigint"), F.size("taken") + top_n), "taken"
    )
    recommendations = (
        lookup_join(purchases, rankings, ["sku_code", "group"], skew_probe=history)
        .groupBy("member_number", "group")
        .agg(collect_list("place").alias("taken"))
        .select(
            "member_number",
            "group",
            posexplode(F.slice(candidate_ranks, 1, top_n)).alias("index", "place"),
        )
    )
    return lookup_join(recommendations, rankings, ["place", "group"]).select(
        "member_number", (col("index") + 1).alias("suggestion_rank"), "sku_code"
    )


def _purchase_history(order_lines: DataFrame, cutoff_date: date) -> DataFrame:
    """Return one row per member and product, with the member's product count (``products``) and ``weight``."""
    purchases = (
        member_purchases(order_lines)
        .filter(col("date_id") < cutoff_date)
        .dropna(subset="sku_code")
    )
    member_products = purchases.groupBy("member_number").agg(
        collect_set("sku_code").alias("bought")
    )
    relative_length = F.size("bought") / _FULL_HISTORY
    history = member_products.select(
        "member_number",
        F.size("bought").alias("products"),
        (tanh(relative_length) / relative_length).alias("weight"),
        explode("bought").alias("sku_code"),
    )
    return materialize(history, "history")


def _fit_preference_groups(
    history: DataFrame, num_groups: int, tolerance: float
) -> DataFrame:
    """Fit the mixture with EM, initialising each group from a different perturbation of global popularity.

    The likelihood is bounded, so the loop terminates for any positive ``tolerance``.
    The history stays partitioned by member and is only reshuffled if the preferences are too large to broadcast.
    """
    initial_odds = build_vector(
        "0.5D + pmod(xxhash64({i}, sku_code), 1000) / 1000", num_groups
    )
    preferences, _ = _estimate_group_preferences(
        history.withColumns(
            {"odds": initial_odds, "all_odds": lit(1.0), "best": lit(0.0)}
        ),
        num_groups,
    )
    history_by_member = history.repartition(
        shuffle_partitions(history.sparkSession), "member_number"
    ).persist()
    try:
        log_likelihood, improvement = -inf, inf
        while improvement > tolerance:
            responsibilities = (
                _group_log_likelihoods(history_by_member, preferences, num_groups)
                .withColumn("best", array_max("fit"))
                .withColumn("odds", build_vector("exp(fit[{i}] - best)", num_groups))
                .select(
                    "member_number",
                    "best",
                    "odds",
                    vector_sum("odds").alias("all_odds"),
                )
            )
            preferences, new_log_likelihood = _estimate_group_preferences(
                history_by_member.join(responsibilities, "member_number"), num_groups
            )
            log_likelihood, improvement = (
                new_log_likelihood,
                new_log_likelihood - log_likelihood,
            )
    finally:
        history_by_member.unpersist()
    return preferences


def _estimate_group_preferences(
    purchases: DataFrame, num_groups: int
) -> tuple[DataFrame, float]:
    """Run the M-step: estimate each product's log probability per group (``log_taste``).

    Each purchase carries its member's unnormalised group responsibilities in ``odds``.
    Also returns the log likelihood per purchase under the model that produced them.
    """
    counts = purchases.groupBy("sku_code").agg(
        F.sum("weight").alias("popularity"),
        build_vector("sum(weight * odds[{i}] / all_odds)", num_groups).alias("counts"),
        F.sum((col("best") + log("all_odds")) / col("products")).alias("fit"),
    )
    counts = materialize(counts, "tastes")
    total_weight, log_likelihood, group_sizes = counts.agg(
        total("popularity"), total("fit"), build_vector("sum(counts[{i}])", num_groups)
    ).first()
    scaled = counts.withColumns(
        {
            "common": col("popularity") * _POPULARITY_SHARE / (total_weight or 1),
            "scales": vector_literal(
                (1 - _POPULARITY_SHARE) / (size or 1) for size in group_sizes
            ),
        }
    )
    log_probs = build_vector("ln(common + counts[{i}] * scales[{i}])", num_groups)
    return scaled.select("sku_code", log_probs.alias("log_taste")), log_likelihood / (
        total_weight or 1
    )


def _group_log_likelihoods(
    history: DataFrame, preferences: DataFrame, num_groups: int
) -> DataFrame:
    """Compute ``fit``, the weighted log likelihood of each member's products under every group."""
    log_likelihoods = build_vector("sum(weight * log_taste[{i}])", num_groups)
    return (
        lookup_join(history, preferences, ["sku_code"])
        .groupBy("member_number")
        .agg(log_likelihoods.alias("fit"))
    )
