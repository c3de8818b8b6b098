"""Identity resolution: cluster tracking ids into people and households by shared member and messaging ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from tillmark.functions.ids import is_true, member_number
from tillmark.operators.components import connected_components
from tillmark.operators.joins import lookup_join, with_group_totals
from tillmark.plans.people import members_with_number, campaign_signups
from tillmark.scratch import materialize
from tillmark.vocabulary import MEMBER_LINK, UNION_LINK


def cluster_tracking_ids(identities: DataFrame) -> DataFrame:
    """Return each tracking id with its cluster's smallest id, tracking id count and member count."""
    links = _build_identity_links(identities)
    # Count each member number only at its anchor so that summing over a cluster does not double-count.
    ids = (
        identities.select("gio_id")
        .dropna()
        .unionByName(_get_member_anchors(links), allowMissingColumns=True)
    )
    member_counts = ids.groupBy("gio_id").agg(count("member_number").alias("members"))
    clusters = with_group_totals(
        _with_component(member_counts, links),
        ["component"],
        cluster_id=F.min("gio_id"),
        tracking_ids=count("*"),
        member_numbers=F.sum("members"),
    )
    return clusters.select("gio_id", "cluster_id", "tracking_ids", "member_numbers")


def count_existing_household_signups(
    members: DataFrame, identities: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count the signups per sub-campaign whose household already had another membership."""
    links = _build_identity_links(identities)
    member_components = _with_component(_get_member_anchors(links), links).drop(
        "gio_id"
    )
    household_key = struct(
        "component",
        when(isnull("component"), col("member_number")).alias("lone_member"),
    )
    memberships = (
        members_with_number(members)
        .groupBy("member_number")
        .agg(F.min("join_time").alias("since"))
        .join(member_components, "member_number", "left")
        .select("member_number", "since", household_key.alias("household"))
    )
    # For any member, the oldest other membership is always one of the household's two oldest.
    sort_key = when(isnotnull("since"), struct("since", "member_number"))
    is_oldest = col("member_number") == col("oldest.member_number")
    ranked = materialize(
        with_group_totals(memberships, ["household"], oldest=F.min(sort_key)),
        "memberships",
    )
    ranked = with_group_totals(
        ranked, ["household"], runner_up=F.min(when(~is_oldest, col("since")))
    )
    is_existing_household = is_true(
        when(is_oldest, col("runner_up")).otherwise(col("oldest.since"))
        < col("join_time")
    )
    return (
        campaign_signups(members, calendar, "sub_event_name")
        .join(ranked, "member_number")
        .groupBy("sub_event_name")
        .agg(
            count("*").alias("recruits"),
            count_distinct("household").alias("households"),
            count_if(is_existing_household).alias("already_known"),
            count_if(~is_existing_household).alias("truly_new"),
        )
    )


def _build_identity_links(identities: DataFrame) -> DataFrame:
    """Return distinct links from a tracking id to a member number or union id.

    ``anchor`` is the smallest tracking id linked to the same identifier. Connecting ids to their
    anchor instead of pairwise needs one edge per link, regardless of how many ids share an identifier.
    """
    key = col("prop_key")
    value = col("prop_value")
    link_keys = ["member_number", "union_id"]
    links = identities.select(
        "gio_id",
        when(key == MEMBER_LINK, member_number("prop_value")).alias("member_number"),
        when((key == UNION_LINK) & (value != ""), value).alias("union_id"),
    )
    links = links.dropna(subset="gio_id").dropna(how="all", subset=link_keys).distinct()
    return materialize(
        with_group_totals(links, link_keys, anchor=F.min("gio_id")).drop("union_id"),
        "ties",
    )


def _get_member_anchors(links: DataFrame) -> DataFrame:
    """Return one row per linked member number with its smallest tracking id."""
    return (
        links.filter(col("gio_id") == col("anchor"))
        .select("gio_id", "member_number")
        .dropna()
    )


def _with_component(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each row's ``gio_id``. An isolated id is its own component."""
    components = connected_components(
        links.select(col("gio_id").alias("a"), col("anchor").alias("b"))
    )
    joined = lookup_join(
        df, components.withColumnRenamed("node", "gio_id"), ["gio_id"], "left"
    )
    return joined.withColumn("component", coalesce("component", "gio_id"))
