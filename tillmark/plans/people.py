"""Member records, campaign signup attribution, identity mappings and contact tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, sort_array, struct

from tillmark.functions.ids import member_number
from tillmark.operators.calendar import CAMPAIGN_COLUMNS, campaign_windows, join_windows
from tillmark.operators.joins import lookup_join
from tillmark.vocabulary import IN_STORE, MEMBER_LINK, OFF_SITE

REGISTRATION_STORE_JOIN_KEYS = {"eff_reg_store": "event_reg_store_code"}


def members_with_number(members: DataFrame) -> DataFrame:
    """Return the member records that have a ``member_number``. One number may have several records."""
    return members.withColumn(
        "member_number", member_number("member_detail_id")
    ).dropna(subset="member_number")


def earliest_member_records(members: DataFrame) -> DataFrame:
    """Return the earliest record per member number, breaking ties by smallest store code. Nulls sort last."""
    sort_key = struct(
        isnull("join_time"), "join_time", isnull("eff_reg_store"), "eff_reg_store"
    )
    earliest_df = (
        members_with_number(members)
        .groupBy("member_number")
        .agg(F.min(sort_key).alias("record"))
    )
    return earliest_df.select(
        "member_number", "record.join_time", "record.eff_reg_store"
    )


def joined_in_campaign(members: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join member records to every in-store calendar row matching their registration store and ``join_date``.

    Both venues of a campaign register people at the same store, so this covers all of its signups.
    """
    prepared_df = members.withColumns(
        {
            "member_number": member_number("member_detail_id"),
            "join_date": col("join_time").cast("date"),
        }
    )
    return join_windows(
        prepared_df,
        campaign_windows(calendar, IN_STORE),
        REGISTRATION_STORE_JOIN_KEYS,
        "join_date",
    )


def new_member_cohort(members: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the members counted as new when buying: distinct signups for calendar rows with a selling store."""
    selling_calendar = calendar.filter(col("original_store_code").isNotNull())
    signups = joined_in_campaign(members, selling_calendar)
    return signups.select(
        *CAMPAIGN_COLUMNS, "member_detail_id", "join_date", "eff_reg_store"
    ).distinct()


def campaign_signups(
    members: DataFrame, calendar: DataFrame, campaign_col: str
) -> DataFrame:
    """Return each member number's earliest signup per ``event_name`` or ``sub_event_name``."""
    return (
        joined_in_campaign(members, calendar)
        .dropna(subset=[campaign_col, "member_number"])
        .groupBy(campaign_col, "member_number")
        .agg(
            F.min("join_time").alias("join_time"), F.min("join_date").alias("join_date")
        )
    )


def identity_values(identities: DataFrame, prop_key: str, output_col: str) -> DataFrame:
    """Return ``gio_id`` and the value of one identity property as ``output_col``, keeping duplicates and nulls."""
    return identities.filter(col("prop_key") == prop_key).select(
        "gio_id", col("prop_value").alias(output_col)
    )


def linked_member_numbers(identities: DataFrame) -> DataFrame:
    """Return member links as rows of ``gio_id`` and ``member_number``, keeping duplicates and nulls."""
    member_ids = identity_values(identities, MEMBER_LINK, "member_id")
    return member_ids.select(
        "gio_id", member_number("member_id").alias("member_number")
    )


def member_links(identities: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of tracking id and member number."""
    return linked_member_numbers(identities).dropna().distinct()


def join_member_links(
    identities: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join the distinct member links on ``gio_id`` or ``member_number`` to a lookup with few rows per key."""
    return lookup_join(
        member_links(identities),
        lookup_df,
        [join_key],
        how,
        skew_probe=linked_member_numbers(identities),
    )


def tags_by_person(
    contact_tags: DataFrame, id_col: str, tag_col: str = "latest_wecom_channel_source"
) -> DataFrame:
    """Return the tag snapshot as columns ``id_col`` and ``tag_col``, keeping duplicates and nulls."""
    return contact_tags.select(
        col("union_id").alias(id_col), col("wecom_channel_source").alias(tag_col)
    )


def stand_tags(contact_tags: DataFrame, calendar: DataFrame, id_col: str) -> DataFrame:
    """Return pairs of union id (as ``id_col``) and current ``wecom_tag``, for tags assigned by off-site stands."""
    person_tags = tags_by_person(contact_tags, id_col, "wecom_tag")
    off_site_tags = campaign_windows(calendar, OFF_SITE).select("wecom_tag")
    return lookup_join(person_tags.dropna(), off_site_tags, ["wecom_tag"], "left_semi")


def stand_tag_sets(
    contact_tags: DataFrame, calendar: DataFrame, id_col: str
) -> DataFrame:
    """Return one row per union id (as ``id_col``) with any tag; ``tags_held`` lists its off-site stand tags."""
    person_tags = tags_by_person(contact_tags, id_col, "tag").dropna()
    off_site_tags = (
        campaign_windows(calendar, OFF_SITE)
        .select(col("wecom_tag").alias("tag"), "wecom_tag")
        .distinct()
    )
    tag_set = sort_array(collect_set("wecom_tag"))
    return (
        lookup_join(person_tags, off_site_tags, ["tag"], "left")
        .groupBy(id_col)
        .agg(tag_set.alias("tags_held"))
    )
