"""Restatements of published reports after calendar or tag changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct

from tillmark.functions.clock import AUDIT_SCHEMA, audit_columns
from tillmark.functions.measures import money_total
from tillmark.operators.calendar import campaign_windows
from tillmark.operators.compare import (
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
    compare_versions,
)
from tillmark.plans.contacts import (
    CONTACT_ADDS_SCHEMA,
    adds_in_campaigns,
    assign_venues,
)
from tillmark.plans.people import new_member_cohort
from tillmark.plans.transactions import TRANSACTIONS_KEY, order_metrics
from tillmark.run import Run
from tillmark.scratch import materialize
from tillmark.sinks.merge import partition_by_period
from tillmark.sinks.published import PublishedTable
from tillmark.sources.tables import Sources
from tillmark.vocabulary import IN_STORE


def backfill_in_store_calendar(
    sources: Sources, target: str, log_path: str, run: Run | None = None
) -> DataFrame:
    """Recompute the in-store rows of a published transactions report with the current calendar.

    Inserted and updated rows get this run's audit columns; unchanged and off-site rows are preserved.
    The changes are first appended to the change log at ``log_path``, only once even if the job restarts.
    Returns row counts by change type and the sales before and after, per sub-campaign. Later
    refreshes preserve the backfill if they are given the current calendar as ``legacy_calendar``.
    """
    run = run or Run()
    sources.check("order_lines", "members", "campaign_calendar")
    table = PublishedTable(sources.spark, target)
    calendar = sources.campaign_calendar
    before = (
        table.read().filter(col("event_store_type") == IN_STORE).drop(*AUDIT_SCHEMA)
    )
    cohort = new_member_cohort(sources.members, calendar)
    after = order_metrics(
        sources.order_lines, campaign_windows(calendar, IN_STORE), cohort
    )
    comparison = materialize(
        compare_versions(before, after, TRANSACTIONS_KEY), "restated-orders"
    )

    changes = comparison.filter(col("row_change") != UNCHANGED).withColumns(
        audit_columns(run)
    )
    change_log = PublishedTable(
        sources.spark, log_path, partition_by=partition_by_period("dl_load_time", "day")
    )
    restatement_id = f"{table.path} at version {table.version}"
    if change_log.notes.get("restated") != restatement_id:
        change_log.append(changes, restated=restatement_id)
    table.replace_rows(_apply_changes(table.read(), changes), **table.notes)

    change_types = {
        "inserted_rows": INSERT,
        "deleted_rows": DELETE,
        "updated_rows": UPDATE,
        "unchanged_rows": UNCHANGED,
    }
    return comparison.groupBy("sub_event_name").agg(
        *(
            count_if(col("row_change") == change).alias(name)
            for name, change in change_types.items()
        ),
        money_total("before.sales").alias("sales_before"),
        money_total("after.sales").alias("sales_after"),
    )


def _apply_changes(report: DataFrame, changes: DataFrame) -> DataFrame:
    key = struct(*TRANSACTIONS_KEY)
    stale_keys = changes.filter(col("row_change") != INSERT).select(
        key.alias("outdated")
    )
    upserts = changes.filter(col("row_change") != DELETE).select(
        *TRANSACTIONS_KEY, "after.*", *AUDIT_SCHEMA
    )
    return report.join(stale_keys, key == col("outdated"), "left_anti").unionByName(
        upserts
    )


def contact_add_changes(sources: Sources, new_tags: DataFrame, run: Run) -> DataFrame:
    """Return the inserts and deletes in the contact-add report when ``new_tags`` replaces the tag snapshot."""
    calendar = sources.campaign_calendar
    contact_adds = adds_in_campaigns(
        sources.event_log, sources.identities, calendar, run
    )
    before, after = (
        assign_venues(contact_adds, tags, calendar)
        for tags in (sources.contact_tags, new_tags)
    )
    changes = compare_versions(before, after, before.columns).filter(
        col("row_change") != UNCHANGED
    )
    return changes.select("row_change", *CONTACT_ADDS_SCHEMA)
