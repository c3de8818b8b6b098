"""Maintenance jobs that run on a directory of source tables. Each returns its output or a summary of it."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.maintenance.compaction import compact_event_log, compaction_summary
from tillmark.maintenance.erasure import (
    get_deleted_union_ids,
    erase_people,
    erasure_summary,
)
from tillmark.maintenance.nightly import refresh_reports, summarize_reports
from tillmark.maintenance.restatements import (
    backfill_in_store_calendar,
    contact_add_changes,
)
from tillmark.maintenance.tag_table import TagTable
from tillmark.plans.reports import CONTACT_ADDS, TRANSACTIONS
from tillmark.plans.tags import current_tags, tag_periods
from tillmark.run import Run
from tillmark.scratch import output_folder, scratch_scope
from tillmark.sinks.published import PublishedTable
from tillmark.sources.tables import Sources


def refresh_all_reports(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish all four reports, or resume an interrupted run, and return totals for each table."""
    run = run or Run()
    target = output_folder(spark, target)
    refresh_reports(Sources(spark, data_dir), target, run)
    return summarize_reports(spark, target, run)


def transactions_calendar_backfill(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish the transactions report, backfill it with the current calendar, and summarize the changes."""
    run = run or Run()
    sources = Sources(spark, data_dir)
    target = output_folder(spark, target)
    report = TRANSACTIONS.publish(sources, f"{target}/{TRANSACTIONS.name}", run)
    return backfill_in_store_calendar(sources, report.path, f"{target}/change_log", run)


def contact_tags_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the tag change feed into the stale snapshot and return the current tag for each person."""
    sources = Sources(spark, data_dir)
    sources.check("contact_tags", "tag_changes")
    tag_table = TagTable(spark, output_folder(spark, target))
    tag_table.merge_snapshot(sources.contact_tags)
    tag_table.merge_changes(sources.tag_changes)
    return tag_table.read()


def contact_tag_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each person's tag history as validity periods."""
    sources = Sources(spark, data_dir)
    sources.check("tag_changes")
    history_table = PublishedTable(spark, output_folder(spark, target))
    with scratch_scope():
        history_table.replace_rows(tag_periods(sources.tag_changes))
    return history_table.read()


def contact_adds_restatement(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish the inserts and deletes that applying the current tags causes in the contact-add report."""
    run = run or Run()
    sources = Sources(spark, data_dir)
    sources.check(*CONTACT_ADDS.reads, "tag_changes")
    changes_table = PublishedTable(spark, output_folder(spark, target))
    with scratch_scope():
        changes_table.replace_rows(
            contact_add_changes(
                sources, current_tags(sources.contact_tags, sources.tag_changes), run
            )
        )
    return changes_table.read()


def event_log_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the event log, organized by day and event key, and return summary counts."""
    sources = Sources(spark, data_dir)
    sources.check("event_log")
    return compaction_summary(
        compact_event_log(sources.event_log, output_folder(spark, target)).read()
    )


def person_erasure(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the sources, excluding people whose latest tag change is a delete, and return erasure counts."""
    sources = Sources(spark, data_dir)
    copies = erase_people(
        sources,
        get_deleted_union_ids(sources.tag_changes),
        output_folder(spark, target),
    )
    return erasure_summary(sources, copies)
