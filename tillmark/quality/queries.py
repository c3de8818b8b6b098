"""Entry points for running data-quality checks on a directory of source tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans.registrations import registrant_outcomes
from tillmark.plans.reports import TRANSACTIONS
from tillmark.quality import audits, counters, coverage, reconciliation, validation
from tillmark.quality.calendar_review import review_calendar
from tillmark.run import Run
from tillmark.scratch import output_folder
from tillmark.sources.tables import Sources
from tillmark.vocabulary import TRACKING_START


def validate_sources(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine source rows that fail validation and count them per table and rule."""
    return validation.quarantine_sources(
        Sources(spark, data_dir), output_folder(spark, target)
    )


def report_sales_reconciliation(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Reconcile order line sales with the transactions and registrations reports, per sub-campaign."""
    run = run or Run()
    sources = Sources(spark, data_dir)
    return reconciliation.reconcile_sales(
        sources, TRANSACTIONS.rows(sources, run), registrant_outcomes(sources, run)
    )


def registration_reconciliation(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    tracked_since: date = TRACKING_START,
) -> DataFrame:
    """Find mismatches between the member table and tracked registration events."""
    sources = Sources(spark, data_dir)
    return reconciliation.reconcile_registrations(
        sources.members,
        sources.event_log,
        sources.identities,
        tracked_since,
        run or Run(),
    )


def time_zone_attribution_shift(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    store_zone: str = "+08:00",
) -> DataFrame:
    """Measure how the contact-add report changes when dates use the stores' time zone instead of UTC."""
    return reconciliation.zone_shift(Sources(spark, data_dir), run or Run(), store_zone)


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched and fanned-out rows for each lookup join used by the reports."""
    return audits.report_lookup_fanouts(Sources(spark, data_dir))


def unattributed_offsite_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find off-site sales outside all campaign windows, grouped by the nearest sub-campaign."""
    sources = Sources(spark, data_dir)
    return audits.unattributed_stand_sales(
        sources.order_lines, sources.campaign_calendar
    )


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event payload keys and value types by month."""
    return audits.payload_drift(Sources(spark, data_dir).event_log)


def traffic_counter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a door counter reported no usable readings."""
    sources = Sources(spark, data_dir)
    return counters.counter_outages(sources.store_daily, sources.campaign_calendar)


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counter-days whose traffic deviates sharply from the baseline for that weekday."""
    return counters.counter_anomalies(Sources(spark, data_dir).store_daily)


def source_arrival_curves(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Measure source completeness by arrival delay, using dates more than 60 days before the run."""
    run = run or Run()
    return coverage.arrival_curves(
        Sources(spark, data_dir), run.day - timedelta(days=60)
    )


def padded_code_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales each sub-campaign misses solely due to leading or trailing spaces in store codes."""
    sources = Sources(spark, data_dir)
    return coverage.sales_lost_to_padding(
        sources.order_lines, sources.campaign_calendar
    )


def campaign_calendar_review(
    spark: SparkSession, data_dir: str, venue: str | None = None
) -> DataFrame:
    """Check each calendar row for overlaps and duplicates, optionally listing only one venue."""
    return review_calendar(Sources(spark, data_dir).campaign_calendar, venue)
