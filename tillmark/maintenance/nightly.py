"""Nightly refresh of all four reports with a shared run timestamp."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tillmark.functions.clock import audit_columns
from tillmark.plans.reports import REPORTS
from tillmark.run import Run
from tillmark.sinks.published import PublishedTable
from tillmark.sources.tables import Sources
from tillmark.vocabulary import OFF_SITE


def refresh_reports(
    sources: Sources, target: str, run: Run | None = None, stop_after: int | None = None
) -> list[str]:
    """Publish each report to ``<target>/<report name>`` and return the names of the rebuilt reports.

    All sources are validated before anything is written. Each table records the run that wrote it,
    so retrying an interrupted ``run`` rebuilds only the remaining reports. Rerunning a completed
    run rebuilds everything from the current sources. A failed report keeps its previous rows and
    does not block the others; failures are raised together at the end as an ``ExceptionGroup``.
    ``stop_after`` limits the number of reports rebuilt in this call.
    """
    run = run or Run()
    sources.check(*(name for report in REPORTS for name in report.reads))
    tables = [
        PublishedTable(sources.spark, f"{target}/{report.name}") for report in REPORTS
    ]
    versions = [
        table.notes.get("edition", 0) if table.notes.get("run") == str(run) else 0
        for table in tables
    ]
    is_incomplete = min(versions) < max(versions)
    target_version = max(versions) if is_incomplete else max(versions) + 1
    rebuilt_reports, errors = [], []
    for report, table, published_version in zip(REPORTS, tables, versions):
        if len(rebuilt_reports) == stop_after:
            break
        if published_version == target_version:
            continue
        try:
            report.write(sources, table, run, edition=target_version)
            rebuilt_reports.append(report.name)
        except Exception as error:
            error.add_note(f"while refreshing {report.name}")
            errors.append(error)
    if errors:
        raise ExceptionGroup(f"The run of {run} is unfinished.", errors)
    return rebuilt_reports


def summarize_reports(spark: SparkSession, target: str, run: Run) -> DataFrame:
    """Return one row of control totals per report, computed from its published table."""
    summary_dfs = (
        PublishedTable(spark, f"{target}/{report.name}")
        .read()
        .agg(
            lit(report.name).alias("report"),
            count("*").alias("row_count"),
            count_distinct("sub_event_name").alias("sub_campaigns"),
            count_if(col("event_store_type") == OFF_SITE).alias("offsite_rows"),
        )
        for report in REPORTS
    )
    return reduce(DataFrame.unionByName, summary_dfs).withColumns(audit_columns(run))
