"""Publish the four reports as tables in the session catalog so they can be queried with SQL."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillmark.functions.clock import AUDIT_SCHEMA
from tillmark.functions.measures import money_total, total
from tillmark.maintenance.incremental import refresh_traffic_days
from tillmark.plans.reports import REPORTS, TRAFFIC
from tillmark.run import Run
from tillmark.sinks.catalog import check_catalog_columns
from tillmark.sources.tables import Sources


def refresh_catalog_reports(
    sources: Sources, database: str, run: Run | None = None
) -> None:
    """Refresh the report tables in an existing ``database`` as of ``run``, which defaults to now.

    Missing tables are created under the database location. The traffic table is refreshed incrementally,
    overwriting only dates with new counter rows; the others are fully overwritten. Sources and existing
    tables are validated before anything is written, and a failed report keeps its previous rows.
    """
    spark, run = sources.spark, run or Run()
    database_uri = spark.catalog.getDatabase(database).locationUri
    sources.check(*(name for report in REPORTS for name in report.reads))
    for report in REPORTS:
        check_catalog_columns(
            spark, f"{database}.{report.name}", report.schema | AUDIT_SCHEMA
        )
    for report in REPORTS:
        refresh = refresh_traffic_days if report is TRAFFIC else report.publish
        refresh(sources, f"{database_uri}/{report.name}-loads", run).expose_as(
            f"{database}.{report.name}"
        )


def catalog_report_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return row count, traffic and sales per report, batch date and sub-campaign, read from the catalog tables."""
    report_dfs = (
        spark.table(f"{database}.{report.name}").withColumn("report", lit(report.name))
        for report in REPORTS
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            report_dfs,
        )
        .groupBy("report", "dl_batch_date", "sub_event_name")
        .agg(
            count("*").alias("row_count"),
            total("traffic").alias("traffic"),
            money_total("sales").alias("sales"),
        )
    )
