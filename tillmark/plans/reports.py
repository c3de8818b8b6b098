"""Definitions of the four published reports: source tables, output schemas and refresh logic."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillmark.functions.clock import AUDIT_SCHEMA, audit_columns
from tillmark.plans.contacts import CONTACT_ADDS_SCHEMA, contact_adds_report
from tillmark.plans.registrations import REGISTRATIONS_SCHEMA, registrations_report
from tillmark.plans.traffic import TRAFFIC_SCHEMA, traffic_report
from tillmark.plans.transactions import TRANSACTIONS_SCHEMA, transactions_report
from tillmark.run import Run
from tillmark.scratch import scratch_scope
from tillmark.sinks.published import PublishedTable
from tillmark.sources.schemas import Schema, SchemaMismatchError, to_ddl
from tillmark.sources.tables import Sources


@dataclass(frozen=True)
class Report:
    name: str
    reads: tuple[str, ...]
    schema: Schema
    plan: Callable[[Sources, Run], DataFrame]

    def rows(self, sources: Sources, run: Run) -> DataFrame:
        """Build the report with audit columns and validate it against the declared schema."""
        df = self.plan(sources, run).withColumns(audit_columns(run))
        expected = {**self.schema, **AUDIT_SCHEMA}
        if df.dtypes != list(expected.items()):
            raise SchemaMismatchError(
                f"{self.name} is declared as ({to_ddl(expected)}), not ({to_ddl(dict(df.dtypes))})."
            )
        return df

    def publish(
        self, sources: Sources, target: str, run: Run | None = None
    ) -> PublishedTable:
        """Overwrite the table at ``target`` with the report as of ``run`` (default: now in UTC).

        Sources and target are validated first. A failed run leaves the existing data intact.
        """
        sources.check(*self.reads)
        table = PublishedTable(sources.spark, target)
        self.write(sources, table, run or Run())
        return table

    def write(
        self, sources: Sources, table: PublishedTable, run: Run, **metadata
    ) -> None:
        """Overwrite ``table`` from already validated sources and record the run in its metadata."""
        with scratch_scope():
            table.replace_rows(self.rows(sources, run), run=str(run), **metadata)


def _build_traffic_report(sources: Sources, _: Run) -> DataFrame:
    return traffic_report(sources.store_daily, sources.campaign_calendar)


def _build_transactions_report(sources: Sources, _: Run) -> DataFrame:
    return transactions_report(
        sources.order_lines,
        sources.members,
        sources.campaign_calendar,
        sources.legacy_calendar,
    )


def _build_contact_adds_report(sources: Sources, run: Run) -> DataFrame:
    return contact_adds_report(
        sources.event_log,
        sources.identities,
        sources.contact_tags,
        sources.campaign_calendar,
        run,
    )


TRAFFIC = Report(
    "campaign_traffic_daily",
    ("store_daily", "campaign_calendar"),
    TRAFFIC_SCHEMA,
    _build_traffic_report,
)
TRANSACTIONS = Report(
    "campaign_transactions",
    ("order_lines", "members", "campaign_calendar", "legacy_calendar"),
    TRANSACTIONS_SCHEMA,
    _build_transactions_report,
)
CONTACT_ADDS = Report(
    "campaign_contact_adds",
    ("event_log", "identities", "contact_tags", "campaign_calendar"),
    CONTACT_ADDS_SCHEMA,
    _build_contact_adds_report,
)
REGISTRATIONS = Report(
    "campaign_registrations",
    (
        "event_log",
        "identities",
        "contact_tags",
        "members",
        "order_lines",
        "campaign_calendar",
    ),
    REGISTRATIONS_SCHEMA,
    registrations_report,
)
REPORTS = (TRAFFIC, TRANSACTIONS, CONTACT_ADDS, REGISTRATIONS)
