"""Retail campaign attribution on Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillmark.analytics import queries as analytics
from tillmark.estimates import queries as estimates
from tillmark.maintenance import queries as maintenance
from tillmark.maintenance.compaction import read_compacted_log
from tillmark.maintenance.incremental import merge_late_lines, refresh_traffic_days
from tillmark.maintenance.nightly import refresh_reports, summarize_reports
from tillmark.models import queries as models
from tillmark.plans import queries as plans
from tillmark.plans.reports import REPORTS
from tillmark.quality import queries as quality
from tillmark.run import Run
from tillmark.scratch import scratch_scope
from tillmark.session import session_builder
from tillmark.sinks.published import PublishedTable
from tillmark.sinks.retention import Retention
from tillmark.sources.feeds import read_feed
from tillmark.sources.tables import Sources
from tillmark.streaming.audiences import TagAudiences
from tillmark.streaming.contacts import HourlyContactAdds, ScanBursts
from tillmark.streaming.ingest import EventIngest
from tillmark.streaming.sales import DailyCampaignSales, MemberConversions
from tillmark.streaming.visitors import RegistrationMatches, VisitorSessions
from tillmark.views import fields, inputs, matches, stages, totals

_QUERY_MODULES = (
    plans,
    maintenance,
    quality,
    analytics,
    estimates,
    models,
    stages,
    inputs,
    matches,
    fields,
    totals,
)
_UPDATES = {"traffic": refresh_traffic_days, "transactions": merge_late_lines}
# Maps each streaming job name to (job class, streaming source table, *static tables in argument order).
_STREAMS = {
    "event-ingest": (EventIngest, "event_log"),
    "contact-adds": (
        HourlyContactAdds,
        "event_log",
        "campaign_calendar",
        "contact_tags",
    ),
    "scan-bursts": (ScanBursts, "event_log"),
    "visitor-sessions": (VisitorSessions, "event_log"),
    "registration-matches": (RegistrationMatches, "event_log"),
    "campaign-sales": (DailyCampaignSales, "order_lines", "campaign_calendar"),
    "member-conversions": (
        MemberConversions,
        "order_lines",
        "members",
        "campaign_calendar",
    ),
    "tag-audiences": (TagAudiences, "tag_changes"),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in _discover_all_queries().items():
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
        return
    with scratch_scope():
        options.command(session_builder().getOrCreate(), options)


def discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _discover_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in discover_queries(module).items()
    }


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    run = Run(options.run_time, options.zone)
    print(
        f"Refreshing as of {run}. To resume after a stop, pass --run-time '{run.time}'.",
        flush=True,
    )
    sources = Sources(spark, options.sources, options.day_zone)
    if options.compacted_log:
        sources = sources.replacing(
            event_log=read_compacted_log(spark, options.compacted_log)
        )
    refresh_reports(sources, options.target, run)
    if options.database:
        for report in REPORTS:
            PublishedTable(spark, f"{options.target}/{report.name}").expose_as(
                f"{options.database}.{report.name}"
            )
    summarize_reports(spark, options.target, run).show(truncate=False)


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    run = Run(options.run_time, options.zone)
    table = _UPDATES[options.report](
        Sources(spark, options.sources, options.day_zone), options.target, run
    )
    if options.table:
        table.expose_as(options.table)
    print(
        f"{table.path} holds the rows loaded through {table.notes['bookmark']['loaded_at']}."
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = _discover_all_queries()[options.name]
    query_params = inspect.signature(query).parameters
    kwargs = {
        name: getattr(options, name)
        for name in ("target", "cutoff")
        if getattr(options, name)
    }
    if unsupported := sorted(kwargs.keys() - query_params.keys()):
        raise SystemExit(f"{options.name} takes no --{unsupported[0]}.")
    if "run" in query_params:
        kwargs["run"] = Run(options.run_time, options.zone)
    result = query(spark, options.sources, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_class, feed_table, *static_tables = _STREAMS[options.name]
    retention = (
        None
        if options.keep_hours is None
        else Retention(timedelta(hours=options.keep_hours))
    )
    job = job_class(
        spark,
        options.target,
        options.period,
        options.every,
        options.state_partitions,
        retention,
    )
    static_dfs = map(Sources(spark, options.sources).table, static_tables)
    job.start(
        read_feed(spark, feed_table, options.feed), *static_dfs
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    batch = argparse.ArgumentParser(add_help=False)
    batch.add_argument(
        "--sources", required=True, help="folder holding <table>.parquet"
    )
    batch.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="wall-clock time of the run (default: now)",
    )
    batch.add_argument(
        "--zone",
        default="UTC",
        help="time zone that event days are reckoned in (default: UTC)",
    )
    reports = argparse.ArgumentParser(add_help=False, parents=[batch])
    reports.add_argument(
        "--day-zone",
        help="accept days stored as timestamps, and date instants in this zone",
    )

    parser = argparse.ArgumentParser(prog="tillmark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="list the queries").set_defaults(command=None)

    refresh = commands.add_parser(
        "refresh", parents=[reports], help="rebuild and publish all four reports"
    )
    refresh.add_argument(
        "--target", required=True, help="folder of the published reports"
    )
    refresh.add_argument(
        "--database",
        help="catalog database in which the reports can be read by name from now on",
    )
    refresh.add_argument(
        "--compacted-log", help="read events from this target of event_log_compaction"
    )
    refresh.set_defaults(command=_refresh)

    update = commands.add_parser(
        "update", parents=[reports], help="merge newly arrived rows into one report"
    )
    update.add_argument("report", choices=_UPDATES)
    update.add_argument(
        "--target", required=True, help="folder of the published report"
    )
    update.add_argument(
        "--table", help="catalog name under which the report can be read from now on"
    )
    update.set_defaults(command=_update)

    query = commands.add_parser("query", parents=[batch], help="run one query")
    query.add_argument("name", choices=_discover_all_queries(), metavar="name")
    query.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: show the first rows)",
    )
    query.add_argument(
        "--target",
        help="folder for the tables or the model that the query itself writes",
    )
    query.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="first day that a model may not learn from",
    )
    query.set_defaults(command=_query)

    stream = commands.add_parser("stream", help="run one streaming job")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--feed", required=True, help="folder in which new Parquet files land"
    )
    stream.add_argument(
        "--target", required=True, help="folder of the job's tables and checkpoint"
    )
    stream.add_argument(
        "--sources", help="folder of the static tables, for jobs that use any"
    )
    stream.add_argument(
        "--period",
        default="day",
        choices=("day", "week", "month"),
        help="span of a partition",
    )
    stream.add_argument(
        "--every",
        help="trigger interval such as '5 minutes' (default: catch up, then stop)",
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="parts of the state (default: the shuffle partitions)",
    )
    stream.add_argument(
        "--keep-hours",
        type=float,
        help="remove files this long after replacing them (default: never)",
    )
    stream.set_defaults(command=_stream)
    return parser
