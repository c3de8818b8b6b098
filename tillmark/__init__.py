"""Attribute store traffic, orders, contact adds and registrations to retail campaigns with Spark."""

from tillmark.run import Run
from tillmark.sinks.published import PublishedTable
from tillmark.sources.tables import Sources

__all__ = ["PublishedTable", "Run", "Sources"]
