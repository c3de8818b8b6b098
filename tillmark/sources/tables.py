"""Read source tables from Parquet files, a catalog or caller-provided DataFrames."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from tillmark.functions.clock import from_epoch
from tillmark.sources.schemas import (
    SOURCE_SCHEMAS,
    SchemaMismatchError,
    to_ddl,
    find_schema_mismatches,
)


def _table(name: str) -> property:
    return property(lambda sources: sources.table(name), doc=f"The ``{name}`` table.")


class Sources:
    """Resolves each source table to a DataFrame passed by name, falling back to ``<folder>/<name>.parquet``.

    A table's files are listed on first use, so all steps of a job see the same rows. Create a new
    instance to pick up files that arrived later.

    Date columns must be stored as dates unless ``day_zone`` is set. If it is, those stored as timestamps
    are cast to dates: ``timestamp_ntz`` values directly, and ``timestamp`` values in that time zone.
    """

    campaign_calendar = _table("campaign_calendar")
    legacy_calendar = _table("legacy_calendar")
    store_daily = _table("store_daily")
    order_lines = _table("order_lines")
    members = _table("members")
    event_log = _table("event_log")
    identities = _table("identities")
    contact_tags = _table("contact_tags")
    tag_changes = _table("tag_changes")
    campaign_invitations = _table("campaign_invitations")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        day_zone: str | None = None,
        **dataframes: DataFrame,
    ) -> None:
        unknown_tables = sorted(set(dataframes) - set(SOURCE_SCHEMAS))
        if unknown_tables:
            raise LookupError(f"Not a source table: {', '.join(unknown_tables)}.")
        self.spark = spark
        self._folder = folder
        self._day_zone = day_zone
        self._given = dataframes
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, day_zone: str | None = None, **table_names: str
    ) -> "Sources":
        """Read sources from catalog tables, e.g. ``Sources.from_catalog(spark, members="crm.members")``."""
        return cls(
            spark,
            None,
            day_zone,
            **{source: spark.table(name) for source, name in table_names.items()},
        )

    def replacing(self, **overrides: DataFrame) -> "Sources":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Sources(
            self.spark, self._folder, self._day_zone, **{**self._given, **overrides}
        )

    def table(self, name: str) -> DataFrame:
        """Return a source table with only its declared columns."""
        if name not in self._opened:
            if name in self._given or self._day_zone:
                self._opened[name] = self._as_stored(name).select(*SOURCE_SCHEMAS[name])
            else:
                self._opened[name] = self.spark.read.schema(
                    to_ddl(SOURCE_SCHEMAS[name])
                ).parquet(self._path(name))
        return self._opened[name]

    def check(self, *names: str) -> None:
        """Raise ``SchemaMismatchError`` if any of the named tables has missing columns or wrong column types.

        Reading Parquet with an explicit schema fills missing columns with nulls, which would publish
        an empty report instead of failing. Jobs call this before writing output.
        """
        with ThreadPoolExecutor() as pool:
            errors = [
                error
                for table_errors in pool.map(self._problems, dict.fromkeys(names))
                for error in table_errors
            ]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        actual_schema = dict(self._as_stored(name).dtypes)
        return [
            f"{name}.{mismatch}"
            for mismatch in find_schema_mismatches(SOURCE_SCHEMAS[name], actual_schema)
        ]

    def _as_stored(self, name: str) -> DataFrame:
        df = (
            self._given[name]
            if name in self._given
            else self.spark.read.parquet(self._path(name))
        )
        if not self._day_zone:
            return df
        date_columns = [
            (column, data_type)
            for column, data_type in df.dtypes
            if SOURCE_SCHEMAS[name].get(column) == "date"
        ]
        return df.withColumns(
            {
                column: self._day_of(column, data_type)
                for column, data_type in date_columns
            }
        )

    def _day_of(self, column: str, data_type: str) -> Column:
        if data_type == "timestamp":
            return from_epoch(unix_seconds(column), self._day_zone).cast("date")
        return col(column).cast("date") if data_type == "timestamp_ntz" else col(column)

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise LookupError(
                f"No folder, catalog table or DataFrame was given for {name}."
            )
        return f"{self._folder}/{name}.parquet"
