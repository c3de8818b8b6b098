"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place leaves it empty if the job fails. Instead, every write goes to
a new ``load=<id>`` folder, and a small versioned manifest in ``_commits`` then lists the folders that
make up the table. Readers use the latest manifest, so they never see a partial write.
A table supports one writer at a time. Earlier loads are retained for readers still using them.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillmark.files import Folder, ManagedFolder, without_wildcards
from tillmark.functions.ids import row_hash
from tillmark.session import shuffle_partitions
from tillmark.sinks.catalog import (
    NULL_PARTITION,
    check_catalog_columns,
    set_partition_locations,
    set_table_location,
)
from tillmark.sinks.retention import Retention
from tillmark.sources.schemas import SchemaMismatchError, to_ddl

_LOAD_PREFIX = "load="
_MAX_LOADS_PER_PARTITION = 32
_NAME_PREFIX = "table-"


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    partition_by: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class PublishedTable:
    """A snapshot of the table at ``path``, as of when it was opened or last written through this instance.

    ``partition_by`` maps partition column names to SQL expressions, such as
    ``{"month": "trunc(date_id, 'MM')"}``. The first must evaluate to a date or an integer; its values,
    as strings, identify the *partitions* that can be read and replaced individually. This layout
    applies to full writes. Incremental writes always use the table's existing layout.

    Extra keyword arguments to a write are committed atomically with its data and exposed as ``notes``.
    Jobs record their progress in this metadata, so it is always consistent with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Mapping[str, str] | None = None,
        retention: Retention | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = Folder(spark, f"{self.path}/_commits")
        self._names = Folder(spark, f"{self.path}/_catalog")
        self._retention = retention
        self._current = self._latest_commit()
        self._partition_by = dict(partition_by or {})

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table does not exist yet."""
        return self._current.version

    @property
    def notes(self) -> dict:
        return dict(self._current.notes)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the Parquet folders of the current snapshot, optionally limited to ``partitions``."""
        return [
            f"{self.path}/{folder}"
            for folder in self._current.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def unused_folders(self) -> list[str]:
        """Return load folders that the current snapshot does not reference. Running jobs may still be using them."""
        referenced_loads = self._used_loads()
        loads = Folder(self.spark, self.path).names(_LOAD_PREFIX)
        return [f"{self.path}/{load}" for load in loads if load not in referenced_loads]

    def partitions(self) -> set[str]:
        return {_parse_partition_value(folder) for folder in self._current.folders}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``: one short string per day or bucket."""
        expression = next(iter(self._partial_layout().values()))
        values = rows.select(expr(expression).cast("string").alias("value")).distinct()
        return {row.value or NULL_PARTITION for row in values.collect()}

    def read(
        self,
        partitions: Collection[str] | None = None,
        folder_names: Collection[str] = (),
    ) -> DataFrame:
        """Read the current rows, optionally only ``partitions``. ``folder_names`` adds partition columns as strings."""
        return self._read(
            self.folders(partitions),
            self._published().columns | dict.fromkeys(folder_names, "string"),
        )

    def expose_as(self, name: str) -> None:
        """Register the table as ``name`` in the session's catalog. Every subsequent commit updates the entry."""
        check_catalog_columns(self.spark, name, self._published().columns)
        self._update_catalog(name)
        if name not in self._catalog_names():
            self._names.create_text(_NAME_PREFIX + quote(name, safe=""), "")

    def create_or_replace(self, rows: DataFrame, **metadata) -> None:
        """Create the table, or overwrite its schema, partition layout and data."""
        self._write(rows, self._partition_by, None, metadata)

    def replace_rows(self, rows: DataFrame, **metadata) -> None:
        """Overwrite all rows. If the table exists, column names, order and types must match its schema."""
        self._check_columns(rows)
        self._write(
            rows, self._partition_by or self._current.partition_by, None, metadata
        )

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], **metadata
    ) -> None:
        """Drop the given partitions and add ``rows``. Files in other partitions are left unchanged."""
        self._check_columns(rows)
        retained_folders = [
            folder
            for folder in self._current.folders
            if _parse_partition_value(folder) not in partitions
        ]
        self._write(rows, self._partial_layout(), retained_folders, metadata)

    def append(
        self,
        rows: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
        **metadata,
    ) -> None:
        """Append ``rows`` and compact small loads in fragmented partitions, applying ``compact_fn`` to those loads."""
        self._check_columns(rows)
        if folders_to_compact := set(self._scattered_folders()):
            rows_to_compact = self._read(
                [f"{self.path}/{folder}" for folder in folders_to_compact],
                self._current.columns,
            )
            rows = rows.union(
                compact_fn(rows_to_compact) if compact_fn else rows_to_compact
            )
        retained_folders = [
            folder
            for folder in self._current.folders
            if folder not in folders_to_compact
        ]
        self._write(rows, self._partial_layout(), retained_folders, metadata)

    def _partial_layout(self) -> dict[str, str]:
        layout = self._current.partition_by if self.version else self._partition_by
        if not layout:
            raise ValueError(
                f"{self.path} is not partitioned, so it can only be replaced as a whole."
            )
        return layout

    def _check_columns(self, rows: DataFrame) -> None:
        if self.version and rows.dtypes != list(self._current.columns.items()):
            raise SchemaMismatchError(
                f"{self.path} has columns ({to_ddl(self._current.columns)}), not ({to_ddl(dict(rows.dtypes))})."
            )

    def _write(
        self,
        rows: DataFrame,
        layout: dict[str, str],
        retained_folders: list[str] | None,
        metadata: dict,
    ) -> None:
        """Write ``rows`` and commit them together with ``retained_folders``, which is None for a full write."""
        catalog_names = self._catalog_names()
        for name in catalog_names:
            check_catalog_columns(self.spark, name, dict(rows.dtypes))
        load = ManagedFolder(self.spark, self.path, _LOAD_PREFIX)
        try:
            _cluster_for_write(
                rows, layout, is_whole=retained_folders is None
            ).write.partitionBy(*layout).parquet(load.path)
        except Exception:
            load.remove()
            raise
        if layout:
            new_folders = [
                f"{load.name}/{name}" for name in load.names(f"{next(iter(layout))}=")
            ]
        else:
            new_folders = [load.name]
        commit = _Commit(
            self.version + 1,
            dict(rows.dtypes),
            layout,
            (retained_folders or []) + new_folders,
            metadata,
        )
        self._commits.create_text(
            _commit_name(commit.version), json.dumps(asdict(commit), indent=1)
        )
        self._current = commit
        for name in catalog_names:
            self._update_catalog(name)
        if self._retention:
            self._retention.record(self.path, load, self._used_loads())

    def _used_loads(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self._current.folders}

    def _read(self, folders: list[str], schema: Mapping[str, str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*map(without_wildcards, folders)).select(*schema)

    def _catalog_names(self) -> list[str]:
        return [
            unquote(marker.removeprefix(_NAME_PREFIX))
            for marker in self._names.names(_NAME_PREFIX)
        ]

    def _update_catalog(self, name: str) -> None:
        schema = self._current.columns
        layout = self._current.partition_by
        if not layout:
            set_table_location(self.spark, name, schema, *self.folders())
            return
        if len(layout) > 1:
            raise ValueError(
                f"{self.path} cannot be a catalog table, because its folders are nested."
            )

        def get_folders(version: int) -> list[str]:
            return [f"{self.path}/{folder}" for folder in self._commit(version).folders]

        partition_schema = dict(
            self.read(())
            .selectExpr(
                *(
                    f"{expression} AS `{column}`"
                    for column, expression in layout.items()
                )
            )
            .dtypes
        )
        set_partition_locations(
            self.spark,
            name,
            schema,
            partition_schema,
            self.path,
            self.version,
            get_folders,
        )

    def _published(self) -> _Commit:
        if not self.version:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        return self._current

    def _scattered_folders(self) -> list[str]:
        """Return folders to compact in fragmented partitions, skipping leading loads larger than all later ones combined."""
        folders_by_partition = defaultdict(list)
        folders_to_compact = []
        for folder in self._current.folders:
            folders_by_partition[_parse_partition_value(folder)].append(folder)
        for folders in folders_by_partition.values():
            if len(folders) >= _MAX_LOADS_PER_PARTITION:
                sizes = list(map(Folder(self.spark, self.path).size_of, folders))
                start_index = next(
                    (
                        index
                        for index, size in enumerate(sizes)
                        if size <= sum(sizes[index + 1 :])
                    ),
                    0,
                )
                folders_to_compact += folders[start_index:]
        return folders_to_compact

    def _latest_commit(self) -> _Commit:
        """Find the latest commit by binary search. Versions are contiguous, so no directory listing is needed."""
        low, high = 0, 1
        while self._commits.has(_commit_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._commits.has(_commit_name(mid)) else (low, mid)
            )
        return self._commit(low)

    def _commit(self, version: int) -> _Commit:
        return (
            _Commit(**json.loads(self._commits.read_text(_commit_name(version))))
            if version
            else _Commit()
        )


def _cluster_for_write(
    rows: DataFrame, layout: Mapping[str, str], is_whole: bool
) -> DataFrame:
    """Repartition rows so that a small table partition gets one file and a large one is split across tasks.

    Full writes use range partitioning. Incremental writes may be tiny, so AQE sizes their tasks at runtime.
    """
    if not layout:
        return rows
    with_partition_cols = rows.withColumns(
        {name: expr(expression) for name, expression in layout.items()}
    )
    if is_whole:
        return with_partition_cols.repartitionByRange(
            shuffle_partitions(rows.sparkSession), *layout, row_hash(rows)
        )
    return with_partition_cols.hint("rebalance", *layout)
