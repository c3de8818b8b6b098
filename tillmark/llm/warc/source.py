"""The ``warc`` data source. Accepts local paths or URIs for any filesystem that ``pyarrow.fs`` supports."""

import gzip
import io
import operator
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.llm.warc.records import (
    MalformedArchiveError,
    Record,
    gzip_record,
    read_records,
)

# Maps each column name to the WARC header it holds.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "headers": "map<string, string>",
    "file": "string",
    "http_status": "int",
    "http_content_type": "string",
    "payload": "binary",
}

_HTTP_COLUMNS = {"http_status", "http_content_type"}
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 18
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, allowed: value in allowed
    or (None if None in allowed else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    columns: Iterable[str] = tuple(COLUMNS),
    skip_damaged: bool = False,
) -> DataFrame:
    """Read records from one archive, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Predicates in ``where`` on WARC and HTTP headers are pushed down and evaluated before the payload is
    read. Payloads are skipped unless ``payload`` is in ``columns``. Missing headers are null, and
    ``headers`` holds all WARC headers by lowercase name. Whole files are packed into partitions of up to
    ``spark.sql.files.maxPartitionBytes``. A corrupt file fails the read, unless ``skip_damaged`` is set,
    which returns its records up to the corruption. A directory without archives yields no rows.
    """
    _register_data_source(spark)
    df = (
        spark.read.format(WarcSource.name())
        .schema(", ".join(f"{name} {COLUMNS[name]}" for name in columns))
        .option(
            "maxPartitionBytes",
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        )
        .option("minPartitions", spark.sparkContext.defaultParallelism)
        .option("skipDamaged", skip_damaged)
        .load(path)
    )
    # Spark shares one reader across all queries on a loaded Python source, with the latest query's filters.
    # The generator blocks predicate pushdown, so downstream filters cannot drop rows from other queries.
    return (df if where is None else df.where(where)).select(inline(array(struct("*"))))


def write_warc(df: DataFrame, path: str, file_bytes: int = 128 << 20) -> None:
    """Append rows to a directory as archives of about ``file_bytes``, committed only after all tasks finish.

    ``block`` (the record content), ``record_type``, ``record_id`` and ``date`` are required.
    The other header columns, and ``headers`` for extra fields, are optional; nulls are omitted.
    """
    _register_data_source(df.sparkSession)
    df.write.format(WarcSource.name()).option("fileBytes", file_bytes).mode(
        "append"
    ).save(path)


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(WarcSource.name())
    ):
        spark.dataSource.register(WarcSource)


class WarcSource(api.DataSource):
    """Spark data source for WARC files. Use it through :func:`read_warc` and :func:`write_warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only ever added to; write to a new folder instead."
            )
        if missing := {"record_type", "record_id", "date", "block"} - set(schema.names):
            raise ValueError(f"Records need the columns {sorted(missing)}.")
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", 128 << 20))
        )


class WarcReader(api.DataSourceReader):
    """Reads each record in stages (WARC headers, HTTP headers, payload), only as far as filters and schema require."""

    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self._schema = schema
        self._options = options
        self._warc_filters: list[api.Filter] = []
        self._http_filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterator[api.Filter]:
        for predicate in filters:
            column, *nested = getattr(predicate, "child", predicate).attribute
            if nested or column in ("headers", "payload"):
                yield predicate
            else:
                (
                    self._http_filters
                    if column in _HTTP_COLUMNS
                    else self._warc_filters
                ).append(predicate)

    def partitions(self) -> list[api.InputPartition]:
        files = sorted(
            _list_archives(*_resolve_filesystem(self._options["path"])),
            key=lambda file: (-file.size, file.path),
        )
        bytes_per_partition = sum(file.size for file in files) / int(
            self._options.get("minPartitions", 1)
        )
        max_bytes = min(
            int(self._options.get("maxPartitionBytes", 128 << 20)), bytes_per_partition
        )
        file_groups, group_bytes = [[]], 0
        for file in files:
            if file_groups[-1] and group_bytes + file.size > max_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return list(map(api.InputPartition, file_groups))

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_filesystem(self._options["path"])
        schema = to_arrow_schema(self._schema)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, path) for path in partition.value
        ):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + 1024
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        try:
            with filesystem.open_input_file(path) as file:
                records = read_records(
                    io.BufferedReader(file, _BUFFER_BYTES), file.size()
                )
                yield from filter(None, (self._row(record, path) for record in records))
        except (MalformedArchiveError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            if self._options.get("skipDamaged", "false").lower() != "true":
                raise MalformedArchiveError(f"{path} is damaged: {error}") from error

    def _row(self, record: Record, path: str) -> dict | None:
        row = {
            column: record.headers.get(header.lower())
            for column, header in HEADER_COLUMNS.items()
        }
        row |= {
            "content_length": int(record.headers["content-length"]),
            "headers": record.headers,
            "file": path,
        }
        if not all(
            _evaluate_filter(predicate, row) for predicate in self._warc_filters
        ):
            return None
        if {*_HTTP_COLUMNS, "payload"}.isdisjoint(self._schema.names):
            return row
        status, headers = record.read_http_head()
        row |= {"http_status": status, "http_content_type": headers.get("content-type")}
        if not all(
            _evaluate_filter(predicate, row) for predicate in self._http_filters
        ):
            return None
        return (
            row | {"payload": record.read_payload()}
            if "payload" in self._schema.names
            else row
        )


@dataclass
class _StagedFiles(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes hidden staging files per task attempt, and commits only those from successful attempts."""

    def __init__(self, path: str, file_bytes: int) -> None:
        self._path = path
        self._file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        filesystem, directory = _resolve_filesystem(self._path)
        filesystem.create_dir(directory)
        slices = (
            batch[start : start + 256]
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        members = (
            _serialize_record(row) for rows in slices for row in rows.to_pylist()
        )
        file_names = []
        for first_member in members:
            file_names.append(f"part-{uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{directory}/.{file_names[-1]}", None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _StagedFiles(file_names)

    def commit(self, messages: list[_StagedFiles | None]) -> None:
        filesystem, directory = _resolve_filesystem(self._path)
        filesystem.create_dir(directory)
        _for_each_staged_file(
            messages,
            lambda name: filesystem.move(f"{directory}/.{name}", f"{directory}/{name}"),
        )

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        filesystem, directory = _resolve_filesystem(self._path)
        _for_each_staged_file(
            messages, lambda name: filesystem.delete_file(f"{directory}/.{name}")
        )


def _for_each_staged_file(
    messages: list[_StagedFiles | None], action: Callable[[str], None]
) -> None:
    with ThreadPoolExecutor(32) as pool:
        list(
            pool.map(
                action,
                (name for message in messages if message for name in message.names),
            )
        )


def _serialize_record(row: dict) -> bytes:
    fields = [(header, row.get(column)) for column, header in HEADER_COLUMNS.items()]
    reserved = {
        "content-length",
        *(header.lower() for header, value in fields if value is not None),
    }
    fields += [
        (name, value)
        for name, value in row.get("headers") or ()
        if name.lower() not in reserved
    ]
    return gzip_record(
        [field for field in fields if field[1] is not None], row["block"] or b""
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri = path.replace("s3a://", "s3://", 1) if ":/" in path else os.path.abspath(path)
    filesystem, fs_path = fs.FileSystem.from_uri(uri)
    return filesystem, fs_path.rstrip("/")


def _list_archives(filesystem: fs.FileSystem, root: str) -> Iterator[fs.FileInfo]:
    if (root_info := filesystem.get_file_info(root)).is_file:
        yield root_info
        return
    for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True)):
        is_hidden = any(
            part.startswith((".", "_"))
            for part in file.path.removeprefix(root).split("/")
        )
        if file.is_file and file.path.endswith((".warc", ".warc.gz")) and not is_hidden:
            yield file


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a predicate against a row using SQL's three-valued logic."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )
