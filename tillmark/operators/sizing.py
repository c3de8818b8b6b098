"""DataFrame size estimation and hot key detection."""

from contextlib import suppress
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tillmark.session import shuffle_partitions

# Keys outside the top 1,000 each account for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# Approximate sample sizes for hot key detection: bytes of files to scan, and bytes of rows to sample from them.
_PROBED_FILE_BYTES = 128 << 30
_PROBED_ROW_BYTES = 4 << 20
# Minimum sample fractions, for tables whose size is overestimated or unknown.
_MIN_FILE_SAMPLE_FRACTION = 0.01
_MIN_ROW_SAMPLE_FRACTION = 1e-5


def broadcast_threshold(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when switched off."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimated_bytes(df: DataFrame) -> int:
    """Estimate the result size in bytes from file sizes.

    A join is estimated as the product of its input sizes, and an unknown size as very large.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's source tables."""
    return sum(_table_sizes(df))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the inputs are within the broadcast threshold, and so cannot overload a task."""
    return scanned_bytes(df) <= broadcast_threshold(df)


def find_hot_keys(df: DataFrame, key: Column, distinct: bool = False) -> list:
    """Return the non-null ``key`` values estimated by sampling to exceed half an average shuffle partition.

    With ``distinct``, duplicate rows count once. Results are cached per loaded table instance and key.
    """
    projected_df = df.select(key, "*") if distinct else df.select(key)
    relations = df._jdf.queryExecution().analyzed().collectLeaves()
    relation_outputs = tuple(
        relations.apply(index).output().toString() for index in range(relations.size())
    )
    cache_key = (
        relation_outputs,
        projected_df.semanticHash(),
        shuffle_partitions(df.sparkSession),
    )
    return list(_run_skew_probe(_SkewProbe(cache_key, distinct, df, key)))


@dataclass(frozen=True)
class _SkewProbe:
    question: tuple
    distinct: bool
    rows: DataFrame = field(compare=False)
    key: Column = field(compare=False)


@lru_cache(maxsize=32)
def _run_skew_probe(probe: _SkewProbe) -> tuple:
    sample_df = _sample(probe.rows)
    sample_df = (
        (sample_df.distinct() if probe.distinct else sample_df)
        .select(probe.key.alias("key"))
        .dropna()
    )
    key_counts = dict(
        sample_df.rollup("key").count().orderBy(desc("count")).take(_MAX_HOT_KEYS + 1)
    )
    threshold = key_counts.pop(None, 0) / (
        2 * shuffle_partitions(sample_df.sparkSession)
    )
    return tuple(
        value for value, count in key_counts.items() if count > max(threshold, 1)
    )


def _table_sizes(df: DataFrame) -> list[int]:
    relations = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(relations.apply(index).stats().sizeInBytes())
        for index in range(relations.size())
    ]


def _sample(df: DataFrame) -> DataFrame:
    """Sample rows. For a large file-based table, sample files first, since row sampling still reads every file."""
    table_sizes = _table_sizes(df)
    size_bytes = max(sum(table_sizes), 1)
    if len(table_sizes) == 1 and size_bytes > _PROBED_FILE_BYTES:
        file_fraction = max(_PROBED_FILE_BYTES / size_bytes, _MIN_FILE_SAMPLE_FRACTION)
        with suppress(AnalysisException):
            normalized_path_hash = (
                F.hash(df.metadataColumn("_metadata")["file_path"]) / 2**32 + 0.5
            )
            df, size_bytes = (
                df.filter(normalized_path_hash < file_fraction),
                size_bytes * file_fraction,
            )
    return df.sample(
        min(1.0, max(_PROBED_ROW_BYTES / size_bytes, _MIN_ROW_SAMPLE_FRACTION)), seed=0
    )
