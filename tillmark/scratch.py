"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillmark.files import ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillmark-"))
    return context.getCheckpointDir()


def _new_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    return ManagedFolder(
        spark,
        f"{shared_root(spark)}/tillmark-{spark.sparkContext.applicationId}",
        f"{prefix}-",
    )


def output_folder(spark: SparkSession, target: str | None = None) -> str:
    """Return ``target`` if given, otherwise the path of a new folder on shared storage."""
    return target or _new_folder(spark, "output").path


def materialize(
    df: DataFrame, prefix: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back in the ``reader`` session, which defaults to that of ``df``.

    This truncates the lineage. Unlike a checkpoint, the copy is columnar and has size statistics, so
    downstream steps can prune columns and determine whether it is safe to broadcast.
    """
    spark = reader or df.sparkSession
    folder = _new_folder(spark, prefix)
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the folders that :func:`materialize` wrote in the block. Publish results before exiting."""
    tracked_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
