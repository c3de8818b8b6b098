"""Locate tokenizer vocabulary files and broadcast them to the executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

_MAX_FILE_BYTES = 128 << 20


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a local file, which only needs to exist on the driver."""
    file = Path(path)
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary.")
    return spark.sparkContext.broadcast(file.read_bytes())


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
