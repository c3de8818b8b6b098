"""Streaming readers for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.sources.schemas import SOURCE_SCHEMAS, to_ddl


def read_feed(
    spark: SparkSession, table_name: str, folder: str, max_batch_bytes: int = 8 << 30
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of ``table_name``.

    A backlog is processed oldest file first, in micro-batches of about ``max_batch_bytes``.
    """
    reader = spark.readStream.schema(to_ddl(SOURCE_SCHEMAS[table_name]))
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(folder)
