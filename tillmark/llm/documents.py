"""Column expressions and DataFrame helpers shared by the document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def utf8_bytes(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string").cast("binary"), lit(b""))


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a non-null join key that distinguishes documents with the same id but different text."""
    return struct(
        col(id_col).alias("doc_id"), xxhash64(utf8_bytes(text_col)).alias("text_hash")
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(struct("*").alias("row"))


def deduplicate_by_key(packed_docs: DataFrame, key: Column) -> DataFrame:
    """Keep the packed row with the largest id for each key, breaking ties on the other columns.

    Uses an aggregate so that large groups are reduced before the shuffle.
    """
    sort_key = struct(
        "row.doc_id", to_json(col("row").dropFields("text")), isnotnull("row.text")
    )
    return (
        packed_docs.groupBy(key).agg(max_by("row", sort_key).alias("row")).select("row")
    )
