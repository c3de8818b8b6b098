"""Test helpers and small corpora. All text defined here is synthetic."""

import random
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import assert_rows
from tillmark.crosscheck import load_reference_sql

# Intermediate and output column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key digest suspect count length size shard slot score kept keep_id fingerprint component_id "
    "matches removed a b node _salt _word _bits id_hash token_ids quality x.y"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds have no long substring in common."""
    rng = random.Random(seed)
    syllables = "an be co da el fi go ha in ju ka lo me nu or pa qui re sö té".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering null ids; null, empty, blank and very long texts; and duplicate texts, rows and ids."""
    return [
        (1, generate_text(1, 120)),
        (2, generate_text(1, 120)),
        (3, None),
        (4, ""),
        (5, " \n\t "),
        (None, generate_text(2, 90)),
        (None, generate_text(3, 90)),
        (6, generate_text(3, 90)),
        (None, None),
        (7, generate_text(4, 100)),
        (7, generate_text(4, 100)),
        (8, generate_text(5, 80)),
        (8, generate_text(6, 80)),
        (-9, "中文，没有空格。😀 İstanbul ÉCOLE x\x00y <|endoftext|>"),
        (2**62, generate_text(7, 30_000)),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with ``num_partitions`` partitions."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, using a map type because it cannot be hashed or sorted."""
    return df.select(
        "*",
        *(
            create_map(lit("extra"), lit(name)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def digest(value: str | bytes | None) -> str:
    return sha256(
        value.encode() if isinstance(value, str) else value or b""
    ).hexdigest()


def assert_matches_reference_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB reference query run against ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        relation = connection.sql(load_reference_sql(query_name))
        assert df.columns == relation.columns
        assert_rows(df, relation.fetchall())
