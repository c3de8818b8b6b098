"""External catalog tables that point to the current folders of a published table.

This module only updates catalog metadata, after the data has been written and committed. It never
moves or deletes files. An unpartitioned table switches to its new data atomically, and a
partitioned table switches one partition at a time.
"""

from collections.abc import Callable, Collection

from pyspark.sql import SparkSession

from tillmark.sources.schemas import Schema, SchemaMismatchError, to_ddl

# The value Spark uses in the folder name of a null partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_VERSION_PROPERTY = "tillmark.version"


def check_catalog_columns(spark: SparkSession, name: str, schema: Schema) -> None:
    """Raise ``SchemaMismatchError`` if the table exists with different column names, order or types."""
    if spark.catalog.tableExists(name) and (
        actual_dtypes := spark.table(name).dtypes
    ) != list(schema.items()):
        raise SchemaMismatchError(
            f"{name} has columns ({to_ddl(dict(actual_dtypes))}), not ({to_ddl(schema)})."
        )


def set_table_location(
    spark: SparkSession, name: str, schema: Schema, location: str
) -> None:
    """Set the location of the Parquet table ``name``, creating the table if it does not exist."""
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(schema)}) USING parquet LOCATION {_quote_sql_string(location)}"
        )
        return
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    if (
        details.get("Provider", "").lower() != "parquet"
        or "# Partition Information" in details
    ):
        raise SchemaMismatchError(
            f"{name} exists, but is not an unpartitioned Parquet table."
        )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}")


def set_partition_locations(
    spark: SparkSession,
    name: str,
    schema: Schema,
    partition_schema: Schema,
    root: str,
    version: int,
    get_folders: Callable[[int], Collection[str]],
) -> None:
    """Point ``name`` to the ``<column>=<value>`` folders of ``version``, updating only changed partitions.

    Spark puts the partition column last, so the table is named ``<name>_partitions`` and ``name`` is a view
    over it with the declared schema. The version is recorded after the partition updates, so an
    interrupted call is safe to retry.
    """
    (column,), table = partition_schema, f"{name}_partitions"
    locations = {folder.rpartition("=")[2]: folder for folder in get_folders(version)}
    if len(locations) < len(get_folders(version)):
        raise ValueError(
            f"{name} cannot be a catalog table, because rows are appended to its partitions."
        )

    def format_partition_spec(value: str) -> str:
        return f"PARTITION (`{column}` = {'null' if value == NULL_PARTITION else _quote_sql_string(value)})"

    definition = f"({to_ddl(schema | partition_schema)}) USING parquet PARTITIONED BY (`{column}`) LOCATION {_quote_sql_string(root)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {definition}")
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise SchemaMismatchError(f"{table} exists, but is not an external table.")
    existing_partitions = {
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    synced_folders = set(get_folders(int(properties.get(_VERSION_PROPERTY, 0))))
    for value, folder in locations.items():
        if value in existing_partitions and folder not in synced_folders:
            spark.sql(
                f"ALTER TABLE {table} {format_partition_spec(value)} SET LOCATION {_quote_sql_string(folder)}"
            )
    if add_clauses := [
        f"{format_partition_spec(value)} LOCATION {_quote_sql_string(locations[value])}"
        for value in locations.keys() - existing_partitions
    ]:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")
    if stale_partitions := existing_partitions - locations.keys():
        spark.sql(
            f"ALTER TABLE {table} DROP {', '.join(map(format_partition_spec, stale_partitions))}"
        )
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version}')"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(f'`{col_name}`' for col_name in schema)} FROM {table}"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
