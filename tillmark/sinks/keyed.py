"""Merge-on-read tables with one current row per key. Updates write only the changed rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from tillmark.operators.joins import lookup_join
from tillmark.sinks.published import PublishedTable

_VERSION, _DELETED = "row_version", "row_deleted"


class KeyedTable:
    """Appends changes to ``log`` and resolves the latest row per key on read. A key must stay in one partition."""

    def __init__(self, log: PublishedTable, keys: Sequence[str]) -> None:
        self.log = log
        self._keys = list(keys)

    def read(
        self, partitions: Collection[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows. ``among`` holds a subset of the key columns and filters rows before aggregation."""
        rows = self.log.read(partitions)
        if among is not None:
            rows = lookup_join(rows, among, among.columns, "left_semi")
        return self._latest(rows).filter(~col(_DELETED)).drop(_VERSION, _DELETED)

    def upsert(
        self, rows: DataFrame, deleted: DataFrame | None = None, **metadata
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deleted`` in a single commit. Each key may appear at most once."""
        changes = rows.withColumn(_DELETED, lit(False))
        if deleted is not None:
            changes = changes.unionByName(
                deleted.withColumn(_DELETED, lit(True)), allowMissingColumns=True
            )
        self.log.append(
            changes.withColumn(_VERSION, lit(self.log.version + 1).cast("long")),
            self._latest,
            **metadata
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        latest = max_by(struct(*rows.drop(*self._keys).columns), _VERSION).alias(
            "latest"
        )
        return (
            rows.groupBy(*self._keys)
            .agg(latest)
            .select(*self._keys, "latest.*")
            .select(*rows.columns)
        )
