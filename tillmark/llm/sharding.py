"""Partition documents into equal-sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start out evenly distributed. In each pass, joins find the shard that holds most of
each document's neighbours, and as many documents move as shard capacity allows. Unlinked documents
then fill the shards to equal size. Quotas are computed on the driver from per-bucket totals only
(the ``lot`` column), and the number of buckets is fixed.
"""

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillmark.llm.documents import document_key, pack_rows, utf8_bytes
from tillmark.llm.exact_dedup import find_exact_duplicates
from tillmark.llm.sieve import left_join_matches
from tillmark.operators.joins import lookup_join
from tillmark.operators.sequences import with_row_number
from tillmark.scratch import materialize

MAX_SHARDS = 256
IMBALANCE_TOLERANCE = 0.02
MAX_PASSES = 10

_NUM_BUCKETS = 1 << 15
_GAIN_CLASSES = 4


def text_size(text: str = "text") -> Column:
    """Return the size of a text in a shard: its UTF-8 byte length plus one separator byte."""
    return length(utf8_bytes(text)).cast("long") + 1


def build_duplicate_edges(docs: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` from each exact duplicate to the document with the largest id in its group."""
    return (
        find_exact_duplicates(docs.select("doc_id", "text"))
        .filter(~col("kept"))
        .select("doc_id", "keep_id")
        .toDF("a", "b")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = IMBALANCE_TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive position in that shard when ordered by id.

    ``docs`` needs ``doc_id`` and ``size``, and ``links`` holds id pairs as ``a`` and ``b``. No move fills
    a shard beyond ``1 + slack`` times the mean size, so larger groups are split. Iteration stops
    early when no document can move.

    Rows with the same id share a shard but get separate slots. Rows with a null id are unlinked, and a
    null size counts as 0. Links are deduplicated; self-loops and links to null or unknown ids are ignored.
    All other columns are shuffled too, so drop the text first. Empty input gives an empty result.
    """
    # Fully identical rows are interchangeable, so a nondeterministic final tiebreaker is safe.
    tiebreakers = {
        "tie": xxhash64(to_json("row")),
        "copy": monotonically_increasing_id(),
    }
    assigned = _partition_graph(docs, links, num_shards, slack, max_passes).withColumns(
        tiebreakers
    )
    numbered = with_row_number(assigned, ["shard"], ["node", *tiebreakers], "slot")
    result = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot") - 1)
    )
    return numbered.select(result.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    path: str,
    slack: float = IMBALANCE_TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> None:
    """Write full documents to a new Parquet table partitioned by ``shard``, assigned as in :func:`assign_shards`.

    Label propagation uses only ids and text sizes. The texts are joined to the assignments once at the end.
    """
    doc_sizes = docs.select(
        "doc_id", text_size().alias("size"), document_key().alias("key")
    )
    assignments = (
        _partition_graph(doc_sizes, links, num_shards, slack, max_passes)
        .select("row.key", "shard")
        .distinct()
    )
    assigned = left_join_matches(pack_rows(docs), materialize(assignments, "places"))
    sharded = assigned.select(
        col("row").withField("shard", col("shard")).alias("row")
    ).select("row.*")
    sharded.write.partitionBy("shard").parquet(path)


def _partition_graph(
    docs: DataFrame, links: DataFrame, num_shards: int, slack: float, max_passes: int
) -> DataFrame:
    """Run balanced label propagation and return each packed ``row`` with its ``node``, ``size`` and ``shard``."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(
            f"shards must be from 1 to {MAX_SHARDS}; split the shards again for more."
        )
    size = coalesce("row.size", lit(0)).cast("long").alias("size")
    rows = materialize(
        pack_rows(docs).select("row", col("row.doc_id").alias("node"), size), "rows"
    )
    capacity = (1 + slack) * (rows.agg(F.sum("size")).first()[0] or 0) / num_shards

    both_directions = array(
        *(
            struct(col(a).alias("node"), col(b).alias("neighbour"))
            for a, b in ("ab", "ba")
        )
    )
    edges = materialize(
        links.filter(col("a") != col("b")).select(inline(both_directions)).distinct(),
        "edges",
    )
    node_sizes = rows.groupBy("node").agg(F.sum("size").alias("size"))
    linked_nodes = materialize(
        node_sizes.join(edges.select("node").distinct(), "node"), "linked"
    )

    labels, loads = _assign_least_loaded_shards(
        linked_nodes, col("node"), [0] * num_shards
    )
    for iteration in range(max_passes):
        proposals = _propose_moves(labels, edges, iteration, num_shards)
        buckets = proposals.filter(isnotnull("lot")).groupBy("lot", "shard", "target")
        accepted_moves, loads = _accept_moves(
            buckets.agg(F.sum("size"), F.sum("gain")).collect(), loads, capacity
        )
        if not accepted_moves:
            break
        moved = _lookup_bucket_shards(proposals, accepted_moves, "moved")
        labels = moved.select("node", "size", coalesce("moved", "shard").alias("shard"))

    labelled = materialize(
        lookup_join(rows, labels.drop("size"), ["node"], "left"), "placed"
    )
    hash_key = coalesce(col("node").cast("string"), to_json("row"))
    assigned_unlinked, _ = _assign_least_loaded_shards(
        labelled.filter(isnull("shard")).drop("shard"), hash_key, loads
    )
    return labelled.filter(isnotnull("shard")).unionByName(assigned_unlinked)


def _propose_moves(
    labels: DataFrame, edges: DataFrame, seed: int, num_shards: int
) -> DataFrame:
    """Add each node's ``target`` and ``gain`` to the labels, plus its bucket (``lot``) if the gain is positive.

    Neighbours that move simultaneously would just swap shards. To avoid this, targets are selected
    twice, the second time assuming that neighbours with larger ids move to their initial targets.
    """
    neighbour_shards = labels.select(
        col("node").alias("neighbour"), col("shard").alias("seen")
    )
    initial_targets = materialize(
        _select_target_shards(
            labels, lookup_join(edges, neighbour_shards, ["neighbour"]), seed
        ),
        "wishes",
    )

    neighbour_targets = lookup_join(
        edges,
        initial_targets.select(col("node").alias("neighbour"), "shard", "target"),
        ["neighbour"],
    )
    expected_shard = when(col("neighbour") > col("node"), col("target")).otherwise(
        col("shard")
    )
    proposals = _select_target_shards(
        labels, neighbour_targets.select("node", expected_shard.alias("seen")), seed
    )

    num_salts = max(_NUM_BUCKETS // (num_shards * num_shards * _GAIN_CLASSES), 1)
    gain_class = least(floor(log2("gain")), lit(_GAIN_CLASSES - 1))
    shard_pair = col("shard") * num_shards + col("target")
    bucket = (shard_pair * _GAIN_CLASSES + gain_class) * num_salts + pmod(
        xxhash64("node", lit(seed)), lit(num_salts)
    )
    return materialize(
        proposals.withColumn("lot", when(col("gain") > 0, bucket)), "requests"
    )


def _select_target_shards(
    labels: DataFrame, neighbour_shards: DataFrame, seed: int
) -> DataFrame:
    """Select each node's most common neighbour shard (``seen``) as ``target``, preferring its own on a tie.

    ``gain`` is the number of neighbours in the target shard minus the number in the current shard.
    """
    votes = labels.join(
        neighbour_shards.groupBy("node", "seen").count(), "node", "left"
    )
    is_current_shard = col("seen") == col("shard")
    best_shard = max_by(
        "seen", struct("count", is_current_shard, xxhash64("node", "seen", lit(seed)))
    )
    gain = F.max("count") - F.max(when(is_current_shard, col("count")).otherwise(0))
    return votes.groupBy("node", "size", "shard").agg(
        coalesce(best_shard, "shard").alias("target"), gain.alias("gain")
    )


def _accept_moves(
    buckets: list[tuple], loads: list[int], capacity: float
) -> tuple[dict[int, int], list[int]]:
    """Return the accepted moves as a bucket-to-target mapping, and the updated shard loads.

    All moves are tentatively accepted so that full shards can still swap buckets. An overloaded shard
    then rolls back the incoming moves with the lowest gain per byte, which may overload their source shards.
    """
    limits, loads = [max(load, capacity) for load in loads], list(loads)
    incoming = defaultdict(list)
    for bucket, source, target, size, _ in sorted(
        buckets, key=lambda row: (row[3] / row[4], row[0])
    ):
        incoming[target].append((bucket, source, size))
        loads[source] -= size
        loads[target] += size
    pending_shards = list(range(len(loads)))
    while pending_shards:
        target = pending_shards.pop()
        while loads[target] > limits[target]:
            _, source, size = incoming[target].pop()
            loads[target] -= size
            loads[source] += size
            pending_shards.append(source)
    return {
        bucket: target
        for target, accepted in incoming.items()
        for bucket, _, _ in accepted
    }, loads


def _assign_least_loaded_shards(
    rows: DataFrame, hash_key: Column, loads: list[int]
) -> tuple[DataFrame, list[int]]:
    """Add ``shard`` by greedily assigning hash buckets, largest first, to the least loaded shard.

    Taking the greater of two hashes varies the bucket sizes, so the smallest can even out the remaining imbalance.
    """
    hashes = [
        pmod(xxhash64(lit(salt), hash_key), lit(_NUM_BUCKETS)) for salt in range(2)
    ]
    bucketed = rows.withColumn("lot", greatest(*hashes))
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    shard_by_bucket = {}
    for bucket, size in sorted(
        bucketed.groupBy("lot").sum("size").collect(), key=lambda row: (-row[1], row[0])
    ):
        load, shard_by_bucket[bucket] = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard_by_bucket[bucket]))
    loads = [load for load, _ in sorted(load_heap, key=lambda entry: entry[1])]
    return _lookup_bucket_shards(bucketed, shard_by_bucket, "shard").drop("lot"), loads


def _lookup_bucket_shards(
    rows: DataFrame, shard_by_bucket: dict[int, int], output_col: str
) -> DataFrame:
    """Add the shard for each row's bucket, or null if unmapped. The mapping is embedded in the plan as one literal."""
    shard_csv = ",".join(
        str(shard_by_bucket.get(bucket, "null"))
        for bucket in range(max(shard_by_bucket, default=0) + 1)
    )
    return rows.withColumn(
        output_col,
        get(from_json(lit(f"[{shard_csv}]"), "array<int>"), col("lot").cast("int")),
    )
