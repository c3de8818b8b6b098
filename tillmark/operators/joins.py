"""Skew-aware equi-joins that spread hot keys, such as a house card or a kiosk, across many tasks.

Salts are hashes rather than random numbers, so a task retried after executor loss sends every row
to the same partition. Sampling only affects partitioning, never the join result.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillmark.functions.ids import is_true, row_hash
from tillmark.operators.sizing import (
    broadcast_threshold,
    estimated_bytes,
    fits_one_task,
    find_hot_keys,
)
from tillmark.session import shuffle_partitions

_SALT, _SHARD = "_salt", "_shard"
_MAX_SALTS = 4096


def join_by_name(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    where: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join on identically named columns and an optional extra condition, preserving the left column order."""
    aliases = {key: f"_right_{key}" for key in on}
    predicates = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    condition = reduce(and_, predicates if where is None else [*predicates, where])
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    skew_probe: DataFrame | None = None,
) -> DataFrame:
    """Perform ``facts.join(lookup, on, how)``, handling skewed join keys in ``facts``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and ``where`` is an extra join
    condition. Apart from ``on``, the two sides must not share column names.

    Spark broadcasts a lookup within the session's broadcast threshold. Otherwise, facts with a null
    key or a hot value of the first key are salted, and lookup rows with hot values are replicated once
    per salt. Hot values are detected by sampling ``facts``, or ``skew_probe`` when a cheaper
    DataFrame has the same hot values.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Not a lookup: {how} join.")
    if estimated_bytes(lookup) <= broadcast_threshold(facts):
        return join_by_name(facts, lookup, on, how, where)
    if how in ("left_semi", "left_anti"):
        lookup = (lookup.select(*on) if where is None else lookup).distinct()
    probe = facts if skew_probe is None else skew_probe
    if fits_one_task(probe):
        return join_by_name(facts, lookup, on, how, where)

    key_hash = xxhash64(on[0])
    is_hot = key_hash.isin(find_hot_keys(probe, key_hash))
    has_null_key = reduce(or_, (isnull(key) for key in on))
    # Include the partition ID in the hash so that exact duplicate rows are also spread across salts.
    salt = _salt_from_hash(facts, xxhash64(row_hash(facts), spark_partition_id()))
    salted = facts.withColumn(_SALT, when(is_hot | has_null_key, salt).otherwise(0))
    replicated = lookup.withColumn(_SALT, _explode_salts(facts, is_hot))
    return join_by_name(salted, replicated, [*on, _SALT], how, where).drop(_SALT)


def fan_out_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    skew_probe: DataFrame | None = None,
    lookup_probe: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Perform an inner or left :func:`lookup_join` that also handles skew on the lookup side.

    Lookup rows with a hot key are split into shards, and matching facts are replicated to every shard.
    ``lookup_probe`` is a cheaper DataFrame for detecting those keys; for a left join, all of its keys
    must exist in the lookup. With ``distinct``, the lookup is deduplicated before joining.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A {how} join does not fan out.")
    probe = lookup if lookup_probe is None else lookup_probe
    hot_keys = [] if fits_one_task(probe) else find_hot_keys(probe, col(key), distinct)
    if distinct:
        lookup = lookup.distinct()
    if not hot_keys:
        return lookup_join(facts, lookup, [key], how, skew_probe=skew_probe)

    is_hot = is_true(col(key).isin(hot_keys))
    shard = when(
        is_hot,
        _salt_from_hash(lookup, xxhash64(row_hash(lookup), spark_partition_id())),
    ).otherwise(0)
    joined = lookup_join(
        facts.withColumn(_SHARD, _explode_salts(lookup, is_hot)),
        lookup.withColumns({_SHARD: shard, "_found": lit(True)}),
        [key, _SHARD],
        how,
        skew_probe=facts if skew_probe is None else skew_probe,
    )
    return joined.filter(col("_found") | ~is_hot).drop(_SHARD, "_found")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task."""
    sharded = df.withColumn(_SHARD, _salt_from_hash(df, row_hash(df)))
    group_totals = _totals_per_shard(sharded, keys, aggregates)
    return join_by_name(
        sharded, group_totals, [*keys, _SHARD], "left", null_safe=True
    ).drop(_SHARD)


def attach_details(
    parents: DataFrame, details: DataFrame, on: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Left-join ``details`` and their aggregates to ``parents``, handling parents with very many detail rows.

    Adaptive query execution cannot split the right side of a left join. Instead, each parent row is
    replicated only to the shards that contain its details, so no replica is left unmatched.
    """
    sharded = details.withColumn(_SHARD, _salt_from_hash(details, row_hash(details)))
    replicated = lookup_join(
        parents, _totals_per_shard(sharded, on, aggregates), on, "left"
    )
    replicated = replicated.withColumn(
        _SHARD, coalesce(_SHARD, _salt_from_hash(parents, row_hash(parents)))
    )
    return join_by_name(replicated, sharded, [*on, _SHARD], "left").drop(_SHARD)


def _salt_count(df: DataFrame) -> int:
    return min(4 * shuffle_partitions(df.sparkSession), _MAX_SALTS)


def _salt_from_hash(df: DataFrame, hash_col: Column) -> Column:
    return pmod(hash_col, lit(_salt_count(df))).cast("int")


def _explode_salts(df: DataFrame, is_salted: Column) -> Column:
    return explode(sequence(lit(0), when(is_salted, _salt_count(df) - 1).otherwise(0)))


def _totals_per_shard(
    sharded: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    group_totals = sharded.groupBy(*keys).agg(
        collect_set(_SHARD).alias(_SHARD), *agg_exprs
    )
    return group_totals.withColumn(_SHARD, explode(_SHARD))
