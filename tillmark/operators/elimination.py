"""Selected inversion of a sparse matrix using join-based Gaussian elimination (Erisman and Tinney, 1975)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    every,
    explode,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tillmark.operators.joins import lookup_join
from tillmark.scratch import materialize

_ENTRY_KEY = ["row", "column"]


def selected_inverse(matrix: DataFrame, last: str) -> DataFrame:
    """Compute the inverse at the transposed positions of the ``(row, column, value)`` entries, plus some others.

    Add an explicit zero entry to request a position. The matrix must be diagonally dominant. Row
    ``last`` is an identity row: it contains only explicit zeros, and its diagonal is implicit.

    Each iteration eliminates the indexes with fewer entries than all their neighbours, which limits
    fill-in. At least one is eliminated, so the loop terminates. Low-degree indexes are eliminated
    together in a few iterations, while a dense core takes one iteration per index. The result is exact.
    """
    elimination_steps = []
    entries = materialize(_sum_entries(matrix), "matrix")
    while not entries.filter(col("row") != last).isEmpty():
        marked_entries = _with_pivots(entries, last)
        elimination_steps.append(_paths_through_pivots(marked_entries))
        schur_updates = elimination_steps[-1].select(
            *_ENTRY_KEY, -col("into") * col("onward") / col("diagonal")
        )
        schur_updates = schur_updates.filter(
            (col("row") != col("pivot")) & (col("column") != col("pivot"))
        )
        entries = materialize(
            _sum_entries(
                marked_entries.filter(isnull("pivot"))
                .select(*_ENTRY_KEY, "value")
                .union(schur_updates)
            ),
            "matrix",
        )

    inverse = (
        matrix.sparkSession.range(1)
        .select(lit(last), lit(last), lit(1.0))
        .toDF(*_ENTRY_KEY, "value")
    )
    for pivot_paths in reversed(elimination_steps):
        inverse = materialize(
            inverse.union(_compute_pivot_inverse_entries(pivot_paths, inverse)),
            "inverse",
        )
    return inverse


def _sum_entries(terms: DataFrame) -> DataFrame:
    return (
        terms.toDF(*_ENTRY_KEY, "value")
        .groupBy(*_ENTRY_KEY)
        .agg(F.sum("value").alias("value"))
    )


def _with_pivots(entries: DataFrame, last: str) -> DataFrame:
    """Select pivots and set ``pivot`` on the entries in their rows and columns. No two pivots share an entry."""
    endpoints = entries.select(
        struct(*_ENTRY_KEY, "value").alias("entry"),
        explode(array(*_ENTRY_KEY)).alias("index"),
    )
    rank = struct(col("index") == last, count("*"), xxhash64("index"), "index")
    ranks = endpoints.groupBy("index").agg(rank.alias("rank"))
    ranked = (
        lookup_join(endpoints, ranks, ["index"])
        .groupBy("entry")
        .agg(F.min("rank")["index"].alias("lower"))
    )
    ranked = materialize(ranked.select("entry.*", "lower"), "matrix")

    candidates = ranked.select(
        explode(array(*_ENTRY_KEY)).alias("pivot"), "lower"
    ).groupBy("pivot")
    pivots = candidates.agg(every(col("lower") == col("pivot")).alias("is_lowest"))
    pivots = pivots.filter(col("is_lowest") & (col("pivot") != last)).select(
        "pivot", col("pivot").alias("lower")
    )
    return lookup_join(ranked, pivots, ["lower"], "left")


def _paths_through_pivots(marked_entries: DataFrame) -> DataFrame:
    """Return all row -> pivot -> column paths, with values ``into`` and ``onward``. Either end may be the pivot."""
    pivot = col("pivot")
    incoming = marked_entries.filter(col("column") == pivot).select(
        "pivot", "row", col("value").alias("into")
    )
    outgoing = marked_entries.filter(col("row") == pivot).select(
        "pivot", "column", col("value").alias("onward")
    )
    diagonals = outgoing.filter(col("column") == pivot).select(
        "pivot", col("onward").alias("diagonal")
    )
    return materialize(
        incoming.join(outgoing, "pivot").join(diagonals, "pivot"), "detours"
    )


def _compute_pivot_inverse_entries(
    pivot_paths: DataFrame, inverse: DataFrame
) -> DataFrame:
    """Compute the inverse in the pivot rows and columns from its known entries at each path's transposed position."""
    pivot, row, column, diagonal = map(col, ("pivot", "row", "column", "diagonal"))
    in_factor = -col("into") / diagonal
    out_factor = -col("onward") / diagonal
    inverse_value = col("back")
    contributions = [
        (pivot, row, out_factor * inverse_value),
        (column, pivot, inverse_value * in_factor),
        (pivot, pivot, out_factor * inverse_value * in_factor),
    ]
    terms = array(
        *(
            struct(i.alias("row"), j.alias("column"), value.alias("value"))
            for i, j, value in contributions
        )
    )
    path_terms = pivot_paths.join(
        inverse.toDF("column", "row", "back"), _ENTRY_KEY
    ).select(inline(terms))
    return _sum_entries(
        path_terms.union(
            pivot_paths.filter((row == pivot) & (column == pivot)).select(
                row, column, 1 / diagonal
            )
        )
    )
