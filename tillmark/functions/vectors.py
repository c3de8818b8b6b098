"""Column expressions for small model parameter vectors stored as ``array<double>``."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, from_json, lit


def vector_literal(values: Iterable[float]) -> Column:
    """Build an array literal from a single JSON string. Changing the values does not recompile the query."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def build_vector(expr_template: str, size: int) -> Column:
    """Build an array by expanding a SQL template, such as ``sum(counts[{i}])``, for each index ``{i}``.

    Unlike a higher-order function, this supports aggregates and code generation.
    """
    return expr(
        f"array({', '.join(expr_template.format(i=index) for index in range(size))})"
    )


def vector_sum(vector_col: str) -> Column:
    """Sum the elements of an array column."""
    return aggregate(vector_col, lit(0.0), lambda acc, x: acc + x)
