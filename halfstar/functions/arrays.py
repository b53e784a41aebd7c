"""Column expressions for small numeric arrays."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit


def literal_array(values: Iterable[float], element_type: str = "double") -> Column:
    """Build an array literal in a single JVM call; ``lit`` on a list makes several calls per element."""
    return expr(array_sql(values, element_type))


def array_sql(values: Iterable[float], element_type: str = "double") -> str:
    """Return the SQL for an array literal. Codegen holds it by reference, so new values need no recompilation."""
    elements = ", ".join(f"'{value}'" for value in values)
    return f"CAST(array({elements}) AS array<{element_type}>)"


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, unrolled so that it stays in whole-stage codegen."""
    return sum((col(left)[i] * col(right)[i] for i in range(length)), lit(0.0))
