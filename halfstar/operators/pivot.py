"""Pivot and unpivot tables between long and wide format."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    raise_error,
    when,
)

UNLABELLED = "(untitled)"


@dataclass(frozen=True)
class Matrix:
    """A pivoted table with an ``index`` column, followed by one column for each of ``labels``."""

    rows: DataFrame
    index: str
    labels: Sequence[str | None]

    def wide(self) -> DataFrame:
        """Return the table with labels as column names, adding a numeric suffix to case-insensitive duplicates."""
        names, seen = [], set()
        for label in [self.index, *self.labels]:
            name, suffix = label or UNLABELLED, 1
            while name.upper().casefold() in seen:
                suffix += 1
                name = f"{label or UNLABELLED} #{suffix}"
            names.append(name)
            seen.add(name.upper().casefold())
        return self.rows.toDF(*names)

    def cells(self, label_col: str, value: str) -> DataFrame:
        """Unpivot to one row per cell, including null cells."""
        values = array(*self.rows.columns[1:]).cast("array<double>")
        cells = self.rows.select(self.index, posexplode(values).alias("_column", value))
        labels = lit(list(self.labels)).cast("array<string>")
        return cells.select(self.index, labels[col("_column")].alias(label_col), value)


def only_value(value: str) -> Column:
    """Return an aggregate that yields a group's single non-null value, and raises if there are several."""
    multiple_values_error = raise_error(
        "several values for one cell; pass an aggregate"
    )
    return when(count(value) > 1, multiple_values_error).otherwise(F.max(value))


def spread(
    rows: DataFrame,
    index: str,
    label_col: str,
    value: str,
    aggregate: Callable[[str], Column] = only_value,
) -> Matrix:
    """Pivot to one row per ``index`` and one column per distinct label, sorted nulls last. Missing cells are null.

    The labels become the schema, so like Spark's own pivot this raises an error if there are more than
    ``spark.sql.pivotMaxValues`` of them.
    """
    max_labels = int(rows.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    label_rows = (
        rows.select(label_col)
        .distinct()
        .orderBy(asc_nulls_last(label_col))
        .limit(max_labels + 1)
        .collect()
    )
    if len(label_rows) > max_labels:
        raise ValueError(
            f"{label_col} has more than {max_labels} distinct values; raise spark.sql.pivotMaxValues"
        )
    labels = [row[0] for row in label_rows]
    if not labels:
        return Matrix(rows.select(index), index, labels)
    # Labels may contain any character, so pivot on their positions instead.
    position = coalesce(
        array_position(lit(labels).cast("array<string>"), col(label_col)),
        lit(len(labels)),
    )
    pivoted = (
        rows.withColumn("_place", position)
        .groupBy(index)
        .pivot("_place", list(range(1, len(labels) + 1)))
    )
    return Matrix(pivoted.agg(aggregate(value)), index, labels)
