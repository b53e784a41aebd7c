"""Histogram binning.

Bins are centred on multiples of their width and include their upper edge. Bin 0 starts at the largest
edge less than or equal to the minimum, and also includes its lower edge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

DEFAULT_BINS = 25

# Bin width used when all values are equal.
FALLBACK_WIDTH = 0.1

# Absolute and relative tolerance for treating values, such as means, as equal up to floating-point error.
ROUNDING_NOISE = 1e-10

# A value up to this fraction of the bin width above an upper edge is treated as on that edge.
EDGE_TOLERANCE = 1e-8


def histogram(
    rows: DataFrame,
    column: str,
    bins: int = DEFAULT_BINS,
    width: float | None = None,
    log10: bool = False,
    weight: Column | None = None,
) -> DataFrame:
    """Return ``bin``, ``lower``, ``upper`` and ``n`` for every bin up to the maximum value, including empty bins.

    ``width`` defaults to the value range divided by ``bins - 1``. With ``log10``, values are binned on a
    log scale and the edges are converted back to the original scale. Each row counts ``weight`` times.
    Null and non-finite values are ignored.

    ``rows`` is read twice, for the range and for the counts. If it is an aggregate, both reads
    reuse its shuffle, so the source table is scanned only once.
    """
    if bins < 2 or (width is not None and width <= 0):
        raise ValueError("a histogram needs at least two bins and a positive width")
    x = col("x")
    bin_width = col("grid.width")
    origin = col("grid.origin")
    scaled = F.log10(column) if log10 else col(column).cast("double")
    values = rows.select(
        scaled.alias("x"), (lit(1) if weight is None else weight).alias("weight")
    )
    values = values.filter(F.abs(x) < float("inf"))

    bin_index = greatest(lit(0), ceil((x - origin) / bin_width - EDGE_TOLERANCE) - 1)
    with_bin_spec = values.withColumn(
        "grid", _compute_bin_spec(values, bins, width).scalar()
    )
    counts = with_bin_spec.groupBy(bin_index.alias("bin"), origin, bin_width).agg(
        F.sum("weight").alias("n")
    )
    count_map = counts.groupBy("origin", "width").agg(
        map_from_entries(collect_list(struct("bin", "n"))).alias("counts"),
        F.max("bin").alias("last"),
    )
    all_bins = count_map.withColumn("bin", explode(sequence(lit(0), "last")))

    def bin_edge(index: Column) -> Column:
        position = col("origin") + index * col("width")
        return F.pow(10.0, position) if log10 else position

    bin_col = col("bin")
    n = zeroifnull(try_element_at("counts", bin_col))
    return all_bins.select(
        "bin",
        bin_edge(bin_col).alias("lower"),
        bin_edge(bin_col + 1).alias("upper"),
        n.alias("n"),
    )


def _compute_bin_spec(values: DataFrame, bins: int, width: float | None) -> DataFrame:
    """Return a single row with a struct of the bin ``width`` and ``origin``, the lower edge of bin 0."""
    counted_value = when(col("weight") > 0, col("x"))
    low = F.min(counted_value)
    high = F.max(counted_value)
    tolerance = ROUNDING_NOISE * greatest(lit(1.0), F.abs(high))
    default_width = when(high - low > tolerance, (high - low) / (bins - 1)).otherwise(
        FALLBACK_WIDTH
    )
    bin_width = default_width if width is None else lit(float(width))
    origin = bin_width / 2 + floor((low - bin_width / 2) / bin_width) * bin_width
    return values.agg(struct(bin_width.alias("width"), origin.alias("origin")))
