"""Skew-tolerant joins and connected components, for data where one key may account for a large share of rows."""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from halfstar.operators.graph import (
    EDGES_PER_SHARD,
    replace_with_roots,
    find_shard_roots,
)
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize, release

HOT_ROWS = 1_000
MAX_HOT_KEYS = 10_000
ROWS_PER_LANE = 10_000


def look_up(rows: DataFrame, table: DataFrame, key: str, n_rows: str) -> DataFrame:
    """Join ``rows`` to ``table``, which is unique on ``key`` and holds each key's row count in the ``n_rows`` column.

    Up to ``MAX_HOT_KEYS`` of the hottest keys use a broadcast join to avoid shuffling their rows.
    The remaining keys use a regular join.
    """
    hot_keys = (
        table.filter(col(n_rows) >= HOT_ROWS)
        .orderBy(desc(n_rows), key)
        .limit(MAX_HOT_KEYS)
    )
    remaining_rows = rows.join(broadcast(hot_keys), key, "left_anti")
    return rows.join(broadcast(hot_keys), key).unionByName(
        remaining_rows.join(table, key)
    )


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Join ``rows`` to a ``table`` that is unique on ``keys`` and too wide to broadcast, even for just the hot keys.

    Rows for up to ``MAX_HOT_KEYS`` of the hottest keys are salted by a hash of ``spread_by``, and the matching
    table row is replicated once per salt. All other keys use salt 0. The result keeps the salt column, ``lane``.
    """
    keys = list(keys)
    n_salts = coalesce("lanes", lit(1))
    salt_counts = rows.groupBy(*keys).agg(
        ceil(F.count("*") / ROWS_PER_LANE).alias("lanes")
    )
    hot_keys = broadcast(
        materialize(
            salt_counts.filter(n_salts > 1)
            .orderBy(desc("lanes"), *keys)
            .limit(MAX_HOT_KEYS)
        )
    )
    salted_rows = rows.join(hot_keys, keys, "left").withColumn(
        "lane", pmod(xxhash64(spread_by), n_salts)
    )
    replicated_table = table.join(hot_keys, keys, "left").withColumn(
        "lane", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_rows.drop("lanes").join(
        replicated_table.drop("lanes"), [*keys, "lane"]
    )


def label_connected_components(
    links: DataFrame, links_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Return each ``node`` in the edges ``(a, b)`` with a ``label``, the representative node of its component.

    Each iteration contracts the components found locally within bounded-size shards, until no edges remain.
    """
    links = materialize(links)
    labels = (
        links.select(explode(array("a", "b")).alias("node"))
        .distinct()
        .withColumn("label", col("node"))
    )
    for iteration in count():
        n_links = links.count()
        if n_links == 0:
            return labels
        roots = materialize(
            find_shard_roots(links, math.ceil(n_links / links_per_shard), iteration)
        )
        remaining_links = replace_with_roots(
            replace_with_roots(links, "a", roots), "b", roots
        ).filter(col("a") != col("b"))
        remaining_links = remaining_links.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
        stale_dfs = (links, labels, roots)
        links, labels = run_concurrently(
            links.sparkSession,
            materialize,
            [remaining_links, replace_with_roots(labels, "label", roots)],
        )
        release(*stale_dfs)
