"""Association rule mining for explainable recommendations: "users who like these items also like that one"."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_remove,
    col,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
)

from halfstar.functions.stars import LIKED_RATING
from halfstar.operators.joins import count_by
from halfstar.sources.scratch import materialize, release

MIN_USERS = 20
MIN_SHARE = Fraction(1, 1000)
MIN_CONFIDENCE = 0.5


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = MIN_USERS,
    min_share: Fraction = MIN_SHARE,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Find all rules from an antecedent ``liked_items`` of any size to a consequent ``item_id``, with exact counts.

    ``n_liked`` users like the antecedent, and ``n_both`` of them also like the consequent. ``n_both`` must be
    at least ``min_users``, ``min_share`` of all users with any like, and ``min_confidence`` of ``n_liked``.
    ``lift`` is the ``confidence`` divided by the consequent's support among all users with any like.
    """
    likes = materialize(
        ratings.filter(col("rating") >= LIKED_RATING)
        .select("user_id", "item_id")
        .distinct()
    )
    n_users = likes.select("user_id").distinct().count()
    itemsets = find_frequent_itemsets(
        likes, max(min_users, math.ceil(n_users * min_share))
    )

    exploded = itemsets.withColumn("item_id", explode("items"))
    antecedent = array_remove("items", col("item_id")).alias("liked_items")
    rules = exploded.filter(size("items") > 1).select(
        antecedent, "item_id", col("n").alias("n_both")
    )
    item_counts = exploded.filter(size("items") == 1).select(
        "item_id", col("n").alias("n_item")
    )
    with_counts = rules.join(
        itemsets.toDF("liked_items", "n_liked"), "liked_items"
    ).join(item_counts, "item_id")
    confidence = col("n_both") / col("n_liked")
    metrics = [
        confidence.alias("confidence"),
        (confidence * n_users / col("n_item")).alias("lift"),
    ]
    return with_counts.filter(confidence >= min_confidence).select(
        "liked_items", "item_id", "n_liked", "n_both", *metrics
    )


def find_frequent_itemsets(likes: DataFrame, min_support: int) -> DataFrame:
    """Return every itemset liked by at least ``min_support`` users, as ascending ``items`` with the user count ``n``.

    Itemsets grow by one item per iteration. A user's row for a prefix lists only the later items that can
    still extend it. Items are ordered by ascending frequency, so a hot item extends prefixes but does not start
    them. Infrequent items are pruned first, which bounds any user's list at ``len(likes) / min_support`` items.
    """
    frequent_items = materialize(
        count_by(likes, "item_id").filter(col("n") >= min_support)
    )
    sorted_items = sort_array(collect_list(struct("n", "item_id")))["item_id"].alias(
        "later"
    )
    baskets = likes.join(frequent_items, "item_id").groupBy("user_id").agg(sorted_items)
    projected = baskets.select(array().cast("array<bigint>").alias("items"), "later")

    itemsets = [frequent_items.select(array("item_id").alias("items"), "n")]
    checkpoints = []
    while True:
        checkpoints.append(
            materialize(projected.filter(size("later") > 1).hint("rebalance"))
        )
        release(*checkpoints[:-1])
        exploded = checkpoints[-1].select(
            "*", posexplode("later").alias("place", "item_id")
        )
        suffix = F.slice("later", col("place") + 2, size("later"))
        projected = exploded.select(
            array_append("items", col("item_id")).alias("items"), suffix.alias("later")
        )
        counts = count_by(
            projected.withColumn("item_id", explode("later")), "items", "item_id"
        )
        extensions = materialize(counts.filter(col("n") >= min_support))
        if extensions.isEmpty():
            return reduce(DataFrame.union, itemsets)
        itemsets.append(
            extensions.select(sort_array(array_append("items", col("item_id"))), "n")
        )
        candidates = materialize(
            extensions.groupBy("items").agg(collect_list("item_id").alias("viable"))
        )
        projected = projected.join(candidates, "items").select(
            "items", array_intersect("later", "viable").alias("later")
        )
