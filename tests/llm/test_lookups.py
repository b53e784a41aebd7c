from collections import Counter

from halfstar.llm import lookups
from tests.support import collect_sorted_rows


def test_salted_join_splits_hot_key_without_dropping_or_duplicating_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "ROWS_PER_LANE", 100)
    monkeypatch.setattr(lookups, "MAX_HOT_KEYS", 1)
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 1000 THEN 0 WHEN id < 1150 THEN 1 ELSE id END AS key"
    )
    lookup_df = spark.range(2900).selectExpr("id AS key", "-id AS value")
    joined_rows = collect_sorted_rows(
        lookups.salted_join(skewed_df, lookup_df, ["key"], spread_by="id"),
        "id",
        "key",
        "value",
        "lane",
    )
    assert [row[:3] for row in joined_rows] == collect_sorted_rows(
        skewed_df.join(lookup_df, "key"), "id", "key", "value"
    )
    salt_counts = Counter(salt for _, key, _, salt in joined_rows if key == 0)
    assert len(salt_counts) == 10 and max(salt_counts.values()) < 150
