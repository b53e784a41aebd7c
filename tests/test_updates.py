"""Tests that merges and incremental fits do not depend on how their input is batched, ordered or replayed."""

import pytest
from halfstar.plans.merge import CurrentRatings, StoredCatalog
from halfstar.queries.tables import MERGE_FEED_INTO_RATINGS_SQL, MERGE_MOVIE_CATALOG_SQL
from halfstar.sources.tables import load
from tests.support import assert_matches_sql, collect_sorted_rows


def test_feed_merge_handles_overlapping_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    feed_df = load(spark, awkward_dir, "rating_feed")
    ratings = CurrentRatings(spark, str(tmp_path))
    ratings.start(load(spark, awkward_dir, "ratings"))
    for batch_filter in ("event_id >= 100", "event_id < 200", "event_id >= 100"):
        ratings.merge_feed(feed_df.filter(batch_filter))
    assert_matches_sql(ratings.read(), MERGE_FEED_INTO_RATINGS_SQL, awkward_dir)
    assert collect_sorted_rows(ratings.quarantine.read(), "event_id") == [
        (300,),
        (301,),
        (302,),
    ]


def test_catalog_merge_is_idempotent(spark, awkward_dir, tmp_path):
    catalog = StoredCatalog(spark, str(tmp_path))
    for _ in range(2):
        catalog.start(load(spark, awkward_dir, "movies"))
        catalog.merge_lines(load(spark, awkward_dir, "movie_lines"))
    assert_matches_sql(catalog.read(), MERGE_MOVIE_CATALOG_SQL, awkward_dir)
    assert collect_sorted_rows(catalog.quarantine.read(), "line") == [
        ("",),
        ("\r",),
        ("x::Bad::Drama",),
    ]
