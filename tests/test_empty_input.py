"""Test that queries return no rows, or zero counts and null metrics, instead of failing when no rating is valid."""

import pytest

from halfstar.queries import all_queries
from tests.awkward_data import make_edge_case_feed
from tests.support import collect_sorted_rows, write_parquet


@pytest.fixture(scope="module")
def useless_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("useless")
    for name in ("ratings", "probe_ratings"):
        write_parquet(data_dir / f"{name}.parquet", name, [(None, 1, 99.0, None)])
    write_parquet(data_dir / "movies.parquet", "movies", [])
    write_parquet(
        data_dir / "rating_feed.parquet", "rating_feed", make_edge_case_feed(5)
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("distinct_counts", [(0, 0, 0, 0, None)]),
        ("rmse_bootstrap_interval", [(0, None, None, None)]),
        ("user_item_matrix", []),
        ("yearly_backtest", []),
    ],
)
def test_no_valid_ratings(spark, useless_dir, name, expected):
    assert collect_sorted_rows(all_queries()[name](spark, useless_dir)) == expected
