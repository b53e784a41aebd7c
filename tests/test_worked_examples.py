"""Test queries against small synthetic tables with hand-computed expected values.

The global mean rating is 3. With shrinkage 5, the item effects are 10 / 10 = 1 for item 10 and -1 for item 20.
The user effects are then (4 - 1) / 10 = 0.3 for user 1 and -0.3 for user 2. Each year contains a single user's
ratings, so the year effects are (3 - 5 * 0.3) / 10 = 0.15 for 1995 and -0.15 for 1996; the January effect is 0.
Without shrinkage, the item effects are 2 and -2 and all residuals are zero.
"""

import math
from datetime import UTC, datetime

import pytest

from halfstar.queries import all_queries
from tests.support import collect_sorted_rows, write_parquet

JAN_95 = 790_128_000
JAN_96 = 821_664_000
DAY = 86_400
MONDAY, TUESDAY = (datetime(1996, 1, day, 12, tzinfo=UTC) for day in (15, 16))

TABLES = {
    "ratings": [(1, 10, 5.0, JAN_95)] * 4
    + [(1, 20, 1.0, JAN_95), (2, 10, 5.0, JAN_96)]
    + [(2, 20, 1.0, JAN_96)] * 4,
    "probe_ratings": [
        (1, 10, 4.0, JAN_95),
        (2, 20, 1.0, JAN_96),
        (2, 30, 0.5, JAN_96),
        (3, 10, 2.0, JAN_96),
        (3, 30, 4.0, JAN_96),
    ],
    "movies": [(10, "Ten", "Drama")],
    "rating_feed": [
        (1, 2, 10, 3.25, JAN_96, MONDAY),
        (1, 2, 10, 3.25, JAN_96, MONDAY),
        (2, 2, 10, 3.0, JAN_96, TUESDAY),
        (3, 3, 30, 4.5, JAN_96 + DAY, TUESDAY),
        (4, 2, 20, 2.0, JAN_95, TUESDAY),
        (5, 1, 10, 99.0, JAN_96, TUESDAY),
    ],
    "score_requests": [
        (1, 3, 30, JAN_96),
        (2, 3, 30, JAN_96 - 1),
        (3, 2, 20, JAN_95),
        (4, 1, 10, None),
    ],
}


def rms(*errors):
    return math.sqrt(sum(error**2 for error in errors) / len(errors))


RANK_2_DISCOUNT = 1 / math.log2(3)


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("rating", [3.7, 3.5])
@pytest.mark.parametrize(
    "name, is_effect",
    [
        ("active_user_mean_histogram", False),
        ("user_mean_histogram", False),
        ("item_effect_histogram", True),
        ("user_effect_histogram", True),
    ],
)
def test_means_differing_only_by_rounding_error_share_one_bin(
    spark, tmp_path, name, is_effect, rating
):
    data_dir = write_tables(
        tmp_path, ratings=[(n, n, rating, 0) for n in (100, 137, 311) for _ in range(n)]
    )
    centre = 0 if is_effect else rating
    assert collect_sorted_rows(all_queries()[name](spark, data_dir)) == [
        pytest.approx((0, centre - 0.05, centre + 0.05, 3))
    ]
