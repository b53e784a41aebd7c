"""Small edge-case tables with hot keys and invalid values. All data, including the corrupt lines, is synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path

import numpy as np

from halfstar.functions.dates import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from tests.support import write_parquet

HOT_USER = 15
BIG_ID = 2**62 + 1
FEED_START = datetime(2012, 12, 30, 23, 59, 59, 999_000, tzinfo=UTC)

TITLES = [
    "Dr. `X` (1999)",
    "dr. `x` (1999)",
    None,
    "user_id",
    "Dr. `X` (1999)",
    "",
    '  "Quoted", with a comma (2001)  ',
    "Two\nlines (2002)\n",
    "Back\\slash\\",
    "Return\r\nand\rmore (2003)",
    "﻿Marked (１９９９)",
    "# null",
    '"\0"',
    '""',
    " ",
    "Long " * 3000,
]
GENRES = [
    "Drama|Comedy",
    " Drama |Drama|",
    "drama",
    None,
    "",
    "|",
    "Comedy|Space|Drama",
    "\tSpace",
]

RATING_LINES = [
    "1::10::5::790128000",
    "1::10::5::790128000",
    " 007 :: 10 :: 0.5 :: 0 \r",
    "999999999999999999::1::4.75::9999999999",
    "",
    "  \r",
    "\r\r",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    "1234567890123456789::2::3::4",
    "1::１２::3::4",
    "1::2::5.5::4",
    "1::2::.5::4",
    "1::2::4.::4",
    "1::2::4d::4",
    "1::2::NaN::4",
    "1::2::3::12345678901",
    "1::2::3::4\r\r",
    "1::2::3::\t4",
    "1::2\r::3::4",
]
CATALOG_LINES = [
    "1::Dr. `X` (1999)::Drama|Comedy",
    '20::"Beta", The (1996)::Action',
    "30::Gamma: Part II (1997)::Drama::extra\r",
    "40::Delta (1998)",
    " 040 :::Delta again :: ",
    "3::::drama",
    "9001",
    "x::Bad::Drama",
    "",
    "\r",
]


def make_edge_case_ratings(seed: int, n: int) -> list[tuple]:
    """Generate ``n`` typical rows, ``n`` rows for one hot user, ``n`` duplicates, and invalid and boundary values."""
    rng = np.random.default_rng(seed)
    users = np.concatenate([rng.integers(-5, 400, n), np.full(n, HOT_USER)])
    items = np.concatenate(
        [np.minimum(rng.geometric(0.12, n), 40), rng.integers(6, 150 + 10 * seed, n)]
    )
    ratings = np.clip(
        np.round(2 * rng.normal(3 + (items % 3 + users % 2) / 3, 0.8)) / 2, 0.5, 5
    )
    timestamps = rng.integers(850_000_000, 1_000_000_000, 2 * n)
    rows = list(
        zip(users.tolist(), items.tolist(), ratings.tolist(), timestamps.tolist())
    )
    rows += [(16, 3, 4.0, 900_000_000)] * n
    rows += [(user, 77, 3.7, 900_000_001) for user in range(1000, 1000 + n // 20)]
    rows += [
        (1, 2, rating, 900_000_002)
        for rating in (None, float("nan"), float("inf"), -1.0, 0.0, 0.75, 3.25, 99.0)
    ]
    rows += [
        (2, 1, 2.0, ts)
        for ts in (
            None,
            -1,
            0,
            MIN_EPOCH_SECONDS,
            MIN_EPOCH_SECONDS - 1,
            MAX_EPOCH_SECONDS,
            2**63 - 1,
        )
    ]
    rows += [
        (None, 1, 3.0, 5),
        (3, None, 3.0, 5),
        (None, None, None, None),
        (None, None, None, None),
    ]
    return [
        *rows,
        (BIG_ID + seed, BIG_ID + seed, 5.0, 5),
        (BIG_ID + 9 * seed, 1, 1.0, 2_000_000_000 * seed),
    ]


def make_edge_case_feed(n: int = 300) -> list[tuple]:
    """Generate events for a few users and items, with redeliveries, late events, tied timestamps and invalid values."""
    rng = np.random.default_rng(3)
    events = []
    for event_id in range(n):
        received_at = FEED_START + timedelta(minutes=20 * event_id)
        ts = int(received_at.timestamp()) // 43_200 * 43_200 - int(
            rng.choice([0, 0, 86_400, 400_000_000])
        )
        user = int(rng.choice([1, 2, 15, 16, 7777]))
        item = int(rng.choice([1, 2, 3, 8888]))
        events.append(
            (event_id, user, item, int(rng.integers(1, 11)) / 2, ts, received_at)
        )
    edge_cases = [(None, 1, 3.0, 5), (1, 1, float("nan"), 5), (1, 1, 3.0, None)]
    edge_cases += [(16, 3, 1.0, 900_000_000), (1, 9, 3.25, 2**63 - 1)]
    return (
        events
        + [(n + index, *values, FEED_START) for index, values in enumerate(edge_cases)]
        + events[::7]
    )


def make_edge_case_requests() -> list[tuple]:
    """Generate requests on and just outside the bounds of the one-day join window, plus some that cannot be scored."""
    delays = (-1, 0, 86_400, 86_401)
    requests = [
        (user, item, ts - delay)
        for _, user, item, _, ts, _ in make_edge_case_feed()[:20]
        for delay in delays
    ]
    requests += [
        (None, 1, 5),
        (1, None, 5),
        (1, 1, None),
        (1, 9, 2**63 - 2),
        (1, 9, -(2**63)),
        (1, 1, 900_000_000),
    ]
    return [(request_id, *values) for request_id, values in enumerate(requests)]


def write_edge_case_tables(folder: Path) -> None:
    tables = {
        "ratings": make_edge_case_ratings(1, 2500),
        "probe_ratings": make_edge_case_ratings(2, 300),
        "movies": zip(range(1, 120), cycle(TITLES), cycle(GENRES)),
        "rating_feed": make_edge_case_feed(),
        "score_requests": make_edge_case_requests(),
        "rating_lines": [
            (index, f"a b+{index // 8}%/ratings.dat", line)
            for index, line in enumerate(RATING_LINES)
        ],
        "movie_lines": [
            (index, "movies.dat", line) for index, line in enumerate(CATALOG_LINES)
        ],
    }
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", name, rows)
