"""Find the overlaps between two tokenizations of the same bytes, using merge-path partitioning.

Merging the two lists of token end offsets traces a monotonic path through the grid of A tokens by
B tokens, and the cells on that path are the overlapping pairs. A binary search finds where the path
crosses a diagonal of the grid. Evenly spaced diagonals therefore split it into independent segments
of equal work, regardless of document lengths. All segments are traversed in lockstep.
"""

from typing import NamedTuple

import numpy as np

SEGMENT_STEPS = 64


class TokenLinks(NamedTuple):
    """The two token indices and the group id of each overlap, ordered from left to right."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def find_links(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_steps: int = SEGMENT_STEPS
) -> TokenLinks:
    """Return the overlapping token pairs, given the token end offsets of each tokenization.

    Both arrays must be strictly increasing and end at the same offset. A group ends wherever an A token
    and a B token share an end offset.
    """
    diagonals = np.arange(0, len(a_ends) + len(b_ends), segment_steps)
    a_starts = find_diagonal_intersections(a_ends, b_ends, diagonals)
    cells, is_overlap, n_closed = _traverse_segments(
        a_ends, b_ends, a_starts, diagonals - a_starts, segment_steps
    )
    # Offset local group ids by the number of groups closed in earlier segments, so a group spanning segments gets one id.
    groups = cells.group + (n_closed.cumsum(dtype=np.int32) - n_closed)
    overlap_mask = is_overlap.T.ravel()
    return TokenLinks(
        *(values.T.ravel()[overlap_mask] for values in (cells.a, cells.b, groups))
    )


def find_diagonal_intersections(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal ``d``, count how many of the ``d`` smallest end offsets come from A. A sorts first on ties."""
    low = np.maximum(0, diagonals - len(b_ends))
    high = np.minimum(diagonals, len(a_ends))
    while (active := np.flatnonzero(low < high)).size:
        middle = (low[active] + high[active]) // 2
        a_precedes_b = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active[a_precedes_b]] = middle[a_precedes_b] + 1
        high[active[~a_precedes_b]] = middle[~a_precedes_b]
    return low


def _traverse_segments(
    a_ends: np.ndarray, b_ends: np.ndarray, a: np.ndarray, b: np.ndarray, n_steps: int
) -> tuple[TokenLinks, np.ndarray, np.ndarray]:
    """Traverse the merge path from the starting cells ``(a, b)``, one per segment.

    Returns the visited cells indexed by step and segment, with segment-local group ids; a mask of the
    cells that are overlaps; and the number of groups closed in each segment.
    """
    prev_end = np.maximum(np.append(0, a_ends)[a], np.append(0, b_ends)[b])
    # Pad with empty tokens so that the last segment can run for the full number of steps.
    a_ends = np.append(a_ends, np.repeat(a_ends[-1:], n_steps))
    cells = np.empty((3, n_steps, len(a)), np.int32)
    is_overlap = np.empty((n_steps, len(a)), bool)
    n_closed = np.zeros(len(a), np.int32)
    for step in range(n_steps):
        a_end, b_end = a_ends[a], b_ends[b]
        end = np.minimum(a_end, b_end)
        cells[0, step], cells[1, step], cells[2, step], is_overlap[step] = (
            a,
            b,
            n_closed,
            end > prev_end,
        )
        n_closed += a_end == b_end
        a = a + (a_end <= b_end)
        b = b + (a_end > b_end)
        prev_end = end
    return TokenLinks(*cells), is_overlap, n_closed
