"""Count partners with a similar amount within a time window of each posting, without materializing the pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RESULT_SCHEMA = """
    source_file string, doc_id string, vendor_id string,
    role string, n_matches bigint, min_ratio double, min_gap bigint
"""


def count_matches(postings: pa.Table, partners: pa.Table, window: int) -> pa.Table:
    """Return the weighted match count, minimum relative difference and minimum time gap per posting and direction.

    A partner matches if it has the posting's ``lane``, is 1 to ``window`` seconds away, and has a ``key``
    strictly between the posting's ``low_key`` and ``high_key``. Partners are sorted by second and amount,
    so each second in the window costs three binary searches regardless of how many partners it contains.
    """
    times, partner_times = _map_to_time_axis(postings, partners, window)
    low, ranks, high, partner_ranks = _ranks(
        postings["low_key"], postings["key"], postings["high_key"], partners["key"]
    )
    n_ranks = 3 * len(postings) + len(partners) + 1

    # Two sentinel values outside every window terminate the scan at both ends.
    seconds = np.unique(np.append(partner_times, [-window - 1, np.iinfo(np.int64).max]))
    index = np.searchsorted(seconds, partner_times) * n_ranks + partner_ranks
    order = np.argsort(index)
    index = index[order]
    partner_cents = partners["cents"].to_numpy()[order]
    cumulative_weight = np.append(0, np.cumsum(partners["weight"].to_numpy()[order]))
    cents = postings["cents"].to_numpy()

    results = []
    for role, step in (("first", 1), ("second", -1)):
        weight = np.zeros(len(postings), np.int64)
        ratio = np.full(len(postings), np.inf)
        gap = np.full(len(postings), window, np.int64)
        for rows, second_idx in _iter_seconds_in_window(times, seconds, step, window):
            start = np.searchsorted(index, second_idx * n_ranks + low[rows], "right")
            stop = np.searchsorted(index, second_idx * n_ranks + high[rows], "left")
            rows, second_idx, start, stop = (
                values[stop > start] for values in (rows, second_idx, start, stop)
            )
            weight[rows] += cumulative_weight[stop] - cumulative_weight[start]
            gap[rows] = np.minimum(gap[rows], np.abs(seconds[second_idx] - times[rows]))
            insertion_idx = np.searchsorted(index, second_idx * n_ranks + ranks[rows])
            for neighbour_idx in (insertion_idx - 1, insertion_idx):
                other = partner_cents[np.clip(neighbour_idx, start, stop - 1)]
                ratio[rows] = np.minimum(
                    ratio[rows],
                    np.abs(cents[rows] - other) / ((cents[rows] + other) / 2),
                )
        columns = {
            name: postings[name] for name in ("source_file", "doc_id", "vendor_id")
        }
        columns["role"] = pa.repeat(role, len(postings))
        columns.update(
            n_matches=weight * postings["weight"].to_numpy(),
            min_ratio=ratio,
            min_gap=gap,
        )
        results.append(pa.table(columns).filter(weight > 0))
    return pa.concat_tables(results)


def _map_to_time_axis(
    postings: pa.Table, partners: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map all lanes onto a single time axis, spaced so that no window spans two lanes."""
    lanes = _ranks(postings["lane"], partners["lane"])
    offsets = [table["offset"].to_numpy() for table in (postings, partners)]
    stride = max(values.max(initial=0) for values in offsets) + window + 1
    return lanes[0] * stride + offsets[0], lanes[1] * stride + offsets[1]


def _ranks(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Return each column's dense ranks, computed across all the columns."""
    values = pa.concat_arrays([column.combine_chunks() for column in columns])
    ranks = pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)
    return np.split(ranks, np.cumsum([len(column) for column in columns[:-1]]))


def _iter_seconds_in_window(
    times: np.ndarray, seconds: np.ndarray, step: int, window: int
):
    """Advance one cursor per row through ``seconds``, yielding the rows and cursors still within the window."""
    rows = np.argsort(times)
    cursor = (
        np.searchsorted(seconds, times[rows], "right")
        if step > 0
        else np.searchsorted(seconds, times[rows]) - 1
    )
    while (in_window := np.abs(seconds[cursor] - times[rows]) <= window).any():
        rows, cursor = rows[in_window], cursor[in_window]
        yield rows, cursor
        cursor = cursor + step
