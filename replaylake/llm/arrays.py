"""NumPy helpers shared by the operators' executor-side code."""

import numpy as np
import pyarrow as pa


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(n_buckets)).view(np.int64)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return expand_ranges(np.zeros(len(lengths), np.int64), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, followed by the per-key sums of each array in `values`."""
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], *(
        np.add.reduceat(column[order], starts) for column in values
    )


def search_sorted_keys(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search non-empty `sorted_keys`, returning an index and a match flag for each lookup key."""
    positions = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return positions, sorted_keys[positions] == lookup_keys


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list column. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths
