"""NumPy helpers for tasks that process Arrow batches."""

import numpy as np
import pyarrow as pa


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column, returning its elements and their row indices."""
    lengths = lists.value_lengths().to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index in the non-empty ``sorted_keys`` and a mask of exact matches."""
    indices = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` finite scores, unsorted."""
    k = min(k, scores.shape[1])
    columns = np.argpartition(scores, -k, axis=1)[:, -k:].ravel()
    rows = np.repeat(np.arange(len(scores)), k)
    is_finite = np.isfinite(scores[rows, columns])
    return rows[is_finite], columns[is_finite]
