"""Helpers for working with Arrow record batches and NumPy arrays inside Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_values(column: pa.Array) -> Iterator:
    """Iterate lazily over a column's values as Python objects."""
    return (value.as_py() for value in column)


def split_to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into a list array of consecutive slices with the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def arrays_to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build a list array with one row per input array. Requires at least one array."""
    return split_to_list_array(np.concatenate(arrays), [len(array) for array in arrays])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight exceeds ``limit`` by at most the weight of their last item."""
    boundaries = np.flatnonzero(
        run_start_mask((np.cumsum(weights) - weights) // limit)
    ).tolist()
    return map(slice, boundaries, [*boundaries[1:], len(weights)])


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of text in ``column`` each, to limit downstream memory use."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slices_by_weight(lengths, target_bytes)
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key spans two batches. The caller must bound group sizes."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
