"""NumPy and Arrow helpers for work inside a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some adjoining ranges starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions inside all the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive runs whose sizes sum to ``limit`` at most. A larger item is a run of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_batches(
    texts: pa.Array, run_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``run_bytes``. A text counts as 256 bytes at least, which bounds their number."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), 256)
    return (texts[run] for run in batch_by_size(sizes, run_bytes))


def sanitize_text(text: Column | str) -> Column:
    """A text as tasks receive it: null is empty, and bytes that are not UTF-8 are replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_text_batches(
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    text: Column | str,
    run_bytes: int = BATCH_BYTES,
) -> Column:
    """A column that ``compute`` derives from whole texts, a bounded run of them at a time."""

    def in_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(run) for run in iter_text_batches(texts, run_bytes)]
        )

    return F.arrow_udf(in_runs, returns)(sanitize_text(text))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One list for each range of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One string of bytes for each range of ``values``, which are not copied."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary_array(
    strings: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """The values that strings of bytes hold, and the offsets of each string among them."""
    wide = strings.cast(pa.large_binary())
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    values = np.frombuffer(wide.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values that lists hold, and the offsets of each list among them."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the range that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and where those lie."""
    places = np.searchsorted(keys, wanted)
    found = (
        keys.take(places, mode="clip") == wanted
        if len(keys)
        else np.zeros(wanted.shape, bool)
    )
    return found, places[found]
