"""Vectorized word splitting and ragged array helpers for use inside tasks.

A *ragged* array stores variable-length rows contiguously; row ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time, which bounds its memory usage.
CHUNK_BYTES = 4 << 20


class Ragged(NamedTuple):
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, binary: pa.BinaryArray, dtype: str) -> "Ragged":
        """View each binary value as a row of ``dtype`` values."""
        binary = binary.cast(pa.large_binary())
        offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset :][
            : len(binary) + 1
        ]
        data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        return cls(data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize)

    def to_binary(self) -> pa.BinaryArray:
        """Return the bytes of each row as an Arrow binary array."""
        offsets = pa.py_buffer((self.bounds * self.values.itemsize).astype(np.int32))
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.bounds) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def runs(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in the order given."""
        lengths = self.lengths.take(indices)
        return Ragged(
            self.values.take(concat_ranges(self.bounds.take(indices), lengths)),
            lengths_to_offsets(lengths),
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``chunk_bytes`` bytes that cover all texts without splitting any."""
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(
        np.diff(text_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    return [slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)])]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` bytes in ``column``."""
    for batch in batches:
        yield from (batch[chunk] for chunk in chunk_slices(batch[column], chunk_bytes))


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, Ragged]:
    """Split texts on ASCII whitespace and return the distinct words and each text's indices into them.

    Dictionary encoding lets callers run per-word computations once per distinct word.
    """
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    encoded = (
        parts.values if non_empty.all() else parts.values.filter(non_empty)
    ).dictionary_encode()
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(),
        lengths_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )
