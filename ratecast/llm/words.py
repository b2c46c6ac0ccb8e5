"""Vectorised word tokenisation for Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ASCII_WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_WORD = bytes(code for code in range(128) if not chr(code).isalnum())

# Intermediate arrays use about 30 times as much memory as the text being tokenised.
SLICE_BYTES = 2 << 20

BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a total size of at most ``limit`` plus the size of its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise hold it while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_system_allocator(task: BatchTask) -> BatchTask:
    """Wrap a task to use the system allocator. Arrow's default keeps over 100 MB even after :func:`release_memory`."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_pool = pa.default_memory_pool()
        pa.set_memory_pool(pa.system_memory_pool())
        try:
            yield from task(batches)
        finally:
            pa.set_memory_pool(previous_pool)
            release_memory()

    return wrapper


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixer for 64-bit integers (Steele, Lea and Flood, 2014)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


class Words:
    """The flattened tokens of a batch of UTF-8 texts, split on ``separators`` and ASCII-lowercased.

    ``data`` holds the concatenated texts, each followed by a newline. Text ``t`` starts at byte
    ``text_starts[t]`` and has word indices ``bounds[t]`` to ``bounds[t + 1] - 1``. Word ``w`` is
    ``vocabulary[ids[w]]`` and spans the byte range ``starts[w]:ends[w]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        joined = b"\n".join([*texts.to_pylist(), b""]).lower()
        self.data = np.frombuffer(joined, np.uint8)
        self.text_starts = np.append(
            0, np.cumsum(pc.binary_length(texts).to_numpy() + 1)
        )

        in_word = np.frombuffer(
            joined.translate(bytes(code not in separators for code in range(256))), bool
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)

        offsets = np.append(0, np.cumsum(self.ends - self.starts))
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(joined.translate(None, separators)),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1
