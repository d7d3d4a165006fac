"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process texts in chunks of about this size to bound memory usage.
CHUNK_BYTES = 2 << 20


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` consecutive elements."""
    count = max(len(hashes) - length + 1, 0)
    ngram_hashes = np.full(count, length, np.uint64)
    for offset in range(length):
        ngram_hashes = mix64(ngram_hashes ^ hashes[offset : offset + count])
    return ngram_hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total weight, excluding the last element, is below ``limit``."""
    starts = np.flatnonzero(mark_run_starts(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def to_string_array(texts: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Combine the texts into a single array, replacing nulls with empty strings."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[pa.LargeStringArray]:
    """Yield the texts in order, in chunks of about :data:`CHUNK_BYTES`, without splitting any text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    return (
        to_string_array(texts[chunk_slice])
        for chunk_slice in slice_by_weight(sizes, CHUNK_BYTES)
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``values`` into one binary value, so a shuffle moves fewer, larger rows."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`pack`, returning the values and offsets. Strings unpack to their UTF-8 bytes."""
    segments = pc.fill_null(packed.cast(pa.large_binary()), b"").to_pylist()
    values = np.frombuffer(b"".join(segments), dtype)
    return (
        values,
        lengths_to_offsets(np.fromiter(map(len, segments), np.int64, len(segments)))
        // values.itemsize,
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``ids[offsets[i]:offsets[i + 1]]`` holds the ``vocabulary`` indices of text ``i``."""

    vocabulary: pa.LargeStringArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeStringArray) -> TokenizedTexts:
        """Tokenize the texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        return cls(
            encoded.dictionary,
            ids[is_word],
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_words(self.vocabulary)[self.ids]

    def hashes_by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes(), self.offsets[1:-1])


def hash_words(words: pa.LargeStringArray) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))
