"""Vectorised helpers for splitting and hashing words within a task, in batches of a few megabytes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``slice_bytes`` each to limit task memory usage. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = run_offsets(sizes) // slice_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    ):
        yield slice(start, end)


def sort_by_doc_id(chunk: pa.Table) -> tuple[pa.Array, pa.Array]:
    """Return the chunk's ids and texts in a deterministic order, independent of the input row order."""
    sorted_chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return (
        sorted_chunk["doc_id"].combine_chunks(),
        sorted_chunk["text"].combine_chunks(),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the word count of each text. Null texts have zero words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return pc.list_flatten(word_lists), pc.list_value_length(word_lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[encoded.indices.to_numpy()]


def hash_windows(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each sliding window of ``width`` words. Windows never span two texts."""
    window_counts = np.maximum(word_counts - width + 1, 0)
    start_indices = np.repeat(
        run_offsets(word_counts), window_counts
    ) + positions_within_runs(window_counts)
    rolling_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
    return splitmix64(rolling_hashes[start_indices]), start_indices


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, i.e. the exclusive prefix sum of ``lengths``."""
    return np.cumsum(lengths) - lengths


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, for concatenated runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(run_offsets(lengths), lengths)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate non-null strings, returning the combined bytes and the byte length of each string."""
    values = values.cast(pa.binary())
    joined = pc.binary_join(to_list_array(values, np.array([len(values)])), b"")
    return joined[0].as_py(), pc.binary_length(values).to_numpy().astype(np.int64)
