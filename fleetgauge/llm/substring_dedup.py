"""Substring deduplication, with a count-min sketch (Cormode and Muthukrishnan, 2005) as a prefilter.

1. Each chunk of documents builds a sketch of its windows. A sketch of the whole corpus does not fit on one machine, so
   it is sharded by hash, and each chunk's sketch is shuffled in sparse form, at four bytes per window.
2. Each shard merges the chunks' sketches and returns one bit per entry to each chunk: whether it may be a duplicate.
   The sketch never underestimates, so there are no false negatives.
3. A second pass over the texts emits only these candidates, and Spark groups them to find each first occurrence.
4. A final pass removes the words covered by later occurrences.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.steps import assign_chunks, materialise
from fleetgauge.llm.words import (
    to_list_array,
    hash_windows,
    hash_words,
    concat_bytes,
    split_words,
    run_offsets,
)

CHUNK_BYTES = 6 << 20

_BYTES_PER_WORD = 6
# Odd multipliers for multiply-shift hashing, one per sketch row.
_ROW_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)

_SKETCH_SCHEMA = "chunk int, shard int, entries binary"
_ESTIMATE_SCHEMA = "chunk int, shard int, repeated binary"
_CANDIDATE_SCHEMA = "high long, low long, start int, doc_id long, chunk int, row int, repeats_in_chunk boolean"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<start long, end long>>"


@dataclass(frozen=True)
class SketchSize:
    """Sketch dimensions. Each shard has three rows of 2 ** ``width_bits`` counters; shard count scales with the corpus.

    At four counters per window, about 1% of unique windows are false positives. A smaller sketch sends more windows
    to the exact pass, but produces the same result.
    """

    width_bits: int = 22
    counters_per_window: float = 4

    def shards(self, text_bytes: int) -> int:
        return max(
            1,
            math.ceil(
                text_bytes
                / _BYTES_PER_WORD
                * self.counters_per_window
                / 2**self.width_bits
            ),
        )


def remove_duplicate_substrings(
    docs: DataFrame,
    width: int = 20,
    sketch: SketchSize = SketchSize(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and ``removed`` for each row of ``docs``.

    A window is ``width`` consecutive words of a document. A word is removed if it is covered by a window that also
    occurs earlier: under a smaller id, or at an earlier position under the same id. Windows are compared by a 128-bit
    digest of their words. ``kept_text`` is the remaining words joined by single spaces; ``removed`` lists the removed
    spans as zero-based word offsets, with an exclusive end.

    Null text has no words, and text shorter than a window is kept in full. Null ids are treated as a single id that
    sorts last. Duplicate rows tie in this ordering, so they get the same result. Empty input produces an empty result.
    """
    chunks, text_bytes = assign_chunks(docs, chunk_bytes)
    num_shards = sketch.shards(text_bytes)
    by_chunk = chunks.groupBy("chunk")

    sketches = by_chunk.applyInArrow(
        lambda chunk: _build_sketch(chunk, width, num_shards), _SKETCH_SCHEMA
    )
    by_shard = sketches.groupBy("shard")
    estimates = by_shard.applyInArrow(
        lambda shard: _merge_and_estimate(shard, sketch.width_bits), _ESTIMATE_SCHEMA
    )
    candidates = by_chunk.cogroup(materialise(estimates).groupBy("chunk")).applyInArrow(
        lambda chunk, chunk_estimates: _find_candidate_windows(
            chunk, chunk_estimates, width, num_shards
        ),
        _CANDIDATE_SCHEMA,
    )

    # A window repeated within its chunk is a known duplicate, so each chunk adds only one row to a hot key's partition.
    is_local_dup = F.col("repeats_in_chunk")
    by_digest = Window.partitionBy("high", "low", F.when(is_local_dup, F.col("chunk")))
    is_later = F.rank().over(by_digest.orderBy(F.asc_nulls_last("doc_id"), "start")) > 1
    duplicates = materialise(
        candidates.withColumn("goes", is_later | is_local_dup)
        .filter("goes")
        .select("chunk", "row", "start")
    )
    cogrouped = by_chunk.cogroup(duplicates.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda chunk, dups: _remove_duplicate_spans(chunk, dups, width), _RESULT_SCHEMA
    )


def _deduplicate_rows(chunk: pa.Table) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the ids, texts and occurrence counts of a chunk's distinct rows, in a deterministic order."""
    row_counts = chunk.group_by(["doc_id", "text"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    sorted_rows = row_counts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return tuple(
        sorted_rows[name].combine_chunks() for name in ("doc_id", "text", "count_all")
    )


def _entries(
    hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's sparse sketch: its sorted window hashes, the ids of their shards, and the entry count per shard.

    Only whether a count exceeds one matters, so each hash is included at most twice.
    """
    sorted_hashes = np.sort(hashes)
    entries = np.concatenate(
        [sorted_hashes[:2], sorted_hashes[2:][sorted_hashes[2:] != sorted_hashes[:-2]]]
    )
    return entries, *np.unique(
        (entries >> 32) * np.uint64(num_shards) >> 32, return_counts=True
    )


def _build_sketch(chunk: pa.Table, width: int, num_shards: int) -> pa.Table:
    _, texts, _ = _deduplicate_rows(chunk)
    words, word_counts = split_words(texts)
    entries, shard_ids, sizes = _entries(
        hash_windows(hash_words(words), word_counts, width)[0], num_shards
    )
    keys = entries.astype(np.uint32)
    packed = pa.array(
        [
            keys[start:][:size].tobytes()
            for start, size in zip(run_offsets(sizes), sizes)
        ],
        pa.binary(),
    )
    chunk_ids = pa.repeat(chunk["chunk"][0], len(shard_ids))
    return pa.table(
        {"chunk": chunk_ids, "shard": shard_ids.astype(np.int32), "entries": packed}
    )


def _merge_and_estimate(sketches: pa.Table, width_bits: int) -> pa.Table:
    packed, lengths = concat_bytes(sketches["entries"].combine_chunks())
    keys = np.frombuffer(packed, np.uint32)
    estimates = np.full(len(keys), len(keys))
    for multiplier in _ROW_HASH_MULTIPLIERS:
        buckets = keys * np.uint32(multiplier) >> 32 - width_bits
        np.minimum(estimates, np.bincount(buckets)[buckets], out=estimates)
    flags_by_chunk = np.split(estimates > 1, np.cumsum(lengths // keys.itemsize)[:-1])
    bitmaps = pa.array(
        [np.packbits(flags).tobytes() for flags in flags_by_chunk], pa.binary()
    )
    return sketches.select(["chunk", "shard"]).append_column("repeated", bitmaps)


def _find_candidate_windows(
    chunk: pa.Table, estimates: pa.Table, width: int, num_shards: int
) -> pa.Table:
    """Return the chunk's windows that the merged sketch flags as possible duplicates."""
    doc_ids, texts, _ = _deduplicate_rows(chunk)
    words, word_counts = split_words(texts)
    hashes, window_starts = hash_windows(hash_words(words), word_counts, width)
    entries, _, sizes = _entries(hashes, num_shards)
    is_candidate = np.zeros(len(entries), bool)
    bitmaps = estimates.sort_by("shard")["repeated"].to_pylist()
    for start, size, bitmap in zip(run_offsets(sizes), sizes, bitmaps, strict=True):
        is_candidate[start:][:size] = np.unpackbits(
            np.frombuffer(bitmap, np.uint8), count=size
        )
    window_starts = window_starts[
        np.flatnonzero(pc.is_in(hashes, pa.array(entries[is_candidate])))
    ]

    high, low = _window_digests(words, window_starts, width)
    row_indices = np.searchsorted(np.cumsum(word_counts), window_starts, side="right")
    starts_in_doc = window_starts - run_offsets(word_counts)[row_indices]
    sort_keys = (
        pc.rank(doc_ids, tiebreaker="dense").to_numpy().astype(np.int64)[row_indices]
        << 32
        | starts_in_doc
    )
    _, first_seen, group_ids = np.unique(high, return_index=True, return_inverse=True)
    first_in_group = first_seen[group_ids]
    return pa.table(
        {
            "high": high,
            "low": low,
            "start": starts_in_doc.astype(np.int32),
            "doc_id": doc_ids.take(row_indices),
            "chunk": pa.repeat(chunk["chunk"][0], len(row_indices)),
            "row": row_indices.astype(np.int32),
            "repeats_in_chunk": (low == low[first_in_group])
            & (sort_keys > sort_keys[first_in_group]),
        }
    )


def _window_digests(
    words: pa.Array, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the two 64-bit halves of the digest of each window in ``window_starts``."""
    joined_words, lengths = concat_bytes(
        pc.binary_join_element_wise(words.cast(pa.binary()), b"", b" ")
    )
    byte_offsets = np.append(0, np.cumsum(lengths))
    digests = bytearray()
    for start, end in zip(
        byte_offsets[window_starts].data, byte_offsets[window_starts + width].data
    ):
        digests += xxhash.xxh3_128_digest(joined_words[start:end])
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _remove_duplicate_spans(
    chunk: pa.Table, duplicates: pa.Table, width: int
) -> pa.Table:
    doc_ids, texts, occurrences = _deduplicate_rows(chunk)
    words, word_counts = split_words(texts)
    text_starts = run_offsets(word_counts)
    row_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    window_starts = (
        text_starts[duplicates["row"].to_numpy()] + duplicates["start"].to_numpy()
    )
    n_starts, n_ends = (
        np.bincount(pos, minlength=len(words) + 1)
        for pos in (window_starts, window_starts + width)
    )
    is_removed = np.cumsum(n_starts - n_ends)[:-1] > 0
    n_removed = np.bincount(row_indices[is_removed], minlength=len(word_counts))

    # Label removed words with their row index, so that spans never cross document boundaries.
    labels = np.where(is_removed, row_indices, -1)
    span_starts = np.flatnonzero(is_removed & (np.diff(labels, prepend=-1) != 0))
    span_ends = np.flatnonzero(is_removed & (np.diff(labels, append=-1) != 0)) + 1
    doc_offsets = text_starts[row_indices[span_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_offsets, span_ends - doc_offsets], ["start", "end"]
    )
    results = pa.table(
        {
            "doc_id": doc_ids,
            "n_words": word_counts,
            "n_removed": n_removed,
            "kept_text": pc.binary_join(
                to_list_array(words.filter(~is_removed), word_counts - n_removed), " "
            ),
            "removed": to_list_array(
                spans, np.bincount(row_indices[span_starts], minlength=len(word_counts))
            ),
        }
    )
    return results.take(np.repeat(np.arange(len(results)), occurrences))
