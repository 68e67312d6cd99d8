"""Pack documents into training sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Spark partitions the documents randomly into pools of a few megabytes, which also mixes their sources. Within a pool,
long documents are first split into full sequences. Each remaining sequence starts with the longest unpacked piece,
and a subset-sum over the remaining lengths selects the pieces that leave the least slack.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.steps import assign_chunks
from fleetgauge.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from fleetgauge.llm.words import sort_by_doc_id

POOL_BYTES = 16 << 20

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SEQUENCES_PER_POOL = 1 << 32


class Piece(NamedTuple):
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    eos_id: int = 0,
    max_slack: int = 4,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is encoded as its token ids followed by ``eos_id``, for a total of ``doc_tokens``. A piece holds
    ``length`` tokens beginning at ``start``, stored in ``ids`` as little-endian uint32, and is placed at ``offset`` in
    ``sequence_id``. Sequence ids are unique but not consecutive.

    If the best combination of whole pieces leaves more than ``max_slack`` positions empty, another piece is split to
    fill them, so only the last sequence of a pool can need more padding than that. With ``max_slack=capacity``, a
    document is split only if it is longer than a sequence.

    A null or empty text is encoded as just ``eos_id``. All rows are packed, including duplicates and rows with a null
    id. Pieces of equal length are selected in a fixed order, so the result is deterministic. Empty input returns no
    pieces.
    """
    vocabulary = Vocabulary(tokenizer_file)

    def pack_pool(pool: pa.Table) -> pa.Table:
        doc_ids, texts = sort_by_doc_id(pool)
        tokens = [
            np.append(ids, eos_id).astype(TOKEN_ID_DTYPE)
            for ids in vocabulary.encode(texts)
        ]
        sequences = fill_sequences([len(ids) for ids in tokens], capacity, max_slack)
        rows = []
        for sequence_id, pieces in enumerate(
            sequences, pool["chunk"][0].as_py() * _SEQUENCES_PER_POOL
        ):
            offset = 0
            for doc_index, start, length in pieces:
                ids = tokens[doc_index]
                rows.append(
                    (
                        doc_index,
                        start,
                        length,
                        len(ids),
                        sequence_id,
                        offset,
                        ids[start:][:length].tobytes(),
                    )
                )
                offset += length
        doc_indices, *columns = map(pa.array, zip(*rows))
        return pa.table(
            [doc_ids.take(doc_indices), *columns],
            [field.split()[0] for field in _PIECE_SCHEMA.split(",")],
        )

    pools, _ = assign_chunks(docs, pool_bytes)
    return pools.groupBy("chunk").applyInArrow(pack_pool, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` padded to ``capacity`` and its piece ``lengths`` for masking."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        )
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def fill_sequences(
    doc_sizes: Sequence[int], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Pack documents of the given sizes and yield the pieces of each sequence."""
    pieces_by_length: dict[int, list[Piece]] = defaultdict(list)

    def pop_piece(length: int) -> Piece:
        piece = pieces_by_length[length].pop()
        if not pieces_by_length[length]:
            del pieces_by_length[length]
        return piece

    for doc_index, size in enumerate(doc_sizes):
        remainder = size % capacity
        yield from (
            [Piece(doc_index, start, capacity)]
            for start in range(0, size - remainder, capacity)
        )
        if remainder:
            pieces_by_length[remainder].append(
                Piece(doc_index, size - remainder, remainder)
            )

    while pieces_by_length:
        pieces = [pop_piece(max(pieces_by_length))]
        remaining_capacity = capacity - pieces[0].length
        length_counts = (
            (length, len(pieces_by_length[length]))
            for length in range(remaining_capacity, 0, -1)
            if length in pieces_by_length
        )
        pieces += map(
            pop_piece, solve_subset_sum(length_counts, remaining_capacity).elements()
        )
        slack = capacity - sum(piece.length for piece in pieces)
        if pieces_by_length and slack > max_slack:
            # Every remaining piece is longer than the slack; otherwise it would have been selected.
            doc_index, start, length = pop_piece(max(pieces_by_length))
            pieces.append(Piece(doc_index, start, slack))
            pieces_by_length[length - slack].append(
                Piece(doc_index, start + slack, length - slack)
            )
        yield pieces


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter:
    """Return how many of each (length, count) to select to maximise the total length without exceeding ``capacity``.

    ``reachable`` is a bitset in which bit ``s`` is set if the lengths seen so far can sum to ``s``. Each count is split
    into groups of 1, 2, 4 and so on (binary splitting), which can combine to any number up to that count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            history.append((reachable, length, group_size))
            reachable = (reachable | reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for previous_reachable, length, group_size in reversed(history):
        if not previous_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected
