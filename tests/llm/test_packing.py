import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    fill_sequences,
    pack_documents,
)
from fleetgauge.llm.queries import default_tokenizer_path
from fleetgauge.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from tests.comparison import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force(size_counts, capacity):
    selected = solve_subset_sum(sorted(size_counts.items(), reverse=True), capacity)
    sums = (
        np.dot(counts, list(size_counts))
        for counts in product(*(range(count + 1) for count in size_counts.values()))
    )
    assert selected <= Counter(size_counts)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_finds_perfect_packing_where_greedy_fails():
    sequences = fill_sequences([5, 4, 3, 3, 3, 2], capacity=10, max_slack=10)
    assert [
        sorted(segment.length for segment in segments) for segments in sequences
    ] == [[2, 3, 5], [3, 3, 4]]


@given(st.lists(st.integers(1, 70), max_size=30), st.integers(0, 16))
def test_segments_cover_each_token_once_and_only_last_sequence_may_exceed_max_slack(
    sizes, max_slack
):
    sequences = list(fill_sequences(sizes, 16, max_slack))
    packed_positions = [
        (doc_index, start + offset)
        for segments in sequences
        for doc_index, start, size in segments
        for offset in range(size)
    ]
    assert sorted(packed_positions) == [
        (doc_index, position)
        for doc_index, size in enumerate(sizes)
        for position in range(size)
    ]
    slacks = [
        16 - sum(segment.length for segment in segments) for segments in sequences
    ]
    assert all(slack >= 0 for slack in slacks) and all(
        slack <= max_slack for slack in slacks[:-1]
    )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(file):
    path = os.path.join(os.path.dirname(default_tokenizer_path()), file)
    rng = random.Random(0)
    fragments = [
        *"ab1 \n\t  \x85\x1c'.é中😀́\U00010d50",
        "'s",
        "'LL",
        " the",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3_000)
    ] + [" " * 1_100_000 + "end"]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [
        token_ids.tolist() for token_ids in Vocabulary(path).encode(pa.array(texts))
    ] == [encoding.ids for encoding in expected]


def test_sequences_contain_exactly_the_input_token_ids(spark):
    rows = [(i, generate_text(i, i * 3)) for i in range(80)] + make_edge_case_rows()
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        default_tokenizer_path(),
        128,
        pool_bytes=200_000,
    )
    segments = collect_dicts(packed_df)
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(assemble_sequences(packed_df, 128, pad_id=7))
    }

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(token_ids), position, token)
            for position, token in enumerate(token_ids)
        )
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == sequence_lengths[segment["sequence_id"]]
        sequence_lengths[segment["sequence_id"]] += segment["length"]
        token_ids = np.frombuffer(
            sequences[segment["sequence_id"]]["ids"], TOKEN_ID_DTYPE
        )[segment["offset"] :][: segment["length"]]
        indexed_tokens = enumerate(token_ids.tolist(), segment["start"])
        actual.update(
            (segment["doc_id"], segment["doc_tokens"], position, token)
            for position, token in indexed_tokens
        )
    assert actual == expected
    for sequence_id, length in sequence_lengths.items():
        assert np.frombuffer(sequences[sequence_id]["ids"], TOKEN_ID_DTYPE)[
            length:
        ].tolist() == [7] * (128 - length)
        assert sum(sequences[sequence_id]["lengths"]) == length
    assert sum(sequence_lengths.values()) > 0.995 * 128 * len(sequence_lengths)


def test_packing_is_independent_of_row_order(spark):
    rows = [(i, generate_text(i, 5 + i % 3)) for i in range(50)]
    first, second = (
        collect_sorted_tuples(
            pack_documents(documents(spark, ordered_rows), default_tokenizer_path(), 64)
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert first == second


def test_handles_empty_input(no_docs):
    assert (
        assemble_sequences(pack_documents(no_docs, default_tokenizer_path())).count()
        == 0
    )
