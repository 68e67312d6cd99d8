import random

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import substring_dedup
from fleetgauge.llm.substring_dedup import SketchSize, remove_duplicate_substrings
from tests.comparison import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows: list[tuple], width: int) -> list[dict]:
    def get_windows(doc_id, words):
        return [
            (tuple(words[start : start + width]), (doc_id is None, doc_id, start))
            for start in range(len(words) - width + 1)
        ]

    first_occurrence = {}
    for doc_id, text, *_ in rows:
        for window, location in get_windows(doc_id, split_words(text)):
            first_occurrence[window] = min(
                first_occurrence.get(window, location), location
            )
    results = []
    for doc_id, text, *_ in rows:
        words = split_words(text)
        removed_positions = {
            location[2] + offset
            for window, location in get_windows(doc_id, words)
            if first_occurrence[window] != location
            for offset in range(width)
        }
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_removed": len(removed_positions),
                "kept_text": kept_text,
            }
        )
    return results


@pytest.mark.parametrize(
    "sketch",
    [SketchSize(width_bits=16), SketchSize(width_bits=3, counters_per_window=0.0002)],
)
def test_large_and_saturated_sketches_match_brute_force(spark, sketch):
    rng = random.Random(1)
    passages = [generate_text(i, 3 + i) for i in range(12)] + ["la " * 15]
    rows = [
        (i, "\n".join([generate_text(100 + i, i % 4), *rng.choices(passages, k=3)]))
        for i in range(60)
    ] + make_edge_case_rows()
    rows += [
        (None, passages[8]),
        (907, passages[9]),
        (950, generate_text(907, 30, "fr")),
    ]
    deduplicated_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), 6, sketch, chunk_bytes=60_000
    )
    assert_same_rows(
        collect_dicts(deduplicated_df.drop("removed")), brute_force(rows, 6)
    )


def test_removed_spans_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark, [(1, "a b c"), (2, "x a\tb c y A b c a b c"), (3, "a b c z"), (4, "a b")]
    )
    spans_df = remove_duplicate_substrings(docs, 3).selectExpr(
        "doc_id", "kept_text", "inline_outer(removed)"
    )
    assert collect_sorted_tuples(spans_df) == [
        (1, "a b c", None, None),
        (2, "x y A b c", 1, 4),
        (2, "x y A b c", 8, 11),
        (3, "z", 0, 3),
        (4, "a b", None, None),
    ]


def test_merged_sketch_flags_all_shared_entries_with_few_false_positives():
    keys = np.random.default_rng(0).integers(0, 2**32, 16_000, np.uint32)
    sketches = pa.table(
        {
            "chunk": [0, 1],
            "shard": [0, 0],
            "entries": [keys[:8_800].tobytes(), keys[8_000:].tobytes()],
        }
    )
    bitmap = substring_dedup._merge_and_estimate(sketches, width_bits=16)["repeated"][
        1
    ].as_py()
    flags = np.unpackbits(np.frombuffer(bitmap, np.uint8))
    assert flags[:800].all() and flags[800:].mean() < 0.02


def test_handles_null_text_and_empty_input(spark, no_docs):
    assert collect_sorted_tuples(
        remove_duplicate_substrings(documents(spark, [(1, None)]))
    ) == [(1, 0, 0, "", [])]
    assert remove_duplicate_substrings(no_docs).count() == 0
