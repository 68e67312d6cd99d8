import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import exact_dedup
from fleetgauge.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    prefer_longest,
    without_white_space,
)
from fleetgauge.llm.repeated_rows import profile_skew
from tests.comparison import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows: list[tuple]) -> list[dict]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        {
            "doc_id": member[2],
            "keep_id": min(group)[2],
            "group_size": len(group),
            "kept": rank == 0,
            "text_sha256": hashlib.sha256(content.encode()).hexdigest(),
        }
        for content, group in groups.items()
        for rank, member in enumerate(sorted(group))
    ]


def make_skewed_corpus() -> list[tuple]:
    """Return rows that all share a text prefix, half of which are duplicates of one text apart from whitespace."""
    prefix = generate_text(0, 50)
    duplicates = [
        (doc_id, prefix + " " * (doc_id % 7) + "end") for doc_id in range(0, 200, 2)
    ]
    return duplicates + [
        (doc_id, f"{prefix} {doc_id % 61}") for doc_id in range(1, 200, 2)
    ]


@pytest.mark.parametrize("ranges", [1, 2, 16])
def test_groups_match_brute_force_for_any_range_count(spark, ranges):
    rows = make_skewed_corpus() + make_edge_case_rows()
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, rows)),
        preference=prefer_longest(),
        ranges=ranges,
    )
    assert_same_rows(collect_dicts(result_df.drop("row_key")), brute_force(rows))


def test_hot_key_is_distributed_evenly_across_ranges(spark):
    docs = documents(spark, make_skewed_corpus())
    docs = profile_skew(docs).numbered(docs)
    _, splitters = exact_dedup._choose_splitters(docs, without_white_space, 10)
    normalised_df = exact_dedup._with_normalised_content(docs, without_white_space)
    assert max(
        collect_sorted_tuples(
            normalised_df.groupBy(
                exact_dedup._find_range_id(F.col("place"), splitters)
            ).count(),
            "count",
        )
    ) == (20,)


def test_keeps_smallest_id_by_default(spark):
    docs = documents(
        spark, [(None, "a b"), (7, "a   b"), (3, "ab"), (5, "A b"), (6, "a b")]
    )
    assert collect_sorted_tuples(find_exact_duplicates(docs), "doc_id", "keep_id") == [
        (None, 3),
        (3, 3),
        (5, 5),
        (6, 6),
        (7, 3),
    ]


def test_drop_duplicates_keeps_one_copy_and_preserves_columns(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs, preference=prefer_longest())
    assert deduplicated_df.columns == odd_docs.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, -3, 903, 904, 905, 906, 907, 907, 2**63 - 1]
    assert collect_sorted_tuples(
        deduplicated_df.select("row_key", "kept").distinct()
    ) == [("own row_key", "own kept")]


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_exact_duplicates(no_docs).count()
        == drop_exact_duplicates(no_docs).count()
        == 0
    )
