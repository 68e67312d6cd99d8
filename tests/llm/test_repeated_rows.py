"""Test skew handling when exact duplicates of one row, including its ID, make up a third of the table."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import exact_dedup, kneser_ney
from fleetgauge.llm.jaccard_join import find_near_duplicate_groups
from fleetgauge.llm.packing import pack_documents
from fleetgauge.llm.perplexity import compute_perplexities
from fleetgauge.llm.queries import default_tokenizer_path
from fleetgauge.llm.repeated_rows import profile_skew
from fleetgauge.llm.steps import assign_chunks
from fleetgauge.llm.substring_dedup import remove_duplicate_substrings
from tests.comparison import assert_same_rows, collect_dicts
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.llm.test_substring_dedup import brute_force

REPEATS = 150
SMALL_TASK_BYTES = 4_000
HOT_TEXT = generate_text(0, 40)
ROWS = [
    *((doc_id, generate_text(doc_id, 40)) for doc_id in range(1, REPEATS - 1)),
    *[(500, HOT_TEXT)] * REPEATS,
    *[(None, None)] * REPEATS,
    (400, " ".join(HOT_TEXT.split()[:10])),
    (600, f"{HOT_TEXT} more"),
]


@pytest.fixture
def docs(spark):
    with patch("fleetgauge.llm.repeated_rows.TASK_BYTES", SMALL_TASK_BYTES):
        yield with_conflicting_columns(documents(spark, ROWS))


def count_rows(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def test_numbers_hot_row_duplicates_without_losing_rows(docs):
    numbered_df = profile_skew(docs).numbered(docs.select("doc_id", "text"))
    assert count_rows(numbered_df, "doc_id", "text") == Counter(ROWS)
    expected = Counter(
        (doc_id, duplicate_index)
        for doc_id in (500, None)
        for duplicate_index in range(REPEATS)
    )
    assert (
        count_rows(numbered_df.filter("repeat IS NOT NULL"), "doc_id", "repeat")
        == expected
    )


def test_preserves_all_rows_when_max_hot_rows_is_exceeded(docs):
    with patch("fleetgauge.llm.repeated_rows.MAX_HOT_ROWS", 1):
        numbered_df = profile_skew(docs).numbered(docs.select("doc_id", "text"))
    assert count_rows(numbered_df, "doc_id", "text") == Counter(ROWS)
    assert count_rows(numbered_df.filter("repeat IS NOT NULL"), "doc_id") == {
        (500,): REPEATS
    }


def test_distributes_hot_rows_across_chunks(docs):
    chunked_df, _ = assign_chunks(docs, SMALL_TASK_BYTES, "lang")
    assert count_rows(chunked_df, "doc_id", "text") == Counter(ROWS)
    assert max(count_rows(chunked_df, "chunk").values()) < REPEATS / 3


def test_packs_every_duplicate(docs):
    def count_tokens_per_id(**kwargs) -> Counter:
        return count_rows(
            pack_documents(docs, default_tokenizer_path(), 64, **kwargs)
            .groupBy("doc_id")
            .sum("length"),
            "*",
        )

    assert count_tokens_per_id(pool_bytes=30_000) == count_tokens_per_id()


def test_removes_same_substring_from_every_duplicate(docs):
    deduplicated_df = remove_duplicate_substrings(docs, 6, chunk_bytes=SMALL_TASK_BYTES)
    assert_same_rows(
        collect_dicts(deduplicated_df.drop("removed")), brute_force(ROWS, 6)
    )


def test_duplicates_have_same_perplexity(docs):
    model = kneser_ney.train(docs, order=2)
    columns = ("doc_id", "lang", F.round("perplexity", 6))
    assert count_rows(
        compute_perplexities(docs, model, SMALL_TASK_BYTES), *columns
    ) == count_rows(compute_perplexities(docs, model), *columns)


def test_content_sort_distributes_hot_rows_across_range_partitions(docs):
    with patch.object(
        exact_dedup, "_join_cut_runs", wraps=exact_dedup._join_cut_runs
    ) as join_spy:
        groups_df = exact_dedup.find_exact_duplicates(docs, ranges=12).filter(
            "doc_id = 500"
        )
    assert count_rows(groups_df, "keep_id", "group_size") == {(500, REPEATS): REPEATS}
    assert groups_df.filter("kept").count() == 1
    assert max(count_rows(join_spy.call_args.args[0], "range").values()) < REPEATS / 2


def test_exact_dedup_keeps_one_copy_when_keys_cannot_be_broadcast(docs, as_if_large):
    assert count_rows(
        exact_dedup.drop_exact_duplicates(docs), "doc_id", "text"
    ) == Counter(set(ROWS))


def test_link_count_includes_every_duplicate(docs):
    groups_df = find_near_duplicate_groups(docs, count_links=True).filter(
        "component_id = 500"
    )
    assert count_rows(groups_df, "doc_id", "n_links") == {
        (500, REPEATS): REPEATS,
        (600, REPEATS): 1,
    }
