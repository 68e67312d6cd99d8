"""Test the predefined queries and the pipeline on the sample corpus with production settings."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from fleetgauge.llm import queries, queries_sql
from fleetgauge.llm.steps import materialise
from tests.comparison import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.conditions import PRODUCTION_CONF, session_settings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force as brute_force_components
from tests.llm.test_neighbours import compute_recall


@pytest.fixture
def folder(spark, sample_export):
    with session_settings(spark, PRODUCTION_CONF):
        yield sample_export.folder


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_DEDUP_SQL),
        (queries.repeated_passages, queries_sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["exact_copies", "repeated_passages"],
)
def test_results_match_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(folder) / "documents.parquet")).create_view(
            "documents"
        )
        assert_same_rows(
            collect_dicts(query(spark, folder)),
            connection.sql(sql).to_arrow_table().to_pylist(),
        )


def test_near_duplicate_clusters_match_brute_force(spark, folder):
    expected = brute_force_components(
        collect_sorted_tuples(
            queries.read_table(spark, folder, "documents"), "doc_id", "text"
        ),
        3,
        90,
    )
    assert (
        collect_sorted_tuples(
            queries.near_duplicate_clusters(spark, folder),
            "doc_id",
            "n_shingles",
            "component_id",
            "n_links",
        )
        == expected
    )


def test_nearest_vectors_meet_recall_target(spark, folder):
    vectors = [
        vector
        for _, vector in collect_sorted_tuples(
            queries.read_table(spark, folder, "embeddings"), "vec_id", "embedding"
        )
    ]
    assert (
        compute_recall(queries.nearest_vectors(spark, folder), np.array(vectors), 20)
        >= 0.9
    )


def test_predicts_language_of_held_out_documents(spark, folder):
    predictions_df = queries.document_languages(spark, folder).join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    rows = collect_dicts(predictions_df)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )


def test_perplexity_filter_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, folder
):
    classified_df = queries.perplexity_filter(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    keep_rates = dict(
        collect_sorted_tuples(
            classified_df.selectExpr("quality", "int(keep) AS keep")
            .groupBy("quality")
            .avg("keep")
        )
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.45


def test_secret_digests_cover_only_base_spans(spark, tmp_path):
    # The token is a dummy value, not a real credential.
    docs = documents(spark, [(1, 'token = "9f86d081884c7d659a2f"'), (2, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    base_spans = "assign:0:29,hex:9:29"
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert collect_sorted_tuples(queries.secret_ownership(spark, str(tmp_path))) == [
        (1, 1, 0, 1, digest(base_spans), f"{base_spans},live:9:29", 1, 0),
        (2, 0, 0, 0, digest(""), "", 0, 0),
    ]


def test_packed_segments_include_token_id_checksum(spark, tmp_path):
    documents(spark, [(1, "Hello world"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    checksums = [
        zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ([15496, 995, 0], [0])
    ]
    expected = [(1, 0, 3, checksums[0], 3, 0, 0), (2, 0, 1, checksums[1], 1, 0, 3)]
    assert (
        collect_sorted_tuples(queries.packed_sequences(spark, str(tmp_path)))
        == expected
    )


def test_source_mix_allocates_full_word_budget(spark, folder):
    rows = collect_dicts(queries.source_mix(spark, folder))
    total_words = sum(row["size"] for row in rows)
    assert sum(
        {row["source"]: row["target"] for row in rows}.values()
    ) == pytest.approx(total_words)
    assert sum(row["taken"] for row in rows) == pytest.approx(total_words, rel=0.05)


def test_pseudonymised_texts_contain_no_original_email_addresses(spark, folder):
    originals_df = queries.read_table(spark, folder, "documents").selectExpr(
        "doc_id", "text AS original"
    )
    joined_df = queries.pseudonymised_texts(spark, folder).join(originals_df, "doc_id")
    checks_df = joined_df.selectExpr(
        "text = original", "n_replaced = 0", "contains(text, 'example.com')"
    ).distinct()
    assert collect_sorted_tuples(checks_df) == [
        (False, False, False),
        (True, True, False),
    ]


def test_each_pipeline_stage_takes_effect(spark):
    clean_rows = [
        (i, generate_text(i, 120, lang), lang, f"source {i % 4}")
        for i, lang in enumerate(["en", "de", "fr"] * 20)
    ]
    dirty_rows = [
        (100, "12 34 56"),
        (101, f" {clean_rows[0][1]}", *clean_rows[0][2:]),
        (102, clean_rows[1][1] + " more", *clean_rows[1][2:]),
    ]
    docs = with_conflicting_columns(documents(spark, clean_rows + dirty_rows))
    ids_by_stage = [Counter(collect_sorted_tuples(docs, "doc_id"))]
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        input_columns = docs.columns
        docs = materialise(stage_fn(spark, docs, "unused"))
        assert docs.columns == input_columns
        ids_by_stage.append(Counter(collect_sorted_tuples(docs, "doc_id")))
    assert [
        list(before - after) for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ] == [[(100,)], [(0,)], [(102,)]]
    assert (
        set(ids_by_stage[4]) < set(ids_by_stage[3])
        and max(ids_by_stage[4].values()) == 2
    )
    assert (
        Counter(
            collect_sorted_tuples(
                corpus_pipeline.pack_sequences(spark, docs, "unused").filter(
                    "start = 0"
                ),
                "doc_id",
            )
        )
        == ids_by_stage[4]
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_runs_end_to_end_on_edge_case_and_empty_input(spark, tmp_path, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with session_settings(spark, PRODUCTION_CONF):
        packed_ids = {
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
            )
        }
    assert packed_ids.isdisjoint({901, 902, 903}) and (906 in packed_ids) == bool(rows)
