from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.mixing import MixConfig, assign_round_robin_weights, mix, plan_mix
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import documents, make_edge_case_rows, split_words


def weights(spark, **weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight int"
    )


def make_source_documents(spark, **word_counts):
    return documents(
        spark,
        [
            (doc_id, "w " * size, "en", source)
            for doc_id, (source, size) in enumerate(word_counts.items())
        ],
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(1, "w", "en", source) for source in (None, "😀", "～", "a", "Z", "", "a")],
    )
    expected = {"": 1, "Z": 2, "a": 3, "～": 1, "😀": 2, None: 3}
    assert (
        dict(collect_sorted_tuples(assign_round_robin_weights(docs, (1, 2, 3))))
        == expected
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # Targets start at 250 each. Capping a and d raises the others to 485, so b only exceeds its cap in the second pass.
    plan_df = plan_mix(
        make_source_documents(spark, a=10, b=100, c=890, d=0),
        weights(spark, a=1, b=1, c=1, d=1),
    )
    assert dict(collect_sorted_tuples(plan_df, "source", "target")) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }
    assert collect_sorted_tuples(
        plan_df.filter("source != 'c'"), "source", "copies"
    ) == [("a", 3), ("b", 3), ("d", 0)]


def test_infeasible_mix_is_capped_at_max_repeats(spark):
    plan_df = plan_mix(
        make_source_documents(spark, a=10, unweighted=990),
        weights(spark, a=1),
        MixConfig(max_repeats=2),
    )
    assert collect_sorted_tuples(plan_df, "source", "target", "copies") == [
        ("a", 20, 2),
        ("unweighted", 0, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_copy_counts_round_sampling_rate_and_approximate_target_regardless_of_partitioning(
    spark,
):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "repeat('w ', 1 + id % 5) AS text", "string(id % 3) AS source"
    )
    plan_df = plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3)))
    totals_df = plan_df.groupBy("source").agg(
        F.expr("sum(size * copies) / max(target)"), F.min("copies"), F.max("copies")
    )
    approx_one = pytest.approx(1, abs=0.06)
    assert collect_sorted_tuples(totals_df) == [
        ("0", approx_one, 0, 1),
        ("1", approx_one, 1, 1),
        ("2", approx_one, 1, 2),
    ]

    mixed_df = mix(docs.repartition(5), assign_round_robin_weights(docs, (1, 2, 3)))
    copy_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_tuples(mixed_df, "doc_id")
    )
    assert copy_counts == +Counter(
        dict(collect_sorted_tuples(plan_df, "doc_id", "copies"))
    )


def test_plans_all_edge_case_rows_and_preserves_columns(odd_docs):
    plan_df, mixed_df = (
        transform(odd_docs, assign_round_robin_weights(odd_docs, (1, 2, 3)))
        for transform in (plan_mix, mix)
    )
    assert Counter(collect_sorted_tuples(plan_df, "doc_id", "size")) == Counter(
        (row[0], len(split_words(row[1]))) for row in make_edge_case_rows()
    )
    assert (
        collect_sorted_tuples(
            plan_df.filter("source IS NULL"), "source_size", "target", "copies"
        )
        == [(1, 3, 3)] * 3
    )
    assert mixed_df.columns == odd_docs.columns
    assert mixed_df.count() == plan_df.agg(F.sum("copies")).first()[0]


def test_handles_empty_input(no_docs):
    assert [
        transform(no_docs, assign_round_robin_weights(no_docs, (1, 2))).count()
        for transform in (plan_mix, mix)
    ] == [0, 0]
