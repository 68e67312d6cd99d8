import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.kneser_ney import discounts, train
from fleetgauge.llm.perplexity import classify_quality, compute_perplexities
from tests.comparison import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

TRAINING_TEXTS = [
    generate_text(seed, 150, lang) for seed in range(6) for lang in ("en", "de")
]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of Chen and Goodman's modified Kneser-Ney recursion."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *discounts(
                    *(counts_of_counts[frequency] for frequency in (1, 2, 3, 4))
                ),
            )
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str) -> list[bytes]:
        padded = b"\xfe" * (self.order - 1) + text.encode() + b"\xff"
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram: bytes) -> float:
        lower_order_prob = self.probability(ngram[1:]) if ngram[1:] else 1 / 256
        next_byte_counts = self.after[ngram[:-1]]
        if not next_byte_counts:
            return lower_order_prob
        byte_discounts = {
            byte: self.discounts[len(ngram)][min(count, 3)]
            for byte, count in next_byte_counts.items()
        }
        return (
            next_byte_counts[ngram[-1]]
            - byte_discounts.get(ngram[-1], 0)
            + sum(byte_discounts.values()) * lower_order_prob
        ) / next_byte_counts.total()

    def perplexity(self, text: str) -> float:
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in self.grams(text))
            / len(self.grams(text))
        )


@pytest.fixture(scope="module")
def model(spark):
    return train(documents(spark, enumerate([*TRAINING_TEXTS, None, ""])), order=4)


def test_computes_discounts_from_counts_of_counts():
    assert discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts(100, 0, 20, 10) == discounts(100, 1, 50, 10) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize("order", [1, 5, 7])
def test_perplexities_match_reference_model(spark, order):
    texts = [
        TRAINING_TEXTS[0],
        generate_text(20, 80),
        generate_text(21, 80, "fr"),
        "x",
        "😀\x00\n",
    ]
    scored_df = compute_perplexities(
        documents(spark, enumerate(texts)),
        train(documents(spark, enumerate(TRAINING_TEXTS)), order),
        700,
    )
    expected = map(ReferenceKneserNeyModel(TRAINING_TEXTS, order).perplexity, texts)
    assert [
        value for _, value in collect_sorted_tuples(scored_df, "doc_id", "perplexity")
    ] == pytest.approx(list(expected), rel=1e-5)


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark, model):
    contexts = [
        int.from_bytes(b"\x01" + context) for context in (b"the", b"zth", b"###")
    ]
    ngrams_df = spark.createDataFrame(
        [(context << 8 | byte,) for context in contexts for byte in range(256)],
        "gram long",
    )
    totals_df = (
        model.log_probabilities(ngrams_df)
        .groupBy(F.shiftright("gram", 8))
        .agg(F.sum(F.exp("log_probability")))
    )
    assert [total for _, total in collect_sorted_tuples(totals_df)] == pytest.approx(
        [1, 1, 1]
    )


def test_computes_threshold_per_language(spark, model, as_if_large):
    # Documents 9 and 19 are deliberately corrupted. Under this model, all French text has higher perplexity than the corrupted English.
    rows = [(doc_id, generate_text(30 + doc_id, 100), "en") for doc_id in range(9)] + [
        (9, generate_text(1, 90) + " ### $$$" * 6, "en")
    ]
    rows += [
        (doc_id, generate_text(doc_id, 100, "fr"), "fr") for doc_id in range(10, 19)
    ] + [(19, "%%% &&& " * 50, "fr")]
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(
            classify_quality(documents(spark, rows), model, keep_percent=90)
        )
    }
    assert sorted(
        doc_id for doc_id, row in results_by_id.items() if not row["keep"]
    ) == [9, 19]
    assert results_by_id[0]["threshold"] == max(
        results_by_id[doc_id]["perplexity"] for doc_id in range(9)
    )
    assert results_by_id[9]["perplexity"] < results_by_id[10]["perplexity"]


def test_classifies_all_edge_case_rows(odd_docs, model):
    classified_df = classify_quality(odd_docs, model, keep_percent=100).selectExpr(
        "doc_id", "isnull(perplexity)", "keep"
    )
    assert Counter(collect_sorted_tuples(classified_df)) == Counter(
        (row[0], not row[1], bool(row[1])) for row in make_edge_case_rows()
    )


def test_handles_empty_input(spark, no_docs, model):
    assert classify_quality(no_docs, model).count() == 0
    untrained_scores_df = compute_perplexities(
        documents(spark, [(1, "anything")]), train(no_docs)
    )
    assert collect_sorted_tuples(untrained_scores_df, "perplexity") == [
        (pytest.approx(256),)
    ]
