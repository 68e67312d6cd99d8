"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), stored and queried as DataFrames.

The model operates on UTF-8 bytes, so it needs no tokenizer and has no out-of-vocabulary words. Each n-gram is encoded
as a bigint: a sentinel 1 bit followed by its bytes. Dropping the last byte gives its context, and dropping the first
gives the lower-order n-gram that it is interpolated with. At most 256 n-grams share either, so none of the model's
joins has a hot key.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.steps import repartition_if_small, materialise
from fleetgauge.llm.words import concat_bytes, iter_text_slices

MAX_ORDER = 7

# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
# Discounts for counts of 1, 2 and 3+, used when there are too few rare n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    order: int
    counts: DataFrame  # gram, discounted: the count (continuation count for lower orders) minus the discount
    contexts: DataFrame  # context, total, backoff: the fraction of the total removed by discounting

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return the natural ``log_probability`` of the last byte of each distinct highest-order ``gram``."""
        orders = range(1, self.order + 1)
        suffixes = ngrams.select(
            F.explode(
                F.array(*(_ngram_suffix("gram", order) for order in orders))
            ).alias("gram")
        ).distinct()
        terms = materialise(
            suffixes.join(self.counts, "gram", "left")
            .withColumn("context", F.shiftright("gram", 8))
            .join(self.contexts, "context", "left")
            .selectExpr(
                "gram",
                "coalesce(discounted / total, 0) AS own",
                "coalesce(backoff, 1) AS backoff",
            )
        )
        probabilities = terms.filter(F.shiftright("gram", 8) == 1).selectExpr(
            "gram", "own + backoff / 256 AS probability"
        )
        for order in orders[1:]:
            order_terms = terms.filter(F.shiftright("gram", 8 * order) == 1).withColumn(
                "shorter", _ngram_suffix("gram", order - 1)
            )
            order_terms = order_terms.join(
                probabilities.toDF("shorter", "lower"), "shorter"
            )
            probabilities = order_terms.selectExpr(
                "gram", "own + backoff * lower AS probability"
            )
        return probabilities.select(
            "gram", F.log("probability").alias("log_probability")
        )


def train(reference_docs: DataFrame, order: int = 5) -> KneserNeyModel:
    """Train a model on every non-empty ``text`` in ``reference_docs``. With no such text, the model is uniform."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_ngrams(batch["text"], order).to_batches()

    partial_counts = repartition_if_small(reference_docs.select("text")).mapInArrow(
        count_partition_ngrams, "gram long, count long"
    )
    counts = materialise(
        partial_counts.groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("order", F.lit(order))
    )
    if order > 1:
        # Lower-order n-grams use continuation counts: the number of distinct bytes that precede them.
        suffixes = F.array(
            *(_ngram_suffix("gram", length) for length in range(1, order + 1))
        )
        suffixes_by_order = counts.select(
            suffixes.alias("endings"),
            F.explode(F.lit(list(range(1, order)))).alias("order"),
        )
        continuations = suffixes_by_order.selectExpr(
            "endings[order - 1] AS gram", "endings[order] AS longer", "order"
        ).distinct()
        counts = counts.unionByName(
            materialise(continuations.groupBy("gram", "order").count())
        )

    counts_of_counts = defaultdict(lambda: [0] * 4)
    for length, frequency, num_ngrams in (
        counts.filter("count <= 4")
        .groupBy("order", "count")
        .agg(F.count("*"))
        .collect()
    ):
        counts_of_counts[length][frequency - 1] = num_ngrams
    discount_table = F.lit(
        [list(discounts(*counts_of_counts[length])) for length in range(1, order + 1)]
    )
    counts = counts.withColumn(
        "discount",
        discount_table[F.col("order") - 1][F.least("count", F.lit(3)).cast("int") - 1],
    )
    contexts = counts.groupBy(F.shiftright("gram", 8).alias("context")).agg(
        F.sum("count").alias("total"),
        (F.sum("discount") / F.sum("count")).alias("backoff"),
    )
    return KneserNeyModel(
        order, counts.selectExpr("gram", "count - discount AS discounted"), contexts
    )


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams that occur 1 to 4 times."""
    if not math.prod((n1, n2, n3, n4)):
        return _FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    estimates = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def extract_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the encoded n-grams and the number of n-grams per text for each slice of ``texts``.

    One n-gram ends at each byte, and one at the end-of-text marker. A null or empty text has no n-grams.
    """
    for rows in iter_text_slices(texts):
        content = texts[rows].cast(pa.binary())
        padded = pc.binary_join_element_wise(_START * (order - 1), content, _END, b"")
        data, lengths = concat_bytes(
            pc.if_else(pc.equal(content, b""), None, padded).fill_null(b"")
        )
        # A strided view reads eight bytes at every offset, which extracts all n-grams without a loop.
        ngrams = (
            np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))
            >> 64 - 8 * order
            | 1 << 8 * order
        )
        within_text = np.ones(len(data), bool)
        within_text[np.cumsum(lengths)[lengths > 0, None] - np.arange(1, order)] = False
        yield ngrams[within_text].view(np.int64), np.maximum(lengths - order + 1, 0)


def count_ngrams(texts: pa.Array, order: int) -> pa.Table:
    """Count the n-grams in ``texts`` and return ``gram`` and ``count``, sorted by ``gram``."""
    partial_counts = [
        pc.value_counts(ngrams) for ngrams, _ in extract_ngrams(texts, order)
    ]
    grouped = pa.Table.from_struct_array(pa.chunked_array(partial_counts)).group_by(
        "values", use_threads=False
    )
    totals = grouped.aggregate([("counts", "sum")]).sort_by("values")
    return pa.table({"gram": totals["values"], "count": totals["counts_sum"]})


def _ngram_suffix(column_name: str, length: int) -> Column:
    """Return the encoded n-gram formed by the last ``length`` bytes."""
    sentinel_bit = 1 << 8 * length
    return F.col(column_name).bitwiseAND(sentinel_bit - 1).bitwiseOR(sentinel_bit)
