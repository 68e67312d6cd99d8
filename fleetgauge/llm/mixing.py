"""Mixing sources to target weights, in built-in functions only.

Each source's words are added up, and its target divided by that sum is its rate. A document is emitted
floor(rate) times, and once more if a hash of its id falls below the rate's fraction. No document depends on another,
so a source is never gathered, sorted or shuffled as a whole, and every rerun gives the same mix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.steps import materialise, deterministic_uniform
from fleetgauge.llm.words import WORD_PATTERN
from fleetgauge.operators.ordering import with_global_row_number
from fleetgauge.operators.skew import salted_join


@dataclass(frozen=True)
class MixConfig:
    """The mix has ``share`` times the words of the corpus, and takes no document more than ``max_repeats`` times."""

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Rows of ``source`` and ``weight``: the sources, by code point and null last, take the ``cycle`` in turn."""
    numbered = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    turn = ((F.col("place") - 1) % len(cycle)).cast("int")
    return numbered.select("source", F.get(F.lit(list(cycle)), turn).alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, rules: MixConfig = MixConfig()
) -> DataFrame:
    """One row for each of ``docs``: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` has a ``source`` and a ``weight``. Sizes are in words. A source that cannot fill its share within
    ``max_repeats`` stops there, and the others share the excess by weight.

    A null source is a source like any other. One that has no positive weight or no words gets no copies. A null text
    has size 0. Repeated rows count each time; rows with the same id, null included, get the same draw. An empty
    table gives an empty plan.
    """
    sizes = materialise(docs.select("doc_id", _source_join_key(), _word_count()))
    planned = _with_copy_counts(
        sizes, _compute_sampling_rates(sizes, weights, rules), rules
    )
    return planned.select(
        "doc_id", "source_key.source", "size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame, weights: DataFrame, rules: MixConfig = MixConfig()
) -> DataFrame:
    """Each row of ``docs``, with all its columns, as many times as ``plan_mix`` says."""
    rates = _compute_sampling_rates(
        docs.select(_source_join_key(), _word_count()), weights, rules
    )
    planned = _with_copy_counts(
        docs.select("doc_id", _source_join_key(), F.struct("*").alias("row")),
        rates,
        rules,
    )
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _source_join_key() -> Column:
    """Inside a struct, a null source is equal to itself in a join."""
    return F.struct("source").alias("source_key")


def _word_count() -> Column:
    return (
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )


def _compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, rules: MixConfig
) -> DataFrame:
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weighed = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialise(
        totals.join(weighed, "source_key", "left").fillna({"weight": 0.0})
    )
    limit = F.col("source_size") * float(rules.max_repeats)
    target = F.least(
        limit, F.col("weight") * _solve_words_per_weight(sources, limit, rules.share)
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source_key", "source_size", target.alias("target"), rate.alias("rate")
    )


def _solve_words_per_weight(sources: DataFrame, limit: Column, share: float) -> float:
    """The level at which the targets add up. Each pass shares out what the sources at their limit cannot take."""
    level = 0.0
    while True:
        full = limit <= F.col("weight") * level
        unplaced = F.sum("source_size") * share - F.sum(
            F.when(full, limit).otherwise(0)
        )
        words, weight = sources.agg(
            unplaced, F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not weight or words / weight <= level:
            return level
        level = words / weight


def _with_copy_counts(rows: DataFrame, rates: DataFrame, rules: MixConfig) -> DataFrame:
    whole = F.floor("rate")
    one_more = deterministic_uniform(rules.seed, "doc_id") < F.col("rate") - whole
    rated = salted_join(rows, rates, ["source_key"], spread_by=["doc_id"])
    return rated.withColumn("copies", whole.cast("int") + one_more.cast("int"))
