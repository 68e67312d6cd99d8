import math
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.ordering import (
    with_global_row_number,
    aggregate_with_percentiles,
    with_rolling_aggregates,
)
from fleetgauge.operators.skew import fan_out_join, salted_join, semi_join_and_transform
from tests.builders import make_df
from tests.comparison import collect_sorted_tuples
from tests.conditions import PRODUCTION_CONF, session_settings

NO_COALESCE_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, facts, how):
    dimension_df = spark.range(500).selectExpr("id AS key", "id * 2 AS detail")
    salted_df = salted_join(facts, dimension_df, ["key"], how, spread_by=["id"])
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        facts.join(dimension_df, "key", how)
    )


def test_salted_join_distributes_hot_keys_across_partitions(spark, as_if_large, facts):
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = salted_join(
            facts, spark.range(500).toDF("key"), ["key"], "left", spread_by=["id"]
        )
        partition_sizes = [
            row_count
            for _, row_count in joined_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_fan_out_join_distributes_large_rows_by_output_bytes(spark, facts, monkeypatch):
    monkeypatch.setattr("fleetgauge.operators.skew.FAN_OUT_BYTES", 10_000)
    dimension_df = spark.range(500).selectExpr(
        "id AS key", "repeat('x', CASE id WHEN 7 THEN 100 WHEN 8 THEN 0 END) text"
    )
    with session_settings(spark, PRODUCTION_CONF):
        joined_df = fan_out_join(
            facts, dimension_df, ["key"], spread_by=["id"], size=F.octet_length("text")
        )
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            facts.join(dimension_df, "key")
        )
        hot_key_counts = [
            row_count
            for _, row_count in joined_df.groupBy(F.spark_partition_id())
            .agg(F.expr("count_if(key = 7)"))
            .collect()
        ]
    assert max(hot_key_counts) < sum(hot_key_counts) / 2


@pytest.mark.parametrize(
    "first_key", [0, 8], ids=["hot key wanted", "hot key unwanted"]
)
def test_semi_join_with_hot_key_isolation_matches_plain_join(
    spark, as_if_large, facts, first_key
):
    keys_df = spark.range(first_key, 500).toDF("key")
    counts_df = semi_join_and_transform(
        facts, keys_df, ["key"], then=lambda df: df.groupBy("key").count()
    )
    assert collect_sorted_tuples(counts_df) == collect_sorted_tuples(
        facts.join(keys_df, "key").groupBy("key").count()
    )


@pytest.mark.parametrize("count", [0, 1, 5_000])
def test_global_row_number_is_consecutive_across_partitions(spark, count):
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = with_global_row_number(
            spark.range(count), [F.col("id") % 3 > 0, F.desc("id")], "place"
        )
        expected_order = sorted(range(count), key=lambda value: (value % 3 > 0, -value))
        assert collect_sorted_tuples(numbered_df, "place", "id") == list(
            enumerate(expected_order, start=1)
        )


def test_percentiles_are_exact_beyond_sketch_accuracy(spark):
    rng = Random(3)
    groups = {
        "hot": [rng.lognormvariate(0, 3) for _ in range(150_001)],
        "ties": [float(rng.randrange(3)) for _ in range(60_000)],
        "single": [4.0, None],
        "empty": [None],
    }
    df = make_df(
        spark,
        "name string, value double",
        [(name, v) for name, values in groups.items() for v in values],
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    summary_df = aggregate_with_percentiles(
        df.repartition(8), ["name"], "value", percentiles, [], ["value"]
    )

    def nearest_rank(values, percentile):
        non_null_values = sorted(value for value in values if value is not None)
        return (
            non_null_values[math.ceil(percentile * len(non_null_values) / 100) - 1]
            if non_null_values
            else None
        )

    expected = [
        (name, *(nearest_rank(groups[name], p) for p in percentiles.values()))
        for name in sorted(groups)
    ]
    assert collect_sorted_tuples(summary_df) == expected


def test_rolling_aggregates_match_brute_force(spark):
    rng = Random(5)
    points = [
        (key, clock, rng.randrange(9))
        for key in "ab"
        for clock in rng.sample(range(-60, 60), 70)
    ]
    aggregates = {"total": (F.sum, "amount"), "peak": (F.max, "amount")}
    result_df = with_rolling_aggregates(
        make_df(spark, "key string, clock bigint, amount bigint", points),
        ["key"],
        10,
        aggregates,
    )

    def get_window_amounts(key, window_end):
        return [
            amount
            for point_key, clock, amount in points
            if point_key == key and window_end - 10 < clock <= window_end
        ]

    assert collect_sorted_tuples(result_df) == sorted(
        (
            *point,
            sum(get_window_amounts(*point[:2])),
            max(get_window_amounts(*point[:2])),
        )
        for point in points
    )
