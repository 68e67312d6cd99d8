"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re

import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.times import parse_time
from fleetgauge.operators.rollups import build_metric_hours
from fleetgauge.operators.skew import fan_out_join
from fleetgauge.queries import capacity, incidents, marts, samples
from fleetgauge.queries.layers import load_parsed_items, load_filesystem_daily
from fleetgauge.sources.responses import parse_responses
from tests.builders import NOW


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the hash partitioning keys of each shuffle, in reverse execution order."""
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\),", plan)


def test_filters_are_pushed_down_and_nested_fields_are_pruned(
    spark, sample_export, plan_of
):
    plan = plan_of(incidents.active_problems(spark, sample_export.folder), "formatted")
    assert "EqualTo(r_clock,0), In(severity, [2,3,4,5])" in plan
    assert "items:array<struct<itemid:bigint>>" in plan


@pytest.mark.parametrize(
    ("query", "first_day"),
    [
        (marts.gold_host_headroom, "2025-03-17"),
        (capacity.robust_volume_growth, "2025-03-17"),
        (capacity.capacity_alert_coverage, "2025-03-17"),
        (capacity.headroom_history, "2025-02-15"),
    ],
)
def test_trend_window_filter_is_pushed_down(
    spark, sample_export, plan_of, monkeypatch, query, first_day
):
    # The patch target must match the name under which the query module imports stored_as.
    monkeypatch.setattr(f"{query.__module__}.stored_as", lambda name, df: df)
    start_clock = parse_time(first_day)
    end_clock = parse_time("2025-03-31 23:59:59")
    pushed_filters = (
        f"GreaterThanOrEqual(clock,{start_clock}), LessThanOrEqual(clock,{end_clock})"
    )
    assert pushed_filters in plan_of(query(spark, sample_export.folder), "formatted")


def test_unrelated_items_are_filtered_before_rollup_shuffle(sample_export, plan_of):
    plan = plan_of(load_filesystem_daily(sample_export))
    assert get_shuffle_keys(plan) == ["host, hostid, filesystem, day", "itemid, clock"]
    assert plan.index("partial_max(struct(_loaded_at") < plan.index("LeftSemi")


def test_join_and_deduplication_share_one_shuffle_without_broadcast(
    sample_export, as_if_large, plan_of
):
    plan = plan_of(
        build_metric_hours(
            sample_export.table("bronze_trends"), load_parsed_items(sample_export)
        )
    )
    rollup_keys, item_id_keys, item_metadata_keys = get_shuffle_keys(plan)
    assert rollup_keys == item_id_keys == item_metadata_keys == "itemid"


def test_only_latest_samples_per_item_are_shuffled(spark, sample_export, plan_of):
    trends_df = samples.item_recent_trend(spark, sample_export.folder)
    assert re.search(r"WindowGroupLimit .* 200, Partial", plan_of(trends_df))
    assert f"GreaterThanOrEqual(clock,{NOW - 21_600})" in plan_of(
        trends_df, "formatted"
    )


def test_fan_out_join_keeps_large_rows_off_streamed_side(spark, plan_of):
    facts_df = spark.range(10).selectExpr("id", "id % 2 AS key")
    dimension_df = spark.range(1_000).selectExpr("id AS key", "repeat('x', id) AS text")
    plan = plan_of(
        fan_out_join(
            facts_df,
            dimension_df,
            ["key"],
            spread_by=["id"],
            size=F.octet_length("text"),
        )
    )
    assert re.findall(r"^ *\+- (\w+Join)", plan, re.MULTILINE) == ["SortMergeJoin"] * 2
    assert re.search(r"^ *\+- Project .* AS text", plan, re.MULTILINE)


def test_json_parsing_uses_no_python_udfs(spark, sample_export, plan_of):
    responses_df = parse_responses(sample_export.table("api_responses"))
    for df in (responses_df, incidents.triage_results(spark, sample_export.folder)):
        assert not re.search("Python|Arrow|Pandas", plan_of(df))
