from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetgauge.functions.times import DAY, HOUR, utc_date
from fleetgauge.plans.compaction import ARCHIVE_TABLE, compact_trends
from fleetgauge.plans.extract import (
    TRENDS_CURSOR,
    ITEMS_TABLE,
    TRENDS_TABLE,
    extract_trends,
)
from fleetgauge.plans.marts import MODELS, KeyFamilies, build_models, run_data_tests
from fleetgauge.plans.publish import publish_marts
from fleetgauge.plans.refresh import TEST_RESULTS_TABLE, refresh_warehouse
from fleetgauge.sources.schemas import BRONZE_TRENDS
from fleetgauge.storage import Store
from tests.builders import NOW, make_df, make_api_trend, make_bronze_trend, volume
from tests.comparison import collect_sorted_tuples
from tests.conditions import stopped_at_commit


@pytest.fixture
def server(export_of):
    """Serve one volume with 50% usage today and an out-of-range 101% tomorrow."""
    api_trends = [
        make_api_trend(1, NOW - HOUR),
        make_api_trend(1, NOW + DAY - HOUR, "101"),
    ]
    return export_of(api_items=[volume(1)], api_trends=api_trends)


def level(store) -> float:
    return store.reopen().read("gold_host_headroom").first().pct_used_current


def test_marts_are_published_only_when_all_data_tests_pass(server, store):
    assert refresh_warehouse(server, store, NOW).published
    assert store.reopen().read(TEST_RESULTS_TABLE).filter("passed").count() == 30

    result = refresh_warehouse(server, store, NOW + DAY)
    assert not result.published
    assert [failure.split(":")[0] for failure in result.failures] == [
        "gold_filesystem_daily",
        "gold_host_headroom",
    ]
    assert (level(store), level(result.candidate)) == (50, 101)
    assert store.reopen().read(TRENDS_TABLE).filter("value_avg = 101").count() == 1


@pytest.mark.parametrize("commit", [1, 2, 3], ids=["load", "build", "publish"])
def test_interrupted_refresh_publishes_nothing_and_can_be_retried(
    server, store, commit
):
    with stopped_at_commit(commit):
        refresh_warehouse(server, store, NOW)
    assert not set(MODELS) & set(store.reopen().tables())
    assert refresh_warehouse(server, store.reopen(), NOW).published
    assert (level(store), store.reopen().read("silver_metric_hours").count()) == (50, 1)


def test_selector_rebuilds_only_selected_models(server, store):
    def rebuild_and_list_changed(selector: str) -> list[str]:
        folders_before = {name: store.folders(name) for name in MODELS}
        build_models(store, utc_date(NOW), selector)
        return [name for name in MODELS if store.folders(name) != folders_before[name]]

    extract_trends(server, store, NOW)
    assert rebuild_and_list_changed("all") == list(MODELS)
    assert rebuild_and_list_changed("silver") == ["silver_items", "silver_metric_hours"]
    assert rebuild_and_list_changed("gold_fleet_daily") == ["gold_fleet_daily"]
    assert [
        run_data_tests(store, layer).count() for layer in ("bronze", "silver", "gold")
    ] == [6, 10, 14]
    with pytest.raises(ValueError, match="platinum"):
        build_models(store, utc_date(NOW), "platinum")


def test_incremental_refresh_rewrites_only_affected_partitions_and_matches_full_rebuild(
    spark, export_of, store
):
    def refresh_and_list_changed_days(server, now, **options) -> list[int]:
        fingerprints_before = store.fingerprints(
            "silver_metric_hours"
        ), store.fingerprints("gold_filesystem_daily")
        assert refresh_warehouse(server, store, now, **options).published
        rebuilt_store = Store.scratch(spark, "rebuilt")
        rebuilt_store.share(store, [ITEMS_TABLE, TRENDS_TABLE])
        build_models(rebuilt_store, utc_date(now))
        assert [collect_sorted_tuples(store.read(name)) for name in MODELS] == [
            collect_sorted_tuples(rebuilt_store.read(name)) for name in MODELS
        ]
        changed_days = store.changed_partitions(
            "silver_metric_hours", fingerprints_before[0]
        )
        assert changed_days == store.changed_partitions(
            "gold_filesystem_daily", fingerprints_before[1]
        )
        return [day // DAY - NOW // DAY for day in changed_days]

    api_trends = [
        make_api_trend(1, NOW + day * DAY - HOUR, str(50 + day)) for day in range(-3, 2)
    ]
    api_trends.append(make_api_trend(1, NOW - DAY, "70", visible_at=NOW + DAY))
    server = export_of(api_items=[volume(1)], api_trends=api_trends)
    assert refresh_and_list_changed_days(server, NOW, backfill_days=4) == [
        -3,
        -2,
        -1,
        0,
    ]
    assert refresh_and_list_changed_days(server, NOW + DAY, backfill_days=2) == [
        -1,
        0,
        1,
    ]
    assert refresh_and_list_changed_days(
        export_of(api_items=[volume(1, "/new")]), NOW + DAY
    ) == [-3, -2, -1, 0, 1]


def test_published_marts_are_queryable_via_catalog_and_survive_failed_publish(
    spark, server, store
):
    def query_host_overview() -> list[tuple]:
        return collect_sorted_tuples(
            spark.newSession().sql(
                "SELECT volumes, worst_status FROM marts.gold_host_overview"
            )
        )

    refresh_warehouse(server, store, NOW)
    ddl_script = Path(
        publish_marts(store, utc_date(NOW), "marts").removeprefix("file:")
    ).read_text()
    assert [collect_sorted_tuples(spark.table(f"marts.{name}")) for name in MODELS] == [
        collect_sorted_tuples(store.read(name)) for name in MODELS
    ]

    build_models(store, utc_date(NOW), families=KeyFamilies(volume="another.family"))
    with stopped_at_commit():
        publish_marts(store, utc_date(NOW), "marts")
    assert query_host_overview() == [(1, "ok")]
    publish_marts(store, utc_date(NOW), "marts")
    assert query_host_overview() == [(0, None)]

    for statement in ddl_script.splitlines():
        spark.sql(statement)
    assert query_host_overview() == [(1, "ok")]


def test_compaction_archives_each_superseded_row_once_and_keeps_cursor(server, store):
    def count_rows() -> tuple[int, int]:
        return (
            store.read(TRENDS_TABLE).count(),
            store.read(ARCHIVE_TABLE, BRONZE_TRENDS).count(),
        )

    for _ in range(3):
        extract_trends(server, store, NOW)
    with stopped_at_commit():
        compact_trends(store)
    assert count_rows() == (3, 0)
    compact_trends(store)
    version = store.version
    compact_trends(store)
    assert (count_rows(), store.version, store.marks[TRENDS_CURSOR]) == (
        (1, 2),
        version,
        NOW - HOUR,
    )
    extract_trends(server, store, NOW + DAY)
    compact_trends(store)
    assert count_rows() == (2, 3)


def test_large_partition_is_compacted_in_tasks_of_bounded_size(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetgauge.plans.compaction.ROWS_PER_TASK", 50)
    retained_rows = [make_bronze_trend(n, NOW, 1.0) for n in range(200)]
    superseded_rows = [
        *retained_rows,
        *(make_bronze_trend(n, NOW, None) for n in range(200)),
        *(make_bronze_trend(n, NOW, 9.0, loaded_at=NOW - DAY) for n in range(200)),
    ]
    store.append(
        TRENDS_TABLE, make_df(spark, BRONZE_TRENDS, superseded_rows + retained_rows)
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    compact_trends(store)
    assert collect_sorted_tuples(store.read(TRENDS_TABLE)) == collect_sorted_tuples(
        make_df(spark, BRONZE_TRENDS, retained_rows)
    )
    assert collect_sorted_tuples(store.read(ARCHIVE_TABLE)) == collect_sorted_tuples(
        make_df(spark, BRONZE_TRENDS, superseded_rows)
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - files_before
        )
        <= 50
    )
