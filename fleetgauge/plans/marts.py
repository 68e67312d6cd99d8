"""Build logic and data quality tests for the silver and gold tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, day_start, epoch_seconds, floor_to
from fleetgauge.operators import capacity
from fleetgauge.operators.inventory import (
    INTERNAL_FAMILY,
    VOLUME_FAMILY,
    parse_item_keys,
)
from fleetgauge.operators.quality import (
    accepted_range,
    accepted_values,
    not_null,
    run_tests,
    unique,
)
from fleetgauge.operators.rollups import build_metric_hours
from fleetgauge.sources.schemas import BRONZE_TRENDS
from fleetgauge.storage import Store

# In dependency order. Each model reads from stored tables, so it can be rebuilt independently.
MODELS = (
    "silver_items",
    "silver_metric_hours",
    "gold_filesystem_daily",
    "gold_host_headroom",
    "gold_fleet_daily",
)

_ITEMS_DIGEST = "silver_items_digest"

DATA_TESTS = (
    *not_null("bronze_trends", "itemid", "clock"),
    *not_null("bronze_items", "itemid", "host", "key_"),
    unique("bronze_items", "itemid"),
    *not_null("silver_items", "itemid", "host", "metric_family", "is_internal"),
    unique("silver_items", "itemid"),
    *not_null("silver_metric_hours", "itemid", "hour_ts", "host", "value_avg"),
    unique("silver_metric_hours", "itemid", "clock_epoch"),
    *not_null("gold_filesystem_daily", "host", "filesystem", "pct_used_last"),
    unique("gold_filesystem_daily", "host", "filesystem", "day"),
    accepted_range("gold_filesystem_daily", "pct_used_last", 0, 100),
    *not_null(
        "gold_host_headroom", "pct_used_current", "days_since_last_report", "status"
    ),
    unique("gold_host_headroom", "host", "filesystem"),
    accepted_range("gold_host_headroom", "pct_used_current", 0, 100),
    accepted_values("gold_host_headroom", "status", capacity.STATUSES),
    *not_null("gold_fleet_daily", "day", "hosts_reporting"),
    unique("gold_fleet_daily", "day"),
)


@dataclass(frozen=True)
class KeyFamilies:
    """Item key families that identify volume metrics and the monitoring server's internal metrics."""

    volume: str = VOLUME_FAMILY
    internal: str = INTERNAL_FAMILY


def get_layer(table: str) -> str:
    return table.partition("_")[0]


def build_models(
    store: Store,
    as_of: date,
    select: str = "all",
    families: KeyFamilies = KeyFamilies(),
    *,
    incremental: bool = False,
) -> list[str]:
    """Rebuild ``all`` models, one layer or one model, leaving the others unchanged.

    The two tables that grow with history are partitioned by day. An ``incremental`` build recomputes only the days
    whose input changed, or every day if the items changed, and produces the same rows as a full rebuild.
    """
    builder = _ModelBuilder(store, as_of, families, incremental)
    selected_models = _select_tables(MODELS, select)
    with store.transaction():
        for model in selected_models:
            getattr(builder, model)()
    return selected_models


def run_data_tests(store: Store, select: str = "all") -> DataFrame:
    """Run ``all`` data tests, or those for one layer or table, and return the results."""
    tables = _select_tables({test.table for test in DATA_TESTS}, select)
    return run_tests([test for test in DATA_TESTS if test.table in tables], store.read)


def format_test_failures(results: DataFrame) -> list[str]:
    """Return one message per failed test in the output of ``run_data_tests``."""
    return [
        f"{test.table_name}: {test.test_name}({test.column_names}) has {test.failures} failures"
        for test in sorted(results.filter("NOT passed").collect())
    ]


def describe_models(store: Store) -> DataFrame:
    """Return the row count, host count and date range of each stored model."""

    def describe_model(model: str) -> DataFrame:
        df = store.read(model)
        day_col = next(
            (F.col(c) for c in ("day", "last_day") if c in df.columns),
            F.lit(None).cast("timestamp_ntz"),
        )
        host_count = (
            F.count_distinct("host")
            if "host" in df.columns
            else F.lit(None).cast("bigint")
        )
        return df.agg(
            F.lit(model).alias("model"),
            F.lit(get_layer(model)).alias("layer"),
            F.count("*").alias("row_count"),
            host_count.alias("host_count"),
            F.min(day_col).alias("first_day"),
            F.max(day_col).alias("last_day"),
        )

    return reduce(DataFrame.union, map(describe_model, MODELS))


@dataclass(frozen=True)
class _ModelBuilder:
    """Builds each model in ``MODELS`` through the method of the same name."""

    store: Store
    as_of: date
    families: KeyFamilies
    incremental: bool

    def silver_items(self) -> None:
        items = parse_item_keys(
            self.store.read("bronze_items"),
            self.families.volume,
            self.families.internal,
        )
        observation = Observation()
        digest = F.bit_xor(F.xxhash64(F.to_json(F.struct(*items.columns)))).alias(
            "digest"
        )
        self.store.replace("silver_items", items.observe(observation, digest))
        if observation.get["digest"] != self.store.marks.get(_ITEMS_DIGEST):
            # Item metadata is denormalised into every hourly row, so a change forces a full rebuild.
            self.store.marks.pop(_input_mark_name("silver_metric_hours"), None)
        self.store.marks[_ITEMS_DIGEST] = observation.get["digest"]

    def silver_metric_hours(self) -> None:
        def build_partitions(days: list[int] | None) -> DataFrame:
            trends = self.store.read(
                "bronze_trends", BRONZE_TRENDS, days and [None, *days]
            )
            if days:
                # Bootstrapped external rollups are unpartitioned, so they need a row-level filter.
                clock = F.col("clock")
                trends = trends.filter(
                    clock.between(days[0], days[-1] + DAY - 1)
                    & floor_to(clock, DAY).isin(days)
                )
            return build_metric_hours(trends, self.store.read("silver_items"))

        self._by_day("silver_metric_hours", "bronze_trends", build_partitions)

    def gold_filesystem_daily(self) -> None:
        def build_partitions(days: list[int] | None) -> DataFrame:
            return capacity.filesystem_daily(
                self.store.read("silver_metric_hours", partitions=days)
            )

        self._by_day("gold_filesystem_daily", "silver_metric_hours", build_partitions)

    def gold_host_headroom(self) -> None:
        first_day, last_day = map(
            day_start, capacity.DEFAULT_RULES.trend_window(self.as_of)
        )
        recent_usage = self.store.read(
            "gold_filesystem_daily", partitions=range(first_day, last_day + DAY, DAY)
        )
        self.store.replace(
            "gold_host_headroom", capacity.host_headroom(recent_usage, self.as_of)
        )

    def gold_fleet_daily(self) -> None:
        days = self._stale_days("gold_fleet_daily", "gold_filesystem_daily")
        fleet_daily = capacity.fleet_daily(
            self.store.read("gold_filesystem_daily", partitions=days)
        )
        if days is not None:
            fleet_daily = fleet_daily.union(
                self.store.read("gold_fleet_daily").filter(
                    ~epoch_seconds(F.col("day")).isin(days)
                )
            )
        self.store.replace("gold_fleet_daily", fleet_daily)

    def _by_day(
        self,
        model: str,
        source: str,
        build_partitions: Callable[[list[int] | None], DataFrame],
    ) -> None:
        if (days := self._stale_days(model, source)) != []:
            self.store.replace_partitions(
                model, build_partitions(days), epoch_seconds(F.col("day")), days
            )

    def _stale_days(self, model: str, source: str) -> list[int] | None:
        """Return the model's day partitions to rebuild, or ``None`` for all, and mark them as up to date."""
        previous_fingerprints = (
            self.store.marks.get(_input_mark_name(model)) if self.incremental else None
        )
        self.store.marks[_input_mark_name(model)] = self.store.fingerprints(source)
        return self.store.changed_partitions(source, previous_fingerprints)


def _input_mark_name(model: str) -> str:
    return f"{model}_input"


def _select_tables(tables: Iterable[str], select: str) -> list[str]:
    selected_tables = [
        table for table in tables if select in ("all", get_layer(table), table)
    ]
    if not selected_tables:
        raise ValueError(f"{select!r} is neither 'all', a layer nor a table")
    return selected_tables
