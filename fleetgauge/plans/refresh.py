"""Daily write-audit-publish job: load, rebuild, test, and publish the marts only if every test passes."""

import logging
from dataclasses import dataclass

from fleetgauge.functions.times import utc_date
from fleetgauge.plans.extract import (
    ITEMS_TABLE,
    TRENDS_TABLE,
    LoadResult,
    extract_trends,
)
from fleetgauge.plans.marts import (
    MODELS,
    KeyFamilies,
    build_models,
    run_data_tests,
    format_test_failures,
)
from fleetgauge.sources.server import MonitoringServer
from fleetgauge.storage import Store

log = logging.getLogger(__name__)

TEST_RESULTS_TABLE = "test_results"


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh. ``candidate`` is the staging store with the rebuilt models and test results, published or not."""

    load: LoadResult
    candidate: Store
    failures: list[str]

    @property
    def published(self) -> bool:
        return not self.failures


def refresh_warehouse(
    server: MonitoringServer,
    warehouse: Store,
    now: int,
    *,
    backfill_days: int | None = None,
    families: KeyFamilies = KeyFamilies(),
    full_rebuild: bool = False,
) -> RefreshResult:
    """Refresh the warehouse up to ``now``, rebuilding only the changed days unless ``full_rebuild`` is set.

    The models are built and tested in a staging store, so warehouse readers see the previous marts until
    all five are swapped in one commit. An exception in any step aborts the refresh; a rerun resumes from
    the stored cursor.
    """
    load_result = extract_trends(server, warehouse, now, backfill_days=backfill_days)

    staging_store = Store(warehouse.spark, f"{warehouse.root}/builds")
    with staging_store.transaction():
        staging_store.share(warehouse, [ITEMS_TABLE, TRENDS_TABLE])
        build_models(
            staging_store,
            utc_date(now),
            families=families,
            incremental=not full_rebuild,
        )
        failures = format_test_failures(
            staging_store.replace(TEST_RESULTS_TABLE, run_data_tests(staging_store))
        )

    if failures:
        log.warning("the marts were not published: %s", "; ".join(failures))
    else:
        with warehouse.transaction():
            warehouse.share(staging_store, [*MODELS, TEST_RESULTS_TABLE])
    return RefreshResult(load_result, staging_store, failures)
