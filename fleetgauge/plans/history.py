"""Ingest raw samples for the few metrics that need finer granularity than hourly rollups."""

import logging
from collections.abc import Sequence

from pyspark.sql import Observation
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import parse_number
from fleetgauge.functions.times import DAY, HOUR, floor_to, utc_timestamp
from fleetgauge.sources.paging import MAX_ROWS_PER_RESPONSE, read_history
from fleetgauge.sources.server import MonitoringServer, TimeWindows, plan_requests
from fleetgauge.storage import Store, discarding_scratch

log = logging.getLogger(__name__)

HISTORY_TABLE = "bronze_history"
REJECTED_SAMPLES_TABLE = "rejected_samples"
HISTORY_CURSOR = "history_cursor"

# Six hours of per-minute samples for 250 items fit in one response.
_REQUEST_WINDOW_SECONDS = 6 * HOUR
_SAMPLE_KEY_SCHEMA = "itemid bigint, clock bigint, ns int"


def extract_history(
    server: MonitoringServer,
    store: Store,
    now: int,
    keys: Sequence[str],
    limit: int = MAX_ROWS_PER_RESPONSE,
) -> None:
    """Append samples up to ``now`` for the enabled numeric items whose key contains one of ``keys``.

    The first run looks back one day, and later runs resume from the latest stored second. Samples that are already
    stored or quarantined are skipped. The rows and the cursor are committed atomically.
    """
    since = store.marks.get(HISTORY_CURSOR, now - DAY)
    with discarding_scratch(store.spark), store.transaction():
        windows = TimeWindows(since, now, _REQUEST_WINDOW_SECONDS)
        requests = plan_requests(
            server.enabled_items(keys=keys), windows, apart_by=["value_type"]
        )
        samples = read_history(server, requests, limit).distinct()
        for table in (HISTORY_TABLE, REJECTED_SAMPLES_TABLE):
            existing_keys = store.read(
                table, _SAMPLE_KEY_SCHEMA, range(since - since % DAY, now + 1, DAY)
            )
            samples = samples.join(
                existing_keys.filter(F.col("clock") >= since),
                existing_keys.columns,
                "left_anti",
            )

        value, observation = F.col("value"), Observation()
        parsed = samples.withColumns(
            {
                "text": value,
                "value": parse_number(value),
                "_loaded_at": utc_timestamp(now),
            }
        )
        rejection_reason = F.when(F.isnull("text"), "missing value").when(
            value.isNull(), "malformed value"
        )
        newest_clock = F.max(F.when(value.isNotNull(), F.col("clock"))).alias(
            "newest_clock"
        )
        count_exprs = F.count("value").alias("accepted"), F.count("reason").alias(
            "rejected"
        )
        store.route(
            parsed.withColumn("reason", rejection_reason).observe(
                observation, newest_clock, *count_exprs
            ),
            F.when(value.isNotNull(), HISTORY_TABLE).otherwise(REJECTED_SAMPLES_TABLE),
            {
                HISTORY_TABLE: [*existing_keys.columns, "value", "_loaded_at"],
                REJECTED_SAMPLES_TABLE: [
                    *existing_keys.columns,
                    "text",
                    "reason",
                    "_loaded_at",
                ],
            },
            partition=floor_to(F.col("clock"), DAY),
        )
        store.marks[HISTORY_CURSOR] = observation.get["newest_clock"] or since
    log.info("loaded %(accepted)d samples, rejected %(rejected)d", observation.get)
