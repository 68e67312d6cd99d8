"""Ingest item metadata and hourly rollups from the monitoring server into the bronze tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, floor_to, utc_timestamp
from fleetgauge.operators.inventory import build_item_snapshot
from fleetgauge.operators.rollups import ROLLUP_KEY, MEASURE_COLUMNS, validate_rollups
from fleetgauge.sources.responses import (
    parse_responses,
    require_success,
    explode_results,
)
from fleetgauge.sources.server import MonitoringServer, TimeWindows, plan_requests
from fleetgauge.storage import Store, materialize

log = logging.getLogger(__name__)

ITEMS_TABLE = "bronze_items"
TRENDS_TABLE = "bronze_trends"
REJECTED_TRENDS_TABLE = "rejected_trends"
FAILED_CALLS_TABLE = "failed_calls"
RECORDED_TRENDS_TABLE = "recorded_trends"
LANDED_TRENDS_TABLE = "landed_trends"
TRENDS_CURSOR = "trends_cursor"

# Lookback used when no cursor is stored; loading older data requires an explicit backfill.
INITIAL_LOOKBACK_DAYS = 1


class MalformedRollupsError(ValueError):
    """Raised when a strict load encounters non-numeric rollups."""


@dataclass(frozen=True)
class LoadResult:
    """Rows and counts added by a load. For a dry run, ``rows`` is the size estimate per window and ``rejected`` is 0."""

    rows: DataFrame
    accepted: int
    rejected: int
    newest_clock: int | None


def extract_trends(
    server: MonitoringServer,
    store: Store | None,
    now: int,
    *,
    backfill_days: int | None = None,
    dry_run: bool = False,
    strict: bool = False,
) -> LoadResult:
    """Overwrite the item snapshot and append the rollups up to ``now``.

    An incremental run resumes from the stored cursor. A backfill ignores the cursor and reloads ``backfill_days``,
    which is the only way to pick up late-arriving rows older than the cursor. A dry run only estimates the load size
    and needs no store. With ``strict``, a malformed rollup fails the run instead of being quarantined.

    The cursor is set after the rows are written and committed atomically with them, so a failed run changes nothing.
    """
    lookback_start = now - (backfill_days or INITIAL_LOOKBACK_DAYS) * DAY
    if dry_run:
        size_estimate = estimate_load_size(server, lookback_start, now)
        row_count, newest_clock = size_estimate.agg(
            F.sum("trend_rows"), F.max("newest_clock")
        ).first()
        return LoadResult(size_estimate, row_count, 0, newest_clock)

    since = (
        lookback_start
        if backfill_days
        else store.marks.get(TRENDS_CURSOR, lookback_start)
    )
    with store.transaction():
        items = replace_items(server, store, now)
        raw_rollups = server.trends(items, since, now).withColumn(
            "_loaded_at", utc_timestamp(now)
        )
        load_result = land_rollups(
            raw_rollups, store, TRENDS_TABLE, provenance=["_loaded_at"]
        )
        if strict and load_result.rejected:
            raise MalformedRollupsError(
                f"{load_result.rejected} rollups from {since} through {now} are malformed"
            )
        if load_result.accepted:
            store.marks[TRENDS_CURSOR] = load_result.newest_clock
    log.info(
        "loaded %d rollups from %d through %d, rejected %d",
        load_result.accepted,
        since,
        now,
        load_result.rejected,
    )
    return load_result


def replace_items(server: MonitoringServer, store: Store, now: int) -> DataFrame:
    """Overwrite the item snapshot. Items represent current state, so no history is kept."""
    return store.replace(ITEMS_TABLE, build_item_snapshot(server.enabled_items(), now))


def bootstrap_trends(store: Store, path: str, trends: DataFrame) -> None:
    """Register the existing bronze rollups at ``path`` and set the cursor to their latest hour.

    The files are neither copied nor modified; later loads are appended in the store.
    """
    with store.transaction():
        store.link(TRENDS_TABLE, [path], trends.schema)
        (newest_clock,) = trends.agg(F.max("clock")).first()
        if newest_clock is not None:
            store.marks[TRENDS_CURSOR] = newest_clock


def land_rollups(
    raw_rollups: DataFrame, store: Store, table: str, provenance: Sequence[str] = ()
) -> LoadResult:
    """Validate rollups and, in one pass, append the valid rows to ``table`` and quarantine the invalid ones.

    Both tables are partitioned by day. ``provenance`` lists additional columns to include in the quarantine table.
    """
    is_valid = F.isnull("reason")
    observation = Observation()
    validated = validate_rollups(raw_rollups).observe(
        observation,
        F.count_if(is_valid).alias("accepted"),
        F.count("reason").alias("rejected"),
        F.max(F.when(is_valid, F.col("clock"))).alias("newest_clock"),
    )
    appended_by_table = store.route(
        validated,
        F.when(is_valid, table).otherwise(REJECTED_TRENDS_TABLE),
        {
            table: raw_rollups.columns,
            REJECTED_TRENDS_TABLE: [*provenance, *ROLLUP_KEY, "reason", "record"],
        },
        partition=floor_to(F.coalesce("clock", F.lit(0)), DAY),
    )
    return LoadResult(appended_by_table[table], **observation.get)


def estimate_load_size(server: MonitoringServer, since: int, until: int) -> DataFrame:
    """Count the rollups a load would fetch in each request window, including empty windows."""
    windows = TimeWindows(since, until)
    items = server.enabled_items().select("itemid")
    window_counts = (
        server.trends(items, since, until)
        .groupBy(windows.start_of(F.col("clock")).alias("start"))
        .agg(F.count("*").alias("trend_rows"), F.max("clock").alias("newest_clock"))
    )
    # One entry per window, so the collected list is bounded by the number of days, regardless of fleet size.
    summary = window_counts.agg(
        F.map_from_entries(
            F.collect_list(F.struct("start", F.struct("trend_rows", "newest_clock")))
        ).alias("found"),
        F.coalesce(F.sum("trend_rows"), F.lit(0)).alias("total_rows"),
    )
    window_stats = F.try_element_at("found", F.col("start"))
    return summary.withColumn("start", F.explode(windows.starts())).select(
        utc_timestamp(F.col("start")).alias("window_start"),
        F.coalesce(window_stats["trend_rows"], F.lit(0)).alias("trend_rows"),
        window_stats["newest_clock"].alias("newest_clock"),
        items.agg(F.count("*")).scalar().alias("item_count"),
        "total_rows",
    )


def land_in_chunks(
    server: MonitoringServer, store: Store, since: int, until: int
) -> DataFrame:
    """Land unparsed rollups for a long time range in chunked requests, and return statistics for each request."""
    requests = plan_requests(server.enabled_items(), TimeWindows(since, until))
    with store.transaction():
        landed = store.append(
            LANDED_TRENDS_TABLE, server.answer_trend_requests(requests, until)
        )
    request_key = ["window_start", "chunk_no"]
    response_stats = landed.groupBy(*request_key).agg(
        F.count("*").alias("rows"), F.max("clock").alias("newest_clock")
    )
    return requests.join(response_stats, request_key, "left").select(
        *request_key,
        "window_end",
        F.size("ids").alias("item_count"),
        F.array_min("ids").alias("first_itemid"),
        F.array_max("ids").alias("last_itemid"),
        F.coalesce("rows", F.lit(0)).alias("trend_rows"),
        "newest_clock",
    )


def ingest_responses(
    responses: DataFrame, store: Store, *, strict: bool = False
) -> LoadResult:
    """Load the rollups from recorded ``trend.get`` responses.

    Failed calls are stored with their failure reason. With ``strict``, they raise ``ApiError`` before any write.
    """
    trend_calls = parse_responses(responses.filter("api_method = 'trend.get'"))
    parsed_responses = materialize(
        trend_calls.withColumn("body", F.when(F.isnotnull("failure"), F.col("body")))
    )
    if strict:
        require_success(parsed_responses)
    with store.transaction():
        store.append(
            FAILED_CALLS_TABLE,
            parsed_responses.filter("failure IS NOT NULL").drop("result"),
        )
        records = explode_results(
            parsed_responses, ["call_id"], [*ROLLUP_KEY, *MEASURE_COLUMNS]
        )
        return land_rollups(
            records, store, RECORDED_TRENDS_TABLE, provenance=["call_id", "element_no"]
        )
