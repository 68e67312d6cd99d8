"""The monitoring server interface, and helpers that split large reads into bounded requests."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import integer_divide
from fleetgauge.functions.times import DAY, floor_to
from fleetgauge.operators.inventory import NUMERIC_TYPES
from fleetgauge.operators.ordering import with_global_row_number

# The server rejects or times out on larger requests.
ITEMS_PER_REQUEST = 250
SECONDS_PER_REQUEST = DAY


class MonitoringServer(Protocol):
    """A source of telemetry DataFrames with the schemas in ``fleetgauge.sources.schemas``.

    Time ranges are inclusive at both ends.
    """

    def hosts(self) -> DataFrame: ...

    def items(self, referenced_by: DataFrame | None = None) -> DataFrame:
        """Return all items, or at least those in the ``itemid`` column of ``referenced_by``."""

    def enabled_items(
        self, value_types: Sequence[int] = NUMERIC_TYPES, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return only the enabled items of ``value_types``. With ``keys``, the item key must contain one of them."""

    def triggers(self, referenced_by: DataFrame | None = None) -> DataFrame:
        """Return all triggers, or at least those in the ``objectid`` column of ``referenced_by``."""

    def open_problems(self) -> DataFrame:
        """Return unresolved problems of all severities."""

    def recent_history(
        self, items: DataFrame, lookback_seconds: int, samples: int
    ) -> DataFrame:
        """Return at least the latest ``samples`` distinct numeric samples per item, within ``lookback_seconds``
        before its ``as_of``. ``items`` must have the columns ``itemid``, ``value_type`` and ``as_of``.
        """

    def answer_history_requests(
        self, requests: DataFrame, limit: int, newest_first: bool
    ) -> DataFrame:
        """Return the first ``limit`` raw samples by clock for each ``plan_requests`` row, with its ``request_no``."""

    def trends(self, items: DataFrame, since: int, until: int) -> DataFrame:
        """Return the hourly rollups available as of ``until``, for the given items only."""

    def answer_trend_requests(self, requests: DataFrame, now: int) -> DataFrame:
        """Return the rollups for each ``plan_requests`` row, with its ``window_start`` and ``chunk_no``."""


@dataclass(frozen=True)
class TimeWindows:
    """A time range split into consecutive half-open windows. The last is end-inclusive and may be shorter."""

    since: int
    until: int
    seconds: int = SECONDS_PER_REQUEST

    @property
    def last_start(self) -> int:
        return (
            self.since
            + max(self.until - self.since - 1, 0) // self.seconds * self.seconds
        )

    def starts(self) -> Column:
        return F.sequence(
            F.lit(self.since).cast("bigint"),
            F.lit(self.last_start),
            F.lit(self.seconds),
        )

    def start_of(self, clock: Column) -> Column:
        return F.least(
            floor_to(clock - self.since, self.seconds) + self.since,
            F.lit(self.last_start),
        )


def chunk_ids(
    df: DataFrame, id_column: str, chunk_size: int, apart_by: Sequence[str] = ()
) -> DataFrame:
    """Group ascending IDs into ``ids`` arrays of at most ``chunk_size``, with a zero-based ``chunk_no``.

    Rows with different values in the ``apart_by`` columns never share an array.
    """
    numbered = with_global_row_number(
        df.select(*apart_by, id_column), [*apart_by, id_column], "place"
    )
    chunk_no = (
        integer_divide(F.col("place") - 1, chunk_size).cast("int").alias("chunk_no")
    )
    return numbered.groupBy(*apart_by, chunk_no).agg(
        F.sort_array(F.collect_list(id_column)).alias("ids")
    )


def plan_requests(
    items: DataFrame,
    windows: TimeWindows,
    chunk_size: int = ITEMS_PER_REQUEST,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Build one request per time window and item chunk. The plan is a DataFrame, so it scales with the fleet.

    Each request covers the items in ``ids`` from ``window_start`` through ``last_clock``. Requests never overlap.
    """
    start = F.col("window_start")
    chunks = chunk_ids(items, "itemid", chunk_size, apart_by)
    return chunks.withColumn("window_start", F.explode(windows.starts())).select(
        "*",
        F.least(start + windows.seconds, F.lit(windows.until)).alias("window_end"),
        F.when(start < windows.last_start, start + windows.seconds - 1)
        .otherwise(windows.until)
        .alias("last_clock"),
    )
