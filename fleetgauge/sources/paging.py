"""Paginated reads of raw samples that lose no rows to the response size limit."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_number
from fleetgauge.sources.responses import ApiError
from fleetgauge.sources.server import MonitoringServer
from fleetgauge.storage import materialize, materialize_with_metrics

MAX_ROWS_PER_RESPONSE = 100_000


def read_history(
    server: MonitoringServer, requests: DataFrame, limit: int, newest: int | None = None
) -> DataFrame:
    """Read all requested samples, or at least the latest ``newest`` distinct numeric samples per request.

    ``requests`` must have the columns ``ids``, ``value_type``, ``window_start`` and ``last_clock``. All requests
    advance together, one page at a time. A full page may be truncated partway through a second, so the next page
    starts at that same second and the result may contain duplicates.

    If a request's cursor does not advance, its items are split into two requests. A stalled single-item request
    raises ``ApiError``, although with ``newest`` it is first retried with larger page sizes.
    """
    pages = []
    cursor_column = "last_clock" if newest else "window_start"
    samples_needed = F.lit(newest).cast("bigint").alias("wanted")
    requests = requests.select(
        "ids", "value_type", "window_start", "last_clock", samples_needed
    )
    while True:
        requests = materialize(
            requests.withColumn("request_no", F.monotonically_increasing_id())
        )
        pages.append(
            materialize(
                server.answer_history_requests(
                    requests, limit, newest_first=bool(newest)
                )
            )
        )

        is_stalled = F.col("edge") == F.col(cursor_column)
        can_split = F.size("ids") > 1
        pending_requests, metrics = materialize_with_metrics(
            requests.join(
                _find_truncated_responses(pages[-1], limit, newest), "request_no"
            ).filter("(wanted > found) IS NOT FALSE"),
            requests=F.count("*"),
            too_busy=F.max(F.when(is_stalled & ~can_split, F.col("ids")[0])),
        )
        if metrics["too_busy"] is not None:
            if not newest or limit >= MAX_ROWS_PER_RESPONSE:
                raise ApiError(
                    f"history.get: one second of item {metrics['too_busy']} fills {limit} rows"
                )
            limit = min(8 * limit, MAX_ROWS_PER_RESPONSE)
        if not metrics["requests"]:
            return reduce(DataFrame.union, pages).drop("request_no")
        split_ids = F.expr(
            "array(slice(ids, 1, int(size(ids) / 2)), slice(ids, int(size(ids) / 2) + 1, size(ids)))"
        )
        requests = (
            pending_requests.withColumn(
                "ids",
                F.explode(
                    F.when(is_stalled & can_split, split_ids).otherwise(F.array("ids"))
                ),
            )
            .withColumns(
                {
                    cursor_column: F.col("edge"),
                    "wanted": F.col("wanted") - F.col("found"),
                }
            )
            .drop("edge", "found")
        )


def _find_truncated_responses(
    page: DataFrame, limit: int, newest: int | None
) -> DataFrame:
    """Return one row per response that reached ``limit`` and may be truncated.

    ``edge`` is the last second in page order, and ``found`` counts the distinct numeric samples read before it.
    """
    request_window = Window.partitionBy("request_no")
    boundary_clock = (F.min if newest else F.max)("clock").over(request_window)
    full_pages = page.withColumns(
        {"rows": F.count("*").over(request_window), "edge": boundary_clock}
    ).filter(F.col("rows") >= limit)
    valid_sample_key = F.when(
        (F.col("clock") != F.col("edge")) & is_number(F.col("value")),
        F.struct("itemid", "clock", "ns"),
    )
    return full_pages.groupBy("request_no", "edge").agg(
        F.count_distinct(valid_sample_key).alias("found")
    )
