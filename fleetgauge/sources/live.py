"""Monitoring server source backed by the JSON-RPC API.

Each request is a DataFrame row, and the calls run on executors. Responses are materialized before use, so
downstream actions and executor loss never repeat a call. Any failed call fails the read.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import strict_json
from fleetgauge.functions.numbers import parse_digits
from fleetgauge.operators.inventory import (
    STATUS_ENABLED,
    NUMERIC_TYPES,
    enabled_items,
    filter_by_key_substring,
)
from fleetgauge.remote import Transport, call_per_row, build_rpc_body
from fleetgauge.sources import schemas
from fleetgauge.sources.paging import read_history
from fleetgauge.sources.responses import (
    parse_responses,
    require_success,
    explode_results,
)
from fleetgauge.sources.server import (
    ITEMS_PER_REQUEST,
    TimeWindows,
    chunk_ids,
    plan_requests,
)
from fleetgauge.storage import materialize_with_metrics

_ROLLUP_MEASURES = ("num", "value_min", "value_avg", "value_max")
_ITEM_FIELDS = {
    "output": [
        "itemid",
        "name",
        "key_",
        "units",
        "delay",
        "value_type",
        "status",
        "lastvalue",
    ],
    "selectHosts": ["hostid", "host"],
}


class LiveServer:
    """A ``MonitoringServer`` client that sends at most ``concurrency`` requests at a time.

    Metadata is fetched in chunks of record IDs, so records without a host are included. Only the ID list is
    fetched in a single response, and filters are pushed down to the server.
    """

    def __init__(self, spark: SparkSession, transport: Transport, concurrency: int = 8):
        self.spark = spark
        self.transport = transport
        self.concurrency = concurrency

    def call(
        self, method: str, requests: DataFrame, **params: Column | list | str | int
    ) -> DataFrame:
        """Call ``method`` once per row of ``requests`` and return the rows with the ``parse_responses`` columns."""
        transport = self.transport

        def send_request(params_json: str) -> dict:
            status, body = transport(build_rpc_body(method, params_json, 1))
            return {"http_status": status, "body": body}

        params_json = F.to_json(
            F.struct(*(F.lit(value).alias(name) for name, value in params.items()))
        )
        calls = requests.select(
            "*", F.lit(method).alias("api_method"), params_json.alias("params")
        )
        options = {
            "concurrency": self.concurrency,
            "keep": [*requests.columns, "api_method"],
            "subject": F.col("params"),
        }
        raw_responses = call_per_row(
            calls,
            lambda: send_request,
            ["params"],
            "http_status int, body string",
            **options,
        )
        # Keep the body only for failed calls, as error detail. Successful calls already have the payload in `result`.
        error_detail = F.when(F.col("failure").isNotNull(), F.coalesce("body", "error"))
        responses = (
            parse_responses(raw_responses)
            .withColumn("body", error_detail)
            .drop("error", "sender", "turn")
        )
        responses, metrics = materialize_with_metrics(
            responses, failures=F.count("failure")
        )
        if metrics["failures"]:
            require_success(responses)
        return responses

    def hosts(self) -> DataFrame:
        fields = {"output": ["hostid", "host", "status"], "selectInterfaces": ["ip"]}
        return self._by_id(
            "host.get", schemas.HOSTS, fields, self._ids("host.get", "hostid")
        )

    def items(self, referenced_by: DataFrame | None = None) -> DataFrame:
        ids = (
            self._ids("item.get", "itemid")
            if referenced_by is None
            else referenced_by.select("itemid")
        )
        return self._by_id("item.get", schemas.ITEMS, _ITEM_FIELDS, ids)

    def enabled_items(
        self, value_types: Sequence[int] = NUMERIC_TYPES, keys: Sequence[str] = ()
    ) -> DataFrame:
        item_filter = F.struct(
            F.lit(STATUS_ENABLED).alias("status"),
            F.lit(list(value_types)).alias("value_type"),
        )
        searches = [{"search": F.struct(F.lit(key).alias("key_"))} for key in keys] or [
            {}
        ]
        ids = reduce(
            DataFrame.union,
            (
                self._ids("item.get", "itemid", filter=item_filter, **search)
                for search in searches
            ),
        )
        # Reapply the filters: the server's case folding may be broader, and an item may change between the two calls.
        return filter_by_key_substring(
            enabled_items(self.items(ids), value_types), keys
        )

    def triggers(self, referenced_by: DataFrame | None = None) -> DataFrame:
        fields = {
            "output": ["triggerid", "description"],
            "selectHosts": ["hostid", "host"],
            "selectItems": ["itemid", "name", "key_", "units"],
        }
        ids = (
            self._ids("trigger.get", "triggerid")
            if referenced_by is None
            else referenced_by.select("objectid")
        )
        return self._by_id(
            "trigger.get", schemas.TRIGGERS, fields, ids.toDF("triggerid")
        )

    def open_problems(self) -> DataFrame:
        fields = {
            "output": ["eventid", "objectid", "name", "clock", "r_clock", "severity"],
            "selectTags": ["tag", "value"],
        }
        return self._by_id(
            "problem.get", schemas.PROBLEMS, fields, self._ids("problem.get", "eventid")
        )

    def recent_history(
        self, items: DataFrame, lookback_seconds: int, samples: int
    ) -> DataFrame:
        requests = items.selectExpr(
            "array(itemid) AS ids",
            "value_type",
            f"as_of - {lookback_seconds} AS window_start",
            "as_of AS last_clock",
        )
        # Over-fetch slightly to allow for duplicates and malformed values, which usually avoids a second page.
        return read_history(
            self, requests, limit=samples + samples // 4 + 1, newest=samples
        )

    def answer_history_requests(
        self, requests: DataFrame, limit: int, newest_first: bool
    ) -> DataFrame:
        page_params = {
            "sortfield": "clock",
            "sortorder": "DESC" if newest_first else "ASC",
            "limit": limit,
        }
        responses = self._read_range(
            "history.get",
            requests,
            history=F.col("value_type").cast("int"),
            **page_params,
        )
        records = _cast_key_columns(
            explode_results(
                responses, ["request_no"], ["itemid", "clock", "ns", "value"]
            )
        )
        return records.withColumn(
            "ns", F.coalesce(parse_digits(F.col("ns"), "int"), F.lit(0))
        )

    def trends(self, items: DataFrame, since: int, until: int) -> DataFrame:
        requests = plan_requests(items, TimeWindows(since, until))
        return self.answer_trend_requests(requests, until).drop(
            "window_start", "chunk_no"
        )

    def answer_trend_requests(self, requests: DataFrame, now: int) -> DataFrame:
        responses = self._read_range("trend.get", requests)
        fields = ["itemid", "clock", *_ROLLUP_MEASURES]
        return _cast_key_columns(
            explode_results(responses, ["window_start", "chunk_no"], fields)
        )

    def _read_range(
        self, method: str, requests: DataFrame, **params: Column
    ) -> DataFrame:
        return self.call(
            method,
            requests,
            output="extend",
            itemids=F.col("ids").cast("array<string>"),
            time_from=F.col("window_start"),
            time_till=F.col("last_clock"),
            **params,
        )

    def _ids(self, method: str, id_field: str, **filters: Column) -> DataFrame:
        response = self.call(method, self.spark.range(1), output=[id_field], **filters)
        return _parse_records(response, f"{id_field} bigint")

    def _by_id(
        self, method: str, schema: str, fields: dict, ids: DataFrame
    ) -> DataFrame:
        """Fetch records by ID. ``ids`` must have one column, whose pluralized name is the API filter parameter."""
        (id_field,) = ids.columns
        chunks = chunk_ids(ids.dropna().distinct(), id_field, ITEMS_PER_REQUEST)
        id_filter = {f"{id_field}s": F.col("ids").cast("array<string>")}
        return _parse_records(self.call(method, chunks, **id_filter, **fields), schema)


def _parse_records(responses: DataFrame, schema: str) -> DataFrame:
    """Parse results into rows of ``schema``, casting the integers that the API sends as strings."""
    wire_schema = f"array<struct<{schema.replace('bigint', 'string')}>>"
    records = F.from_json(strict_json.to_plain_text(F.col("result")), wire_schema)
    return responses.select(F.inline(records.cast(f"array<struct<{schema}>>")))


def _cast_key_columns(records: DataFrame) -> DataFrame:
    typed_columns = {
        name: parse_digits(F.col(name), "bigint") for name in ("itemid", "clock")
    }
    return records.withColumns(typed_columns).drop("element_no")
