"""JSON Lines log of every triage, used to inspect or replay its context later."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetgauge.functions.times import utc_text
from fleetgauge.operators.evidence import build_context_document
from fleetgauge.operators.skew import fan_out_join
from fleetgauge.operators.triage import TRIAGE_FIELDS
from fleetgauge.storage import TEXT_COMPRESSION_OPTIONS, Store

ENRICHMENT_LOG_TABLE = "enrichment_log"

RECORD_SCHEMA = """
    timestamp string,
    context struct<
        problem: string, severity: string, kind: string, affected_hosts: array<string>, host_count: bigint,
        first_seen: string, tags: array<string>, merged_note: string, other_problems_on_host: array<string>,
        metric_trend: struct<
            item: string, units: string, window_hours: int, samples: bigint, latest: double, min: double,
            max: double, mean: double, first_in_window: double>,
        note: string>,
    triage struct<
        headline: string, probable_cause: string, blast_radius: string, first_action: string,
        confidence: string, _raw: string>,
    delivered_to array<string>,
    source string,
    request_id bigint,
    group_key string,
    lead_eventid bigint
"""


def append_to_log(
    store: Store, triaged_df: DataFrame, *extra_cols: str | Column
) -> None:
    """Append one record per row, containing its timestamp, context, triage and any ``extra_cols``."""
    store.append_text(
        ENRICHMENT_LOG_TABLE,
        triaged_df.select(_log_record_json(*extra_cols).alias("line")),
    )
    store.merge_small_folders(ENRICHMENT_LOG_TABLE)


def append_requests_to_log(
    store: Store, triaged_df: DataFrame, requests_df: DataFrame, source: str
) -> None:
    """Append one complete record per request whose ``group_key`` matches an incident in ``triaged_df``.

    During an alert storm, many requests share the same large context. It is serialized to JSON once, and the copies
    are streamed to the log one row at a time. They are written contiguously, so they compress well.
    """
    json_prefix = F.regexp_replace(
        _log_record_json(F.lit(source).alias("source")), r"\}\z", ","
    ).alias("opening")
    incidents_df = triaged_df.select("group_key", "lead_eventid", json_prefix)
    request_keys_df = requests_df.select("group_key", "request_id")
    joined_df = fan_out_join(
        request_keys_df,
        incidents_df,
        ["group_key"],
        spread_by=["request_id"],
        size=F.octet_length("opening"),
    )
    json_suffix = F.substr(
        _to_json_object("request_id", "group_key", "lead_eventid"), F.lit(2)
    )
    store.append_text(
        ENRICHMENT_LOG_TABLE,
        joined_df.select(F.concat("opening", json_suffix).alias("line")),
        compressed=True,
    )
    store.merge_small_folders(ENRICHMENT_LOG_TABLE)


def read_log(store: Store, *, context_as_text: bool = False) -> DataFrame:
    """Read all records, with missing fields as null. ``context_as_text`` keeps the context JSON the model received."""
    fields = {field.name: field for field in StructType.fromDDL(RECORD_SCHEMA)}
    if context_as_text:
        fields["context"] = StructField("context", StringType())
    reader = store.spark.read.schema(StructType(list(fields.values()))).option(
        "mode", "FAILFAST"
    )
    return reader.options(**TEXT_COMPRESSION_OPTIONS).json(
        store.folders(ENRICHMENT_LOG_TABLE)
    )


def _log_record_json(*extra_cols: str | Column) -> Column:
    return _to_json_object(
        F.translate(utc_text(F.col("poll_clock")), " ", "T").alias("timestamp"),
        build_context_document(F.col("context")).alias("context"),
        F.struct(*TRIAGE_FIELDS, F.col("raw_text").alias("_raw")).alias("triage"),
        *extra_cols,
    )


def _to_json_object(*cols: str | Column) -> Column:
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})
