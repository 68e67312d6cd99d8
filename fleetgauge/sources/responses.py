"""Parsing and validation of recorded or live JSON-RPC responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import strict_json

HTTP_ERROR = "HTTP error"
API_ERROR = "API error"
UNREADABLE_BODY = "unreadable body"


class ApiError(RuntimeError):
    """A call to the monitoring server failed."""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add a ``failure`` reason for failed calls and a ``result`` for successful ones.

    Read methods (``*.get``) must return an array; other methods may return any value.
    """
    payload = F.col("_answer")
    parsed = responses.withColumn("_answer", strict_json.parse(F.col("body")))
    parsed = parsed.withColumn(
        "result", strict_json.members(payload, ["result"])["result"]
    )
    failure = (
        F.when(
            ~F.coalesce(F.col("http_status").between(200, 299), F.lit(False)),
            HTTP_ERROR,
        )
        .when(~strict_json.is_object(payload), UNREADABLE_BODY)
        .when(strict_json.has_member(payload, "error"), API_ERROR)
        .when(~strict_json.has_member(payload, "result"), UNREADABLE_BODY)
        .when(
            F.col("api_method").endswith(".get")
            & ~strict_json.is_array(F.col("result")),
            UNREADABLE_BODY,
        )
    )
    classified = parsed.withColumn("failure", failure).drop("_answer")
    return classified.withColumn(
        "result", F.when(F.col("failure").isNull(), F.col("result"))
    )


def require_success(responses: DataFrame) -> None:
    """Raise ``ApiError`` if the output of ``parse_responses`` contains a failed call."""
    excerpt = F.left("body", F.lit(300)).alias("excerpt")
    failed = (
        responses.filter("failure IS NOT NULL")
        .select("api_method", "failure", "http_status", excerpt)
        .first()
    )
    if failed:
        raise ApiError(
            f"{failed.api_method}: {failed.failure} (status {failed.http_status}): {failed.excerpt}"
        )


def summarize_call_health(responses: DataFrame) -> DataFrame:
    """Count calls, successes and each failure type per API method in the output of ``parse_responses``."""
    failure = F.col("failure")
    return responses.groupBy("api_method").agg(
        F.count("*").alias("calls"),
        F.count_if(failure.isNull()).alias("succeeded"),
        F.count_if(failure == HTTP_ERROR).alias("http_errors"),
        F.count_if(failure == API_ERROR).alias("api_errors"),
        F.count_if(failure == UNREADABLE_BODY).alias("unreadable"),
    )


def explode_results(
    responses: DataFrame, passthrough_columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per result element: ``passthrough_columns``, a zero-based ``element_no`` and string ``fields``.

    Missing and null fields become null. The API sends every scalar as a string, so a value of any other type
    becomes ``(not a string) ...``, which downstream parsers reject.
    """

    def extract_string(value: Column) -> Column:
        type_mismatch = F.concat(
            F.lit("(not a string) "), strict_json.to_plain_text(value)
        )
        return F.coalesce(strict_json.as_string(value), type_mismatch)

    exploded = F.posexplode(strict_json.elements(F.col("result"))).alias(
        "element_no", "element"
    )
    records = responses.select(*passthrough_columns, exploded).withColumn(
        "element", strict_json.members(F.col("element"), fields)
    )
    return records.select(
        *passthrough_columns,
        "element_no",
        *(extract_string(F.col("element")[name]).alias(name) for name in fields),
    )
