"""Replay logged contexts against another model or prompt to evaluate a change before deploying it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators import triage
from fleetgauge.operators.triage import INVALID, PARSED, TRIAGE_FIELDS, TRUNCATED, Model
from fleetgauge.sinks.enrichment_log import read_log
from fleetgauge.storage import Store

REPLAYED_TRIAGE_TABLE = "replayed_triage"
COMPARISON_TABLE = "triage_comparison"


def replay_log(
    log_store: Store, candidate_model: Model, results_store: Store
) -> DataFrame:
    """Run ``candidate_model`` on every log record in ``log_store`` and compare its triage with the logged triage.

    The responses and the comparison are written to ``results_store``. No new evidence is fetched and nothing is delivered.
    """
    logged_triage = F.col("triage")
    logged_outcome = (
        F.when(logged_triage["_raw"].isNull(), PARSED)
        .when(logged_triage["probable_cause"] == triage.TRUNCATED_CAUSE, TRUNCATED)
        .otherwise(INVALID)
    )
    requests = read_log(log_store, context_as_text=True).select(
        "group_key",
        "lead_eventid",
        F.get_json_object("context", "$.problem").alias("name"),
        F.concat(F.lit(triage.REQUEST_PREFIX), "context").alias("request"),
        logged_outcome.alias("logged_outcome"),
        logged_triage,
    )
    with results_store.transaction():
        replayed = results_store.replace(
            REPLAYED_TRIAGE_TABLE,
            triage.triage_incidents(requests, candidate_model).drop("request"),
        )

    changed_fields = (
        F.when(~F.col(name).eqNullSafe(logged_triage[name]), name)
        for name in TRIAGE_FIELDS
    )
    comparison = replayed.select(
        "group_key",
        "lead_eventid",
        F.col("name").alias("problem"),
        "logged_outcome",
        logged_triage["confidence"].alias("logged_confidence"),
        *(
            F.col(name).alias(f"replay_{name}")
            for name in ("outcome", "headline", "confidence")
        ),
        F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
        ((F.col("logged_outcome") == PARSED) & (F.col("outcome") != PARSED)).alias(
            "regressed"
        ),
    )
    with results_store.transaction():
        return results_store.replace(COMPARISON_TABLE, comparison)
