"""Test helpers for overriding Spark config, simulating crashes and recording calls to external services."""

import json
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from fleetgauge.storage import Store

# On tiny inputs, code generation and adaptive query execution cost far more than they save.
SMALL_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}
PRODUCTION_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}


@contextmanager
def session_settings(spark: SparkSession, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def large_input_paths(spark: SparkSession):
    """Force large-input code paths by disabling auto-broadcast and lowering the hot-key and wide-rule thresholds."""
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch("fleetgauge.operators.skew.MIN_HOT_ROWS", 1),
        patch("fleetgauge.operators.skew.HOT_SHARE_OF_A_TASK", 0.125),
        patch("fleetgauge.operators.topology.NARROW_RULE_HOSTS", 8),
    ):
        yield


@contextmanager
def stopped_at_commit(commit_number: int = 1):
    """Inject and expect a crash at the block's n-th commit, with all files written but not yet committed."""
    original_commit, commit_calls = Store._commit, []

    def commit_or_fail(store: Store) -> None:
        commit_calls.append(store)
        if len(commit_calls) == commit_number:
            raise OSError("stopped for the test")
        original_commit(store)

    with patch.object(Store, "_commit", commit_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def stopped_after_commit():
    """Inject and expect a crash right after the block's first commit, before Spark checkpoints the batch as done."""
    original_commit = Store._commit

    def commit_then_fail(store: Store) -> None:
        original_commit(store)
        raise OSError("stopped for the test")

    with patch.object(Store, "_commit", commit_then_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


class CallRecorder:
    """Record calls to a test double. Entries are written to files because Spark tasks run in separate processes."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir(exist_ok=True)

    def add(self, entry: object) -> None:
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(entry))

    def entries(self) -> list:
        return [json.loads(file.read_text()) for file in self.folder.iterdir()]
