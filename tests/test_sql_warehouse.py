"""Tests for the JDBC sink, using a Derby database embedded in the test JVM."""

import pytest
from fleetgauge.plans.extract import ITEMS_TABLE, TRENDS_TABLE
from fleetgauge.sinks.warehouse import SETTINGS_PREFIX, SqlWarehouse
from tests.builders import make_df
from tests.conditions import session_settings


@pytest.fixture
def warehouse(spark):
    return SqlWarehouse.configured(spark)


def test_key_columns_are_created_not_null(spark, warehouse):
    with pytest.raises(Exception, match="cannot accept a NULL"):
        warehouse.append(
            TRENDS_TABLE, make_df(spark, "itemid bigint, num int", [(None, 1)])
        )


@pytest.mark.parametrize(
    "backend, complaint",
    [("abacus", "unknown warehouse backend"), ("postgres", "needs .*url")],
)
def test_rejects_unknown_backend_or_incomplete_config(spark, backend, complaint):
    with session_settings(spark, {SETTINGS_PREFIX + "backend": backend}), pytest.raises(
        ValueError, match=complaint
    ):
        SqlWarehouse.configured(spark)
