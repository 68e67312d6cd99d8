"""Publish the marts as views with stable names, for dashboards and plain SQL.

A store's directories change with every build, so each table is published as a view over its current ones. The views
are registered in the session catalog and written to a SQL script for sessions that do not share that catalog.
Neither depends on this library.
"""

import os
from collections.abc import Sequence
from datetime import date

from fleetgauge.operators.planning import build_host_overview
from fleetgauge.plans.marts import MODELS
from fleetgauge.storage import Store

OVERVIEW_TABLE = "gold_host_overview"


def publish_marts(store: Store, as_of: date, database: str | None = None) -> str:
    """Build the host overview from the stored models, publish all six tables and return the SQL script's path.

    All files are written before the first view is replaced, and earlier files are retained, so every view remains
    readable after a failure. The latest script sorts last by name in the store's ``_views`` directory.
    """
    with store.transaction():
        inputs = map(
            store.read, ("silver_items", "silver_metric_hours", "gold_host_headroom")
        )
        store.replace(OVERVIEW_TABLE, build_host_overview(*inputs, as_of))
    statements = build_view_statements(store, [*MODELS, OVERVIEW_TABLE], database)
    script_path = store.write_note(
        f"_views/{store.version:012d}.sql", "".join(f"{line};\n" for line in statements)
    )
    for statement in statements:
        store.spark.sql(statement)
    return script_path


def build_view_statements(
    store: Store, tables: Sequence[str], database: str | None = None
) -> list[str]:
    """Return Spark SQL statements that create a view for each table, in ``database`` or the current database."""
    statements = (
        [f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"]
        if database
        else []
    )
    for table in tables:
        fields, folders = store.schema(table).fields, store.folders(table)
        if folders:
            base_path = os.path.commonprefix(folders).rpartition("/")[0]
            path_glob = f"{base_path}/{{{','.join(folder[len(base_path) + 1 :] for folder in folders)}}}"
            query = f"SELECT {', '.join(_quote_identifier(field.name) for field in fields)} FROM parquet.{_quote_identifier(path_glob)}"
        else:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
                for field in fields
            )
            query = f"SELECT {', '.join(null_exprs)} WHERE false"
        view_name = ".".join(map(_quote_identifier, filter(None, (database, table))))
        statements.append(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
    return statements


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
