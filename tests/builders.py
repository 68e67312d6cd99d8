"""Builders for test rows and small exports. All hosts, alerts and model replies in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.queries.defaults import EXPORTED_AT
from fleetgauge.sources.export import ParquetExport
from fleetgauge.sources.schemas import EXPORTED_TABLES

NOW = EXPORTED_AT


def to_datetime(clock: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=clock)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: list[dict | tuple]) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    column_names = StructType.fromDDL(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return spark.createDataFrame(
        make_arrow_table(schema, records), StructType.fromDDL(schema)
    )


def write_export(
    spark: SparkSession, export_dir: Path, **tables: list[dict]
) -> ParquetExport:
    """Write the given tables as a Parquet export. Omitted tables are written empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in EXPORTED_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.pop(name, [])),
            export_dir / f"{name}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return ParquetExport(spark, str(export_dir))


def make_host(hostid: int) -> dict:
    return {"hostid": hostid, "host": f"host-{hostid:02d}", "status": "0"}


def make_item(
    itemid: int, key: str | None = "system.cpu.util", hostid: int = 1, **fields
) -> dict:
    base_fields = {
        "itemid": itemid,
        "name": f"item {itemid}",
        "key_": key,
        "units": "%",
        "delay": "1m",
    }
    return {
        **base_fields,
        "value_type": "0",
        "status": "0",
        "hosts": [make_host(hostid)],
        **fields,
    }


def volume(itemid: int, mount: str = "/", hostid: int = 1, **fields) -> dict:
    return make_item(itemid, f"vfs.fs.dependent.size[{mount},pused]", hostid, **fields)


def sample(itemid: int, clock: int, value: object, ns: int = 0) -> dict:
    return {
        "itemid": itemid,
        "clock": clock,
        "ns": ns,
        "value": None if value is None else str(value),
    }


def make_bronze_trend(
    itemid: int, clock: int, value: float | None, loaded_at: int = NOW, **fields
) -> dict:
    values = dict.fromkeys(("value_min", "value_avg", "value_max"), value)
    return {
        "itemid": itemid,
        "clock": clock,
        "num": 60,
        **values,
        "_loaded_at": to_datetime(loaded_at),
        **fields,
    }


def make_api_trend(itemid: int, clock: int, value: str | None = "50", **fields) -> dict:
    values = dict.fromkeys(("value_min", "value_avg", "value_max"), value)
    return {
        "itemid": itemid,
        "clock": clock,
        "num": "60",
        **values,
        "visible_at": clock + 3600,
        **fields,
    }


def trigger(triggerid: int, *hostids: int, itemid: int | None = None) -> dict:
    """Build a trigger row for the given hosts, defaulting to the host whose ID equals ``triggerid``."""
    items = [] if itemid is None else [{"itemid": itemid}]
    return {
        "triggerid": triggerid,
        "hosts": [make_host(hostid) for hostid in hostids or [triggerid]],
        "items": items,
    }


def make_problem(
    eventid: int, name: str = "Disk is full", objectid: int = 1, **fields
) -> dict:
    base_fields = {
        "eventid": eventid,
        "objectid": objectid,
        "name": name,
        "clock": NOW - 600,
    }
    return {**base_fields, "r_clock": 0, "severity": "4", "tags": [], **fields}


def make_reply(
    eventid: int,
    text: str | dict,
    stop_reason: str | None = "end_turn",
    reply_id: int | None = None,
) -> dict:
    content = [
        {"type": "text", "text": text if isinstance(text, str) else json.dumps(text)}
    ]
    return {
        "reply_id": reply_id or eventid,
        "eventid": eventid,
        "stop_reason": stop_reason,
        "content": content,
    }
