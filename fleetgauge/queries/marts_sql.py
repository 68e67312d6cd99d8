"""DuckDB reference SQL for the expected results of the ``marts`` queries."""

from fleetgauge.functions.times import utc_date
from fleetgauge.queries import layers_sql
from fleetgauge.queries.defaults import EXPORTED_AT, LAST_LOAD_DAY
from fleetgauge.queries.layers_sql import round_half_up
from fleetgauge.queries.loading_sql import incremental_load_sql


def _warehouse_ctes(trends_query: str, as_of: object) -> str:
    """Return one CTE per warehouse table, each named ``t_<table>``."""
    return f"""
    t_bronze_trends AS ({trends_query}),
    t_bronze_items AS ({layers_sql.ITEM_SNAPSHOT}),
    t_silver_items AS ({layers_sql.PARSED_ITEMS}),
    t_silver_metric_hours AS ({layers_sql.metric_hours_sql("FROM t_bronze_trends")}),
    t_gold_filesystem_daily AS ({layers_sql.filesystem_daily_sql("FROM t_silver_metric_hours")}),
    t_gold_host_headroom AS (
        SELECT * EXCLUDE (as_of) FROM ({layers_sql.headroom_between_sql("FROM t_gold_filesystem_daily", as_of, as_of)})
    ),
    t_gold_fleet_daily AS (
        SELECT day, count(*) AS hosts_reporting, {round_half_up("avg(worst)", 2)} AS avg_worst_volume_pct,
               {round_half_up("max(worst)", 2)} AS max_volume_pct, count(*) FILTER (worst >= 95) AS hosts_critical,
               count(*) FILTER (worst >= 85 AND worst < 95) AS hosts_warning
        FROM (SELECT day, host, max(pct_used_last) AS worst FROM t_gold_filesystem_daily GROUP BY ALL)
        GROUP BY day
    )
    """


def _data_test_sql(table: str, test_name: str, columns: str) -> str:
    violation_clause = {
        "not_null": f"WHERE {columns} IS NULL",
        "unique": f"WHERE {columns} IS NOT NULL GROUP BY {columns} HAVING count(*) > 1",
        "unique_combination": f"GROUP BY {columns} HAVING count(*) > 1",
        "accepted_range": f"WHERE {columns} NOT BETWEEN 0 AND 100",
        "accepted_values": f"WHERE {columns} NOT IN ('ok', 'trending', 'warning', 'critical', 'stale')",
    }[test_name]
    return f"""
    SELECT '{table}' AS table_name, '{test_name}' AS test_name, '{columns}' AS column_names,
           count(*) AS failures, count(*) = 0 AS passed
    FROM (SELECT 1 FROM t_{table} {violation_clause})
    """


def _model_summary_sql(model: str, host_count_expr: str, day_expr: str) -> str:
    return f"""
    SELECT '{model}' AS model, split_part('{model}', '_', 1) AS layer, count(*) AS row_count,
           {host_count_expr}::bigint AS host_count, min({day_expr})::timestamp AS first_day, max({day_expr})::timestamp AS last_day
    FROM t_{model}
    """


_TESTED_COLUMNS = {
    "bronze_trends": {"not_null": "itemid clock"},
    "bronze_items": {"not_null": "itemid host key_", "unique": "itemid"},
    "silver_items": {
        "not_null": "itemid host metric_family is_internal",
        "unique": "itemid",
    },
    "silver_metric_hours": {
        "not_null": "itemid hour_ts host value_avg",
        "unique_combination": "itemid,clock_epoch",
    },
    "gold_filesystem_daily": {
        "not_null": "host filesystem pct_used_last",
        "unique_combination": "host,filesystem,day",
        "accepted_range": "pct_used_last",
    },
    "gold_host_headroom": {
        "not_null": "pct_used_current days_since_last_report status",
        "unique_combination": "host,filesystem",
        "accepted_range": "pct_used_current",
        "accepted_values": "status",
    },
    "gold_fleet_daily": {"not_null": "day hosts_reporting", "unique": "day"},
}
_TEST_RESULTS = " UNION ALL ".join(
    _data_test_sql(table, test_name, columns)
    for table, tests in _TESTED_COLUMNS.items()
    for test_name, column_specs in tests.items()
    for columns in column_specs.split()
)

_LOADED_WAREHOUSE_CTES = _warehouse_ctes("FROM bronze_trends", LAST_LOAD_DAY)
_REFRESHED_WAREHOUSE_CTES = _warehouse_ctes(
    f"FROM bronze_trends UNION ALL BY NAME {incremental_load_sql('FROM bronze_trends', EXPORTED_AT)}",
    utc_date(EXPORTED_AT),
)

PARSED_ITEMS = layers_sql.PARSED_ITEMS
METRIC_HOURS = layers_sql.METRIC_HOURS
FILESYSTEM_DAILY = layers_sql.FILESYSTEM_DAILY
HOST_HEADROOM = f"WITH {_LOADED_WAREHOUSE_CTES} SELECT * FROM t_gold_host_headroom"
FLEET_DAILY = f"WITH {_LOADED_WAREHOUSE_CTES} SELECT * FROM t_gold_fleet_daily"
DATA_TEST_RESULTS = f"WITH {_LOADED_WAREHOUSE_CTES} {_TEST_RESULTS}"

STORED_MODELS = f"""
WITH {_LOADED_WAREHOUSE_CTES}
{_model_summary_sql("silver_items", "count(DISTINCT host)", "NULL::timestamp")}
UNION ALL {_model_summary_sql("silver_metric_hours", "count(DISTINCT host)", "day")}
UNION ALL {_model_summary_sql("gold_filesystem_daily", "count(DISTINCT host)", "day")}
UNION ALL {_model_summary_sql("gold_host_headroom", "count(DISTINCT host)", "last_day")}
UNION ALL {_model_summary_sql("gold_fleet_daily", "NULL", "day")}
"""

REFRESHED_HEADROOM = f"""
WITH {_REFRESHED_WAREHOUSE_CTES}, verdict AS (SELECT count(*)::int AS failed_tests FROM ({_TEST_RESULTS}) WHERE NOT passed)
SELECT *, failed_tests = 0 AS published FROM t_gold_host_headroom, verdict
"""

HOST_OVERVIEW = f"""
WITH {_LOADED_WAREHOUSE_CTES},
usage AS (
    SELECT hostid, host, max(hour_ts) AS last_seen_at,
           avg(value_avg) FILTER (metric_family = 'system.cpu.util' AND age BETWEEN 0 AND 14) AS cpu_pct,
           avg(value_avg) FILTER (metric_family = 'vm.memory.util' AND age BETWEEN 0 AND 14) AS memory_pct
    FROM (SELECT *, date_diff('day', day, DATE '{LAST_LOAD_DAY}') AS age FROM t_silver_metric_hours) GROUP BY ALL
), disks AS (
    SELECT hostid, host, count(*) AS volumes, count(*) FILTER (status = 'stale') AS stale_volumes,
           arg_min(status, list_position(['critical', 'warning', 'trending', 'ok'], status)) AS worst_status,
           min({{days_to_full: days_to_full, filesystem: filesystem}})
               FILTER (status != 'stale' AND days_to_full IS NOT NULL) AS next_full
    FROM t_gold_host_headroom GROUP BY ALL
)
SELECT hostid, host, items, last_seen_at, cpu_pct, memory_pct, coalesce(volumes, 0) AS volumes,
       coalesce(stale_volumes, 0) AS stale_volumes, worst_status, next_full.filesystem AS next_full_volume,
       next_full.days_to_full
FROM (SELECT hostid, host, count(*) AS items FROM t_silver_items GROUP BY ALL)
LEFT JOIN usage USING (hostid, host) LEFT JOIN disks USING (hostid, host)
"""
