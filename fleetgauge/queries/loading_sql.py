"""DuckDB reference SQL for the expected results of the ``loading`` queries."""

from fleetgauge.functions.times import DAY
from fleetgauge.queries.defaults import EXPORTED_AT, SERVER_ROLLUPS_SINCE
from fleetgauge.queries.layers_sql import (
    MEASURE_TIEBREAK_ORDER,
    ITEM_SNAPSHOT,
    LOADABLE_ROLLUPS,
    LOADED_ITEMS,
    NUMERIC_SAMPLES,
    SOURCE_ROLLUPS,
    DEDUPLICATED_ROLLUPS,
    parse_integer,
    json_string,
    json_member,
    parse_double,
    is_strict_json,
    timestamp,
    deduplicate_rollups_sql,
)


def load(since: str | int, now: int) -> str:
    """Return SQL for the rows appended by a single load covering ``since`` through ``now``."""
    return f"""
    SELECT * EXCLUDE (visible_at), {timestamp(now)} AS _loaded_at
    FROM ({LOADABLE_ROLLUPS}) WHERE clock BETWEEN {since} AND {now} AND visible_at <= {now}
    """


def incremental_load_sql(existing_query: str, now: int) -> str:
    """Return SQL for the rows appended by an incremental load starting at the watermark of ``existing_query``."""
    return load(
        f"(SELECT coalesce(max(clock), {now - DAY}) FROM ({existing_query}))", now
    )


def _measure_sql(name: str) -> str:
    value = json_member("element", name)
    return f"CASE WHEN coalesce(json_type({value}), 'NULL') = 'NULL' THEN '0' ELSE {json_string(value)} END"


def _column_profiles_sql(table: str, source_query: str, columns: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
        FROM ({source_query})
        """ for column in columns.split())


STORED_ITEMS = ITEM_SNAPSHOT

INCREMENTAL_LOADS = f"""
WITH run_1 AS ({incremental_load_sql("FROM bronze_trends", EXPORTED_AT - 2 * DAY)}),
     run_2 AS ({incremental_load_sql("FROM bronze_trends UNION ALL FROM run_1", EXPORTED_AT - DAY)}),
     run_3 AS ({incremental_load_sql("FROM bronze_trends UNION ALL FROM run_1 UNION ALL FROM run_2", EXPORTED_AT)})
FROM run_1 UNION ALL FROM run_2 UNION ALL FROM run_3
"""

BACKFILLED_HISTORY = f"""
WITH reloaded AS ({load(EXPORTED_AT - 4 * DAY, EXPORTED_AT)})
SELECT *,
       CASE WHEN NOT EXISTS (FROM reloaded r WHERE r.itemid = w.itemid AND r.clock = w.clock) THEN 'stored'
            WHEN NOT EXISTS (FROM bronze_trends b WHERE b.itemid = w.itemid AND b.clock = w.clock) THEN 'added'
            ELSE 'reloaded' END AS origin
FROM ({deduplicate_rollups_sql("FROM bronze_trends UNION ALL BY NAME FROM reloaded")}) AS w
"""

_VISIBLE_ROLLUPS = f"FROM api_trends SEMI JOIN ({LOADED_ITEMS}) USING (itemid) WHERE visible_at <= {EXPORTED_AT}"
_IN_WINDOW = f"clock >= window_start AND (clock < window_end OR clock = window_end AND window_end = {EXPORTED_AT})"


def _request_windows_sql(since: int) -> str:
    return f"""
    SELECT range AS window_start, least(range + {DAY}, {EXPORTED_AT}) AS window_end
    FROM range({since}, {EXPORTED_AT}, {DAY})
    """


BACKFILL_SIZING = f"""
SELECT {timestamp("w.window_start")} AS window_start, count(clock) AS trend_rows, max(clock) AS newest_clock,
       (SELECT count(*) FROM ({LOADED_ITEMS})) AS item_count, (sum(count(clock)) OVER ())::bigint AS total_rows
FROM ({_request_windows_sql(EXPORTED_AT - 30 * DAY)}) AS w LEFT JOIN ({_VISIBLE_ROLLUPS}) ON {_IN_WINDOW}
GROUP BY w.window_start
"""

REQUEST_AUDIT = f"""
WITH chunked AS (
    SELECT itemid AS asked, ((row_number() OVER (ORDER BY itemid) - 1) // 250)::int AS chunk_no FROM ({LOADED_ITEMS})
)
SELECT window_start, chunk_no, window_end, count(DISTINCT asked)::int AS item_count, min(asked) AS first_itemid,
       max(asked) AS last_itemid, count(clock) AS trend_rows, max(clock) AS newest_clock
FROM (FROM chunked, ({_request_windows_sql(SERVER_ROLLUPS_SINCE)})) LEFT JOIN ({_VISIBLE_ROLLUPS}) ON itemid = asked AND {_IN_WINDOW}
GROUP BY ALL
"""

RECORDED_ROLLUPS = f"""
WITH answers AS MATERIALIZED (
    SELECT call_id, (CASE WHEN {is_strict_json("body")} THEN body END)::json AS answer
    FROM api_responses WHERE api_method = 'trend.get' AND http_status BETWEEN 200 AND 299
), results AS (
    SELECT call_id, json_extract({json_member("answer", "result")}, '$[*]') AS elements
    FROM answers WHERE NOT list_contains(json_keys(answer), 'error')
), texts AS (
    SELECT call_id, element_no, {json_string(json_member("element", "itemid"))} AS itemid,
           {json_string(json_member("element", "clock"))} AS clock, {_measure_sql("num")} AS num,
           {_measure_sql("value_min")} AS value_min, {_measure_sql("value_avg")} AS value_avg,
           {_measure_sql("value_max")} AS value_max
    FROM (SELECT call_id, unnest(range(len(elements)))::int AS element_no, unnest(elements) AS element FROM results)
), typed AS (
    SELECT call_id, element_no, {parse_integer("itemid", "bigint")} AS itemid, {parse_integer("clock", "bigint")} AS clock,
           {parse_integer("num", "int")} AS num, {parse_double("value_min")} AS value_min, {parse_double("value_avg")} AS value_avg,
           {parse_double("value_max")} AS value_max
    FROM texts
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
"""

CALL_HEALTH = f"""
WITH answers AS MATERIALIZED (
    SELECT *, (CASE WHEN {is_strict_json("body")} THEN body END)::json AS answer
    FROM api_responses
), judged AS (
    SELECT api_method,
           CASE WHEN coalesce(http_status, 0) NOT BETWEEN 200 AND 299 THEN 'http'
                WHEN list_contains(json_keys(answer), 'error') THEN 'api'
                WHEN api_method NOT LIKE '%.get' AND list_contains(json_keys(answer), 'result') THEN 'ok'
                WHEN json_type({json_member("answer", "result")}) = 'ARRAY' THEN 'ok' ELSE 'unreadable' END AS verdict
    FROM answers
)
SELECT api_method, count(*) AS calls, count(*) FILTER (verdict = 'ok') AS succeeded,
       count(*) FILTER (verdict = 'http') AS http_errors, count(*) FILTER (verdict = 'api') AS api_errors,
       count(*) FILTER (verdict = 'unreadable') AS unreadable
FROM judged GROUP BY api_method
"""

MALFORMED_ROLLUPS = f"""
SELECT itemid,
       'malformed ' || CASE WHEN num IS NULL THEN 'num' WHEN value_min IS NULL THEN 'value_min'
                            WHEN value_avg IS NULL THEN 'value_avg' ELSE 'value_max' END AS reason,
       count(*) AS rollups, min(clock) AS first_clock, max(clock) AS last_clock
FROM ({SOURCE_ROLLUPS}) WHERE NOT accepted GROUP BY ALL
"""

EXPORTED_COLUMNS = f"""
{_column_profiles_sql("bronze_trends", "FROM bronze_trends", "itemid clock num value_min value_avg value_max _loaded_at")}
UNION ALL
{_column_profiles_sql("bronze_items", ITEM_SNAPSHOT, "itemid hostid host name key_ units value_type delay _loaded_at")}
"""

RECONCILIATION_FINDINGS = f"""
SELECT itemid, clock,
       CASE WHEN NOT s.accepted THEN 'unreadable' WHEN w.itemid IS NULL THEN 'missing'
            WHEN s.itemid IS NULL THEN 'extra'
            WHEN s.num IS DISTINCT FROM w.num OR s.value_min IS DISTINCT FROM w.value_min
              OR s.value_avg IS DISTINCT FROM w.value_avg OR s.value_max IS DISTINCT FROM w.value_max
            THEN 'changed' END AS finding,
       CASE WHEN s.accepted THEN s.value_avg END AS server_avg, w.value_avg AS stored_avg,
       s.visible_at - s.clock - 3600 AS late_seconds
FROM ({SOURCE_ROLLUPS}) AS s FULL JOIN ({DEDUPLICATED_ROLLUPS}) AS w USING (itemid, clock)
WHERE clock BETWEEN (SELECT min(clock) FROM api_trends) AND (SELECT max(clock) FROM bronze_trends)
  AND finding IS NOT NULL
"""

LOAD_AUDIT = f"""
WITH versions AS (
    SELECT itemid, clock, _loaded_at, count(*) AS copies,
           first([num, value_min, value_avg, value_max] ORDER BY {MEASURE_TIEBREAK_ORDER}) AS version
    FROM bronze_trends GROUP BY ALL
), compared AS (
    SELECT *, lag(version) OVER (PARTITION BY itemid, clock ORDER BY _loaded_at) AS earlier FROM versions
)
SELECT _loaded_at, sum(copies)::bigint AS rows_loaded, count(*) AS hours, min(clock) AS first_clock,
       max(clock) AS last_clock, count(*) FILTER (earlier IS NULL) AS new_hours,
       count(earlier) FILTER (earlier IS DISTINCT FROM version) AS revised_hours,
       count(earlier) FILTER (earlier IS NOT DISTINCT FROM version) AS unchanged_hours,
       count(*) FILTER (itemid NOT IN (SELECT itemid FROM ({LOADED_ITEMS}))) AS orphan_hours
FROM compared GROUP BY _loaded_at
"""

LANDED_METRICS = f"""
SELECT source, coalesce(hosts[1].host, '') AS host, coalesce(key_, '') AS metric, ts, value
FROM (
    SELECT 'history' AS source, itemid, make_timestamp(clock * 1000000 + ns // 1000) AS ts, value
    FROM ({NUMERIC_SAMPLES})
    UNION ALL
    SELECT 'trends', itemid, {timestamp("clock")}, value_avg FROM ({DEDUPLICATED_ROLLUPS}) WHERE value_avg IS NOT NULL
) JOIN ({LOADED_ITEMS}) USING (itemid)
"""

ALLOWED_SAMPLES = f"""
SELECT itemid, clock, ns, value,
       {timestamp(f"if(clock <= {EXPORTED_AT} - 21600, {EXPORTED_AT} - 21600, {EXPORTED_AT})")} AS _loaded_at
FROM ({NUMERIC_SAMPLES}) JOIN ({LOADED_ITEMS}) USING (itemid)
WHERE clock BETWEEN {EXPORTED_AT} - 108000 AND {EXPORTED_AT}
  AND (key_ ILIKE '%system.cpu.util%' OR key_ ILIKE '%vm.memory.util%')
"""

COMPACTED_DAYS = f"""
WITH copies AS (
    SELECT *, {timestamp("clock")}::date::timestamp AS day, row_number() OVER best_first = 1 AS kept,
           (num, value_min, value_avg, value_max) AS version, first(version) OVER best_first AS winner
    FROM bronze_trends
    WINDOW best_first AS (PARTITION BY itemid, clock ORDER BY _loaded_at DESC, {MEASURE_TIEBREAK_ORDER})
)
SELECT day, count(*) FILTER (kept) AS rows_kept, count(*) FILTER (NOT kept) AS rows_archived,
       count(*) FILTER (version IS DISTINCT FROM winner) AS differing_rows, count(DISTINCT itemid) AS items,
       coalesce(sum(num) FILTER (kept), 0)::bigint AS samples, max(_loaded_at) FILTER (kept) AS last_loaded_at
FROM copies GROUP BY day
"""
