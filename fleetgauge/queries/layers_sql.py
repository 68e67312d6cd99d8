"""Shared DuckDB SQL for the other ``*_sql`` modules. It favors clarity and correctness over performance."""

from fleetgauge.queries.defaults import EXPORTED_AT


def parse_double(text: str) -> str:
    """Return SQL that casts ``text`` to a double, yielding null unless it is a well-formed, finite decimal."""
    is_numeric = rf"regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({text} AS double)) THEN try_cast({text} AS double) END"


def parse_integer(text: str, integer_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN try_cast({text} AS {integer_type}) END"


def round_half_up(value: str, places: int) -> str:
    """Return SQL that rounds half away from zero, treating values within 1e-9 of a half as ties."""
    return f"sign({value}) * floor((abs({value}) + 1e-9) * 1e{places} + 0.5) / 1e{places} + 0.0"


def regression_slope(y: str, x: str) -> str:
    """Return SQL for the least-squares slope, using decimal sums as ``regr_slope`` loses precision on huge outliers."""
    y, x = f"({y})::decimal(38, 12)", f"(CASE WHEN {y} IS NOT NULL THEN {x} END)"
    denominator = f"count({y}) * sum({x} * {x}) - sum({x}) * sum({x})"
    return f"(count({y}) * sum({x} * {y}) - sum({x})::bigint * sum({y}))::double / nullif({denominator}, 0)"


def timestamp(clock: str | int) -> str:
    return f"make_timestamp(({clock})::bigint * 1000000)"


def is_strict_json(text: str) -> str:
    """Return a SQL predicate for valid JSON. DuckDB's ``json_valid`` also accepts trailing commas, NaN and Infinity."""
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'gs')"""
    return rf"coalesce(json_valid({text}) AND NOT regexp_matches({outside_strings}, '(?i),\s*[]}}]|nan|inf'), false)"


def json_member(document: str, key: str) -> str:
    """Return SQL that extracts ``key`` from a JSON object, using the last value if the key is duplicated."""
    pairs = f"list_zip(json_keys({document}), json_extract({document}, '$.*'))"
    return f"list_filter({pairs}, lambda pair: pair[1] = '{key}')[-1][2]"


def json_string(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


NUMERIC_ITEMS = "SELECT * FROM api_items WHERE value_type IN ('0', '3')"
LOADED_ITEMS = f"{NUMERIC_ITEMS} AND status = '0'"

ITEM_SNAPSHOT = f"""
SELECT itemid, coalesce(hosts[1].hostid, 0) AS hostid, coalesce(hosts[1].host, '') AS host,
       left(coalesce(name, ''), 1024) AS name, left(coalesce(key_, ''), 1024) AS key_,
       left(coalesce(units, ''), 64) AS units, value_type::int AS value_type,
       left(coalesce(delay, ''), 64) AS delay, {timestamp(EXPORTED_AT)} AS _loaded_at
FROM ({LOADED_ITEMS})
"""

PARSED_ITEMS = rf"""
WITH parts AS (
    SELECT * EXCLUDE (_loaded_at) REPLACE (nullif(units, '') AS units),
           split_part(key_, '[', 1) AS metric_family,
           CASE WHEN key_ LIKE '%[%]%' THEN regexp_extract(key_, '(?s)\[(.*)\]', 1) END AS parameters
    FROM ({ITEM_SNAPSHOT})
)
SELECT *,
       CASE WHEN metric_family = 'vfs.fs.dependent.size' AND parameters IS NOT NULL
            THEN split_part(parameters, ',', 1) END AS filesystem,
       CASE WHEN filesystem IS NOT NULL THEN split_part(parameters, ',', 2) END AS measurement_mode,
       regexp_matches(key_, '^[sS][eE][lL][fF][mM][oO][nN]\[') AS is_internal
FROM parts
"""

MEASURE_TIEBREAK_ORDER = "num DESC NULLS LAST, value_min DESC NULLS LAST, value_avg DESC NULLS LAST, value_max DESC NULLS LAST"

# Source rollups cast to numeric types; ``accepted`` is false if any measure is malformed.
SOURCE_ROLLUPS = f"""
SELECT *, num IS NOT NULL AND value_min IS NOT NULL AND value_avg IS NOT NULL AND value_max IS NOT NULL AS accepted
FROM (
    SELECT itemid, clock, {parse_integer("coalesce(num, '0')", "int")} AS num,
           {parse_double("coalesce(value_min, '0')")} AS value_min,
           {parse_double("coalesce(value_avg, '0')")} AS value_avg,
           {parse_double("coalesce(value_max, '0')")} AS value_max, visible_at
    FROM api_trends
)
"""
LOADABLE_ROLLUPS = f"""
SELECT * EXCLUDE (accepted) FROM ({SOURCE_ROLLUPS}) WHERE accepted AND itemid IN (SELECT itemid FROM ({LOADED_ITEMS}))
"""

NUMERIC_SAMPLES = f"""
SELECT * FROM (SELECT DISTINCT itemid, clock, ns, {parse_double("value")} AS value FROM api_history) WHERE value IS NOT NULL
"""


def deduplicate_rollups_sql(trends_query: str) -> str:
    return f"""
    SELECT * FROM ({trends_query})
    QUALIFY row_number() OVER (PARTITION BY itemid, clock ORDER BY _loaded_at DESC, {MEASURE_TIEBREAK_ORDER}) = 1
    """


def metric_hours_sql(trends_query: str) -> str:
    return f"""
    SELECT itemid, hostid, host, name AS item_name, metric_family, filesystem, measurement_mode, units, is_internal,
           {timestamp("clock")} AS hour_ts, hour_ts::date::timestamp AS day, clock AS clock_epoch,
           num AS sample_count, value_min, value_avg, value_max, _loaded_at
    FROM ({deduplicate_rollups_sql(trends_query)}) JOIN ({PARSED_ITEMS}) USING (itemid)
    """


def filesystem_daily_sql(hourly_query: str) -> str:
    return f"""
    SELECT host, hostid, filesystem, day, avg(value_avg) AS pct_used_avg, max(value_max) AS pct_used_max,
           min(value_min) AS pct_used_min, last(value_avg ORDER BY hour_ts, itemid) AS pct_used_last,
           count(*) AS hours_observed, max(hour_ts) AS last_seen_at
    FROM ({hourly_query})
    WHERE metric_family = 'vfs.fs.dependent.size' AND measurement_mode = 'pused'
      AND filesystem IS NOT NULL AND NOT is_internal
    GROUP BY ALL
    """


def headroom_between_sql(daily_query: str, start_date: object, end_date: object) -> str:
    """Return SQL for the headroom mart at every ``as_of`` date from ``start_date`` through ``end_date``."""
    return f"""
    WITH trend AS (
        SELECT as_of, host, hostid, filesystem, max(day) AS last_day, count(*) AS days_observed,
               date_diff('day', max(day), as_of)::int AS days_since_last_report,
               last(pct_used_last ORDER BY day) AS level,
               {regression_slope("pct_used_last", "date_diff('day', as_of, day)")} AS growth
        FROM ({daily_query})
        JOIN generate_series(TIMESTAMP '{start_date}', TIMESTAMP '{end_date}', INTERVAL 1 DAY) AS days(as_of)
          ON day BETWEEN as_of - INTERVAL 14 DAY AND as_of
        GROUP BY as_of, host, hostid, filesystem
    ), projected AS (
        SELECT *, CASE WHEN growth > 0.01 AND days_observed >= 5 THEN (100 - level) / growth END AS days_left
        FROM trend
    )
    SELECT * EXCLUDE (level, growth, days_left),
           {round_half_up("level", 2)} AS pct_used_current, {round_half_up("100 - level", 2)} AS pct_free,
           {round_half_up("growth", 4)} AS pct_per_day, {round_half_up("days_left", 1)} AS days_to_full,
           CASE WHEN days_since_last_report >= 2 THEN 'stale'
                WHEN days_left <= 7 OR level >= 95 THEN 'critical'
                WHEN days_left <= 30 OR level >= 85 THEN 'warning'
                WHEN days_left <= 90 THEN 'trending' ELSE 'ok' END AS status
    FROM projected
    """


DEDUPLICATED_ROLLUPS = deduplicate_rollups_sql("FROM bronze_trends")
METRIC_HOURS = metric_hours_sql("FROM bronze_trends")
FILESYSTEM_DAILY = filesystem_daily_sql(METRIC_HOURS)
DAILY_LEVELS = f"""
SELECT host, hostid, filesystem, day, pct_used_last AS level FROM ({FILESYSTEM_DAILY}) WHERE level IS NOT NULL
"""

# RE2 has no lookahead, so capture the character after an instance id and restore it with a backreference.
GROUP_KEY = r"""
regexp_replace(
    regexp_replace(name, '_[0-9a-fA-F]{5,10}([^\pL\pN_]|$)', '_*\1', 'g'),
    '\p{Nd}+\.\p{Nd}+\.\p{Nd}+(\.\p{Nd}+)?', '*', 'g')
"""
SEVERITY_CODE = "CASE WHEN regexp_full_match(coalesce(severity, '0'), '[0-5]') THEN coalesce(severity, '0')::int END"


def severity_label(code: str) -> str:
    labels = (
        "['Not classified', 'Information', 'Warning', 'Average', 'High', 'Disaster']"
    )
    return f"coalesce({labels}[{code} + 1], 'Unknown')"


def enrich_problems_sql(problems_query: str) -> str:
    """Return SQL that enriches problems with their group key, severity ``code`` and their trigger's hosts and items."""
    return f"""
    SELECT p.*, {GROUP_KEY} AS group_key, {SEVERITY_CODE} AS code, hosts[1].hostid AS hostid,
           coalesce(hosts[1].host, 'unknown') AS host, items[1].itemid AS itemid,
           list_distinct([entry.hostid FOR entry IN hosts]) AS all_hostids,
           list_distinct([entry.itemid FOR entry IN items]) AS all_itemids
    FROM ({problems_query}) AS p LEFT JOIN api_triggers ON triggerid = objectid
    """


PROBLEMS = enrich_problems_sql("FROM api_problems")
