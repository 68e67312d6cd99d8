"""DuckDB SQL reference queries for the expected results of ``samples``."""

from fleetgauge.queries.defaults import EXPORTED_AT
from fleetgauge.queries.layers_sql import NUMERIC_ITEMS, NUMERIC_SAMPLES, round_half_up

HOURLY_ROLLUPS_WITH_LAST = f"""
SELECT itemid, (floor(s.clock / 3600) * 3600)::bigint AS clock, count(*)::int AS num, min(value) AS value_min,
       avg(value) AS value_avg, max(value) AS value_max, last(value ORDER BY s.clock, ns) AS value_last
FROM ({NUMERIC_SAMPLES}) AS s SEMI JOIN ({NUMERIC_ITEMS}) USING (itemid) GROUP BY 1, 2
"""
HOURLY_ROLLUPS = f"SELECT * EXCLUDE (value_last) FROM ({HOURLY_ROLLUPS_WITH_LAST})"

RECENT_TRENDS = f"""
WITH kept AS (
    SELECT * FROM ({NUMERIC_SAMPLES}) WHERE clock BETWEEN {EXPORTED_AT} - 21600 AND {EXPORTED_AT}
    QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY clock DESC, ns DESC) <= 200
)
SELECT itemid, coalesce(name, '') AS item, coalesce(units, '') AS units, 6 AS window_hours, count(*) AS samples,
       last(value ORDER BY clock, ns) AS latest, first(value ORDER BY clock, ns) AS first_in_window,
       min(value) AS min, max(value) AS max, {round_half_up("avg(value)", 4)} AS mean
FROM kept JOIN ({NUMERIC_ITEMS}) USING (itemid) GROUP BY ALL
"""

OLDEST_SAMPLES = f"""
SELECT DISTINCT itemid, clock, ns, value FROM api_history JOIN api_items USING (itemid)
WHERE value_type = '0' AND key_ IN ('system.cpu.util', 'vm.memory.util')
  AND clock BETWEEN {EXPORTED_AT} - 86400 AND {EXPORTED_AT}
ORDER BY clock, itemid, ns LIMIT 100000
"""

BUSY_INTERVALS = f"""
WITH readings AS (
    SELECT s.*, key_, hosts[1].hostid AS hostid FROM ({NUMERIC_SAMPLES}) AS s JOIN api_items USING (itemid)
), marked AS (
    SELECT *, coalesce(lag(value) OVER series >= 85 AND clock - lag(clock) OVER series <= 300, false) AS continues
    FROM readings WHERE key_ = 'system.cpu.util' WINDOW series AS (PARTITION BY itemid ORDER BY clock, ns)
), numbered AS (
    SELECT *, sum((NOT continues)::int) OVER (PARTITION BY itemid ORDER BY clock, ns) AS run_no
    FROM marked WHERE value >= 85
), runs AS (
    SELECT itemid, min(clock) AS start_clock, max(clock) AS end_clock, hostid, count(*) AS samples,
           avg(value) AS cpu_mean, max(value) AS cpu_peak
    FROM numbered GROUP BY itemid, hostid, run_no HAVING end_clock - start_clock >= 1800
)
SELECT runs.*, max(m.value) AS memory_peak
FROM runs LEFT JOIN (FROM readings WHERE key_ = 'vm.memory.util') AS m
  ON m.hostid = runs.hostid AND m.clock BETWEEN start_clock AND end_clock
GROUP BY ALL
"""
