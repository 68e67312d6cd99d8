"""DuckDB SQL reference implementations of the queries in ``capacity``."""

from fleetgauge.functions.times import utc_date
from fleetgauge.queries.defaults import (
    HOLDOUT_START,
    LAST_LOAD,
    LAST_LOAD_DAY,
    RECORDS_SINCE,
)
from fleetgauge.queries.layers_sql import (
    DAILY_LEVELS,
    FILESYSTEM_DAILY,
    METRIC_HOURS,
    PARSED_ITEMS,
    PROBLEMS,
    headroom_between_sql,
    regression_slope,
)
from fleetgauge.queries.marts_sql import HOST_HEADROOM

_LAST_DAY = f"TIMESTAMP '{LAST_LOAD_DAY}'"
_USAGE_HOURS = f"""
SELECT * FROM ({METRIC_HOURS}) WHERE metric_family IN ('system.cpu.util', 'vm.memory.util') AND value_avg IS NOT NULL
"""

WORST_VOLUMES = f"""
SELECT day, host, count(*) OVER (PARTITION BY day, host) AS volumes, pct_used_last AS worst_volume_pct,
       CASE WHEN pct_used_last IS NOT NULL THEN d.hostid END AS hostid,
       CASE WHEN pct_used_last IS NOT NULL THEN d.filesystem END AS filesystem
FROM ({FILESYSTEM_DAILY}) AS d
QUALIFY row_number() OVER (PARTITION BY day, host ORDER BY pct_used_last DESC NULLS LAST, d.filesystem, d.hostid) = 1
"""

HEADROOM_HISTORY = f"""
WITH history AS ({headroom_between_sql(FILESYSTEM_DAILY, utc_date(RECORDS_SINCE), LAST_LOAD_DAY)})
SELECT as_of, host, hostid, filesystem, days_observed, pct_used_current, days_to_full, status, previous_status,
       coalesce(previous_status != status, false) AS changed
FROM history
LEFT JOIN (SELECT as_of + INTERVAL 1 DAY AS as_of, host, hostid, filesystem, status AS previous_status FROM history)
USING (as_of, host, hostid, filesystem)
"""

PROJECTION_ERRORS = f"""
WITH levels AS ({DAILY_LEVELS}), forecasts AS (
    SELECT host, hostid, filesystem, today.day AS as_of, today.level AS baseline,
           {regression_slope("past.level", "date_diff('day', today.day, past.day)")} AS growth
    FROM levels AS today JOIN levels AS past USING (host, hostid, filesystem)
    WHERE past.day BETWEEN today.day - INTERVAL 14 DAY AND today.day
    GROUP BY ALL HAVING count(*) >= 5
), scored AS (
    SELECT as_of, date_diff('day', as_of, day)::int AS horizon_days, abs(baseline - level) AS naive_error,
           abs(least(100, greatest(0, baseline + growth * horizon_days)) - level) AS error
    FROM forecasts JOIN levels USING (host, hostid, filesystem) WHERE horizon_days BETWEEN 1 AND 7
)
SELECT as_of, horizon_days, count(*) AS forecasts, avg(error) AS mean_abs_error, max(error) AS max_abs_error,
       avg(naive_error) AS naive_mean_abs_error
FROM scored GROUP BY ALL
"""

ROBUST_GROWTH = f"""
WITH levels AS (SELECT * FROM ({DAILY_LEVELS}) WHERE day BETWEEN {_LAST_DAY} - INTERVAL 14 DAY AND {_LAST_DAY}),
slopes AS (
    SELECT host, hostid, filesystem,
           list_sort(list((b.level - a.level) / date_diff('day', a.day, b.day)))[(count(*) + 1) // 2] AS pct_per_day
    FROM levels AS a JOIN levels AS b USING (host, hostid, filesystem) WHERE a.day < b.day GROUP BY ALL
), volumes AS (
    SELECT host, hostid, filesystem, count(*) AS days_observed, arg_max(level, day) AS pct_used_current
    FROM levels GROUP BY ALL
)
SELECT *, CASE WHEN pct_per_day > 0.01 AND days_observed >= 5
               THEN (100 - pct_used_current) / pct_per_day END AS days_to_full
FROM volumes LEFT JOIN slopes USING (host, hostid, filesystem)
"""

ALERT_COVERAGE = f"""
WITH alerts AS (
    SELECT eventid, clock, unnest(all_itemids) AS itemid FROM ({PROBLEMS})
    WHERE clock <= {LAST_LOAD} AND (r_clock = 0 OR r_clock > {LAST_LOAD})
)
SELECT host, hostid, filesystem, status, count(DISTINCT eventid) AS open_problems, min(clock) AS first_alert_clock,
       CASE WHEN status IN ('critical', 'warning') THEN if(open_problems > 0, 'alerted', 'unalerted')
            ELSE if(open_problems > 0, 'alert_only', 'quiet') END AS verdict
FROM ({HOST_HEADROOM})
LEFT JOIN (FROM alerts JOIN ({PARSED_ITEMS}) USING (itemid) WHERE measurement_mode = 'pused')
USING (host, hostid, filesystem)
GROUP BY host, hostid, filesystem, status
"""

REPORTING_GAPS = f"""
WITH reports AS (SELECT DISTINCT hostid, day FROM ({METRIC_HOURS}) WHERE hostid != 0), silent AS (
    SELECT hostid, unnest(generate_series(min(day), {_LAST_DAY}, INTERVAL 1 DAY)) AS day FROM reports GROUP BY hostid
    EXCEPT FROM reports
)
SELECT hostid, min(day) AS gap_start, max(day) AS gap_end, count(*)::int AS days, max(day) = {_LAST_DAY} AS ongoing
FROM (SELECT *, day::date - (row_number() OVER (PARTITION BY hostid ORDER BY day))::int AS gap FROM silent)
GROUP BY hostid, gap
"""

COVERAGE_DROPS = f"""
WITH reports AS (SELECT DISTINCT host, day FROM ({FILESYSTEM_DAILY})),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM reports),
rosters AS (SELECT day, list_distinct(list(host)) AS hosts FROM calendar LEFT JOIN reports USING (day) GROUP BY day),
compared AS (
    SELECT *, lag(hosts, 1, []) OVER (ORDER BY day) AS earlier,
           max(len(hosts)) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM rosters
)
SELECT day, len(hosts) AS hosts_reporting, len(earlier) - len(list_intersect(hosts, earlier)) AS hosts_lost,
       len(hosts) - len(list_intersect(hosts, earlier)) AS hosts_gained, baseline,
       coalesce(5 * len(hosts) < 4 * baseline, false) AS is_drop
FROM compared
"""

HOST_UTILISATION = f"""
SELECT hostid, host, metric_family, count(*) AS hours_observed,
       weighted_avg(value_avg, CASE WHEN sample_count > 0 THEN sample_count END) AS mean_pct,
       list_sort(list(value_avg))[(50 * count(*) + 99) // 100] AS p50_pct,
       list_sort(list(value_avg))[(95 * count(*) + 99) // 100] AS p95_pct,
       max(value_max) AS peak_pct, count(*) FILTER (value_avg >= 85) AS busy_hours
FROM ({_USAGE_HOURS}) GROUP BY ALL
"""

SEASONAL_ANOMALIES = f"""
WITH usage AS (SELECT *, hour(hour_ts) AS hour FROM ({_USAGE_HOURS})), baselines AS (
    SELECT itemid, hour, count(*) AS baseline_hours, avg(value_avg) AS expected,
           greatest(stddev_samp(value_avg), 1) AS spread
    FROM usage WHERE clock_epoch < {HOLDOUT_START} GROUP BY ALL HAVING count(*) >= 7
)
SELECT itemid, hour_ts, hostid, metric_family, value_avg, baseline_hours, expected, spread,
       (value_avg - expected) / spread AS z_score
FROM usage JOIN baselines USING (itemid, hour) WHERE clock_epoch >= {HOLDOUT_START} AND abs(z_score) >= 3
"""

STORAGE_DEMAND = f"""
WITH sizes AS (
    SELECT host, hostid, filesystem, measurement_mode AS size_source,
           if(measurement_mode = 'total', value_avg, 100 * value_avg / (100 - pct_used_avg)) AS size_bytes
    FROM ({METRIC_HOURS}) LEFT JOIN ({FILESYSTEM_DAILY}) USING (host, hostid, filesystem, day)
    WHERE value_avg > 0 AND day <= DATE '{LAST_LOAD_DAY}'
      AND (measurement_mode = 'total' OR measurement_mode = 'free' AND pct_used_avg < 99.9)
    QUALIFY row_number() OVER (
        PARTITION BY host, hostid, filesystem ORDER BY measurement_mode = 'free', hour_ts DESC, itemid DESC) = 1
)
SELECT host, hostid, filesystem, status,
       pct_used_current + if(days_to_full IS NULL, 0, 90 * pct_per_day) AS projected_pct, size_source, size_bytes,
       size_bytes * pct_used_current / 100 AS used_bytes,
       if(projected_pct <= 85, size_bytes, size_bytes * projected_pct / 85) AS needed_bytes
FROM ({HOST_HEADROOM}) LEFT JOIN sizes USING (host, hostid, filesystem) WHERE status != 'stale'
"""
