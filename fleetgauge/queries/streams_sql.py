"""DuckDB SQL reference queries for the expected final state of the tables in ``streams``."""

from fleetgauge.queries import layers_sql, samples_sql
from fleetgauge.queries.incidents_sql import (
    POLLED_INCIDENTS,
    incidents_sql,
    open_problems_sql,
    triaged_incidents_sql,
)
from fleetgauge.queries.layers_sql import (
    LOADABLE_ROLLUPS,
    NUMERIC_SAMPLES,
    PARSED_ITEMS,
    PROBLEMS,
    json_string,
    json_member,
    is_strict_json,
    deduplicate_rollups_sql,
)

ARRIVED_ROLLUPS = f"SELECT * EXCLUDE (visible_at), visible_at - clock > 3600 AS late FROM ({LOADABLE_ROLLUPS})"
ITEM_HOURS = deduplicate_rollups_sql(
    "SELECT *, count(*) OVER (PARTITION BY itemid, clock) AS copies FROM bronze_trends"
)
FILESYSTEM_DAILY = layers_sql.FILESYSTEM_DAILY
HOURLY_ROLLUPS = samples_sql.HOURLY_ROLLUPS_WITH_LAST

LEVEL_CHANGES = f"""
WITH readings AS (
    SELECT itemid, clock, ns, host, filesystem, value,
           CASE WHEN value >= 95 THEN 'critical' WHEN value >= 85 THEN 'warning' ELSE 'ok' END AS level
    FROM ({NUMERIC_SAMPLES}) JOIN ({PARSED_ITEMS}) USING (itemid) WHERE measurement_mode = 'pused'
)
SELECT *, lag(level) OVER (PARTITION BY itemid ORDER BY clock, ns) AS previous_level
FROM readings QUALIFY level IS DISTINCT FROM previous_level
"""

STORMS = f"""
SELECT window_start, group_key, count(DISTINCT host) AS host_count, count(*) AS problems, max(code) AS severity,
       min(clock) AS first_clock
FROM (SELECT *, (floor(clock / 120)::bigint - unnest(range(5))) * 120 AS window_start FROM ({PROBLEMS}) WHERE code >= 2)
GROUP BY ALL HAVING host_count >= 3
"""

EPISODES = f"""
WITH marked AS (
    SELECT *, clock - lag(clock) OVER (PARTITION BY group_key ORDER BY clock) > 1800 AS after_silence
    FROM ({PROBLEMS}) WHERE code >= 2
)
SELECT group_key, min(clock) AS start_clock, max(clock) AS end_clock, count(*) AS problems, max(code) AS severity,
       max(eventid) AS lead_eventid
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY group_key ORDER BY clock) AS episode_no FROM marked)
GROUP BY group_key, episode_no
"""

PROBLEM_CHANGES = """
WITH states AS (SELECT DISTINCT poll_clock, eventid, name, coalesce(severity, '0') AS severity FROM poll_snapshots),
polls AS (SELECT poll_clock, lead(poll_clock) OVER (ORDER BY poll_clock) AS successor FROM states GROUP BY poll_clock),
carried AS (
    SELECT successor AS poll_clock, eventid, name, severity FROM states JOIN polls USING (poll_clock)
    WHERE successor IS NOT NULL
)
SELECT poll_clock, eventid,
       CASE WHEN carried.name IS NULL THEN 'opened' WHEN states.name IS NULL THEN 'closed' ELSE 'regraded' END
           AS change_type,
       coalesce(states.name, carried.name) AS name, states.severity, carried.severity AS previous_severity
FROM states FULL JOIN carried USING (poll_clock, eventid) WHERE states.severity IS DISTINCT FROM carried.severity
"""

_WELL_TYPED = " AND ".join(
    f"coalesce(json_type({json_member('payload', name)}), 'NULL') IN ('NULL', 'VARCHAR')"
    for name in ("trigger_name", "host", "severity")
)
_PUSHES = f"""
SELECT request_id, received_at, CASE WHEN {_WELL_TYPED} THEN {json_string(json_member("payload", "eventid"))} END AS eventid
FROM (SELECT *, (CASE WHEN {is_strict_json("body")} THEN body END)::json AS payload FROM pushed_alerts)
"""

FIRST_OBSERVATIONS = f"""
SELECT eventid,
       CASE WHEN requests IS NULL THEN 'poll' WHEN first_poll_clock IS NULL THEN 'push' ELSE 'both' END AS seen_by,
       coalesce(requests, 0) AS pushes, first_push_at, first_poll_clock,
       first_poll_clock - epoch(date_trunc('second', first_push_at))::bigint AS push_lead_seconds
FROM (
    SELECT eventid, count(*) AS requests, min(received_at) AS first_push_at FROM ({_PUSHES})
    WHERE eventid IS NOT NULL GROUP BY eventid
) FULL JOIN (SELECT eventid::varchar AS eventid, min(poll_clock) AS first_poll_clock FROM poll_snapshots GROUP BY 1)
USING (eventid)
"""

PUSH_RESULTS = f"""
SELECT request_id,
       CASE WHEN eventid IS NULL THEN 'invalid' WHEN group_key IS NULL THEN 'not_found' ELSE 'found' END AS status,
       eventid, group_key, kind, severity, host_count, lead_eventid, outcome, headline, confidence
FROM ({_PUSHES})
LEFT JOIN (SELECT *, unnest(event_ids)::varchar AS eventid FROM ({triaged_incidents_sql(incidents_sql(open_problems_sql(0)))})) USING (eventid)
"""

EMITTED_INCIDENTS = f"""
SELECT poll_clock, group_key, name, kind, severity, host_count, instances, lead_eventid, new_events, outcome, headline,
       confidence
FROM ({triaged_incidents_sql(POLLED_INCIDENTS)}) WHERE new_events > 0
"""
