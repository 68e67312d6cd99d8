"""DuckDB SQL reference implementations of the queries in ``alerts``."""

from fleetgauge.queries.defaults import EXPORTED_AT, RECORDS_SINCE
from fleetgauge.queries.layers_sql import (
    NUMERIC_ITEMS,
    NUMERIC_SAMPLES,
    PROBLEMS,
    severity_label,
    timestamp,
)

_OPEN_AT_MOMENT = (
    "clock <= moment AND moment < if(r_clock = 0, 9223372036854775807, r_clock)"
)

CORRELATION_SAVINGS = f"""
WITH moments AS (FROM generate_series({RECORDS_SINCE} + 6 * 3600, {EXPORTED_AT}, 86400) AS days(moment)),
open_alerts AS (FROM moments LEFT JOIN (FROM ({PROBLEMS}) WHERE code >= 2) ON {_OPEN_AT_MOMENT}),
sizes AS (
    SELECT moment, count(*) FILTER (hosts >= 3) AS fleet_incidents, max(instances) AS largest_incident
    FROM (
        SELECT moment, group_key, count(eventid) AS instances, count(DISTINCT host) AS hosts
        FROM open_alerts GROUP BY ALL
    )
    GROUP BY moment
)
SELECT {timestamp("moment")} AS snapshot_at, count(eventid) AS problems, count(DISTINCT name) AS exact_names,
       count(DISTINCT group_key) AS incidents, fleet_incidents, largest_incident
FROM open_alerts JOIN sizes USING (moment) GROUP BY ALL
"""

MASK_CANDIDATES = f"""
WITH keys AS (SELECT group_key, string_split(group_key, ' ') AS words, count(*) AS fired FROM ({PROBLEMS}) GROUP BY ALL)
SELECT array_to_string(list_transform(words, lambda word, place: if(place = word_no, '<?>', word)), ' ') AS pattern,
       word_no, count(*) AS key_count, sum(fired)::bigint AS problems, min(group_key) AS example
FROM (SELECT *, generate_subscripts(words, 1)::int AS word_no FROM keys)
GROUP BY 1, 2 HAVING key_count >= 3
"""

RESOLUTION_TIMES = f"""
SELECT group_key, count(*) AS problems, count(*) - count(seconds) AS still_open, count(seconds) AS resolved,
       avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds NULLS LAST)[(50 * count(seconds) + 99) // 100] AS p50_seconds,
       list(seconds ORDER BY seconds NULLS LAST)[(90 * count(seconds) + 99) // 100] AS p90_seconds,
       max(seconds) AS max_seconds
FROM (SELECT group_key, CASE WHEN r_clock != 0 THEN greatest(r_clock - clock, 0) END AS seconds FROM ({PROBLEMS}))
GROUP BY group_key
"""

FLAPPING_TRIGGERS = """
SELECT objectid, arg_max(name, eventid) AS name, count(*) AS problems,
       count(*) FILTER (burst >= 5) AS flapping_problems,
       max(burst) AS peak_burst, first(clock ORDER BY burst DESC, clock) AS peak_clock
FROM (SELECT *, count(*) OVER (PARTITION BY objectid ORDER BY clock RANGE 3599 PRECEDING) AS burst FROM api_problems)
GROUP BY objectid HAVING peak_burst >= 5
"""

OPEN_TIMELINE = f"""
SELECT {timestamp("moment")} AS hour_ts, {severity_label("code")} AS severity_label, count(*) AS open_problems,
       count(DISTINCT hostid) AS hosts
FROM generate_series({RECORDS_SINCE}, {EXPORTED_AT}, 3600) AS hours(moment) JOIN ({PROBLEMS}) ON {_OPEN_AT_MOMENT}
GROUP BY ALL
"""

PROBLEM_TIME = f"""
WITH spans AS (
    SELECT hostid, midnight, greatest(clock, midnight) AS opens,
           least(nullif(r_clock, 0), midnight + 86400, {EXPORTED_AT}) AS closes, eventid
    FROM (SELECT eventid, clock, r_clock, unnest(all_hostids) AS hostid FROM ({PROBLEMS}) WHERE code >= 4),
         range({RECORDS_SINCE}, {EXPORTED_AT}, 86400) AS days(midnight)
    WHERE opens < closes
), stretches AS (
    SELECT *, lead(edge) OVER (PARTITION BY hostid, midnight ORDER BY edge) - edge AS seconds
    FROM (SELECT DISTINCT hostid, midnight, unnest([opens, closes]) AS edge FROM spans)
), covered AS (
    SELECT hostid, midnight, edge, seconds, list(eventid) AS events
    FROM stretches JOIN spans USING (hostid, midnight) WHERE opens <= edge AND edge < closes GROUP BY ALL
)
SELECT hostid, {timestamp("midnight")} AS day, sum(seconds)::bigint AS problem_seconds,
       len(list_distinct(flatten(list(events)))) AS problems, max(len(events)) AS peak_open
FROM covered GROUP BY ALL
"""

METRIC_AT_ALERT = f"""
SELECT eventid, itemid, count(*) AS samples, max(s.clock) AS latest_clock,
       arg_max(value, (s.clock, ns)) AS latest_value, min(s.clock) AS first_clock,
       arg_min(value, (s.clock, ns)) AS first_value
FROM ({PROBLEMS}) AS p SEMI JOIN ({NUMERIC_ITEMS}) USING (itemid) JOIN ({NUMERIC_SAMPLES}) AS s USING (itemid)
WHERE s.clock BETWEEN p.clock - 21600 AND p.clock GROUP BY ALL
"""

PRECURSORS = f"""
WITH hosted AS (
    SELECT eventid, hostid, group_key, clock, count(*) OVER (PARTITION BY group_key) AS total
    FROM ({PROBLEMS}) WHERE hostid IS NOT NULL
)
SELECT a.group_key AS earlier_key, b.group_key AS later_key, count(DISTINCT b.eventid) AS preceded,
       count(DISTINCT hostid) AS hosts, count(DISTINCT b.eventid) / max(b.total) AS share
FROM hosted AS a JOIN hosted AS b USING (hostid)
WHERE a.group_key != b.group_key AND b.clock - a.clock BETWEEN 1 AND 600 GROUP BY ALL
"""

_GRAPH_CTES = """
named AS (
    FROM (SELECT triggerid, unnest(hosts).hostid AS hostid FROM api_triggers) SEMI JOIN api_hosts USING (hostid)
), edges AS MATERIALIZED (
    SELECT DISTINCT a.hostid, b.hostid AS neighbour FROM named AS a JOIN named AS b USING (triggerid)
    WHERE a.hostid != b.hostid
), nodes AS MATERIALIZED (
    SELECT hostid, host, count(neighbour) AS links FROM api_hosts LEFT JOIN edges USING (hostid) GROUP BY ALL
)
"""

LINKED_GROUPS = f"""
WITH RECURSIVE {_GRAPH_CTES}, reached(hostid, origin) AS (
    SELECT hostid, hostid FROM nodes
    UNION
    SELECT neighbour, origin FROM reached JOIN edges USING (hostid) WHERE origin < neighbour
)
SELECT hostid, host, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, links
FROM nodes JOIN (SELECT hostid, min(origin) AS group_id FROM reached GROUP BY hostid) USING (hostid)
"""

HOPS_FROM_DISASTERS = f"""
WITH RECURSIVE {_GRAPH_CTES}, walks(hostid, hops, source) AS (
    SELECT hostid, 0, hostid FROM nodes SEMI JOIN (FROM ({PROBLEMS}) WHERE r_clock = 0 AND code = 5) USING (hostid)
    UNION ALL
    SELECT neighbour, hops + 1, min(source) FROM walks JOIN edges USING (hostid)
    WHERE hops < (SELECT count(*) FROM nodes) GROUP BY neighbour, hops
)
SELECT hostid, min(hops) AS hops, arg_min(source, hops) AS nearest_source
FROM nodes LEFT JOIN walks USING (hostid) GROUP BY hostid
"""

PAGE_RANK = f"""
WITH RECURSIVE {_GRAPH_CTES}, ranks(iteration, hostid, links, score) AS (
    SELECT 0, hostid, links, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT own.iteration + 1, own.hostid, own.links,
           (0.15 + 0.85 * sum(if(own.links = 0, own.score, 0)) OVER ()) / count(*) OVER ()
               + 0.85 * coalesce(sum(other.score / other.links), 0)
    FROM ranks AS own LEFT JOIN edges USING (hostid) LEFT JOIN ranks AS other ON other.hostid = neighbour
    WHERE own.iteration < 20 GROUP BY own.iteration, own.hostid, own.links, own.score
)
SELECT hostid, links, score FROM ranks WHERE iteration = 20
"""

INCIDENT_LIFECYCLES = f"""
WITH spans AS (
    SELECT group_key, host, eventid, code, clock, if(r_clock = 0, 1e18::bigint, r_clock) AS until
    FROM ({PROBLEMS}) WHERE code >= 2 AND until > clock
), marked AS (
    SELECT *, clock > max(until) OVER (
        PARTITION BY group_key ORDER BY clock, eventid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
    FROM spans
), members AS MATERIALIZED (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY group_key ORDER BY clock) AS stretch FROM marked
), spread AS (
    SELECT group_key, stretch, moment AS clock, count(DISTINCT host) AS hosts
    FROM (SELECT DISTINCT group_key, stretch, clock AS moment FROM members) JOIN members USING (group_key, stretch)
    WHERE members.clock <= moment AND moment < until GROUP BY group_key, stretch, moment
)
SELECT group_key, min(clock) AS opened_clock, nullif(max(until), 1e18::bigint) AS closed_clock, count(*) AS problems,
       count(DISTINCT host) AS host_count, max(code) AS severity,
       first(eventid ORDER BY clock, eventid) AS first_eventid, max(hosts) AS peak_hosts,
       min(clock) FILTER (hosts >= 3) AS fleet_clock
FROM members JOIN spread USING (group_key, stretch, clock) GROUP BY group_key, stretch
"""
