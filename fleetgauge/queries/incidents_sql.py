"""DuckDB reference SQL for the expected results of the ``incidents`` queries."""

from fleetgauge.queries.defaults import EXPORTED_AT
from fleetgauge.queries.layers_sql import (
    PROBLEMS,
    enrich_problems_sql,
    json_string,
    json_member,
    severity_label,
    is_strict_json,
    timestamp,
)
from fleetgauge.queries.samples_sql import RECENT_TRENDS

_TRIAGE_FIELDS = "headline, probable_cause, blast_radius, first_action, confidence"
_TAGS = "coalesce([concat(entry.tag, ': ', entry.value) FOR entry IN tags], [])"


def open_problems_sql(min_severity: int) -> str:
    return f"SELECT *, {EXPORTED_AT} AS poll_clock FROM ({PROBLEMS}) WHERE r_clock = 0 AND code >= {min_severity}"


def incidents_sql(problems_query: str) -> str:
    return f"""
    SELECT poll_clock, group_key, if(count(DISTINCT host) >= 3, 'fleet', 'single') AS kind,
           if(count(DISTINCT m.name) = 1, min(m.name),
              printf('%s  (+%d name variants)', min(m.name), count(DISTINCT m.name) - 1)) AS name,
           count(DISTINCT m.name) AS name_variants, count(*) AS instances, list_sort(list(DISTINCT host)) AS hosts,
           count(DISTINCT host) AS host_count, max(code) AS severity, {severity_label("max(code)")} AS severity_label,
           min(clock) AS first_seen_epoch, strftime({timestamp("min(clock)")}, '%Y-%m-%d %H:%M:%S') AS first_seen,
           list(eventid ORDER BY eventid DESC) AS event_ids, max(eventid) AS lead_eventid
    FROM ({problems_query}) AS m GROUP BY poll_clock, group_key
    """


def _host_list_sql(max_hosts: int) -> str:
    overflow_suffix = f"if(host_count > {max_hosts}, ' (+' || (host_count - {max_hosts}) || ' more)', '')"
    return f"array_to_string(hosts[:{max_hosts}], ', ') || {overflow_suffix}"


# Tokenize each reply into quoted strings, braces and other text. Each opening brace at depth 0 starts a
# candidate JSON object.
_PARSED_REPLIES = rf"""
WITH texts AS (
    SELECT * EXCLUDE (content), [b.text FOR b IN content IF b.type = 'text' AND b.text IS NOT NULL] AS blocks,
           coalesce(array_to_string(blocks, ''), '') AS text
    FROM model_replies
), tokens AS (
    SELECT reply_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT reply_id, regexp_extract_all(text, '(?s)"(?:[^"\\]|\\.)*"?|[{{}}]|[^"{{}}]+') AS found FROM texts)
), depths AS (
    SELECT *, sum((token = '{{')::int - (token = '}}')::int) OVER (PARTITION BY reply_id ORDER BY place) AS depth
    FROM tokens
), spans AS (
    SELECT *, count(*) FILTER (token = '{{' AND depth = 1) OVER (PARTITION BY reply_id ORDER BY place) AS span_no
    FROM depths WHERE depth > 0 OR (depth = 0 AND token = '}}')
), objects AS MATERIALIZED (
    SELECT reply_id, arg_min(candidate, span_no)::json AS object
    FROM (SELECT reply_id, span_no, string_agg(token, '' ORDER BY place) AS candidate FROM spans GROUP BY ALL)
    WHERE {is_strict_json("candidate")} GROUP BY reply_id
)
SELECT texts.*, object IS NOT NULL AS parsed,
       {", ".join(f"{json_string(json_member('object', name))} AS {name}" for name in _TRIAGE_FIELDS.split(", "))}
FROM texts LEFT JOIN objects USING (reply_id)
"""


def triaged_incidents_sql(incidents_query: str, reply_id_agg: str = "max") -> str:
    """Return SQL that adds triage columns to incidents, using the reply selected by the ``reply_id_agg`` aggregate."""
    return f"""
    SELECT i.*, reply_id,
           CASE WHEN reply_id IS NULL THEN 'error' WHEN parsed THEN 'parsed'
                WHEN stop_reason = 'max_tokens' THEN 'truncated' ELSE 'invalid' END AS outcome,
           CASE WHEN outcome != 'error' THEN coalesce(r.headline, name) END AS headline,
           CASE outcome WHEN 'parsed' THEN coalesce(r.probable_cause, '-') WHEN 'truncated' THEN 'Reply was truncated.'
                WHEN 'invalid' THEN 'Reply was not valid JSON.' END AS probable_cause,
           CASE WHEN parsed THEN coalesce(r.blast_radius, '-') WHEN NOT parsed THEN 'unknown' END AS blast_radius,
           CASE WHEN parsed THEN coalesce(r.first_action, '-')
                WHEN NOT parsed THEN 'Read the raw reply in the log.' END AS first_action,
           CASE WHEN outcome != 'error' THEN coalesce(r.confidence, 'low') END AS confidence,
           CASE WHEN NOT parsed THEN left(text, 2000) END AS raw_text
    FROM ({incidents_query}) AS i
    LEFT JOIN (SELECT * FROM ({_PARSED_REPLIES}) QUALIFY reply_id = {reply_id_agg}(reply_id) OVER (PARTITION BY eventid)) AS r
      ON r.eventid = i.lead_eventid
    """


_INCIDENTS = incidents_sql(open_problems_sql(2))
_TRIAGED = triaged_incidents_sql(_INCIDENTS)
_NOTIFIED_INCIDENTS = f"SELECT * FROM ({_TRIAGED}) WHERE outcome != 'error'"

ACTIVE_PROBLEMS = f"""
SELECT eventid, name, clock, code AS severity, {severity_label("code")} AS severity_label, hostid, host, itemid,
       {_TAGS} AS tags
FROM ({open_problems_sql(2)})
"""

FIRING_TRIGGERS = f"""
SELECT triggerid, description, [entry.host FOR entry IN hosts] AS hosts, [entry.key_ FOR entry IN items] AS item_keys
FROM api_triggers WHERE triggerid IN (SELECT objectid FROM ({open_problems_sql(2)}))
"""

GROUP_KEYS = f"SELECT eventid, group_key, {severity_label('code')} AS severity_label FROM ({PROBLEMS})"

HOST_NEIGHBOURHOODS = f"""
SELECT hostid, count(*) AS open_problems, count(DISTINCT name) AS distinct_names, list_sort(list(name)) AS names,
       max(code) AS worst_severity, min(clock) AS oldest_clock
FROM (SELECT name, code, clock, unnest(all_hostids) AS hostid FROM ({PROBLEMS}) WHERE r_clock = 0) GROUP BY hostid
"""

RANKED_INCIDENTS = f"""
SELECT group_key,
       row_number() OVER (ORDER BY kind = 'single', severity DESC, first_seen_epoch, lead_eventid DESC)
           AS incident_rank,
       * EXCLUDE (poll_clock, group_key)
FROM ({_INCIDENTS})
"""

INCIDENT_CONTEXTS = f"""
SELECT group_key, i.name AS problem, i.severity_label AS severity, kind, hosts AS affected_hosts, host_count,
       first_seen, tags,
       CASE WHEN kind = 'single' THEN coalesce([other FOR other IN names IF other != i.name], []) END
           AS other_problems_on_host,
       t.item AS trend_item, t.units AS trend_units, t.samples AS trend_samples, t.latest AS trend_latest,
       t.first_in_window AS trend_first_in_window, t.min AS trend_min, t.max AS trend_max, t.mean AS trend_mean,
       CASE WHEN name_variants > 1 THEN printf(
           'This incident joins %d alerts under %d names that differ only in instance ids or versions.',
           instances, name_variants) END AS merged_note,
       CASE WHEN kind = 'fleet' THEN printf(
           'The alert is open on %d hosts at the same time, which points to a cause that they share.',
           host_count) END AS note
FROM ({_INCIDENTS}) AS i JOIN ({ACTIVE_PROBLEMS}) AS p ON p.eventid = lead_eventid
LEFT JOIN ({HOST_NEIGHBOURHOODS}) AS n ON n.hostid = p.hostid
LEFT JOIN ({RECENT_TRENDS}) AS t ON t.itemid = p.itemid AND kind = 'single'
"""

REPLY_FIELDS = f"SELECT reply_id, parsed, {_TRIAGE_FIELDS} FROM ({_PARSED_REPLIES})"

REPLY_HEALTH = f"""
SELECT coalesce(model_name, '') AS model_name, count(*) AS replies, count(*) FILTER (r.parsed) AS parsed,
       count(*) FILTER (NOT r.parsed AND stop_reason = 'max_tokens') AS truncated,
       count(*) FILTER (NOT r.parsed AND stop_reason IS DISTINCT FROM 'max_tokens') AS invalid,
       count(*) FILTER (r.parsed AND list_count([{_TRIAGE_FIELDS}]) < 5) AS incomplete,
       count(*) FILTER (confidence NOT IN ('high', 'medium', 'low')) AS odd_confidence,
       avg(length(text)) AS mean_length
FROM ({_PARSED_REPLIES}) AS r GROUP BY 1
"""

TRIAGE_RESULTS = f"SELECT group_key, lead_eventid, reply_id, outcome, {_TRIAGE_FIELDS}, raw_text FROM ({_TRIAGED})"

# All chat card fields except the serialized JSON, whose exact formatting SQL cannot guarantee.
CHAT_CARD_PARTS = f"""
SELECT group_key, headline,
       CASE confidence WHEN 'high' THEN 'attention' WHEN 'medium' THEN 'warning' WHEN 'low' THEN 'accent'
            ELSE 'default' END AS color,
       severity_label AS severity, host_count || ': ' || {_host_list_sql(8)} AS hosts_fact, first_seen, confidence,
       ['**Probable cause:** ' || probable_cause, '**Blast radius:** ' || blast_radius,
        '**First action:** ' || first_action] AS sections
FROM ({_NOTIFIED_INCIDENTS})
"""

WRITEBACK_NOTES = f"""
SELECT group_key, 'event.acknowledge' AS api_method, 4 AS action, event_ids,
       left(concat_ws(chr(10), '[triage — ' || confidence || ' confidence]', headline, '',
                      'Probable cause: ' || probable_cause, 'Blast radius: ' || blast_radius,
                      'First action: ' || first_action), 2048) AS message
FROM ({_NOTIFIED_INCIDENTS})
"""

TEXT_REPORTS = f"""
SELECT group_key,
       concat_ws(chr(10), repeat('=', 78), '[' || severity_label || '] ' || headline, repeat('=', 78),
                 'Trigger      : ' || name, printf('Hosts (%2d)   : ', host_count) || {_host_list_sql(6)},
                 'First seen   : ' || first_seen, '',
                 'Probable cause (' || upper(replace(confidence, 'ß', 'ss')) || ' confidence):', '  ' || probable_cause,
                 '', 'Blast radius:', '  ' || blast_radius, '', 'First action:', '  ' || first_action, '') AS report
FROM ({_NOTIFIED_INCIDENTS})
"""

DELIVERY_OUTCOMES = f"""
SELECT group_key, lead_eventid,
       if(lead_eventid % 7 = 0, [], ['chat']) || if(lead_eventid % 11 = 0, [], ['writeback']) AS delivered_to,
       if(lead_eventid % 7 = 0, ['chat'], []) || if(lead_eventid % 11 = 0, ['writeback'], []) AS failed_sinks,
       if(lead_eventid % 11 = 0, 0, instances) AS events_annotated
FROM ({_NOTIFIED_INCIDENTS})
"""

MERGED_SEEN_SET = f"""
SELECT eventid, eventid NOT IN (FROM seen_events) AS added,
       eventid IN (SELECT eventid FROM api_problems WHERE r_clock = 0) AS still_open,
       row_number() OVER (ORDER BY eventid DESC) <= 5000 AS within_cap
FROM (FROM seen_events UNION SELECT unnest(event_ids) FROM ({_NOTIFIED_INCIDENTS}))
"""

# Incidents per recorded poll, each with its count of events not yet seen as of that poll.
POLLED_INCIDENTS = f"""
WITH members AS (SELECT * FROM ({enrich_problems_sql("SELECT DISTINCT * FROM poll_snapshots")}) WHERE code >= 2),
polled AS (
    SELECT *, lead_eventid IN (SELECT eventid FROM model_replies) AS answered FROM ({incidents_sql("FROM members")})
), handled AS (SELECT poll_clock, unnest(event_ids) AS eventid FROM polled WHERE answered),
unseen AS (
    SELECT poll_clock, group_key, count(*) AS events FROM members AS m
    WHERE eventid NOT IN (FROM seen_events)
      AND NOT EXISTS (FROM handled AS h WHERE h.eventid = m.eventid AND h.poll_clock < m.poll_clock)
    GROUP BY ALL
)
SELECT polled.*, coalesce(events, 0) AS new_events FROM polled LEFT JOIN unseen USING (poll_clock, group_key)
"""

POLL_COUNTS = f"""
SELECT poll_clock, coalesce(sum(instances), 0)::bigint AS problems, count(group_key) AS incidents,
       count(*) FILTER (new_events > 0) AS new_incidents,
       count(*) FILTER (new_events > 0 AND NOT answered) AS unanswered
FROM (SELECT DISTINCT poll_clock FROM poll_snapshots) LEFT JOIN ({POLLED_INCIDENTS}) USING (poll_clock)
GROUP BY poll_clock
"""

_NEW_INCIDENTS = f"""
SELECT t.*, new_events, c.tags, c.other_problems_on_host, c.trend_latest
FROM ({_TRIAGED}) AS t JOIN ({INCIDENT_CONTEXTS}) AS c USING (group_key)
JOIN (SELECT group_key, count(*) AS new_events FROM ({open_problems_sql(2)}) ANTI JOIN seen_events USING (eventid) GROUP BY ALL)
USING (group_key)
"""

POLL_OUTCOMES = f"""
SELECT group_key, kind, severity, host_count, instances, lead_eventid, new_events,
       len(other_problems_on_host) AS other_problems, trend_latest, outcome, {_TRIAGE_FIELDS},
       if(outcome = 'error', [], ['chat', 'writeback']) AS delivered_to
FROM ({_NEW_INCIDENTS})
"""

LOG_RECORDS = f"""
SELECT strftime({timestamp(EXPORTED_AT)}, '%Y-%m-%dT%H:%M:%S') AS logged_at, name AS problem,
       severity_label AS severity, kind, hosts AS affected_hosts, tags, trend_latest, headline, confidence, raw_text,
       ['chat', 'writeback'] AS delivered_to
FROM ({_NEW_INCIDENTS}) WHERE outcome != 'error'
"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN was.{name} IS DISTINCT FROM replay.{name} THEN '{name}' END"
    for name in _TRIAGE_FIELDS.split(", ")
)
REPLAY_COMPARISON = f"""
SELECT group_key, was.lead_eventid, was.name AS problem, was.outcome AS logged_outcome,
       was.confidence AS logged_confidence, replay.outcome AS replay_outcome, replay.headline AS replay_headline,
       replay.confidence AS replay_confidence,
       list_filter([{_CHANGED_FIELDS}], lambda field: field IS NOT NULL) AS changed_fields,
       was.outcome = 'parsed' AND replay.outcome != 'parsed' AS regressed
FROM ({_NEW_INCIDENTS}) AS was JOIN ({triaged_incidents_sql(_INCIDENTS, "min")}) AS replay USING (group_key)
WHERE was.outcome != 'error'
"""

DISPATCHED_CALLS = f"""
SELECT group_key, unnest(if(outcome = 'error', ['model'], ['model', 'chat', 'writeback'])) AS stage,
       row_number() OVER (ORDER BY kind = 'single', severity DESC, first_seen_epoch, lead_eventid DESC) AS queue_rank,
       kind, severity,
       strftime(timezone('Europe/Berlin', to_timestamp(first_seen_epoch)), '%Y-%m-%d %H:%M:%S') AS first_seen,
       outcome != 'error' AS succeeded
FROM ({_NEW_INCIDENTS})
"""
