"""Explicit schemas for all inputs. Schema inference is never used.

An *item* is one metric on one host, a *trigger* is an alert rule over items, and a *problem* is one firing of a
trigger. Clocks are epoch seconds. Codes and measurements are strings, as the server sends them.
"""

_HOST_LIST = "array<struct<hostid: bigint, host: string>>"
_ITEM_LIST = "array<struct<itemid: bigint, name: string, key_: string, units: string>>"
_TAG_LIST = "array<struct<tag: string, value: string>>"

HOSTS = (
    "hostid bigint, host string, status string, interfaces array<struct<ip: string>>"
)
ITEMS = (
    "itemid bigint, name string, key_ string, units string, delay string, value_type string, status string,"
    f" lastvalue string, hosts {_HOST_LIST}"
)
HISTORY = "itemid bigint, clock bigint, ns int, value string"
TRENDS = (
    "itemid bigint, clock bigint, num string, value_min string, value_avg string, value_max string,"
    " visible_at bigint"
)
BRONZE_TRENDS = (
    "itemid bigint, clock bigint, num int, value_min double, value_avg double, value_max double,"
    " _loaded_at timestamp_ntz"
)
RESPONSES = "call_id bigint, api_method string, http_status int, body string"
TRIGGERS = (
    f"triggerid bigint, description string, hosts {_HOST_LIST}, items {_ITEM_LIST}"
)
PROBLEMS = (
    "eventid bigint, objectid bigint, name string, clock bigint, r_clock bigint, severity string,"
    f" tags {_TAG_LIST}"
)
SNAPSHOTS = (
    "poll_clock bigint, eventid bigint, objectid bigint, name string, clock bigint, severity string,"
    f" tags {_TAG_LIST}"
)
SEEN_EVENTS = "eventid bigint"
PUSHED_ALERTS = "request_id bigint, received_at timestamp_ntz, body string"
MODEL_REPLIES = (
    "reply_id bigint, eventid bigint, model_name string, stop_reason string,"
    " content array<struct<type: string, text: string>>"
)

EXPORTED_TABLES = {
    "api_hosts": HOSTS,
    "api_items": ITEMS,
    "api_history": HISTORY,
    "api_trends": TRENDS,
    "api_responses": RESPONSES,
    "api_triggers": TRIGGERS,
    "api_problems": PROBLEMS,
    "bronze_trends": BRONZE_TRENDS,
    "poll_snapshots": SNAPSHOTS,
    "seen_events": SEEN_EVENTS,
    "pushed_alerts": PUSHED_ALERTS,
    "model_replies": MODEL_REPLIES,
}
