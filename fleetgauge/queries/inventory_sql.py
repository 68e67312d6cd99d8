"""DuckDB reference SQL for the expected results of the ``inventory`` queries."""

from fleetgauge.queries.layers_sql import LOADED_ITEMS

HOST_INVENTORY = """
SELECT hostid, host,
       coalesce(nullif(array_to_string([i.ip FOR i IN interfaces IF i.ip IS NOT NULL], ', '), ''), '-') AS ips,
       CASE WHEN status = '0' THEN 'enabled' ELSE 'disabled' END AS state
FROM api_hosts
"""

ITEM_SEARCH = f"""
SELECT itemid, hosts[1].hostid AS hostid, hosts[1].host AS host, name, key_, units, value_type::int AS value_type
FROM ({LOADED_ITEMS}) WHERE regexp_matches(key_, '[pP][uU][sS][eE][dD]')
"""

HOST_ITEM_SAMPLE = """
SELECT hostid, itemid, (row_number() OVER (PARTITION BY hostid ORDER BY coalesce(name, ''), itemid))::int AS item_no,
       name, key_, units, lastvalue
FROM (SELECT *, unnest(list_distinct([entry.hostid FOR entry IN hosts])) AS hostid FROM api_items WHERE status = '0')
QUALIFY item_no <= 10
"""
