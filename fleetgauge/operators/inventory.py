"""Host and item listings, and the bronze and silver item dimension tables."""

import string
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.lists import distinct_field_values, first_element_field
from fleetgauge.functions.times import utc_timestamp
from fleetgauge.operators.ordering import top_n_per_group

# Monitoring server codes: status 0 is enabled; value types 0 and 3 are float and unsigned integer.
STATUS_ENABLED = "0"
NUMERIC_TYPES = (0, 3)

# Item key families.
VOLUME_FAMILY = "vfs.fs.dependent.size"
CPU_FAMILY = "system.cpu.util"
MEMORY_FAMILY = "vm.memory.util"
NETWORK_FAMILY = "net.if.in"
INTERNAL_FAMILY = "selfmon"
PERCENT_USED = "pused"

# Maximum lengths of the warehouse's text columns, in characters.
MAX_TEXT_LENGTHS = {"name": 1024, "key_": 1024, "units": 64, "delay": 64}


def describe_hosts(hosts: DataFrame) -> DataFrame:
    """List each host with its comma-separated IP addresses and monitoring state."""
    addresses = F.nullif(F.array_join("interfaces.ip", ", "), F.lit(""))
    return hosts.select(
        "hostid",
        "host",
        F.coalesce(addresses, F.lit("-")).alias("ips"),
        F.when(F.col("status") == STATUS_ENABLED, "enabled")
        .otherwise("disabled")
        .alias("state"),
    )


def filter_by_value_type(
    items: DataFrame, value_types: Sequence[int] = NUMERIC_TYPES
) -> DataFrame:
    """Return items of the given value types, regardless of status."""
    return items.filter(F.col("value_type").isin([str(code) for code in value_types]))


def enabled_items(
    items: DataFrame, value_types: Sequence[int] = NUMERIC_TYPES
) -> DataFrame:
    """Return enabled items of the given value types. Defaults to the types whose rollups the warehouse loads."""
    return filter_by_value_type(items, value_types).filter(
        F.col("status") == STATUS_ENABLED
    )


def filter_by_key_substring(items: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Return items whose key contains any of the literal ``substrings``, ignoring ASCII case; all items if empty."""
    conditions = [
        _ascii_lower("key_").contains(_ascii_lower(F.lit(substring)))
        for substring in substrings
    ]
    return items.filter(reduce(or_, conditions)) if conditions else items


def search_items(
    items: DataFrame, substring: str, value_types: Sequence[int] = NUMERIC_TYPES
) -> DataFrame:
    """Return enabled items whose key contains the literal ``substring``, ignoring ASCII case."""
    return filter_by_key_substring(
        enabled_items(items, value_types), [substring]
    ).select(
        "itemid",
        first_element_field("hosts", "hostid"),
        first_element_field("hosts", "host"),
        "name",
        "key_",
        "units",
        F.col("value_type").cast("int"),
    )


def get_first_items_per_host(items: DataFrame, limit: int = 10) -> DataFrame:
    """Return each host's first ``limit`` enabled items by name. An item with several hosts is listed under each."""
    host_items = items.filter(F.col("status") == STATUS_ENABLED).withColumn(
        "hostid", F.explode(distinct_field_values("hosts", "hostid"))
    )
    top_items = top_n_per_group(
        host_items,
        ["hostid"],
        [F.coalesce("name", F.lit("")), "itemid"],
        limit,
        "item_no",
    )
    return top_items.select(
        "hostid", "itemid", "item_no", "name", "key_", "units", "lastvalue"
    )


def build_item_snapshot(items: DataFrame, loaded_at: int) -> DataFrame:
    """Build ``bronze_items``: enabled numeric items with their first host, nulls filled and text truncated."""

    def fill_and_truncate(col_name: str) -> Column:
        return F.substring(
            F.coalesce(col_name, F.lit("")), 1, MAX_TEXT_LENGTHS[col_name]
        ).alias(col_name)

    return enabled_items(items).select(
        "itemid",
        F.coalesce(first_element_field("hosts", "hostid"), F.lit(0)).alias("hostid"),
        F.coalesce(first_element_field("hosts", "host"), F.lit("")).alias("host"),
        fill_and_truncate("name"),
        fill_and_truncate("key_"),
        fill_and_truncate("units"),
        F.col("value_type").cast("int"),
        fill_and_truncate("delay"),
        utc_timestamp(loaded_at).alias("_loaded_at"),
    )


def parse_item_keys(
    snapshot: DataFrame,
    volume_family: str = VOLUME_FAMILY,
    internal_family: str = INTERNAL_FAMILY,
) -> DataFrame:
    """Build ``silver_items`` by parsing ``family[parameters]`` item keys into columns.

    The first two parameters of a volume key are the filesystem and the measurement mode. ``internal_family`` is the
    key family of the server's self-monitoring metrics.
    """
    parameters = F.get(F.regexp_extract_all("key_", F.lit(r"(?s)\A[^\[]*+\[(.*)\]")), 0)
    parsed = snapshot.drop("_loaded_at").withColumns(
        {
            "units": F.nullif("units", F.lit("")),
            "metric_family": F.substring_index("key_", "[", 1),
            "parameters": parameters,
        }
    )

    def get_volume_parameter(position: int) -> Column:
        parameter = F.split_part("parameters", F.lit(","), F.lit(position))
        return F.when(F.col("metric_family") == volume_family, parameter)

    return parsed.withColumns(
        {
            "filesystem": get_volume_parameter(1),
            "measurement_mode": get_volume_parameter(2),
            "is_internal": _ascii_lower("key_").startswith(
                f"{internal_family.lower()}["
            ),
        }
    )


def filter_volume_usage(df: DataFrame) -> DataFrame:
    """Filter silver items or silver hourly metrics to percent-used volume measurements."""
    # A non-null measurement mode implies the volume family and a non-null filesystem.
    return df.filter(
        (F.col("measurement_mode") == PERCENT_USED) & ~F.col("is_internal")
    )


def filter_by_families(df: DataFrame, *families: str) -> DataFrame:
    """Filter silver items or silver hourly metrics to the given key families."""
    return df.filter(F.col("metric_family").isin(*families))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
