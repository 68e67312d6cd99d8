"""Helpers for the host and item arrays nested in the server's records. Any array, element or field may be null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_element_field(array_name: str, field: str) -> Column:
    """Return a field of an array's first element, aliased to the field name. Only that field is read from Parquet."""
    return F.get(f"{array_name}.{field}", 0).alias(field)


def distinct_field_values(array_name: str, field: str) -> Column:
    """Return the distinct non-null values of a field in an array of structs."""
    return F.array_except(f"{array_name}.{field}", F.array(F.lit(None)))


def format_truncated_list(names: Column, total: Column, limit: int) -> Column:
    """Format names as ``a, b, c (+4 more)``. ``names`` only needs the first ``limit`` of the ``total`` elements."""
    suffix = F.when(total > limit, F.format_string("(+%d more)", total - limit))
    return F.concat_ws(" ", F.array_join(F.slice(names, 1, limit), ", "), suffix)
