"""Column expressions for alert names, severities and tags."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Mask = tuple[str, str]

# (Java regex, replacement) pairs that mask the variable parts of alert names, applied in order.
NAME_MASKS: tuple[Mask, ...] = (
    # Hexadecimal instance ids: job_4a2ba6
    (r"_[0-9a-fA-F]{5,10}+(?![\p{L}\p{N}_])", "_*"),
    # Three- or four-part version numbers (also matches IPv4 addresses): 40.0.1202.3
    (r"(?<!\p{Nd})\p{Nd}++(?:\.\p{Nd}++){2,3}", "*"),
)

# The monitoring server's labels for severities 0 to 5.
SEVERITY_LABELS = (
    "Not classified",
    "Information",
    "Warning",
    "Average",
    "High",
    "Disaster",
)
WARNING, HIGH, DISASTER = 2, 4, 5


def group_key(name: Column, masks: Sequence[Mask] = NAME_MASKS) -> Column:
    """Mask the variable parts of an alert name so that the same fault has the same key on every host."""
    for pattern, replacement in masks:
        name = F.regexp_replace(name, pattern, replacement)
    return name


def has_min_severity(severity: Column, min_severity: int) -> Column:
    """Check that a severity string is a known code of at least ``min_severity``. Supports predicate pushdown."""
    is_match = severity.isin(
        [str(code) for code in range(max(min_severity, 0), len(SEVERITY_LABELS))]
    )
    return is_match | severity.isNull() if min_severity <= 0 else is_match


def parse_severity_code(severity: Column) -> Column:
    """Parse a severity string as an integer: 0 if missing, null if the code is unknown."""
    return F.when(
        has_min_severity(severity, 0), F.coalesce(severity.try_cast("int"), F.lit(0))
    )


def severity_label(code: Column) -> Column:
    return F.coalesce(F.get(F.lit(list(SEVERITY_LABELS)), code), F.lit("Unknown"))


def format_tags(tags: Column) -> Column:
    """Format tags as ``tag: value`` strings, preserving order and duplicates."""
    empty = F.lit("")
    formatted = F.transform(
        tags,
        lambda tag: F.concat_ws(
            ": ", F.coalesce(tag["tag"], empty), F.coalesce(tag["value"], empty)
        ),
    )
    return F.coalesce(formatted, F.array())
