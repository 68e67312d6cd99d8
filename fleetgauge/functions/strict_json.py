"""Strict parsing of untrusted JSON.

``from_json`` alone is too lenient: it ignores trailing text after the first value, and parses ``7`` and ``"7"``
as the same string. ``parse`` fixes both problems by prefixing every string literal with a tag before parsing.
The other functions operate on its result, a *tagged value*: tag-prefixed text for a string, JSON text for any
other type, and null for JSON null. If an object has duplicate keys, the last one is used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = "~"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(text: Column) -> Column:
    """Parse text into a tagged value; null unless it is exactly one valid JSON value."""
    tagged = F.regexp_replace(text, f'(?s)"({_STRING_BODY_PATTERN})"', f'"{_TAG}$1"')
    # The input cannot produce an untagged string, so the "end" sentinel is second only after one complete value.
    values = F.from_json(
        F.concat(F.lit("["), tagged, F.lit(',"end"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return evaluate_once(
        values, lambda parsed: F.when(F.get(parsed, 1) == "end", F.get(parsed, 0))
    )


def is_object(value: Column) -> Column:
    return F.coalesce(value.startswith("{"), F.lit(False))


def is_array(value: Column) -> Column:
    return F.coalesce(value.startswith("["), F.lit(False))


def members(value: Column, names: Sequence[str]) -> Column:
    """Extract an object's named members as a struct of tagged values; null if ``value`` is not an object."""
    tagged_schema = ", ".join(f"`{_TAG}{name}` string" for name in names)
    fields = ", ".join(f"`{name}`: string" for name in names)
    return F.when(
        is_object(value),
        F.from_json(value, tagged_schema, _STRICT_JSON_OPTIONS).cast(
            f"struct<{fields}>"
        ),
    )


def has_member(value: Column, name: str) -> Column:
    """Check whether an object has the named member, even if its value is JSON null."""
    quoted_key = f'"{_TAG}{name}"'
    return value.contains(quoted_key) & F.array_contains(
        F.json_object_keys(value), _TAG + name
    )


def elements(value: Column) -> Column:
    """Extract an array's elements as tagged values; null if ``value`` is not an array."""
    return F.when(
        is_array(value), F.from_json(value, "array<string>", _STRICT_JSON_OPTIONS)
    )


def as_string(value: Column) -> Column:
    """Return the contents of a JSON string; null for any other type."""
    return F.when(value.startswith(_TAG), F.substr(value, F.lit(len(_TAG) + 1)))


def to_plain_text(value: Column) -> Column:
    """Strip the tags from a value, returning the contents of a string or plain JSON for any other type."""
    return F.coalesce(
        as_string(value),
        F.regexp_replace(value, f'"{_TAG}({_STRING_BODY_PATTERN})"', '"$1"'),
    )


def extract_first_object(text: Column) -> Column:
    """Extract the first valid JSON object in free text as a tagged value; null if there is none.

    Candidates are the outermost balanced pairs of braces, ignoring braces inside double quotes.
    """
    # Split into chunks that each end with an unquoted brace.
    chunks = F.regexp_extract_all(
        text, F.lit(rf'(?s)\G(?:[^"{{}}]++|"{_STRING_BODY_PATTERN}")*+[{{}}]'), 0
    )

    def scan_chunk(state: Column, chunk: Column) -> Column:
        position = state["position"] + F.length(chunk)
        is_opening = chunk.endswith("{")
        span = F.struct(
            state["start"].alias("start"),
            (position - state["start"] + 1).alias("length"),
        )
        spans = F.when(
            ~is_opening & (state["depth"] == 1), F.concat(state["spans"], F.array(span))
        )
        return F.struct(
            position.alias("position"),
            (state["depth"] + F.when(is_opening, 1).otherwise(-1)).alias("depth"),
            F.when(state["depth"] == 0, position)
            .otherwise(state["start"])
            .alias("start"),
            spans.otherwise(state["spans"]).alias("spans"),
        )

    initial_state = F.expr(
        "cast((0, 0, 0, array()) AS"
        " struct<position: int, depth: int, start: int, spans: array<struct<start: int, length: int>>>)"
    )
    spans = F.aggregate(chunks, initial_state, scan_chunk)["spans"]
    return F.aggregate(
        spans,
        F.lit(None).cast("string"),
        lambda acc, span: F.coalesce(
            acc, parse(F.substr(text, span["start"], span["length"]))
        ),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even when Spark inlines the expression into a filter."""
    return F.get(F.transform(F.array(value), func), 0)
