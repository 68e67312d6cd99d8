"""Sort-based exact deduplication using only built-in Spark functions.

Normalised texts are range-partitioned by sampled splitters. Spark's external sort makes equal texts adjacent within
each range, and each text is compared in full with the previous one, so equality never depends on a hash.

To handle skew, a splitter may fall between duplicates, so even a text that makes up a third of the table is spread
over many tasks. Runs of duplicates at the range boundaries, at most two per range, are merged in a second pass.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.repeated_rows import profile_skew
from fleetgauge.llm.steps import filter_by_row_keys, row_key, materialise
from fleetgauge.llm.words import WHITE_SPACE

ROWS_PER_RANGE = 50_000
# Caps the size of the sample collected to the driver (63 MB) and of the broadcast table of boundary runs.
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 20

# Splitter layout: the text's leading bytes, a digest that orders texts with the same prefix, then a row hash.
_LEADING_BYTES = 24
_DIGEST_BYTES = 16
_ROW_BYTES = 8
_TEXT_KEY_BYTES = _LEADING_BYTES + _DIGEST_BYTES
_SPLITTER_BYTES = _TEXT_KEY_BYTES + _ROW_BYTES


def without_white_space(text: Column) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit("")), WHITE_SPACE, text
    )


def prefer_longest() -> Column:
    """Return a ``preference`` that keeps the longest original text, measured in code points."""
    return -F.coalesce(F.length("text"), F.lit(0))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    preference: Column | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each input row.

    Texts are duplicates if they are equal after ``normalise``. The row with the lowest ``preference`` in each group
    is kept, with ties broken by the lowest id. ``text_sha256`` is the hash of the normalised text.

    Null texts are treated as empty and null ids sort last. Identical rows are all counted, but only one is ``kept``.
    Texts are compared in full regardless of length, and empty input gives an empty result.
    """
    preference = (F.lit(0) if preference is None else preference).alias("preference")
    numbered_df = profile_skew(docs).numbered(docs.select("doc_id", "text", preference))
    ranges, splitters = _choose_splitters(numbered_df, normalise, ranges)
    keyed_df = _with_normalised_content(numbered_df, normalise, "preference")
    ranged_df = keyed_df.withColumn(
        "range", _find_range_id(F.col("place"), splitters)
    ).repartitionById(ranges, "range")
    return _join_cut_runs(materialise(_find_duplicate_runs(ranged_df, splitters)))


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    preference: Column | None = None,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns."""
    return filter_by_row_keys(
        docs, find_exact_duplicates(docs, normalise, preference).filter("kept")
    )


def _with_normalised_content(
    docs: DataFrame, normalise: Callable[[Column], Column], *extra_cols: str
) -> DataFrame:
    content = normalise(F.coalesce("text", F.lit(""))).cast("binary")
    content_df = docs.select(
        "doc_id", row_key(), content.alias("content"), "repeat", *extra_cols
    )
    range_key = F.concat(
        F.rpad("content", _LEADING_BYTES, F.lit(b"\0")),
        F.unhex(F.substring("text_sha256", 1, 2 * _DIGEST_BYTES)),
        F.unhex(F.lpad(F.hex(F.xxhash64("row_key", "repeat")), 2 * _ROW_BYTES, "0")),
    )
    return (
        content_df.withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("place", range_key)
        .drop("repeat")
    )


def _choose_splitters(
    docs: DataFrame, normalise: Callable[[Column], Column], ranges: int | None
) -> tuple[int, bytes]:
    """Return the number of ranges and their concatenated lower bounds, padded to a power of two with max sentinels."""
    row_count = docs.count()
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = min(
        ranges or max(shuffle_partitions, row_count // ROWS_PER_RANGE), MAX_RANGES
    )
    sample_df = docs.sample(
        min(1.0, ranges * SAMPLES_PER_RANGE / max(row_count, 1)), seed=0
    )
    keys = sorted(
        bytes(row.place)
        for row in _with_normalised_content(sample_df, normalise)
        .select("place")
        .collect()
    )
    split_points = sorted(
        {keys[len(keys) * i // ranges] for i in range(1, ranges) if keys}
    )
    bounds = bytes(_SPLITTER_BYTES) + b"".join(split_points)
    return len(split_points) + 1, bounds.ljust(
        _SPLITTER_BYTES << (len(split_points) + 1).bit_length(), b"\xff"
    )


def _get_splitter(
    splitters: bytes, index: Column, length: int = _SPLITTER_BYTES
) -> Column:
    return F.substring(F.lit(splitters), index * _SPLITTER_BYTES + 1, length)


def _find_range_id(range_key: Column, splitters: bytes) -> Column:
    """Binary search for the index of the last splitter less than or equal to ``range_key``."""

    def search_step(acc: Column, step: Column) -> Column:
        candidate = acc["range"] + step
        should_advance = _get_splitter(splitters, candidate) <= acc["place"]
        return F.when(should_advance, acc.withField("range", candidate)).otherwise(acc)

    steps = [
        1 << power
        for power in reversed(
            range((len(splitters) // _SPLITTER_BYTES - 1).bit_length())
        )
    ]
    return F.aggregate(
        F.lit(steps),
        F.struct(F.lit(0).alias("range"), range_key.alias("place")),
        search_step,
    )["range"]


def _dedup_ordering() -> list[Column]:
    return [
        F.asc_nulls_last("preference"),
        F.asc_nulls_last("doc_id"),
        F.asc("row_key"),
    ]


def _find_duplicate_runs(ranged_df: DataFrame, splitters: bytes) -> DataFrame:
    """Group each range into runs of equal texts. Only the first row of a run that may span ranges keeps its text."""
    content_window = Window.partitionBy("range").orderBy("content", *_dedup_ordering())
    bounds = (
        _get_splitter(splitters, F.col("range") + offset, _TEXT_KEY_BYTES)
        for offset in (0, 1)
    )
    flagged_df = ranged_df.withColumns(
        {
            "position": F.row_number().over(content_window),
            "is_head": ~F.lag("content")
            .over(content_window)
            .eqNullSafe(F.col("content")),
            "may_be_cut": F.substring("place", 1, _TEXT_KEY_BYTES).isin(*bounds),
        }
    )
    pruned_df = flagged_df.withColumn(
        "content", F.expr("if(is_head AND may_be_cut, content, NULL)")
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("range", "run")
    return (
        pruned_df.drop("place", "may_be_cut")
        .withColumn("run", F.count_if("is_head").over(cumulative_window))
        .withColumn("keep_id", F.first("doc_id").over(run_window.orderBy("position")))
        .withColumn("group_size", F.count("*").over(run_window))
    )


def _join_cut_runs(runs_df: DataFrame) -> DataFrame:
    content_window = Window.partitionBy("content")
    preference_window = content_window.orderBy(*_dedup_ordering(), "range")
    boundary_runs_df = runs_df.filter("content IS NOT NULL").select(
        "range",
        "run",
        F.first("doc_id").over(preference_window).alias("whole_keep_id"),
        F.sum("group_size").over(content_window).alias("whole_size"),
        (F.row_number().over(preference_window) == 1).alias("is_best"),
    )
    return runs_df.join(
        F.broadcast(boundary_runs_df), ["range", "run"], "left"
    ).selectExpr(
        "doc_id",
        "if(is_best IS NULL, keep_id, whole_keep_id) AS keep_id",
        "coalesce(whole_size, group_size) AS group_size",
        "is_head AND coalesce(is_best, true) AS kept",
        "text_sha256",
        "row_key",
    )
