"""Alert name analysis: the most frequent group keys, candidates for new masks, and similar resolved alerts."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.alerts import WARNING, group_key, has_min_severity
from fleetgauge.operators.ordering import top_n_per_group
from fleetgauge.operators.skew import salted_join
from fleetgauge.storage import materialize, materialize_with_metrics

WILDCARD = "<?>"

# Prefix filtering uses at most this many shared words before candidates are scored.
_MAX_PREFIX_WORDS = 4


def find_noisiest_alerts(problems: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the group keys with at least ``min_share`` of all problems, in one pass and without a shuffle by key.

    The frequent-items sketch is accurate to a tenth of that share, so keys just below the threshold may appear too.
    """
    tolerance = min_share / 10
    k = math.ceil(1 / (min_share - 2 * tolerance))
    max_items_tracked = math.ceil(4 / tolerance)
    top_k = F.call_function(
        "approx_top_k", group_key(F.col("name")), F.lit(k), F.lit(max_items_tracked)
    )
    summary = problems.agg(top_k.alias("top"), F.count("*").alias("total_problems"))
    estimates = summary.select(
        F.inline("top").alias("group_key", "estimated_problems"), "total_problems"
    )
    return estimates.filter(
        F.col("estimated_problems") >= F.col("total_problems") * (min_share - tolerance)
    )


def find_mask_candidates(problems: DataFrame, min_keys: int = 3) -> DataFrame:
    """Find sets of group keys that differ in one word, by replacing each word with a wildcard and grouping."""
    keys = (
        problems.groupBy(group_key(F.col("name")).alias("key"))
        .count()
        .withColumn("words", F.split("key", " "))
    )
    word_positions = keys.withColumn(
        "word_no", F.explode(F.sequence(F.lit(1), F.size("words")))
    )
    context_words = F.expr("slice(words, 1, word_no - 1)"), F.expr(
        "slice(words, word_no + 1, size(words))"
    )
    pattern = F.concat_ws(" ", context_words[0], F.lit(WILDCARD), context_words[1])
    per_pattern = word_positions.groupBy(pattern.alias("pattern"), "word_no").agg(
        F.count("*").alias("key_count"),
        F.sum("count").alias("problems"),
        F.min("key").alias("example"),
    )
    return per_pattern.filter(F.col("key_count") >= min_keys)


def find_similar_resolved_alerts(
    problems: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """For each open group key, find the most similar other resolved key by Jaccard similarity over words.

    The search is exact but avoids an all-pairs comparison of keys that share a template. A cheap initial match
    sets a similarity threshold for each open key, and only candidates that could exceed it are scored.
    """
    is_open = (F.col("r_clock") == 0) & has_min_severity(F.col("severity"), WARNING)
    keys = materialize(
        problems.groupBy(group_key(F.col("name")).alias("group_key"))
        .agg(
            F.count_if(is_open).alias("open"),
            F.count_if(F.col("r_clock") != 0).alias("resolved"),
        )
        .filter("open > 0 OR resolved > 0")
    )
    tokenized = materialize(_with_words_by_frequency(keys))
    open_keys = tokenized.filter("open > 0").select("group_key", "words")
    resolved_keys = tokenized.filter("resolved > 0").selectExpr(
        "group_key AS similar_key",
        "words AS their_words",
        "resolved AS resolved_problems",
    )

    initial_matches = materialize(
        _select_best_match(
            _find_initial_matches(open_keys, resolved_keys, min_similarity),
            min_similarity,
        )
    )
    threshold = F.coalesce(
        "similarity", F.lit(math.nextafter(min_similarity, 0))
    ).alias("bar")
    with_threshold = open_keys.join(initial_matches, "group_key", "left").select(
        "group_key", "words", threshold
    )
    best_matches = _select_best_match(
        initial_matches.unionByName(
            _find_prefix_candidates(with_threshold, resolved_keys)
        ),
        min_similarity,
    )
    return (
        keys.filter("open > 0")
        .select("group_key")
        .join(best_matches, "group_key", "left")
    )


def _with_words_by_frequency(keys: DataFrame) -> DataFrame:
    words = F.transform(
        F.regexp_extract_all("group_key", F.lit("[A-Za-z0-9]+"), 0),
        lambda word: F.lower(word),
    )
    key_words = materialize(keys.withColumn("word", F.explode(F.array_distinct(words))))
    with_frequency = salted_join(
        key_words, key_words.groupBy("word").count(), ["word"], spread_by=["group_key"]
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    return with_frequency.groupBy(*keys.columns).agg(sorted_words.alias("words"))


def _find_initial_matches(
    open_keys: DataFrame, resolved_keys: DataFrame, min_similarity: float
) -> DataFrame:
    """Score pairs of keys that are equal after dropping some of the rarest words from each.

    Among candidates that share such a suffix, the shortest is the best match. The second shortest is kept too, in
    case the first is the open key itself.
    """

    def explode_suffix_hashes(words_col: str) -> Column:
        max_dropped = F.floor(F.size(words_col) * (1 - min_similarity)).cast("int")
        starts = F.sequence(F.lit(1), max_dropped + 1)
        return F.explode(
            F.transform(
                starts,
                lambda start: F.xxhash64(F.slice(words_col, start, F.size(words_col))),
            )
        )

    candidates = resolved_keys.withColumn(
        "remainder", explode_suffix_hashes("their_words")
    )
    order_by = [F.size("their_words"), F.desc("resolved_problems"), "similar_key"]
    shortest_candidates = top_n_per_group(
        candidates, ["remainder"], order_by, 2, "place"
    )
    probes = open_keys.withColumn("remainder", explode_suffix_hashes("words"))
    return _scored(
        salted_join(probes, shortest_candidates, ["remainder"], spread_by=["group_key"])
    )


def _find_prefix_candidates(
    open_keys: DataFrame, resolved_keys: DataFrame
) -> DataFrame:
    """Use prefix filtering to score all candidates that could exceed an open key's similarity threshold, ``bar``.

    Two keys can share only their rarest common word and the words after it. This upper bound is the same for a whole
    *bucket* (candidates of equal length with that word in the same position), so buckets are pruned as a unit. For a
    large bucket, both sides extend the prefix by the next word they might share, which yields much smaller buckets.
    """
    bucket_cols = ["path", "their_size", "their_rest"]
    initial_cols = {"path": F.lit(0), "needed": F.lit(1)}
    size = F.size("words")
    their_size = F.col("their_size")
    threshold = F.col("bar")
    probes = open_keys.withColumns({**initial_cols, "rest": size})
    candidates = resolved_keys.withColumns(
        {
            **initial_cols,
            "their_size": F.size("their_words"),
            "their_rest": F.size("their_words"),
        }
    )
    scored_pairs = []
    for shared in range(1, _MAX_PREFIX_WORDS + 1):
        probes = _extend_prefix(probes, "words", "rest", shared).filter(
            (shared + F.col("rest")) / size > threshold
        )
        candidates = materialize(
            _extend_prefix(candidates, "their_words", "their_rest", shared)
        )

        required_overlap = F.ceil(
            threshold * (size + their_size) / (1 + threshold) - 1e-9
        )
        needs_more_overlap = _jaccard(F.lit(shared), size, their_size) <= threshold
        extension_count = (
            shared + F.greatest("rest", "their_rest") - required_overlap + 1
        )
        should_extend = (
            needs_more_overlap
            & (F.col("count") > extension_count)
            & F.lit(shared < _MAX_PREFIX_WORDS)
        )
        bucket_matches, metrics = materialize_with_metrics(
            salted_join(
                probes,
                candidates.groupBy(*bucket_cols).count(),
                ["path"],
                spread_by=["group_key"],
            )
            .filter(
                _jaccard(shared + F.least("rest", "their_rest"), size, their_size)
                > threshold
            )
            .withColumns({"needed": required_overlap, "narrow_down": should_extend}),
            crowded=F.count_if("narrow_down"),
        )
        scored_pairs.append(
            _scored(
                salted_join(
                    candidates,
                    bucket_matches.filter("NOT narrow_down"),
                    bucket_cols,
                    spread_by=["similar_key"],
                )
            )
        )
        if not metrics["crowded"]:
            break
        large_buckets = bucket_matches.filter("narrow_down")
        min_overlap = F.min("needed").alias("needed")
        probes = large_buckets.groupBy(*probes.columns).agg(min_overlap)
        candidates = salted_join(
            candidates,
            large_buckets.groupBy(*bucket_cols).agg(min_overlap),
            bucket_cols,
            spread_by=["similar_key"],
        )
    return reduce(DataFrame.union, scored_pairs)


def _extend_prefix(
    keys: DataFrame, words_col: str, rest: str, shared: int
) -> DataFrame:
    """Extend the prefix hash ``path`` by each of the last ``rest`` words that can still reach overlap ``needed``."""
    remaining_words = F.slice(
        words_col, F.size(words_col) - F.col(rest) + 1, F.col(rest)
    )
    extended = keys.select(
        "*", F.posexplode(remaining_words).alias("skipped", "word")
    ).withColumns(
        {"path": F.xxhash64("path", "word"), rest: F.col(rest) - F.col("skipped") - 1}
    )
    return extended.filter(shared + F.col(rest) >= F.col("needed")).drop(
        "skipped", "word", "needed"
    )


def _jaccard(shared: Column, size: Column, their_size: Column) -> Column:
    return shared / (size + their_size - shared)


def _scored(pairs: DataFrame) -> DataFrame:
    shared = F.size(F.array_intersect("words", "their_words"))
    similarity = _jaccard(shared, F.size("words"), F.size("their_words")).alias(
        "similarity"
    )
    return pairs.filter("group_key != similar_key").select(
        "group_key", "similar_key", similarity, "resolved_problems"
    )


def _select_best_match(scored_pairs: DataFrame, min_similarity: float) -> DataFrame:
    best_match = F.max(
        F.struct("similarity", "resolved_problems", "similar_key")
    ).alias("best")
    grouped = (
        scored_pairs.filter(F.col("similarity") >= min_similarity)
        .groupBy("group_key")
        .agg(best_match)
    )
    return grouped.select(
        "group_key", "best.similar_key", "best.similarity", "best.resolved_problems"
    )
