"""Mine templates from alert names to group alerts that the hand-written masks do not merge.

There are no pairwise comparisons; every step is an aggregation over the distinct names:

1. Names share a *skeleton* if they differ only in tokens that contain a digit or match a mask.
2. Skeletons that differ in a single token, such as a mount point or a site, are merged into a *family* if that
   token has enough variants.
3. Within each family, only tokens that actually vary become parameters. Their common prefix and suffix are
   preserved, so ``job_4a2ba6`` and ``job_91c07`` give ``job_<*>``, while a threshold like ``90%`` is unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.alerts import group_key
from fleetgauge.operators.skew import salted_join
from fleetgauge.storage import materialize

WILDCARD = "<*>"

# Constant tokens in a skeleton never contain a digit, so a digit is a safe placeholder for a variable slot.
_SLOT_MARKER = "0"
_WORD_CHARACTERS = r"\p{L}\p{N}"


def mine_templates(
    problems: DataFrame, min_variants: int = 4, min_fixed_words: int = 2
) -> DataFrame:
    """Return each distinct ``name`` with its ``template``, variable tokens (``parameters``) and ``problems`` count.

    An unmasked token becomes a slot when it has at least ``min_variants`` variants in otherwise identical skeletons.
    A name with fewer than ``min_fixed_words`` constant tokens is its own template.
    """
    names = problems.groupBy("name").agg(F.count("*").alias("problems"))
    names = names.withColumn(
        "words", F.regexp_extract_all("name", F.lit(r"(?U)\S+"), 0)
    )
    names = names.withColumn("slotted", F.transform("words", _mask_variable_token))
    skeleton = F.when(
        _count_constant_tokens(F.col("slotted")) >= min_fixed_words, F.col("slotted")
    ).otherwise(F.col("words"))
    names = materialize(
        names.select(
            "name", "problems", "words", F.array_join(skeleton, " ").alias("skeleton")
        )
    )

    families = materialize(
        _assign_families(
            names.groupBy("skeleton").count(), min_variants, min_fixed_words
        )
    )
    members = salted_join(names, families, ["skeleton"], "left", spread_by=["name"])
    members = members.withColumn("family", F.xxhash64(F.coalesce("family", "skeleton")))
    templates = materialize(_build_templates(members))
    parameters = F.coalesce(
        F.transform("volatile", lambda position: F.get("words", position)), F.array()
    )
    return salted_join(
        members, templates, ["family"], "left", spread_by=["name"]
    ).select(
        "name",
        F.coalesce("template", F.lit("")).alias("template"),
        parameters.alias("parameters"),
        "problems",
    )


def with_templates(problems: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each problem with its mask-based ``group_key`` and mined ``template``."""
    matched = salted_join(problems, templates, ["name"], spread_by=["eventid"])
    return matched.select(
        "eventid",
        "name",
        group_key(F.col("name")).alias("group_key"),
        "template",
        "parameters",
    )


def summarize_templates(templates: DataFrame) -> DataFrame:
    """Count the problems, names and distinct mask-based group keys for each template."""
    return templates.groupBy("template").agg(
        F.sum("problems").alias("problems"),
        F.count("*").alias("names"),
        F.count_distinct(group_key(F.col("name"))).alias("group_keys"),
        F.min("name").alias("example"),
    )


def _mask_variable_token(word: Column) -> Column:
    return F.when(
        word.rlike(r"\p{Nd}") | (group_key(word) != word), _SLOT_MARKER
    ).otherwise(word)


def _count_constant_tokens(words: Column) -> Column:
    return F.size(F.filter(words, lambda word: ~word.rlike(r"\p{Nd}")))


def _assign_families(
    skeletons: DataFrame, min_variants: int, min_fixed_words: int
) -> DataFrame:
    """Assign each skeleton the largest ``family`` formed by masking one token. Skeletons without one are omitted."""
    masked_words = F.expr(
        f"transform(words, (word, index) -> if(index = place, '{_SLOT_MARKER}', word))"
    )
    variant_count = F.when(F.col("word") == _SLOT_MARKER, F.col("count")).otherwise(1)
    candidates = (
        skeletons.withColumn("words", F.split("skeleton", " "))
        .select("*", F.posexplode("words").alias("place", "word"))
        .withColumn("opened", masked_words)
        .filter(_count_constant_tokens(F.col("opened")) > min_fixed_words)
        .select(
            "skeleton",
            "place",
            F.array_join("opened", " ").alias("family"),
            variant_count.alias("spellings"),
        )
    )
    family_sizes = (
        candidates.groupBy("family", "place")
        .agg(F.count("*").alias("skeletons"), F.sum("spellings").alias("variants"))
        .filter((F.col("skeletons") > 1) & (F.col("variants") >= min_variants))
    )
    eligible = salted_join(
        candidates, family_sizes, ["family", "place"], spread_by=["skeleton"]
    )
    return eligible.groupBy("skeleton").agg(
        F.max(F.struct("skeletons", "family"))["family"].alias("family")
    )


def _build_templates(members: DataFrame) -> DataFrame:
    """Build each family's ``template`` and list its variable token positions in ``volatile``.

    A prefix shared by the lexicographic min and max is shared by all tokens, so only those two are compared.
    """
    position_stats = (
        members.select("family", F.posexplode("words").alias("place", "word"))
        .groupBy("family", "place")
        .agg(
            (F.min("word") != F.max("word")).alias("varies"),
            F.min("word").alias("word"),
            F.min(F.length("word")).alias("shortest"),
            _common_prefix(F.min("word"), F.max("word")).alias("prefix"),
            F.reverse(
                _common_prefix(F.min(F.reverse("word")), F.max(F.reverse("word")))
            ).alias("suffix"),
        )
    )
    suffix = F.expr("if(length(prefix) + length(suffix) <= shortest, suffix, '')")
    token = F.when(
        F.col("varies"), F.concat("prefix", F.lit(WILDCARD), suffix)
    ).otherwise(F.col("word"))
    ordered_tokens = F.sort_array(
        F.collect_list(F.struct("place", token.alias("text")))
    )["text"]
    return position_stats.groupBy("family").agg(
        F.array_join(ordered_tokens, " ").alias("template"),
        F.sort_array(F.collect_list(F.when(F.col("varies"), F.col("place")))).alias(
            "volatile"
        ),
    )


def _common_prefix(word: Column, other: Column) -> Column:
    """Return the longest digit-free common prefix of two tokens that ends with a separator or just before a digit."""
    pair = F.concat_ws(" ", word, other)
    separator_pattern = rf"\A([^ \p{{Nd}}]*[^ {_WORD_CHARACTERS}])[^ ]* \1"
    digit_pattern = r"\A([^ \p{Nd}]+)\p{Nd}[^ ]* \1\p{Nd}"
    return F.greatest(
        F.regexp_extract(pair, separator_pattern, 1),
        F.regexp_extract(pair, digit_pattern, 1),
    )
