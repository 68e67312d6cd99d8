"""Detect credentials, and use ownership counts to distinguish live secrets from copied examples.

A key from a tutorial appears in many repositories across many owners; a leaked key is confined to its owner, however
often that owner reuses it. Candidates are therefore counted over the whole corpus. Only their hashes leave the task
that found them, and no text is shuffled.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetgauge.llm.steps import row_key, repartition_if_small, materialise
from fleetgauge.operators.skew import salted_join


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule for one kind of secret. The value is the last capture group, or the whole match if there is none.

    ``hint`` is an RE2 prefilter that matches every text containing a candidate, so most texts skip the slower search.
    """

    kind: str
    expression: str
    min_length: int
    hint: str


# Always reported.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        r"(?i)password|passwd|secret|token|api_?key",
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 18, r"AKIA"),
    SecretPattern("hex", r"[0-9a-f]{16,}", 16, r"[0-9a-f]{16}"),
)
# Prone to false positives, so matches are reported only when the ownership check classifies them as live.
WIDE_PATTERNS = (
    SecretPattern(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]*[0-9])[\w+-]{20,}",
        20,
        r"[0-9][\w+-]{10}|[\w+-]{10}[0-9]",
    ),
    SecretPattern("login", r"://[^\s:/@]+:([^\s:/@]+)@", 8, r"://[^\s:/@]+:[^\s:/@]+@"),
    SecretPattern("bearer", r"Bearer +([\w.~+/=-]+)", 16, r"Bearer "),
)
KINDS = (*(pattern.kind for pattern in BASE_PATTERNS), "live")

# Keywords and character sequences that indicate a placeholder value.
_PLACEHOLDER_RE = re.compile(
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|x{4}|0{6}|123456|abcdef"
)
_MIN_ENTROPY_BITS = 2.75

_CANDIDATE_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "digest": pa.binary(),
    "random": pa.bool_(),
}
_CANDIDATE_LIST_TYPE = pa.list_(pa.struct(_CANDIDATE_FIELDS))


@dataclass(frozen=True)
class OwnershipRules:
    """Minimum numbers of distinct owners and repositories for a value to be classified as a copied example.

    Two owners are not enough, as a single fork or mirror would hide a leak.
    """

    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    docs: DataFrame,
    repository: str | Column,
    owner: str | Column,
    rules: OwnershipRules = OwnershipRules(),
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row of ``docs``, with findings sorted by start, then ``KINDS`` order.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the counts of ``repositories`` and
    ``owners`` that contain its value, and a ``verdict``: ``example`` if it is widely copied, else ``live`` if it looks
    randomly generated, else ``weak``. Every base pattern match is a finding, regardless of its verdict. Each live
    value, from a base or a wide pattern, adds a finding of kind ``live`` that spans only the value.

    Null or empty text has no findings, and long texts are scanned in full. Null repositories or owners count as a
    single unknown one. Duplicate rows are all returned but counted once; null ids are preserved. Empty input produces
    an empty result.
    """
    scan_udf = F.arrow_udf(_find_candidates, from_arrow_type(_CANDIDATE_LIST_TYPE))
    owner_cols = F.xxhash64(owner).alias("owner"), F.xxhash64(
        F.xxhash64(owner), repository
    ).alias("repository")
    scanned = materialise(
        repartition_if_small(docs).select(
            row_key(), *owner_cols, scan_udf("text").alias("candidates")
        )
    )
    candidates = scanned.select(
        "row_key", "owner", "repository", F.inline("candidates")
    )

    is_example = (F.col("owners") >= rules.example_owners) & (
        F.col("repositories") >= rules.example_repositories
    )
    verdict = (
        F.when(is_example, "example").when(F.col("random"), "live").otherwise("weak")
    )
    with_counts = salted_join(
        candidates,
        _count_owners_and_repos(candidates),
        ["digest"],
        spread_by=["row_key"],
    )
    reported = with_counts.withColumn("verdict", verdict).where(
        "kind != 'live' OR verdict = 'live'"
    )
    finding = F.struct(
        "kind", "start", "end", "repositories", "owners", "verdict"
    ).alias("finding")
    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", kind_order, finding))
    )
    findings_by_row = reported.groupBy("row_key").agg(
        sorted_findings["finding"].alias("findings")
    )
    joined = scanned.select("row_key").join(findings_by_row, "row_key", "left")
    return joined.select(
        "row_key.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def is_high_entropy_secret(value: str) -> bool:
    """Return whether a value has both letters and digits, has high Shannon entropy, and is not a placeholder."""
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    has_digits_and_letters = any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )
    return (
        has_digits_and_letters
        and entropy >= _MIN_ENTROPY_BITS
        and not _PLACEHOLDER_RE.search(value)
    )


def _count_owners_and_repos(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per digest, aggregating in stages to avoid skew on common values."""
    repositories = candidates.select("digest", "owner", "repository").distinct()
    owners = repositories.groupBy("digest", "owner").count()
    return materialise(
        owners.groupBy("digest").agg(
            F.sum("count").alias("repositories"), F.count("*").alias("owners")
        )
    )


def _find_candidates(texts: pa.Array) -> pa.Array:
    candidates = [set() for _ in range(len(texts))]
    for pattern in BASE_PATTERNS + WIDE_PATTERNS:
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, pattern.hint).fill_null(False)
        ):
            candidates[row_idx].update(_find_matches(pattern, texts[row_idx].as_py()))
    return pa.array(map(sorted, candidates), _CANDIDATE_LIST_TYPE)


def _find_matches(pattern: SecretPattern, text: str) -> Iterator[tuple]:
    regex = re.compile(pattern.expression, re.ASCII)
    for match in regex.finditer(text):
        value = match[regex.groups]
        if len(value) < pattern.min_length:
            continue
        digest = hashlib.sha256(value.encode()).digest()[:16]
        is_high_entropy = is_high_entropy_secret(value)
        if pattern in BASE_PATTERNS:
            yield pattern.kind, *match.span(), digest, is_high_entropy
        if is_high_entropy:
            yield "live", *match.span(regex.groups), digest, is_high_entropy
