"""Pseudonymise personal data with surrogates that keep the text readable and its entities distinguishable.

Each entity is identified by an HMAC of its canonical form, which also seeds its surrogate; original values are never
stored. Surrogates are assigned across the whole corpus in rounds. Each round generates a proposal for every
unassigned entity and rejects those that collide with a detected value or another entity's surrogate. Texts that do
not match the prefilter skip both the shuffle and the Python UDFs.
"""

import hmac
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetgauge.llm.personal_data import PREFILTER_PATTERN, canonicalise, find_mentions
from fleetgauge.llm.steps import (
    row_key,
    repartition_if_small,
    materialise,
    materialise_with_metrics,
)
from fleetgauge.llm.surrogate_values import (
    apply_mention_format,
    make_surrogate,
    get_value_shape,
)
from fleetgauge.operators.ordering import top_n_per_group
from fleetgauge.operators.skew import salted_join

_MENTION_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "kind": pa.string(),
    "entity": pa.binary(),
    "shape": pa.string(),
}
_MENTION_LIST_TYPE = pa.list_(pa.struct(_MENTION_FIELDS))
_PROPOSAL_TYPE = pa.struct({"surrogate": pa.string(), "claim": pa.binary()})


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in ``text`` with surrogates, and add or overwrite the ``replaced`` column.

    ``replaced`` lists the ``start``, exclusive ``end`` and ``kind`` of each mention in the original text: ``email``,
    ``phone``, ``ip``, ``card``, ``ssn``, ``iban``, ``given_name`` or ``family_name``. Each entity maps to one unique
    surrogate, formatted to match each mention. The result is deterministic for a given corpus and ``key``. Keep the
    key secret: anyone who has it can verify a guess of an original value.

    Texts without personal data, including null and empty ones, are unchanged, and long texts are scanned in full.
    All rows are preserved, including duplicates and rows with a null id. Empty input produces an empty result.
    """
    detect_udf = F.arrow_udf(
        lambda texts: _detect_mentions(texts, key), from_arrow_type(_MENTION_LIST_TYPE)
    ).asNondeterministic()
    rows = repartition_if_small(docs).select(row_key(), F.struct("*").alias("row"))
    is_candidate = F.coalesce(F.col("row.text").rlike(PREFILTER_PATTERN), F.lit(False))
    mentions = materialise(
        rows.where(is_candidate)
        .withColumn("found", detect_udf("row.text"))
        .select("row_key", F.inline("found"))
    )
    entities = mentions.groupBy("entity", "kind").agg(F.min("shape").alias("shape"))

    edits = (
        salted_join(
            mentions,
            assign_surrogates(entities, key),
            ["entity"],
            spread_by=["row_key", "start"],
        )
        .groupBy("row_key")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "end", "kind", "surrogate"))
            ).alias("edits")
        )
    )
    new_text = F.arrow_udf(_apply_edits, "string")("row.text", "edits")
    rewritten = (
        rows.where(is_candidate)
        .join(materialise(edits), "row_key", "left")
        .withColumn("new_text", new_text)
    )
    replaced = F.coalesce(
        F.transform("edits", lambda edit: edit.dropFields("surrogate")), F.array()
    )
    updated_row = (
        F.col("row")
        .withField("text", F.coalesce("new_text", "row.text"))
        .withField("replaced", replaced)
    )
    all_rows = rewritten.unionByName(
        rows.where(~is_candidate), allowMissingColumns=True
    )
    return all_rows.select(updated_row.alias("row")).select("row.*")


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``entity``, resolving collisions in favour of the lowest entity hash."""
    pending, metrics = materialise_with_metrics(entities, count=F.count("*"))
    original_hashes = pending.select(F.col("entity").alias("claim"))
    assigned = entities.sparkSession.createDataFrame(
        [], "claim binary, entity binary, surrogate string"
    )
    for attempt in count():
        if not metrics["count"]:
            break
        propose_udf = F.arrow_udf(
            lambda *columns: _propose_surrogates(*columns, key, attempt),
            from_arrow_type(_PROPOSAL_TYPE),
        )
        proposals = pending.withColumn(
            "made", propose_udf("entity", "kind", "shape")
        ).select("entity", "made.*")
        deduplicated = top_n_per_group(
            proposals, ["claim"], ["entity"], 1, "place"
        ).drop("place")
        accepted = materialise(
            deduplicated.join(
                original_hashes.union(assigned.select("claim")), "claim", "left_anti"
            )
        )
        assigned = assigned.unionByName(accepted)
        pending, metrics = materialise_with_metrics(
            pending.join(accepted, "entity", "left_anti"), count=F.count("*")
        )
    return assigned.drop("claim")


def _hash_entity(key: bytes, kind: str, value: str) -> bytes:
    return hmac.digest(key, f"{kind}:{canonicalise(kind, value)}".encode(), "sha256")[
        :16
    ]


def _detect_mentions(texts: pa.Array, key: bytes) -> pa.Array:
    mentions = [[] for _ in range(len(texts))]
    for row_index, text in enumerate(texts.to_pylist()):
        for start, end, kind, gender in find_mentions(text):
            value = canonicalise(kind, text[start:end])
            mentions[row_index].append(
                (
                    start,
                    end,
                    kind,
                    _hash_entity(key, kind, value),
                    get_value_shape(kind, value, gender),
                )
            )
    return pa.array(mentions, _MENTION_LIST_TYPE)


def _propose_surrogates(
    entities: pa.Array, kinds: pa.Array, shapes: pa.Array, key: bytes, attempt: int
) -> pa.Array:
    """Propose a surrogate per entity, along with the surrogate's own entity hash (``claim``) to detect collisions."""
    proposals = []
    for entity, kind, shape in zip(
        entities.to_pylist(), kinds.to_pylist(), shapes.to_pylist()
    ):
        surrogate = make_surrogate(kind, shape, entity, attempt)
        proposals.append((surrogate, _hash_entity(key, kind, surrogate)))
    return pa.array(proposals, _PROPOSAL_TYPE)


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def rewrite_text(text: str, text_edits: list[dict]) -> str:
        parts, offset = [], 0
        for start, end, kind, surrogate in (edit.values() for edit in text_edits):
            parts += [
                text[offset:start],
                apply_mention_format(text[start:end], kind, surrogate),
            ]
            offset = end
        return "".join(parts) + text[offset:]

    rows = zip(texts.to_pylist(), edits.to_pylist())
    return pa.array(
        [
            rewrite_text(text, text_edits) if text_edits else None
            for text, text_edits in rows
        ],
        pa.string(),
    )
