"""Quality filter that rejects documents whose perplexity under a model of trusted text exceeds a per-language threshold.

The model is never broadcast. Each chunk of documents emits one lookup request per distinct n-gram, Spark joins the
requests with the model's tables shard by shard, and the chunk receives one probability per request.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.kneser_ney import KneserNeyModel, count_ngrams, extract_ngrams
from fleetgauge.llm.steps import assign_chunks, materialise
from fleetgauge.llm.words import run_offsets
from fleetgauge.operators.ordering import aggregate_with_percentiles
from fleetgauge.operators.skew import salted_join

CHUNK_BYTES = 24 << 20


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``lang`` and the per-byte ``perplexity`` of the full text for each row of ``docs``.

    The end-of-text marker counts as one extra byte. Null or empty text has a null perplexity.
    """
    order = model.order
    by_chunk = assign_chunks(docs, chunk_bytes, "lang")[0].groupBy("chunk")
    requests = materialise(
        by_chunk.applyInArrow(
            lambda chunk: _requests(chunk, order), "chunk int, gram long"
        )
    )
    joined = requests.join(
        model.log_probabilities(requests.select("gram").distinct()), "gram"
    )
    sorted_probs = F.sort_array(
        F.collect_list(
            F.struct("gram", F.col("log_probability").cast("float").alias("value"))
        )
    )
    responses = materialise(
        joined.groupBy("chunk").agg(sorted_probs["value"].alias("log_probabilities"))
    )
    return by_chunk.cogroup(responses.groupBy("chunk")).applyInArrow(
        lambda chunk, response: _score_chunk(chunk, response, order),
        "doc_id long, lang string, perplexity double",
    )


def classify_quality(
    docs: DataFrame, model: KneserNeyModel, keep_percent: int = 90
) -> DataFrame:
    """Return the output of ``compute_perplexities`` with a per-language ``threshold`` and a ``keep`` flag.

    The threshold is the exact nearest-rank ``keep_percent`` percentile over all documents in the language. Documents
    at or below it are kept, so identical texts get the same decision.

    A null ``lang`` is treated as a separate language. Null or empty text is not kept and does not count towards the
    threshold. Every row is returned and counted, including duplicates and rows with a null id. Empty input produces
    an empty result.
    """
    scored = materialise(compute_perplexities(docs, model)).withColumn(
        "language", F.struct("lang")
    )
    percentiles = {"threshold": keep_percent}
    thresholds = aggregate_with_percentiles(
        scored, ["language"], "perplexity", percentiles, [], spread_by=["doc_id"]
    )
    joined = salted_join(
        scored, materialise(thresholds), ["language"], spread_by=["doc_id"]
    )
    return joined.selectExpr(
        "doc_id",
        "lang",
        "perplexity",
        "threshold",
        "(perplexity <= threshold) IS TRUE AS keep",
    )


def _requests(chunk: pa.Table, order: int) -> pa.Table:
    ngrams = count_ngrams(chunk["text"].combine_chunks(), order)["gram"]
    return pa.table(
        {"chunk": pa.repeat(chunk["chunk"][0], len(ngrams)), "gram": ngrams}
    )


def _score_chunk(chunk: pa.Table, response: pa.Table, order: int) -> pa.Table:
    """Compute the perplexity of each document in a chunk.

    ``response`` follows the order of the chunk's requests, which are cheaper to recompute than to shuffle.
    """
    requested_ngrams = _requests(chunk, order)["gram"].combine_chunks()
    log_probabilities = (
        pc.list_flatten(response["log_probabilities"]).to_numpy().astype(np.float64)
    )
    means = []
    for ngrams, counts in extract_ngrams(chunk["text"].combine_chunks(), order):
        values = log_probabilities[pc.index_in(ngrams, requested_ngrams).to_numpy()]
        has_ngrams = counts > 0
        means.append(np.full(len(counts), np.nan))
        means[-1][has_ngrams] = (
            np.add.reduceat(values, run_offsets(counts)[has_ngrams])
            / counts[has_ngrams]
        )
    perplexity = np.exp(-np.concatenate(means))
    return chunk.select(["doc_id", "lang"]).append_column(
        "perplexity", pa.array(perplexity, mask=np.isnan(perplexity))
    )
