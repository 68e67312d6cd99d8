"""Word-level language identification with support for code-switched text.

A conditional random field is fitted on a bounded sample of labelled text drawn with Spark. Inference is a single pass
over all documents without a shuffle: each line is tagged as one sequence, and a document is assigned the language
with the highest expected word count.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetgauge.llm.crf import WordTagger
from fleetgauge.llm.steps import repartition_if_small, deterministic_uniform
from fleetgauge.llm.words import (
    to_list_array,
    split_words,
    run_offsets,
    iter_text_slices,
)
from fleetgauge.operators.ordering import top_n_per_group

UNDETERMINED = "und"

# A segment has up to twelve words. Capping a word at 30 characters also bounds segments in scripts without spaces.
_SEGMENT_PATTERN = r"(?:\S{1,30}\s*){1,12}"
# Intermediate arrays hold one value per word and language, so the slice size shrinks as languages are added.
_SLICE_BYTES_TIMES_LANGUAGES = 12 << 20

_SPAN_TYPE = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class SamplingLimits:
    """Per-language training limits: the ``documents`` to sample, and the segments (``stretches``) to take from them."""

    documents: int = 2_000
    stretches: int = 4_000
    seed: int = 0


def train(
    labelled_docs: DataFrame, limits: SamplingLimits = SamplingLimits()
) -> WordTagger:
    """Fit a tagger on the ``text`` of documents with a non-null ``lang``. ``doc_id`` is used only for sampling."""
    labelled_docs = labelled_docs.where("lang IS NOT NULL")
    fractions = {
        lang: limits.documents / count
        for lang, count in labelled_docs.groupBy("lang").count().collect()
    }
    fraction = F.create_map(*map(F.lit, chain(*fractions.items()))).cast(
        "map<string, double>"
    )[F.col("lang")]
    segments = labelled_docs.where(
        deterministic_uniform(limits.seed, "doc_id") < fraction
    ).select(
        "lang",
        F.explode(F.regexp_extract_all("text", F.lit(_SEGMENT_PATTERN), 0)).alias(
            "stretch"
        ),
    )
    sort_keys = [F.xxhash64(F.lit(limits.seed), "stretch"), "stretch"]
    sample = top_n_per_group(
        segments.distinct(), ["lang"], sort_keys, limits.stretches, "place"
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])
    return WordTagger.fit(
        sample["stretch"].combine_chunks(), sample["lang"].to_pylist(), limits.seed
    )


def identify_languages(docs: DataFrame, tagger: WordTagger) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, predicted from its full text only.

    ``score`` is the expected fraction of words in ``lang_pred``; ties go to the first language in code point order.
    ``spans`` lists the runs of words with the same most likely language, as zero-based, end-exclusive word indices.

    Words without letters are skipped. A text that is null or has no letters gets ``und``, a score of 0 and no spans,
    as does every text if the model has no languages. All rows are returned, including duplicates and rows with a
    null id. Empty input returns an empty result.
    """
    predictions = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", _prediction_column(tagger).alias("predicted")
    )
    return predictions.select("doc_id", "predicted.*")


def filter_by_language_score(
    docs: DataFrame, tagger: WordTagger, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` whose language score is positive and at least ``min_score``, with all their columns."""
    predictions = repartition_if_small(docs).select(
        F.struct("*").alias("row"), _prediction_column(tagger).alias("predicted")
    )
    score = F.col("predicted.score")
    return predictions.where((score > 0) & (score >= min_score)).select("row.*")


def _prediction_column(tagger: WordTagger) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        if not tagger.languages:
            return pa.repeat(
                pa.scalar((UNDETERMINED, 0.0, []), _PREDICTION_TYPE), len(texts)
            )
        slices = iter_text_slices(
            texts, _SLICE_BYTES_TIMES_LANGUAGES // max(4, len(tagger.languages))
        )
        return pa.concat_arrays(
            [_predict_batch(texts[rows], tagger) for rows in slices]
        )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it once per reference to its result.
    return F.arrow_udf(predict, from_arrow_type(_PREDICTION_TYPE)).asNondeterministic()(
        "text"
    )


def _predict_batch(texts: pa.Array, tagger: WordTagger) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    words, words_per_line = split_words(pc.list_flatten(lines))
    word_to_row = np.repeat(pc.list_parent_indices(lines).to_numpy(), words_per_line)
    word_indices, marginals = tagger.marginals(words, words_per_line)
    rows = word_to_row[word_indices]
    languages = pa.array(tagger.languages)

    tagged_counts = np.bincount(rows, minlength=len(texts))
    expected_counts = np.column_stack(
        [np.bincount(rows, column, len(texts)) for column in marginals.T]
    )
    predicted_languages = pc.if_else(
        tagged_counts > 0, languages.take(expected_counts.argmax(axis=1)), UNDETERMINED
    )
    scores = np.minimum(expected_counts.max(axis=1) / np.maximum(tagged_counts, 1), 1.0)

    word_labels = marginals.argmax(axis=1)
    span_keys = rows * len(languages) + word_labels
    span_starts = np.flatnonzero(np.diff(span_keys, prepend=-1))
    span_ends = np.flatnonzero(np.diff(span_keys, append=-1))
    text_offsets = run_offsets(np.bincount(word_to_row, minlength=len(texts)))[
        rows[span_starts]
    ]
    span_fields = [
        languages.take(word_labels[span_starts]),
        word_indices[span_starts] - text_offsets,
        word_indices[span_ends] + 1 - text_offsets,
    ]
    spans_per_text = to_list_array(
        pa.StructArray.from_arrays(span_fields, type=_SPAN_TYPE),
        np.bincount(rows[span_starts], minlength=len(texts)),
    )
    return pa.StructArray.from_arrays(
        [predicted_languages, scores, spans_per_text], type=_PREDICTION_TYPE
    )
