"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for word-level language tagging.

A word's features are its prefixes, suffixes, character n-grams and lexicon memberships. Sequences are processed in
batches, with each time step vectorised across the batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm.words import (
    concat_bytes,
    positions_within_runs,
    split_words,
    run_offsets,
)

AFFIX_LENGTH = 4
NGRAM_LENGTH = 3
LEXICON_SIZE = 500

_FEATURE_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_EPOCHS = 3
_SEGMENTS_PER_SEQUENCE = 3
_BATCH_SIZE = 48
_LEARNING_RATE = 0.15
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class HashedFeatures:
    """Hashed features for a batch of words, with one row per feature template."""

    per_letter: np.ndarray
    per_word: np.ndarray
    lengths: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score (the sum of feature weights) for each word and language."""
        letters, words = (
            sum(weights.take(row, axis=0) for row in rows)
            for rows in (self.per_letter, self.per_word)
        )
        return words + np.add.reduceat(letters, run_offsets(self.lengths))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """For each feature and language, sum ``word_values`` over the words that have the feature."""
        features = np.concatenate([self.per_letter.ravel(), self.per_word.ravel()])
        words = np.arange(len(self.lengths))
        word_ids = np.concatenate(
            [
                *[words.repeat(self.lengths)] * len(self.per_letter),
                *[words] * len(self.per_word),
            ]
        )
        return np.column_stack(
            [
                np.bincount(features, col[word_ids], 1 << _FEATURE_BITS)
                for col in word_values.T
            ]
        )


@dataclass(frozen=True)
class WordTagger:
    languages: Sequence[str]
    lexicons: Sequence[pa.Array]
    weights: np.ndarray  # indexed by [feature, language]
    transitions: (
        np.ndarray
    )  # indexed by [current word's language, next word's language]

    @classmethod
    def fit(
        cls, segments: pa.Array, labels: Sequence[str], seed: int = 0
    ) -> "WordTagger":
        """Train on short monolingual text segments, maximising the conditional likelihood with AdaGrad.

        Segments are randomly concatenated into code-switched sequences in which every word's language is known.
        """
        words, lengths = split_words(segments)
        normalised = normalise_words(words)
        has_letters = pc.not_equal(normalised, "").to_numpy(zero_copy_only=False)
        segment_ids = np.repeat(np.arange(len(lengths)), lengths)[has_letters]
        languages, targets = np.unique(
            np.array(labels, object)[segment_ids], return_inverse=True
        )
        words, lengths = (
            normalised.filter(has_letters),
            np.unique(segment_ids, return_counts=True)[1],
        )
        lexicons = [
            _build_lexicon(words.filter(targets == language_id))
            for language_id in range(len(languages))
        ]
        weights = np.zeros((1 << _FEATURE_BITS, len(languages)), np.float32)
        transitions = np.zeros((len(languages), len(languages)), np.float32)
        tagger = cls(languages.tolist(), lexicons, weights, transitions)

        rng = np.random.default_rng(seed)
        starts = run_offsets(lengths)
        segments_per_batch = _BATCH_SIZE * _SEGMENTS_PER_SEQUENCE
        grad_sq_sums = np.full_like(weights, 1e-2), np.full_like(transitions, 1e-2)
        for order in (rng.permutation(len(lengths)) for _ in range(_EPOCHS)):
            for batch in (
                order[start:][:segments_per_batch]
                for start in range(0, len(order), segments_per_batch)
            ):
                word_indices = np.repeat(
                    starts[batch], lengths[batch]
                ) + positions_within_runs(lengths[batch])
                seq_lengths = np.add.reduceat(
                    lengths[batch], np.arange(0, len(batch), _SEGMENTS_PER_SEQUENCE)
                )
                gradients = tagger.gradients(
                    words.take(word_indices), targets[word_indices], seq_lengths
                )
                for params, gradient, grad_sq_sum in zip(
                    (weights, transitions), gradients, grad_sq_sums
                ):
                    grad_sq_sum += gradient**2
                    params += (
                        _LEARNING_RATE
                        * (gradient - _WEIGHT_DECAY * params)
                        / np.sqrt(grad_sq_sum)
                    )
        return tagger

    def features(self, words: pa.Array) -> HashedFeatures:
        """Extract hashed features. ``words`` must be non-empty strings from ``normalise_words``."""
        letters = np.frombuffer(
            concat_bytes(words)[0].decode().encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        starts = run_offsets(lengths)
        remaining = np.repeat(lengths, lengths) - positions_within_runs(lengths)
        per_letter = []
        per_word = []
        ngram_hashes = np.zeros_like(letters)
        for size in range(1, AFFIX_LENGTH + 1):
            # Hash the n-gram of ``size`` letters at each position, zero-padded past the end of the word.
            ngram_hashes = (
                ngram_hashes + np.roll(letters, 1 - size) * (remaining >= size)
            ) * _HASH_MULTIPLIER
            per_word += [
                ngram_hashes[starts],
                ngram_hashes[starts + np.maximum(lengths - size, 0)],
            ]
            per_letter += [ngram_hashes] if size <= NGRAM_LENGTH else []
        per_word += [
            pc.is_in(words, lexicon).cast(pa.uint32()).to_numpy()
            for lexicon in self.lexicons
        ]
        return HashedFeatures(
            _hash_to_buckets(per_letter, 0),
            _hash_to_buckets(per_word, len(per_letter)),
            lengths,
        )

    def gradients(
        self, words: pa.Array, targets: np.ndarray, seq_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for ``weights`` and ``transitions``: observed minus expected counts."""
        features = self.features(words)
        marginals, expected_counts = forward_backward(
            features.scores(self.weights), self.transitions, seq_lengths
        )
        observed = np.eye(len(self.languages))[targets]
        next_idx = np.flatnonzero(positions_within_runs(seq_lengths))
        return (
            features.totals(observed - marginals),
            observed[next_idx - 1].T @ observed[next_idx] - expected_counts,
        )

    def marginals(
        self, words: pa.Array, seq_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the words that contain a letter, and their marginal probabilities per language."""
        encoded = words.dictionary_encode()
        normalised = normalise_words(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        has_letters = pc.not_equal(normalised, "").to_numpy(zero_copy_only=False)
        word_indices = np.flatnonzero(has_letters[codes])
        vocab_scores = self.features(normalised.filter(has_letters)).scores(
            self.weights
        )
        filtered_lengths = np.diff(
            np.searchsorted(word_indices, np.cumsum(seq_lengths)), prepend=0
        )
        word_scores = vocab_scores.take(
            (np.cumsum(has_letters) - 1)[codes[word_indices]], axis=0
        )
        return (
            word_indices,
            forward_backward(word_scores, self.transitions, filtered_lengths)[0],
        )


def normalise_words(words: pa.Array) -> pa.Array:
    """Strip non-letter characters from each word and convert it to lower case."""
    return pc.utf8_lower(pc.replace_substring_regex(words, r"\PL+", ""))


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word marginals and expected transition counts for concatenated sequences of the given lengths."""
    # Pack the words in time-major order, longest sequence first, so that each time step is a contiguous slice.
    time_steps = positions_within_runs(lengths)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step_sizes = np.bincount(time_steps)
    steps = [
        slice(start, start + size)
        for start, size in zip(run_offsets(step_sizes).tolist(), step_sizes.tolist())
    ]
    packed_indices = run_offsets(step_sizes)[time_steps] + np.repeat(rank, lengths)
    emissions = np.empty(scores.shape[::-1], scores.dtype)
    emissions[:, packed_indices] = scores.T
    emissions = np.exp(emissions - emissions.max(axis=0))
    exp_transitions = np.exp(transitions)

    forward = emissions.copy()
    for prev, curr in zip([None, *steps], steps):
        if prev:
            forward[:, curr] *= (
                exp_transitions.T @ forward[:, prev][:, : curr.stop - curr.start]
            )
        forward[:, curr] /= forward[:, curr].sum(axis=0)

    backward = np.ones_like(emissions)
    expected_counts = np.zeros_like(exp_transitions)
    for prev, curr in reversed(list(zip(steps, steps[1:]))):
        prev_active = slice(prev.start, prev.start + curr.stop - curr.start)
        message = emissions[:, curr] * backward[:, curr]
        message /= (forward[:, prev_active] * (exp_transitions @ message)).sum(axis=0)
        backward[:, prev_active] = exp_transitions @ message
        expected_counts += forward[:, prev_active] @ message.T
    marginals = forward * backward
    return (marginals / marginals.sum(axis=0)).T[
        packed_indices
    ], expected_counts * exp_transitions


def _hash_to_buckets(hashes: list[np.ndarray], first_template_id: int) -> np.ndarray:
    template_ids = np.arange(
        first_template_id, first_template_id + len(hashes), dtype=np.uint32
    )[:, None]
    salted = np.stack(hashes) + (template_ids << 8)
    return (salted ^ salted >> 15) * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS


def _build_lexicon(words: pa.Array) -> pa.Array:
    """Return the most frequent words. Words seen only once are excluded to avoid leaking the training labels."""
    word_counts = pa.Table.from_struct_array(pc.value_counts(words)).filter(
        pc.field("counts") > 1
    )
    ranked = word_counts.sort_by([("counts", "descending"), ("values", "ascending")])
    return pa.array(ranked["values"][:LEXICON_SIZE].to_pylist(), pa.string())
