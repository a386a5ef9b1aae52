"""Score texts with an n-gram model trained on the same corpus, represented as a weighted backoff automaton.

The model keeps every training n-gram without pruning, so it grows with the corpus and stays
distributed. Each document batch receives the counts for its own n-grams and builds that part of
the automaton: one state per context, one arc per observed n-gram, and a failure arc from each state
to its backoff context (the oldest word dropped). A single left-to-right pass then scores the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.arrays import (
    BATCH_BYTES,
    sum_by_group,
    distinct,
    representative_indices,
    concat_ranges,
)
from orderlens.llm.corpus import Corpus
from orderlens.llm.frames import passthrough_struct, text_column
from orderlens.llm.words import Words, hash_sequences

_RESULT_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, perplexity double"
_END_TOKEN_HASH = 0xE7037ED1A0B428DB
_ROOT = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Additive smoothing for unigrams and Witten-Bell interpolation for higher-order n-grams.

    `P(w | h) = (c(hw) + t P(w | shorter h)) / (c(h) + t)`, where `t` is the number of distinct tokens
    following `h`. It is estimated from `c(h)` by Heaps' law, so a state's weights depend only on its
    own count and no task needs all arcs of a frequent word. Probabilities sum to one for any `t`.
    """

    added_count: float = 0.1
    heaps_factor: float = 5.0
    heaps_exponent: float = 0.8

    def root(
        self, counts: np.ndarray, vocabulary: int, total_tokens: int
    ) -> np.ndarray:
        return (counts + self.added_count) / (
            total_tokens + self.added_count * (vocabulary + 1)
        )

    def backoff(self, context_counts: np.ndarray) -> np.ndarray:
        """Return each context's backoff weight: the probability mass assigned to its failure arc."""
        n_continuations = (
            self.heaps_factor * np.maximum(context_counts, 1) ** self.heaps_exponent
        )
        return n_continuations / (context_counts + n_continuations)


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    text_col: str = "text",
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Train on the rows where `is_training` is true, and replace every row's text with its scores.

    Tokens are ASCII-lowercased words followed by one end token. `n_tokens` counts them, `n_known`
    counts those seen in training, and `train_tokens` counts all training tokens. `score` is the text's
    log10 probability, `base_score` is its unigram log10 probability (root state only), and
    `perplexity` is the inverse probability per token. N-grams are identified by 64-bit hashes.

    Returns one row per input row, and duplicate rows each count in training. Null text is treated as empty
    (end token only), and a null `is_training` as false. Without training data, scores are 0. Long texts are
    not truncated, empty input yields no rows, and output columns overwrite input columns of the same name.
    """
    if order < 1:
        raise ValueError("the order of a model is at least 1")
    result_cols = StructType.fromDDL(_RESULT_SCHEMA).names
    training_flag = F.coalesce(is_training, F.lit(False)).alias("training")
    input_df = docs.select(
        passthrough_struct(docs, [text_col, *result_cols]),
        training_flag,
        text_column(text_col).alias("text"),
    )

    corpus = Corpus.of(input_df, block_bytes)
    # The highest-order n-grams need the most scratch disk, so count them before anything else is stored.
    counts = [
        corpus.totals(partial(_count_ngrams, length)) for length in range(order, 0, -1)
    ][::-1]
    score_fn = partial(_score_batch, smoothing, *counts[0].summary())
    return corpus.annotate(score_fn, _RESULT_SCHEMA, counts).select(
        "row.*", *result_cols
    )


@dataclass(frozen=True)
class _Tokens:
    """The concatenated tokens of a batch. Each text's end token is also the start context of the next text."""

    hashes: np.ndarray
    sizes: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch) -> "_Tokens":
        words = Words.of(docs["text"], lower=True)
        starts = words.first[:-1] + np.arange(len(docs)) + 1
        return cls(
            np.insert(words.hashes(), words.first, _END_TOKEN_HASH),
            words.counts + 1,
            starts,
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end positions, unique keys and inverse indices of the n-grams of the given length."""
        n_skipped = max(length - 2, 0)
        ends = concat_ranges(
            self.first + n_skipped, np.maximum(self.sizes - n_skipped, 0)
        )
        return ends, *distinct(hash_sequences(self.hashes, ends - length + 1, length))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first)


@dataclass(frozen=True)
class _Automaton:
    """Backoff automaton with arcs sorted by `state * labels + label`, one failure arc per state and log10 weights."""

    labels: int
    arcs: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state, following failure arcs until an arc matches. The root matches every label."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            current_states = states[pending]
            arc_keys = current_states * self.labels + labels[pending]
            arc_indices = np.minimum(
                np.searchsorted(self.arcs, arc_keys), len(self.arcs) - 1
            )
            matched = self.arcs[arc_indices] == arc_keys
            weights[pending] += np.where(
                matched, self.weights[arc_indices], self.failure_weights[current_states]
            )
            states[pending] = np.where(
                matched, self.targets[arc_indices], self.failures[current_states]
            )
            pending = pending[~matched]
        return states, weights

    def traverse(self, labels: np.ndarray, context_length: int) -> np.ndarray:
        """Return the weight of each label in a left-to-right traversal.

        A state depends only on the last `context_length` labels, so the input is split into lanes for
        vectorised traversal. Each lane starts that many labels early to rebuild its context.
        """
        starts = np.arange(0, len(labels), _LANE_TOKENS)
        states = np.full(len(starts), _ROOT)
        step_weights = []
        for offset in range(-context_length, _LANE_TOKENS):
            states, weights = self.step(
                states, labels.take(starts + offset, mode="clip")
            )
            step_weights.append(weights)
        return np.column_stack(step_weights[context_length:]).ravel()[: len(labels)]


def _count_ngrams(length: int, docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens.of(docs)
    ends, keys, ngram_ids = tokens.ngrams(length)
    is_training = np.repeat(
        docs["training"].to_numpy(zero_copy_only=False), tokens.sizes
    )
    return keys, sum_by_group(ngram_ids, is_training[ends - 1], len(keys))


def _score_batch(
    smoothing: Smoothing,
    vocabulary: int,
    trained: int,
    docs: pa.RecordBatch,
    *counts: np.ndarray,
) -> Sequence:
    tokens = _Tokens.of(docs)
    unigram_ids = tokens.ngrams(1)[2]
    labels = np.append(unigram_ids[-1], unigram_ids)
    unigram_probs = smoothing.root(counts[0], vocabulary, trained)
    automaton = _build_automaton(tokens, labels, unigram_probs, counts, smoothing)

    scores = tokens.per_text(automaton.traverse(labels, len(counts) - 1))
    n_known = tokens.per_text(np.sign(counts[0])[labels])
    base_scores = tokens.per_text(np.log10(unigram_probs)[labels])
    return (
        tokens.sizes,
        n_known,
        np.full(len(docs), trained),
        base_scores,
        scores,
        10 ** (-scores / tokens.sizes),
    )


def _build_automaton(
    tokens: _Tokens,
    labels: np.ndarray,
    unigram_probs: np.ndarray,
    counts: Sequence[np.ndarray],
    smoothing: Smoothing,
) -> _Automaton:
    """Build the states and arcs for the batch's n-grams, from the lowest order to the highest.

    An arc targets the state of its n-gram, or of its suffix if the n-gram is too long to be a
    context or ends a text. States are numbered by n-gram length, then by index among the unique keys.
    """
    order = len(counts)
    end_label = labels[0]
    n_labels = len(unigram_probs)
    state_offsets = np.cumsum([1, *map(len, counts)])
    ngram_ids, probs = labels, unigram_probs
    targets = np.where(
        (counts[0] > 0) & (order > 1), state_offsets[0] + np.arange(n_labels), _ROOT
    )
    arcs = [(np.arange(n_labels), targets, probs)]
    failures = [np.full(1 + n_labels, _ROOT)]

    for level in range(1, order):
        ends, keys, next_ngram_ids = tokens.ngrams(level + 1)
        positions = ends[representative_indices(next_ngram_ids, len(keys))]
        contexts = ngram_ids[positions - 1]
        suffixes = ngram_ids[positions]
        seen = counts[level] > 0
        context_counts = counts[level - 1][contexts]
        backoff = smoothing.backoff(context_counts)
        probs = backoff * probs[suffixes] + (1 - backoff) * counts[
            level
        ] / context_counts.clip(1)
        is_context = (labels[positions] != end_label) & (level + 1 < order)
        targets = np.where(
            is_context, state_offsets[level] + np.arange(len(keys)), targets[suffixes]
        )
        sources = state_offsets[level - 1] + contexts
        arcs.append(
            ((sources * n_labels + labels[positions])[seen], targets[seen], probs[seen])
        )
        failures.append(state_offsets[level - 1] + suffixes)
        ngram_ids = np.zeros_like(ngram_ids)
        ngram_ids[ends] = next_ngram_ids

    keys, targets, probs = map(np.concatenate, zip(*arcs))
    sort_indices = np.argsort(keys)
    failure_weights = np.log10(smoothing.backoff(np.concatenate([[0], *counts[:-1]])))
    weights = np.log10(probs[sort_indices])
    return _Automaton(
        n_labels,
        keys[sort_indices],
        targets[sort_indices],
        weights,
        np.concatenate(failures),
        failure_weights,
    )
