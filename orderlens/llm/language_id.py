"""Language identification for multilingual documents (Lui, Lau and Baldwin, 2014).

Each word is assumed to come from one language, with a likelihood based on its character n-grams.
Expectation-maximisation (EM) estimates the language proportions of each text. Languages are added
greedily, largest share first, as long as the log-likelihood gain exceeds a penalty.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlens.errors import DataError
from orderlens.llm.arrays import (
    BATCH_BYTES,
    slice_by_bytes,
    to_list_array,
    offsets,
    unpack_binary,
)
from orderlens.llm.frames import column, map_batches, text_column, map_text_batches
from orderlens.llm.words import HASH_BASES, SPACE, Words
from orderlens.operators.frames import summarise

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
EM_STEPS = 12
PENALTY = 10.0

# The model is sent to every task, so its size is capped: more languages means fewer hashed features each.
MODEL_CELLS = 2**23
FEATURE_BITS = range(10, 19)

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_PSEUDOCOUNT = 0.1
# Floor on per-word likelihoods, so that a single name or loanword cannot add a language.
_MIN_LIKELIHOOD = 1e-4


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log priors and log-likelihoods of hashed character n-grams."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def fit_language_profiles(
    docs: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageProfiles:
    """Fit a character n-gram profile for each language, ignoring rows with a null text or language."""
    labelled = docs.select(
        text_column(text).alias("text"), column(lang).cast("string").alias("lang")
    ).dropna()
    max_languages = MODEL_CELLS >> FEATURE_BITS[0]
    docs_per_lang = dict(
        summarise(labelled, ["lang"], size="count(*)")
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(docs_per_lang) > max_languages:
        raise DataError(
            f"{lang} has more than {max_languages} values, so it is not a column of languages"
        )
    bits = max(
        bits for bits in FEATURE_BITS if len(docs_per_lang) << bits <= MODEL_CELLS
    )

    partial_counts = map_batches(
        labelled,
        partial(_count_ngrams, tuple(docs_per_lang), bits),
        "cell int, count double",
    )
    cell_counts = summarise(partial_counts, ["cell"], count="sum(count)").toArrow()
    counts = np.zeros((len(docs_per_lang), 2**bits))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    seen = counts.any(axis=0)
    smoothed = counts + _PSEUDOCOUNT
    totals = counts.sum(axis=1, keepdims=True) + _PSEUDOCOUNT * (seen.sum() + 1)
    log_likelihoods = (np.log(smoothed / totals) * seen).astype(np.float32)
    doc_counts = np.array(list(docs_per_lang.values()))
    return LanguageProfiles(
        tuple(docs_per_lang), np.log(doc_counts / doc_counts.sum()), log_likelihoods
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    penalty: float = PENALTY,
    text: str = "text",
) -> DataFrame:
    """Add the `languages` detected in each full text, with their word shares in descending order.

    `lang_pred` is the language with the largest share, with ties broken in code point order. `score`
    is the probability that a word of the text is in that language: its share for a multilingual
    text, and its posterior otherwise. Each additional language must improve the log-likelihood by
    more than `penalty` nats plus half the log of the word count.

    Null texts and texts without letters get `und`, a score of 0 and no languages, as do all texts
    if `profiles` has no languages. Results depend only on the text, so duplicate rows get the same
    result. Empty input returns no rows. Existing columns with an output name are overwritten.
    """
    batch_bytes = 2 * BATCH_BYTES // max(len(profiles.languages), 4)

    def identify_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        return (_identify_batch(profiles, penalty, texts) for texts in batches)

    return map_text_batches(docs, text, identify_batches, _RESULT_SCHEMA, batch_bytes)


@dataclass(frozen=True)
class _Spelling:
    """Lowercased, space-prefixed vocabulary as code points. Anything but letters and marks becomes a space."""

    codes: np.ndarray
    starts: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "_Spelling":
        data, bounds = unpack_binary(vocabulary, np.uint8)
        codes = np.frombuffer(
            np.insert(data, bounds, SPACE)
            .tobytes()
            .decode()
            .lower()
            .encode("utf-32-le"),
            "<u4",
        )
        unique_codes = np.flatnonzero(np.bincount(codes))
        category_lookup = np.zeros(unique_codes[-1] + 1, np.uint8)
        category_lookup[unique_codes] = [
            ord(unicodedata.category(chr(code))[0]) for code in unique_codes
        ]
        starts = np.flatnonzero(codes == SPACE)[:-1]
        categories = category_lookup[codes]
        letters = np.where(
            (categories == ord("L")) | (categories == ord("M")), codes, SPACE
        )
        return cls(
            letters, starts, np.logical_or.reduceat(categories == ord("L"), starts)
        )

    def ngrams(self, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the hashed feature at each position and a mask of within-word n-grams."""
        size = len(self.codes)
        padded = np.pad(self.codes, (0, MAX_NGRAM_LENGTH), constant_values=SPACE)
        is_letter = padded != SPACE
        hashes = np.zeros(size, np.uint64)
        for last in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ (hashes >> 29)) + padded[last : last + size]
            ) * HASH_BASES[0]
            inner_masks = [
                is_letter[offset : offset + size] for offset in range(1, last)
            ]
            within_word = (
                np.logical_and.reduce(inner_masks)
                if inner_masks
                else is_letter[:size] | is_letter[last : last + size]
            )
            yield (hashes >> (64 - bits)).view(np.int64), within_word


def _count_ngrams(
    languages: Sequence[str], bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    counts = np.zeros((len(languages), 2**bits))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in slice_by_bytes(texts):
                vocabulary, word_ids = Words.of(texts[row_slice]).vocabulary()
                spelling = _Spelling.of(vocabulary)
                lengths = np.diff(spelling.starts, append=len(spelling.codes) - 1)
                frequencies = np.append(np.repeat(np.bincount(word_ids), lengths), 0)
                for features, within_word in spelling.ngrams(bits):
                    counts[languages.index(language.as_py())] += np.bincount(
                        features, frequencies * within_word, 2**bits
                    )
    cells = np.flatnonzero(counts)
    yield cells, counts.flat[cells]


def _identify_batch(
    profiles: LanguageProfiles, penalty: float, texts: pa.Array
) -> Sequence:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    if profiles.languages:
        likelihoods, word_counts = _word_likelihoods(profiles, Words.of(texts))
        if (has_words := word_counts > 0).any():
            mixtures, scores[has_words] = _select_languages(
                likelihoods, word_counts[has_words], profiles.log_priors, penalty
            )
            shares[has_words, :-1] = mixtures.T

    ranked = np.argsort(-shares, axis=1, kind="stable")
    ranked_shares = np.take_along_axis(shares, ranked, axis=1)
    present = ranked_shares > 0
    detected = pa.StructArray.from_arrays(
        [labels.take(ranked[present]), ranked_shares[present]], ["lang", "share"]
    )
    predicted = np.where(present[:, 0], ranked[:, 0], len(labels) - 1)
    return (
        labels.take(predicted),
        scores.clip(0, 1),
        to_list_array(detected, offsets(present.sum(axis=1))),
    )


def _word_likelihoods(
    profiles: LanguageProfiles, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return likelihoods relative to the best language (languages x words) and each text's word count.

    Words without letters are excluded from both.
    """
    vocabulary, word_ids = words.vocabulary()
    spelling = _Spelling.of(vocabulary)
    log_probs = np.zeros((len(profiles.languages), len(spelling.codes)), np.float32)
    for features, within_word in spelling.ngrams(
        profiles.log_likelihoods.shape[1].bit_length() - 1
    ):
        log_probs += profiles.log_likelihoods.take(features, axis=1) * within_word
    # N-grams of different lengths cover the same characters, so average them to avoid overcounting.
    log_probs = (
        np.add.reduceat(log_probs[:, :-1], spelling.starts, axis=1) / MAX_NGRAM_LENGTH
    )
    likelihoods = np.maximum(np.exp(log_probs - log_probs.max(axis=0)), _MIN_LIKELIHOOD)
    has_letter = spelling.has_letter[word_ids]
    return likelihoods.take(word_ids[has_letter], axis=1), np.bincount(
        words.rows[has_letter], minlength=len(words.counts)
    )


def _select_languages(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    log_priors: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select languages by penalised likelihood. Return shares (languages x texts) and per-text scores."""
    text_indices = np.arange(len(word_counts))
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), offsets(word_counts)[:-1], axis=1, dtype=float
    )
    log_joint = monolingual_loglik + log_priors[:, None]
    best_lang = log_joint.argmax(axis=0)
    shares = np.zeros_like(monolingual_loglik)
    loglik = monolingual_loglik[best_lang, text_indices]
    shares[best_lang, text_indices] = 1
    scores = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)

    full_shares, full_loglik = _estimate_shares(
        likelihoods, word_counts, np.ones(monolingual_loglik.shape, bool)
    )
    min_gain = penalty + np.log(word_counts) / 2
    is_active = np.ones(len(word_counts), bool)
    for _ in range(1, len(likelihoods)):
        if not (is_active := is_active & (full_loglik - loglik > min_gain)).any():
            break
        active_indices = text_indices[is_active]
        selected = shares[:, is_active] > 0
        selected[
            np.where(selected, -1, full_shares[:, active_indices]).argmax(axis=0),
            np.arange(len(active_indices)),
        ] = True
        active_likelihoods = likelihoods.compress(
            np.repeat(is_active, word_counts), axis=1
        )
        new_shares, new_loglik = _estimate_shares(
            active_likelihoods, word_counts[active_indices], selected
        )
        is_active[active_indices] = improved = (
            new_loglik - loglik[active_indices] > min_gain[active_indices]
        )
        shares[:, is_active], loglik[is_active] = (
            new_shares[:, improved],
            new_loglik[improved],
        )
        scores[is_active] = new_shares.max(axis=0)[improved]
    return shares, scores


def _estimate_shares(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return their shares and the log-likelihood."""
    starts = offsets(word_counts)[:-1]
    shares = allowed / allowed.sum(axis=0)
    for _ in range(EM_STEPS):
        responsibility = likelihoods * np.repeat(
            shares.astype(np.float32), word_counts, axis=1
        )
        mixture = responsibility.sum(axis=0)
        responsibility /= mixture
        # The floor stops vanishing shares from becoming subnormal floats, which are very slow.
        expected_counts = np.maximum(
            np.add.reduceat(responsibility, starts, axis=1), 1e-9 * allowed
        )
        shares = expected_counts / expected_counts.sum(axis=0)
    return shares, np.add.reduceat(np.log(mixture), starts, dtype=float)
