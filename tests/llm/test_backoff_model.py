import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.backoff_model import score_texts
from orderlens.llm.queries import document_likelihoods
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_result_rows,
    words,
)
from tests.support import to_pandas

END = " "
SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


class ReferenceInterpolatedModel:
    """Recursive reference implementation of the interpolated n-gram model, without an automaton."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[token,] for token in self.vocabulary)

    def grams(self, text):
        tokens = [END, *words(text, lower=True), END]
        return [
            tuple(tokens[max(end - self.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / (
                self.tokens + 0.1 * (len(self.vocabulary) + 1)
            )
        backoff_mass = 5 * max(self.counts[ngram[:-1]], 1) ** 0.8
        return (self.counts[ngram] + backoff_mass * self.probability(ngram[1:])) / (
            self.counts[ngram[:-1]] + backoff_mass
        )

    def figures(self, text):
        ngrams = self.grams(text)
        base_score, score = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            self.tokens,
            base_score,
            score,
        )


@pytest.mark.parametrize("order", [1, 4])
def test_automaton_scores_match_reference_model(spark, chance, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            generate_text(chance, chance.choice([1, 2, 40, 300]), "Aab")
            for _ in range(40)
        ),
    ]
    rows = [
        (doc_id, text, (True, True, False, None)[doc_id % 4])
        for doc_id, text in enumerate([*texts, generate_text(chance, 20_000)])
    ]
    rows += [rows[-2], (None, "aa ab", True)]
    docs_df = make_documents_df(
        spark, rows, "doc_id bigint, text string, score boolean"
    )
    actual = collect_result_rows(
        score_texts(docs_df, F.col("score"), order, block_bytes=4000),
        "doc_id",
        *SCORE_COLUMNS,
    )

    model = ReferenceInterpolatedModel(
        [text for _, text, is_train in rows if is_train], order
    )
    expected = {doc_id: model.figures(text) for doc_id, text, _ in rows}
    assert len(actual) == len(rows)
    np.testing.assert_allclose(
        [row[1:] for row in actual], [expected[row[0]] for row in actual], rtol=1e-10
    )


def test_conditional_probabilities_sum_to_one(chance):
    model = ReferenceInterpolatedModel(
        [generate_text(chance, 50, "ab") for _ in range(9)], order=3
    )
    for context in [(END,), (END, "ab"), ("aa", "ab"), ("never", "seen")]:
        assert sum(
            model.probability((*context, token)) for token in [*model.vocabulary, "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_handles_empty_training_set(spark, rows):
    scored_df = score_texts(make_documents_df(spark, rows), F.lit(False), order=2)
    assert collect_result_rows(scored_df, *SCORE_COLUMNS) == [
        (3, 0, 0, 0.0, 0.0)
    ] * len(rows)


def test_scores_text_only_input_with_invalid_utf8(spark):
    docs_df = spark.sql("SELECT string(X'61FF2062') AS text")
    assert score_texts(docs_df, F.lit(True), order=1).first()[:3] == (3, 3, 3)


def test_query_trains_on_90_percent_and_beats_unigram_baseline_on_holdout(
    spark, corpus_dir, corpus
):
    actual = to_pandas(document_likelihoods(spark, corpus_dir)).merge(corpus)
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in actual.doc_id
    ]
    model = ReferenceInterpolatedModel(actual.text[~actual.held_out], order=3)
    held_out = actual[actual.held_out]
    np.testing.assert_allclose(
        held_out[list(SCORE_COLUMNS)],
        list(map(model.figures, held_out.text)),
        rtol=1e-10,
    )
    assert (
        len(actual) == len(corpus)
        and (held_out.score > held_out.base_score).mean() > 0.9
    )
