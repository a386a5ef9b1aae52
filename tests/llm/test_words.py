"""Tests for word splitting, hashing and corpus-wide word count aggregation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import exchange
from orderlens.llm.arrays import sum_by_group, slice_by_bytes, distinct
from orderlens.llm.corpus import Corpus
from orderlens.llm.frames import checkpoint_and_cleanup
from orderlens.llm.words import Words, hash_sequences
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text, words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb\0é\u00a0 \t\n\x0b\x1c", max_size=40),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_splits_words_and_hashes_bigrams_consistently(texts, lowercase):
    tokenized = Words.of(pa.array([None, *texts], pa.string())[1:], lowercase)
    expected = [word for text in texts for word in words(text, lowercase)]
    vocabulary, inverse_indices = tokenized.vocabulary()
    assert vocabulary.take(inverse_indices).to_pylist() == expected and len(
        vocabulary
    ) == len(set(expected))
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]

    starts = tokenized.window_starts(2)
    bigrams = [tuple(expected[start : start + 2]) for start in starts]
    hashes = hash_sequences(tokenized.hashes(), starts, 2)
    assert len(set(zip(bigrams, hashes))) == len(set(bigrams)) == len(set(hashes))


def test_distinct_keeps_keys_that_differ_only_in_second_component():
    keys, inverse_indices = distinct(
        np.array([[5, 2], [5, 1], [3, 9], [5, 2]], np.uint64)
    )
    assert keys.tolist() == [[3, 9], [5, 1], [5, 2]] and inverse_indices.tolist() == [
        2,
        1,
        0,
        2,
    ]


def test_slice_by_bytes_splits_at_text_boundaries():
    texts = pa.array(["x" * 25, None, "y" * 4, "z" * 4, "w"])
    assert list(slice_by_bytes(texts, 10)) == [slice(0, 1), slice(1, 4), slice(4, 5)]


@pytest.mark.parametrize(
    "fan_out", [100, 3], ids=["directly", "through two levels of relays"]
)
def test_totals_aggregate_across_blocks_and_shuffle_frequent_words_once_per_block(
    spark, chance, monkeypatch, fan_out
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", fan_out)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{'the ' * 50}{generate_text(chance, 30)}" for _ in range(60)),
    ]
    docs_df = make_documents_df(spark, enumerate(texts)).selectExpr(
        "struct(doc_id) AS row", "text"
    )

    def count_words(docs):
        return np.unique(Words.of(docs["text"]).hashes(), return_counts=True)

    def sum_word_frequencies(docs, totals):
        tokenized = Words.of(docs["text"])
        return sum_by_group(
            tokenized.rows, totals[distinct(tokenized.hashes())[1]], len(docs)
        ), np.full(len(docs), len(totals))

    corpus = Corpus.of(docs_df, block_bytes=2000)
    totals = corpus.totals(count_words)
    expected_counts = Counter(word for text in texts for word in words(text))
    actual = (
        corpus.annotate(sum_word_frequencies, "total bigint, asked bigint", [totals])
        .orderBy("row")
        .collect()
    )
    assert [row.total for row in actual] == [
        sum(expected_counts[word] for word in words(text)) for text in texts
    ]
    assert totals.summary() == (len(expected_counts), expected_counts.total())
    assert corpus.buckets > 9 and max(row.asked for row in actual) < 200


def test_creates_reliable_checkpoint_and_restores_session_conf(spark):
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    checkpointed_df = checkpoint_and_cleanup(spark.range(100).repartition(3))
    assert (
        b"ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString()
        and checkpointed_df.count() == 100
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )
