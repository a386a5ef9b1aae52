import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlens.errors import DataError
from orderlens.llm.bin_patterns import (
    best_fit_decreasing,
    fix_dominating_sets,
    plan_bins,
)
from orderlens.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from orderlens.llm.queries import PACKING_TOKENIZER, packed_chunks
from orderlens.llm.tokenizing import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_result_rows,
)
from tests.support import temporary_spark_conf, to_pandas

CAPACITY = 30


def expand_bin_patterns(patterns):
    bins = (pattern.runs for pattern in patterns for _ in range(pattern.bins))
    return [[length for length, count in runs for _ in range(count)] for runs in bins]


def min_bin_count(lengths):
    states = {()}
    for length in lengths:
        next_states = (
            (*bins[:i], load + length, *bins[i + 1 :])
            for bins in states
            for i, load in enumerate((*bins, 0))
        )
        states = {tuple(sorted(bins)) for bins in next_states if max(bins) <= CAPACITY}
    return min(map(len, states))


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def assert_gapless(packed_pdf, capacity):
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        sorted_pdf.offset + sorted_pdf.length == end_offsets
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(7, 16), max_size=9))
def test_reduction_preserves_optimal_bin_count(lengths):
    fixed_patterns, remaining_counts = fix_dominating_sets(Counter(lengths), CAPACITY)
    assert len(expand_bin_patterns(fixed_patterns)) + min_bin_count(
        Counter(remaining_counts).elements()
    ) == min_bin_count(lengths)


def test_reduction_fixes_dominating_sets_of_up_to_three_items():
    fixed_patterns, remaining_counts = fix_dominating_sets(
        {29: 10**12, 20: 3, 10: 3, 12: 2, 9: 4}, CAPACITY
    )
    assert {pattern.runs: pattern.bins for pattern in fixed_patterns} == {
        ((29, 1),): 10**12,
        ((20, 1), (10, 1)): 3,
        ((9, 2), (12, 1)): 2,
    }
    assert not remaining_counts


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 25)))
def test_patterns_cover_all_items_and_match_naive_best_fit(counts):
    loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        loads = [
            *(Counter(loads) - Counter([best_fit_load])).elements(),
            best_fit_load + length,
        ]
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(counts, CAPACITY)))
    ) == sorted(loads)
    planned_bins = expand_bin_patterns(plan_bins(counts, CAPACITY))
    assert (
        Counter(length for bin_items in planned_bins for length in bin_items) == counts
    )
    assert all(0 < sum(bin_items) <= CAPACITY for bin_items in planned_bins)


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_dir, chance):
    path = tokenizer_dir / PACKING_TOKENIZER
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 15,
                " a" * 16,
                *(generate_text(chance, n) for n in (1, 2, 3, 5, 900)),
            ]
        )
    )
    rows += [(None, "the same row")] * 200
    vocabulary = Vocabulary.load(path)
    packed_df = pack_chunks(
        tokenize_and_chunk(
            make_documents_df(spark, rows).selectExpr("*", "'x' AS offset"),
            vocabulary,
            2,
            16,
        ),
        16,
    )
    expected = expected_pieces(Tokenizer.from_file(str(path)), rows, 16)
    assert collect_result_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)

    packed_pdf = to_pandas(packed_df)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert_gapless(packed_pdf, 16)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_pdf.itertuples()
    )
    assert (
        pack_chunks(
            tokenize_and_chunk(make_documents_df(spark, []), vocabulary, 2)
        ).collect()
        == []
    )


def test_packing_is_independent_of_partitioning_and_rejects_invalid_lengths(spark):
    chunks_df = spark.range(500).selectExpr("id", "id % 9 + 1 AS length")
    assert sorted(pack_chunks(chunks_df, 10).collect()) == sorted(
        pack_chunks(chunks_df.repartition(3), 10).collect()
    )
    with pytest.raises(DataError, match="55 pieces have no length from 1 to 8"):
        pack_chunks(chunks_df, 8)


def test_packs_duplicate_rows_deterministically_without_partition_skew(spark):
    chunks_df = (
        spark.range(9000)
        .selectExpr("IF(id % 3 = 0, 0, id) AS key")
        .selectExpr("key", "key % 9 + 1 AS length")
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_spark_conf(spark, shuffle_conf):
        packed_pdf = to_pandas(
            pack_chunks(chunks_df, 10).selectExpr("*", "spark_partition_id() AS task")
        )
        repartitioned_rows = pack_chunks(chunks_df.repartition(3), 10).collect()
    assert packed_pdf.task.value_counts().max() < len(packed_pdf) / 6
    assert_gapless(packed_pdf, 10)
    assert sorted(packed_pdf.drop(columns="task").itertuples(index=False)) == sorted(
        repartitioned_rows
    )


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, corpus_dir, corpus, tokenizer_dir
):
    packed_pdf = to_pandas(packed_chunks(spark, corpus_dir))
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / PACKING_TOKENIZER))
    expected = expected_pieces(
        reference_tokenizer, zip(corpus.doc_id, corpus.text), 1024
    )
    actual = packed_pdf[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(
        index=False
    )
    assert sorted(actual) == sorted(
        (*chunk_fields, zlib.crc32(ids)) for *chunk_fields, ids in expected
    )
    assert_gapless(packed_pdf, 1024)
    assert packed_pdf.sequence_id.nunique() <= 1.005 * packed_pdf.length.sum() / 1024
