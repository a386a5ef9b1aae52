import json
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from orderlens.llm import tokenizing
from orderlens.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from orderlens.llm.tokenizing import CachingEncoder, Vocabulary, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_result_rows,
)
from tests.support import to_pandas

SPACES = " \n\t\x1c\x85\u00a0\u1680\u2003\u3000"
EDGE_CASE_FRAGMENTS = [
    *SPACES,
    "\u0301",
    "  ",
    "'s",
    "'",
    "The",
    "ΑΣ",
    "İ",
    "12",
    "!",
    ".",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, " ", " "]) | st.text(max_size=3)
).map("".join)


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER])
def both(request, tokenizer_dir):
    vocabulary = Vocabulary.load(tokenizer_dir / request.param)
    assert vocabulary.splits_after_words and len(vocabulary.whole_tokens) > 30_000
    return CachingEncoder(vocabulary), Tokenizer.from_file(
        str(tokenizer_dir / request.param)
    )


def encode_to_id_lists(encoder, texts):
    ids, offsets = encoder.ids(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_token_ids_match_reference_tokenizer(both, texts):
    encoder, reference_tokenizer = both
    assert encode_to_id_lists(encoder, texts) == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_token_ids_match_reference_tokenizer_for_latin_characters(both):
    encoder, reference_tokenizer = both
    texts = [
        f"{character} a{character}b {character}" for character in map(chr, range(0x300))
    ]
    assert encode_to_id_lists(encoder, texts) == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_whole_tokens_exclude_entries_unreachable_by_bpe_merges(tmp_path, monkeypatch):
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(
        models.BPE(token_to_id, [("a", "b"), ("b", "c"), ("a", "bc")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocabulary = Vocabulary.load(tmp_path / "tiny.json")
    assert set(vocabulary.whole_tokens) == set(token_to_id) - {"abc"}
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 0)
    encoder = CachingEncoder(vocabulary)
    assert (
        encode_to_id_lists(encoder, ["abc bc abc"])
        == encode_to_id_lists(encoder, ["abc bc abc"])
        == [[3, 2, 4, 3, 2]]
    )


def test_encodes_whole_text_when_word_splitting_is_unsafe(tokenizer_dir, tmp_path):
    definition = json.loads((tokenizer_dir / PACKING_TOKENIZER).read_text())
    definition["normalizer"] = {"type": "Prepend", "prepend": "#"}
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    vocabulary = Vocabulary.load(tmp_path / "prefixed.json")
    assert not vocabulary.splits_after_words
    expected = Tokenizer.from_str(vocabulary.definition).encode("a few words").ids
    assert encode_to_id_lists(CachingEncoder(vocabulary), ["a few words"]) == [expected]


def test_count_tokens_handles_edge_cases_and_empty_table(spark, tokenizer_dir, chance):
    path = tokenizer_dir / COUNTING_TOKENIZER
    texts = [*EDGE_CASE_TEXTS, "a<|endoftext|> b", generate_text(chance, 30_000)]
    vocabulary = Vocabulary.load(path)
    reference_tokenizer = Tokenizer.from_file(str(path))
    rows = [
        (doc_id, text, "stale") for doc_id, text in enumerate(texts) for _ in range(2)
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows, "doc_id bigint, text string, n_tokens string"),
        vocabulary,
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "").ids),
        )
        for doc_id, text, _ in rows
    ]
    assert collect_result_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == expected
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []


def test_query_token_counts_match_reference_tokenizer(
    spark, corpus_dir, corpus, tokenizer_dir
):
    result_pdf = corpus.merge(
        to_pandas(document_token_counts(spark, corpus_dir)), how="left"
    )
    expected = Tokenizer.from_file(
        str(tokenizer_dir / COUNTING_TOKENIZER)
    ).encode_batch_fast(list(result_pdf.text))
    assert list(result_pdf.n_tokens) == [len(encoding.ids) for encoding in expected]
    assert list(result_pdf.over_limit) == list(result_pdf.n_tokens > 2048)
