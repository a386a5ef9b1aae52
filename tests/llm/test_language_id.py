import random

import numpy as np
import pytest

from orderlens.llm.language_id import identify_languages, fit_language_profiles
from orderlens.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_result_rows,
)
from tests.support import to_pandas

# Synthetic test languages.
SYLLABLES = {
    "north": ["sk", "ör", "en", "hu"],
    "south": ["ma", "ri", "en", "lo"],
    "east": ["да", "ни", "ко"],
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [
        (None, generate_text(rng, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(5)
    ]
    rows += [(1, None, "west"), (2, "unlabelled", None), (3, "", "east")]
    return fit_language_profiles(make_documents_df(spark, rows, LABELLED_SCHEMA))


def test_detects_language_proportions_and_ignores_single_foreign_word(
    spark, profiles, chance
):
    mixtures = [
        {"north": 300},
        {"north": 100, "east": 1},
        {"south": 70, "north": 30},
        {"east": 50, "south": 30, "north": 20},
        {"south": 20_000, "east": 5000},
    ]
    texts = [
        " ".join(
            generate_text(chance, n, SYLLABLES[lang])
            for lang, n in reversed(mixture.items())
        )
        for mixture in mixtures
    ]
    identified_df = identify_languages(
        make_documents_df(spark, enumerate(map(str.upper, texts))), profiles
    )
    actual = collect_result_rows(
        identified_df, "doc_id", "lang_pred", "score", "languages"
    )
    for mixture, (_, lang_pred, score, languages) in zip(mixtures, actual, strict=True):
        expected = {lang: n for lang, n in mixture.items() if n > 1}
        assert [lang for lang, _ in languages] == list(
            expected
        ) and lang_pred == languages[0].lang
        shares = np.array(list(expected.values())) / sum(expected.values())
        np.testing.assert_allclose(
            [score, *(share for _, share in languages)], [shares[0], *shares], atol=0.02
        )


def test_texts_without_letters_are_undetermined(spark, profiles):
    rows = [(doc_id, text, "stale") for doc_id, text in enumerate(EDGE_CASE_TEXTS)] * 2
    identified_df = identify_languages(
        make_documents_df(spark, rows, "doc_id bigint, text string, score string"),
        profiles,
    )
    actual = collect_result_rows(identified_df, "doc_id", "lang_pred", "score")
    assert actual[::2] == actual[1::2]
    assert actual[:8:2] == [(doc_id, "und", 0.0) for doc_id in range(4)]
    assert all(lang in SYLLABLES and 0 < score <= 1 for _, lang, score in actual[8:])


def test_breaks_language_ties_alphabetically(spark):
    docs_df = make_documents_df(
        spark, [(1, "same words", "b"), (2, "same words", "a")], LABELLED_SCHEMA
    )
    assert (
        collect_result_rows(
            identify_languages(docs_df, fit_language_profiles(docs_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_empty_tables(spark, profiles):
    empty_df = make_documents_df(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_df, profiles).collect() == []
    identified_df = identify_languages(
        make_documents_df(spark, [(1, "words")]), fit_language_profiles(empty_df)
    )
    assert collect_result_rows(identified_df, "lang_pred", "score") == [("und", 0.0)]


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    result_pdf = to_pandas(document_languages(spark, corpus_dir)).merge(corpus)
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert len(result_pdf) == len(corpus) and result_pdf.score.between(0, 1).all()
    assert (
        len(held_out_pdf) > 200
        and (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98
    )
