"""Tests for toxicity scoring, using synthetic insults and surrounding text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm.boosted_trees import CalibratedForests, fit_isotonic_curve
from orderlens.llm.queries import document_toxicity
from orderlens.llm.toxicity import fit_toxicity_model, score_toxicity
from orderlens.llm.toxicity_features import Lexicon, Wording
from tests import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_result_rows,
)
from tests.support import to_pandas

INSULTS = ["grobnik", "grobnak", "grobnuz", "vizzel", "pfeddo"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    insults_per_doc = [
        rng.choices(INSULTS, k=0 if doc_id % 5 else rng.randint(2, 4))
        for doc_id in range(500)
    ]
    texts = [
        " ".join([generate_text(rng, rng.randint(20, 80)), *insults])
        for insults in insults_per_doc
    ]
    labels = [
        (doc_id, int(bool(insults))) for doc_id, insults in enumerate(insults_per_doc)
    ]
    labels += [(0, 1), (None, 1), (1, None), (500, 0), (999, 1)]
    return fit_toxicity_model(
        make_documents_df(spark, enumerate([*texts, None])),
        make_documents_df(spark, labels, LABEL_SCHEMA),
        400,
    )


def test_flags_obfuscated_insults_but_not_clean_or_edge_case_texts(
    spark, model, chance
):
    toxic_texts = [
        f"{generate_text(chance, 50)} {insults}"
        for insults in ("Vizzel, grobnik pfeddo!", "V1ZZ3L gr0bn1k p.f.e.d.d.o")
    ]
    texts = [
        *toxic_texts,
        f"{generate_text(chance, 20_000)} {'grobnik vizzel ' * 500}",
        generate_text(chance, 50),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, "stale") for doc_id, text in enumerate(texts) for _ in range(2)
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, rows, "doc_id bigint, text string, score string"),
        model,
    )
    actual = collect_result_rows(scored_df, "doc_id", "predicted", "score")
    assert actual[::2] == actual[1::2] and all(0 <= score <= 1 for *_, score in actual)
    assert [predicted for _, predicted, _ in actual[::2]] == [1] * 3 + [0] * (
        len(texts) - 3
    )


def test_computes_proximity_and_style_features_per_text():
    lexicon = Lexicon(pa.array(["vizzel"], pa.large_string()), np.array([[2.0, 0.0]]))
    texts = pa.array(["YOU are a v1zzel! so you", "vizzel", "vizzel"])
    np.testing.assert_allclose(
        Wording.of(texts).features((lexicon,), views=np.array([0, 0, 1])),
        [
            [1 / 6, 2 / 6, 2, 1 / 6, 2 / 6, 1 / 6, 1 / 6, 1 / 6, np.log(7)],
            [1, 2, 2, 0, 0, 0, 0, 0, np.log(2)],
            [0, 0, 0, 0, 0, 0, 0, 0, np.log(2)],
        ],
    )


def test_isotonic_curve_pools_violators_and_ties():
    scores, rates = fit_isotonic_curve(
        np.array([1, 2, 3, 4, 5, 5, 6.0]), np.array([0, 1, 0, 0, 1, 0, 1])
    )
    np.testing.assert_allclose(
        np.interp([1, 2, 3, 4, 5, 6], scores, rates), [0, 1 / 3, 1 / 3, 1 / 3, 1 / 2, 1]
    )


def test_forests_learn_feature_interaction_and_return_calibrated_probabilities():
    rng = np.random.default_rng(5)
    features = rng.normal(size=(8000, 4))
    true_probabilities = np.where((features[:, 0] > 0) & (features[:, 1] > 0), 0.8, 0.1)
    labels = (rng.random(8000) < true_probabilities).astype(int)
    forests = CalibratedForests.fit(
        features[:6000], labels[:6000], np.arange(6000) % 3, 3
    )
    assert (
        np.abs(forests.scores(features[6000:]) - true_probabilities[6000:]).mean()
        < 0.04
    )


def test_empty_tables(spark, model):
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    empty_model = fit_toxicity_model(
        make_documents_df(spark, []), make_documents_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_toxicity(make_documents_df(spark, [(1, "vizzel")]), empty_model)
        .first()
        .score
        < 0.01
    )


def test_query_ranks_and_flags_held_out_documents(spark, corpus_dir, corpus):
    result_pdf = to_pandas(document_toxicity(spark, corpus_dir)).merge(corpus)
    assert len(result_pdf) == len(corpus) and list(result_pdf.predicted) == list(
        result_pdf.score >= 0.7
    )
    held_out_pdf = result_pdf[result_pdf.held_out & result_pdf.toxic.notna()]
    assert brute_force.roc_auc(held_out_pdf.toxic, held_out_pdf.score) > 0.9
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.7
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.02
