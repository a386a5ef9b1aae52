"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicons are learned from the labels, so any language works. A lexicon overfits the texts it was
learned from, so training features are computed out-of-fold to avoid target leakage. The trees thus
learn how reliable each lexicon is on unseen text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import slice_by_bytes, pack_binary, unpack_binary
from orderlens.llm.boosted_trees import CalibratedForests
from orderlens.llm.frames import (
    column,
    map_batches,
    checkpoint_and_cleanup,
    text_column,
    map_text_batches,
)
from orderlens.llm.toxicity_features import STEM_LENGTHS, Lexicon, Wording
from orderlens.operators.frames import with_columns, summarise

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
LEXICON_TERMS = 5_000
FOLDS = 5
SEED = 42

# Lexicon thresholds: the toxic fraction of the texts containing a term, and its log-likelihood ratio in nats.
MIN_PRECISION = 0.35
MIN_EVIDENCE = 3.5


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicons of at most `LEXICON_TERMS` terms each and fixed-size forests, small enough to send to every task."""

    lexicons: tuple[Lexicon, ...]
    forests: CalibratedForests


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the full texts of a seeded sample of at most `max_training_rows` labelled documents.

    Labels other than 0 and 1, and labels with no matching document, are dropped. Identical texts are
    deduplicated and treated as toxic if any of their labels is 1. With no labels, every text scores about 0.
    """
    labels_df = labels.select(
        column(doc_id).alias("id"), column(label).cast("int").alias("label")
    )
    labels_df = summarise(
        labels_df.filter("id IS NOT NULL AND label IN (0, 1)"),
        ["id"],
        label="max(label)",
    )
    sampled_labels_df = F.broadcast(
        labels_df.orderBy(F.xxhash64("id", F.lit(SEED)), "id").limit(max_training_rows)
    )
    texts_df = docs.select(
        column(doc_id).alias("id"),
        F.coalesce(text_column(text), F.lit("")).alias("text"),
    )
    sample_df = summarise(
        texts_df.join(sampled_labels_df, "id"), ["text"], label="max(label)"
    )
    sample_df = checkpoint_and_cleanup(
        with_columns(sample_df, draw="xxhash64(text)", fold=f"pmod(draw, {FOLDS})")
    )
    lexicons = _fit_lexicons(sample_df)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            features = Wording.of(chunk["text"]).features(
                lexicons, chunk["fold"].to_numpy()
            )
            yield chunk["draw"], chunk["fold"], chunk["label"], pack_binary(
                features, np.arange(len(chunk) + 1)
            )

    features_df = map_batches(
        sample_df,
        extract_features,
        "draw bigint, fold bigint, label int, features binary",
    )
    training_table = features_df.orderBy("draw").limit(max_training_rows).toArrow()
    n_features = (
        Wording.of(pa.array([""])).features(lexicons, np.array([FOLDS])).shape[1]
    )
    features = unpack_binary(training_table["features"], np.float64)[0].reshape(
        -1, n_features
    )
    forests = CalibratedForests.fit(
        features,
        training_table["label"].to_numpy(),
        training_table["fold"].to_numpy(),
        FOLDS,
    )
    return ToxicityModel(lexicons, forests)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add `score` (the probability that the full text is toxic) and `predicted` (1 if `score >= threshold`, else 0).

    Null text is scored as empty. The result depends only on the row's text, so duplicate rows get
    the same score. Empty input returns no rows, and existing output columns are overwritten.
    """

    def score_partition(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        for texts in batches:
            scores = model.forests.scores(
                Wording.of(texts).features(model.lexicons, np.full(len(texts), FOLDS))
            )
            yield scores, scores >= threshold

    return map_text_batches(docs, text, score_partition, "score double, predicted int")


def _fit_lexicons(sample_df: DataFrame) -> tuple[Lexicon, ...]:
    """Build lexicons of the terms most predictive of toxicity. Texts are counted per cell (`2 * fold + label`)."""
    cell_counts = dict(
        summarise(
            with_columns(sample_df, cell="2 * fold + label"), ["cell"], texts="count(*)"
        ).collect()
    )
    label_counts = _out_of_fold_counts(
        np.array([[cell_counts.get(cell, 0) for cell in range(2 * FOLDS)]])
    )
    base_rate = (label_counts[..., 1] + 0.5) / (label_counts.sum(axis=2) + 1)

    partial_counts_df = map_batches(
        sample_df, _count_terms, "kind int, term string, cell bigint, texts bigint"
    )
    cell_sums_sql = ", ".join(
        f"sum(IF(cell = {cell}, texts, 0))" for cell in range(2 * FOLDS)
    )
    agg_exprs = {
        "toxic": "sum(cell % 2 * texts)",
        "all": "sum(texts)",
        "by_cell": f"array({cell_sums_sql})",
    }
    term_counts_df = summarise(partial_counts_df, ["kind", "term"], **agg_exprs)
    candidates_df = term_counts_df.filter(
        f"toxic > 1 AND toxic >= {0.75 * MIN_PRECISION} * all"
    )
    ranked_df = with_columns(
        candidates_df,
        place="row_number() OVER (PARTITION BY kind ORDER BY toxic * toxic / all DESC, term)",
    )
    top_terms = (
        ranked_df.filter(f"place <= {LEXICON_TERMS}")
        .select("kind", "term", "by_cell")
        .toArrow()
    )

    lexicons = []
    for kind in range(len(STEM_LENGTHS)):
        lexicon_table = top_terms.filter(top_terms["kind"].to_numpy() == kind)
        counts = (
            lexicon_table["by_cell"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, 2 * FOLDS)
        )
        terms = lexicon_table["term"].combine_chunks().cast(pa.large_string())
        lexicons.append(
            Lexicon(terms, _term_evidence(_out_of_fold_counts(counts), base_rate))
        )
    return tuple(lexicons)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        wording = Wording.of(chunk["text"])
        cells = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
        for kind, terms in enumerate(wording.terms()):
            encoded = terms.dictionary_encode()
            term_row_keys = np.sort(
                encoded.indices.to_numpy().astype(np.int64)[wording.places] * len(chunk)
                + wording.words.rows
            )
            term_indices, rows = np.divmod(
                term_row_keys[np.diff(term_row_keys, prepend=-1) > 0], len(chunk)
            )
            term_cell_keys, doc_counts = np.unique(
                term_indices * 2 * FOLDS + cells[rows], return_counts=True
            )
            yield np.full(len(term_cell_keys), kind), encoded.dictionary.take(
                term_cell_keys // (2 * FOLDS)
            ), term_cell_keys % (2 * FOLDS), doc_counts


def _out_of_fold_counts(cell_counts: np.ndarray) -> np.ndarray:
    """Return counts of shape (terms, views, labels). View `f` excludes fold `f`; the last view includes all folds."""
    fold_counts = cell_counts.reshape(-1, FOLDS, 2)
    return fold_counts.sum(axis=1, keepdims=True) - np.pad(
        fold_counts, ((0, 0), (0, 1), (0, 0))
    )


def _term_evidence(counts: np.ndarray, base_rate: np.ndarray) -> np.ndarray:
    """Return log-scaled term weights from the log-likelihood ratio of each term's toxic rate against the base rate."""
    n_clean, n_toxic = counts[..., 0], counts[..., 1]
    toxic_rate = np.clip(n_toxic / np.maximum(n_clean + n_toxic, 1), 1e-9, 1 - 1e-9)
    llr = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    meets_thresholds = (toxic_rate >= np.maximum(MIN_PRECISION, base_rate)) & (
        llr >= MIN_EVIDENCE
    )
    return np.where(
        meets_thresholds, np.log1p(np.maximum(llr - MIN_EVIDENCE, 0) + 1e-6), 0
    )
