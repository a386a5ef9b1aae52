from itertools import cycle

import pytest

from orderlens.llm.queries import source_mixture
from orderlens.llm.source_mixing import mix_sources, plan_mixture
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_result_rows,
    words,
)
from tests.support import assert_same_rows, to_pandas

SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def water_fill(sizes, weights):
    """Compute weighted targets, iteratively capping sources at three epochs and redistributing the excess."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped_weights
                if scale * uncapped_weights[source] > 3 * sizes[source]
            }
        ):
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_mix_matches_weights(plan_pdf):
    groups = {
        source: plan_pdf[plan_pdf.source.isin([source])]
        for source in set(plan_pdf.source)
    }
    sorted_sources = sorted(groups, key=lambda source: (source is None, source))
    sizes = {source: rows["size"].sum() for source, rows in groups.items()}
    targets = water_fill(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    assert list(plan_pdf["size"]) == [len(words(text)) for text in plan_pdf.text]
    for source, rows in groups.items():
        assert set(rows.source_size) == {sizes[source]} and list(set(rows.target)) == [
            pytest.approx(targets[source])
        ]
        assert (
            abs(rows["size"] @ rows.copies - targets[source])
            <= rows["size"].max() / 2 + 1e-6
        )
        assert rows.copies.max() <= min(3, rows.copies.min() + 1)


def test_caps_small_sources_iteratively_regardless_of_partitioning(spark, chance):
    counts = {
        "B": 2,
        "a": 30,
        "big": 900,
        "é": 85,
        "�": 100,
        "\U0001f9f8": 100,
        None: 150,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(chance, chance.randint(1, 9)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, text, "big") for text in EDGE_CASE_TEXTS] + [(-1, None, "wordless")]
    docs_df = make_documents_df(spark, rows, SOURCE_SCHEMA).selectExpr(
        "*", "'stale' AS target"
    )
    plan_pdf = to_pandas(plan_mixture(docs_df, [5, 2, 1]))
    assert_mix_matches_weights(plan_pdf)
    assert_same_rows(plan_mixture(docs_df.coalesce(1), [5, 2, 1]), plan_pdf)


def test_named_weights_upsample_rows_unchanged_up_to_max_epochs(spark):
    rows = [
        (1, "a b", "x", 7),
        (1, "a b", "x", 7),
        (2, "w " * 30_000, "unlisted", 7),
        (3, "c", None, 7),
    ]
    mixed_df = mix_sources(
        make_documents_df(spark, rows, f"{SOURCE_SCHEMA}, copies int"),
        {"x": 1, None: 0.5},
        max_epochs=2,
    )
    assert (
        collect_result_rows(mixed_df, "doc_id", "text", "source", "copies")
        == [rows[0]] * 4 + [rows[3]] * 2
    )


def test_handles_empty_table_and_rejects_negative_weights(spark):
    assert (
        plan_mixture(make_documents_df(spark, [], SOURCE_SCHEMA), [1]).collect() == []
    )
    with pytest.raises(ValueError, match="negative"):
        plan_mixture(make_documents_df(spark, [], SOURCE_SCHEMA), {"x": -1})


def test_query_meets_targets_without_python_udfs_or_text_shuffle(
    spark, corpus_dir, corpus, capsys
):
    mixture_df = source_mixture(spark, corpus_dir)
    mixture_df.explain()
    physical_plan = capsys.readouterr().out
    assert not any(
        keyword in physical_plan for keyword in ("Python", "Arrow", "hashpartitioning")
    )
    result_pdf = corpus.merge(to_pandas(mixture_df), how="left")
    assert_mix_matches_weights(result_pdf)
    assert (result_pdf.taken == result_pdf["size"] * result_pdf.copies).all()
