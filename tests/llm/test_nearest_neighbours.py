from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from orderlens.llm.cross_polytope import PolytopeTables, hadamard_transform
from orderlens.llm.nearest_neighbours import build_index
from orderlens.llm.queries import nearest_embeddings
from tests.llm.support import make_documents_df
from tests.support import to_pandas

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_measure_recall(neighbours_pdf, points):
    """Validate ranks and exact distances, then return recall@10."""
    hits = []
    for query_id, rows in neighbours_pdf.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        np.testing.assert_allclose(rows.score, distances[rows.vec_id], rtol=1e-12)
        assert list(rows["rank"]) == list(range(1, 11))
        assert list(zip(rows.score, rows.vec_id)) == sorted(
            set(zip(rows.score, rows.vec_id))
        )
        hits += list(np.isin(rows.vec_id, np.argsort(distances, kind="stable")[:10]))
    return np.mean(hits)


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.kron(np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]])
    np.testing.assert_allclose(hadamard_transform(np.eye(8)), matrix / np.sqrt(8))


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    points = np.random.default_rng(1).normal(size=(40, 5))
    tables = PolytopeTables.around(points, tables=2, bits=10, seed=1)
    probes = tables.probes(points, 1, tables.buckets)
    assert (probes[:, 0] == tables.codes(points)[:, 1]).all()
    assert (np.sort(probes) == np.arange(1024)).all() and (
        probes[:, :9] == tables.probes(points, 1, 9)
    ).all()


def test_recall_on_unnormalized_clusters_with_many_duplicates(spark):
    rng = np.random.default_rng(2)
    centres = 50 + rng.normal(size=(30, 24)) * rng.uniform(0.2, 5, (30, 1))
    points = centres[rng.integers(30, size=3000)] + rng.normal(size=(3000, 24)) * 0.3
    points[::3] = points[0]
    vectors_df = make_documents_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, cell_rows=40)
    neighbours_pdf = to_pandas(index.search(vectors_df.where("vec_id % 20 = 0")))
    assert (
        neighbours_pdf.query_id.nunique() == 150
        and validate_and_measure_recall(neighbours_pdf, points) >= 0.93
    )
    assert index.recall >= 0.97 and index.probes < index.tables.buckets / 8


def test_returns_exact_neighbours_when_probed_buckets_are_empty(spark):
    points = np.random.default_rng(3).normal(size=(1000, 8))
    vectors_df = make_documents_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df)
    shifted_index = replace(
        index,
        rows=index.rows.selectExpr(
            "id", "vector", "transform(codes, c -> c + 9999) AS codes"
        ),
    )
    neighbours_pdf = to_pandas(shifted_index.search(vectors_df.where("vec_id < 3")))
    assert (
        len(neighbours_pdf) == 30
        and validate_and_measure_recall(neighbours_pdf, points) == 1
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [-1.0]),
        (2, [3.0, 0.0]),
        (4, [1.0, 0.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [float("inf"), 1.0]]
    vectors_df = make_documents_df(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 5)],
        VECTOR_SCHEMA,
    )
    vectors_df = vectors_df.unionByName(
        spark.sql("SELECT 10L AS vec_id, array(double('nan'), 1D) AS embedding"), True
    )
    neighbours_df = build_index(vectors_df).search(
        vectors_df.where("vec_id = 1 OR vec_id > 4")
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 4, 0.0),
        (1, 2, 2, 2.0),
        (1, 3, 3, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = make_documents_df(spark, rows, VECTOR_SCHEMA)
    assert build_index(vectors_df).search(vectors_df).collect() == []


def test_query_recall_is_at_least_90_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    points = np.stack(
        pd.read_parquet(data_dir / "embeddings.parquet").sort_values("vec_id").embedding
    ).astype(float)
    neighbours_pdf = to_pandas(nearest_embeddings(spark, str(data_dir)))
    assert (
        sorted(set(neighbours_pdf.query_id)) == list(range(0, len(points), 100))
        and validate_and_measure_recall(neighbours_pdf, points) >= 0.9
    )
