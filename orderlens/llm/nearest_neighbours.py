"""Approximate nearest neighbour search using multiprobe cross-polytope LSH with exact reranking.

Every row is hashed into every table. The number of buckets to probe depends on the data, so it is
tuned at build time: the index finds the exact neighbours of a bounded sample by brute force and
picks the fewest probes that reach the target recall. Buckets are partitioned into cells of bounded
size and queries are shuffled to the cells they probe, so neither rows nor queries are broadcast.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import to_list_array, concat_ranges
from orderlens.llm.cross_polytope import PolytopeTables
from orderlens.llm.frames import column, map_batches, checkpoint_and_cleanup
from orderlens.operators.frames import with_columns, project, summarise
from orderlens.operators.joins import join_lookup
from orderlens.session import get_shuffle_partitions

NEIGHBOURS = 10
TABLES = 4
RECALL = 0.97
SAMPLE_ROWS = 200
BUCKET_ROWS = 8
CELL_ROWS = 16_384
SEED = 42

_PROBE_SCHEMA = "cell bigint, codes array<bigint>"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_PROBES_PER_CHUNK = 2**18
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index, with the tuned `probes` per table and the `recall` measured on the sample."""

    rows: DataFrame
    tables: PolytopeTables
    neighbours: int
    probes: int
    recall: float
    cells: int
    cell_rows: int

    def search(
        self, queries: DataFrame, query_id: str = "vec_id", vector: str = "embedding"
    ) -> DataFrame:
        """Return each query's nearest candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

        The score is the Euclidean distance between the original vectors in double precision. Ties go
        to the smaller id, and rows with the query's own id are excluded. Queries are validated like
        indexed rows; those sharing an id are merged using the minimum distance. Queries with too few
        candidates in their buckets fall back to a full scan so that their results are complete.
        """
        valid_queries = _filter_valid_vectors(queries, query_id, vector).distinct()
        probe_fn = partial(_generate_probes, self.tables, self.probes, self.cells)
        matches = checkpoint_and_cleanup(
            self._visit(
                map_batches(
                    valid_queries,
                    probe_fn,
                    f"{valid_queries.schema.toDDL()}, {_PROBE_SCHEMA}",
                )
            )
        )

        complete_ids = project(
            matches.filter(f"rank = {self.neighbours}"), id="query_id"
        )
        if (
            outliers := checkpoint_and_cleanup(
                valid_queries.join(complete_ids, "id", "left_anti")
            )
        ).isEmpty():
            return matches
        full_scan_probes = with_columns(
            outliers,
            cell=f"explode(sequence(0L, {self.cells - 1}L))",
            codes="NULL::array<bigint>",
        )
        complete_matches = matches.join(
            project(outliers, query_id="id"), "query_id", "left_anti"
        )
        return complete_matches.unionByName(self._visit(full_scan_probes))

    def _visit(self, query_probes: DataFrame) -> DataFrame:
        entries = self.rows.selectExpr(
            "id", "vector", "posexplode(codes) AS (table, code)"
        )
        entries = project(
            entries,
            "id",
            "vector",
            "code",
            cell=f"table * {self.cells} + code % {self.cells}",
        )
        salted_entries, salted_probes = _split_skewed_cells(
            entries, checkpoint_and_cleanup(query_probes), self.cell_rows
        )
        group_keys = ["cell", "row_part", "query_part"]
        neighbours = self.neighbours
        cogrouped = salted_entries.groupBy(*group_keys).cogroup(
            salted_probes.groupBy(*group_keys)
        )
        matches = cogrouped.applyInArrow(
            lambda rows, queries: _rerank(neighbours, rows, queries), _MATCH_SCHEMA
        )
        return _select_top_k(
            summarise(matches, ["query_id", "vec_id"], score="min(score)"), neighbours
        )


def build_index(
    vectors: DataFrame,
    neighbours: int = NEIGHBOURS,
    recall: float = RECALL,
    tables: int = TABLES,
    sample_rows: int = SAMPLE_ROWS,
    cell_rows: int = CELL_ROWS,
    seed: int = SEED,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> VectorIndex:
    """Build an index for top-`neighbours` search over all rows, tuned on at most `sample_rows` of them.

    Rows are dropped if their integer id is null, or their vector is null, all zeros, or contains a
    null or non-finite value. Shorter vectors are zero-padded and rows are deduplicated. Ties between
    identical vectors go to the smaller id, so only the first `neighbours + 1` can be returned and
    only those are indexed. Other columns are ignored. Empty input gives an index with no matches.
    """
    valid_rows = _filter_valid_vectors(vectors, vec_id, vector).distinct()
    numbered = with_columns(
        valid_rows, copy_no="row_number() OVER (PARTITION BY vector ORDER BY id)"
    )
    rows = checkpoint_and_cleanup(
        numbered.filter(f"copy_no <= {neighbours + 1}").drop("copy_no")
    )
    row_count, dim = rows.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()

    sample = (
        rows.orderBy(F.xxhash64("id", "vector", F.lit(seed)))
        .limit(sample_rows)
        .toArrow()
    )
    points = _to_matrix(sample["vector"], dim) if row_count else np.zeros((1, dim))
    hashing = PolytopeTables.around(
        points, tables, max(1, (row_count // BUCKET_ROWS).bit_length() - 1), seed
    )
    probes, measured_recall = _tune_probes(
        hashing, points, _find_exact_neighbours(rows, sample, dim, neighbours), recall
    )
    _log.info(
        "%d probes of %d buckets per table give a recall of %.3f",
        probes,
        hashing.buckets,
        measured_recall,
    )

    def add_hash_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            codes = hashing.codes(_to_matrix(batch["vector"], dim))
            yield *batch.columns, to_list_array(
                codes.ravel(), np.arange(len(batch) + 1) * tables
            )

    hashed = checkpoint_and_cleanup(
        map_batches(rows, add_hash_codes, f"{rows.schema.toDDL()}, codes array<bigint>")
    )
    cells = (
        max(
            2 * row_count // cell_rows,
            get_shuffle_partitions(vectors.sparkSession) // tables,
        )
        | 1
    )
    return VectorIndex(
        hashed, hashing, neighbours, probes, measured_recall, cells, cell_rows
    )


def _filter_valid_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    is_float32 = vectors.select(column(vector)).dtypes[0][1] == "array<float>"
    vector_col = column(vector).cast("array<float>" if is_float32 else "array<double>")
    rows = vectors.select(
        column(vec_id).cast("bigint").alias("id"), vector_col.alias("vector")
    )
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return rows.filter(
        f"id IS NOT NULL AND {all_finite} AND exists(vector, x -> x <> 0)"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, min_dim: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded to at least `min_dim` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=min_dim)) < lengths[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def _select_top_k(matches: DataFrame, neighbours: int) -> DataFrame:
    ranked = with_columns(
        matches, rank="row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)"
    )
    return ranked.filter(f"rank <= {neighbours}").select(
        "query_id", "rank", "vec_id", "score"
    )


def _find_exact_neighbours(
    rows: DataFrame, sample: pa.Table, dim: int, neighbours: int
) -> pa.Table:
    """Find neighbours by brute force. Return each one's `vector`, with the sample row index as `query_id`."""
    points = _to_matrix(sample["vector"], dim)
    sample_ids = sample["id"].to_numpy()
    centre = points.sum(axis=0) / max(len(points), 1)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            queries = points - centre
            candidates = _to_matrix(batch["vector"], dim) - centre
            sq_distances = (
                np.square(queries).sum(axis=1)[:, None]
                + np.square(candidates).sum(axis=1)
                - 2 * queries @ candidates.T
            )
            sq_distances[sample_ids[:, None] == ids] = np.inf
            top_k = np.argpartition(
                sq_distances, min(neighbours, len(ids)) - 1, axis=1
            )[:, :neighbours]
            query_indices = np.repeat(np.arange(len(points)), top_k.shape[1])
            top_k = top_k.ravel()
            yield query_indices, ids[top_k], sq_distances[query_indices, top_k]

    nearest = _select_top_k(
        map_batches(rows, search_batches, _MATCH_SCHEMA).filter(
            "score < double('inf')"
        ),
        neighbours,
    )
    # Small enough to broadcast: at most `neighbours` rows per sampled row.
    neighbour_ids = F.broadcast(project(nearest, "query_id", id="vec_id"))
    return rows.join(neighbour_ids, "id").dropDuplicates(["query_id", "id"]).toArrow()


def _tune_probes(
    hashing: PolytopeTables,
    points: np.ndarray,
    ground_truth: pa.Table,
    target_recall: float,
) -> tuple[int, float]:
    """Return the fewest probes per table (at least two) that reach the target recall, and the measured recall."""
    if not len(ground_truth):
        return 2, 1.0
    query_indices = ground_truth["query_id"].to_numpy()
    codes = hashing.codes(_to_matrix(ground_truth["vector"], points.shape[1]))
    probes_needed = np.full(len(ground_truth), np.inf)
    probe_limit = 1
    while (
        np.isfinite(probes_needed).mean() < target_recall
        and probe_limit < hashing.buckets
    ):
        probe_limit *= 4
        for chunk in _chunk_queries(len(points), probe_limit):
            for table in range(codes.shape[1]):
                for query_index, probes in enumerate(
                    hashing.probes(points[chunk], table, probe_limit), chunk.start
                ):
                    truth_rows = np.flatnonzero(query_indices == query_index)
                    hits, probe_indices = np.nonzero(
                        codes[truth_rows, table, None] == probes
                    )
                    probes_needed[truth_rows[hits]] = np.minimum(
                        probes_needed[truth_rows[hits]], probe_indices + 1
                    )
    probes = max(
        2, int(np.quantile(probes_needed, target_recall, method="inverted_cdf"))
    )
    return probes, float((probes_needed <= probes).mean())


def _chunk_queries(num_queries: int, probes: int) -> Iterator[slice]:
    chunk_size = max(1, _PROBES_PER_CHUNK // probes)
    return (
        slice(start, start + chunk_size) for start in range(0, num_queries, chunk_size)
    )


def _generate_probes(
    hashing: PolytopeTables, probes: int, cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    """Emit one row per query and probed cell, with the bucket codes to look up in that cell."""
    dim = len(hashing.centre)
    for queries in (
        batch[chunk]
        for batch in batches
        for chunk in _chunk_queries(len(batch), probes)
    ):
        points = _to_matrix(queries["vector"], dim)[:, :dim]
        for table in range(len(hashing.signs)):
            codes = hashing.probes(points, table, probes)
            query_cell_keys = (
                np.arange(len(points))[:, None] * cells + codes % cells
            ).ravel()
            order = np.argsort(query_cell_keys, kind="stable")
            group_starts = np.flatnonzero(np.diff(query_cell_keys[order], prepend=-1))
            query_indices, cell = np.divmod(query_cell_keys[order[group_starts]], cells)
            probe_codes = to_list_array(
                codes.ravel()[order], np.append(group_starts, len(order))
            )
            yield *queries.take(
                query_indices
            ).columns, table * cells + cell, probe_codes


def _split_skewed_cells(
    entries: DataFrame, query_probes: DataFrame, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate both sides of skewed cells so each row partition pairs with each query partition once."""
    num_parts_sql = f"int(ceil(count(*) / {cell_rows}))"
    splits = summarise(entries, ["cell"], row_parts=num_parts_sql).join(
        summarise(query_probes, ["cell"], query_parts=num_parts_sql), "cell"
    )
    splits = checkpoint_and_cleanup(splits)

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Alias the columns on each side to avoid ambiguous references between the two uses of `splits`.
        joined = join_lookup(
            df,
            project(splits, "cell", mine=f"{side}_parts", theirs=f"{other_side}_parts"),
            ["cell"],
            "id",
        )
        salt_exprs = {
            f"{side}_part": "int(pmod(xxhash64(id), mine))",
            f"{other_side}_part": "explode(sequence(0, theirs - 1))",
        }
        return project(joined, *df.columns, **salt_exprs)

    return salt_and_replicate(entries, "row", "query"), salt_and_replicate(
        query_probes, "query", "row"
    )


def _rerank(neighbours: int, rows: pa.Table, queries: pa.Table) -> pa.Table:
    """Return each query's nearest rows in this cogroup's probed buckets, or in all of them if `codes` is null."""
    rows = rows.sort_by("code")
    codes = rows["code"].to_numpy()
    ids = rows["id"].to_numpy()
    points = _to_matrix(rows["vector"], _to_matrix(queries["vector"], 0).shape[1])
    query_points = _to_matrix(queries["vector"], points.shape[1])
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for query_id, query_point, probe_codes in zip(
        queries["id"].to_numpy(), query_points, queries["codes"]
    ):
        buckets = (
            probe_codes.values.to_numpy() if probe_codes.is_valid else np.unique(codes)
        )
        starts, ends = (
            np.searchsorted(codes, buckets, side) for side in ("left", "right")
        )
        candidates = concat_ranges(starts, ends - starts)
        candidates = candidates[ids[candidates] != query_id]
        distances = np.sqrt(np.square(points[candidates] - query_point).sum(axis=1))
        top_k = np.lexsort((ids[candidates], distances))[:neighbours]
        matches.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], distances[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )
