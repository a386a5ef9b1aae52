"""Distributed sums of products for correlations, scatter matrices and other small arrays.

Each task multiplies its Arrow batches with NumPy and emits one small partial aggregate. Spark merges
these element-wise, so the size of the collected result depends only on the number of columns.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.errors import DataError
from orderlens.functions.sql import literal, quote_identifier, stack
from orderlens.operators.frames import with_columns, project, summarise, union_all

BatchFunction = Callable[[pa.RecordBatch], np.ndarray]

_PARTIAL_MOMENTS_SCHEMA = "i bigint, j bigint, n double, mean_i double, mean_j double, squares_i double, squares_j double, products double"
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, means and sums of centred cross-products (`scatter`) for a set of named variables."""

    names: tuple[str, ...]
    n: int
    means: np.ndarray
    scatter: np.ndarray

    def of(self, names: Sequence[str]) -> "Moments":
        """Return the moments of the selected variables, in the given order."""
        indices = [self.names.index(name) for name in names]
        return Moments(
            tuple(names),
            self.n,
            self.means[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    def rescaled(self, centres: np.ndarray, scales: np.ndarray) -> "Moments":
        """Return the moments after transforming each variable x to `(x - centre) / scale`."""
        return Moments(
            self.names,
            self.n,
            (self.means - centres) / scales,
            self.scatter / np.outer(scales, scales),
        )

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(np.diag(self.scatter) / self.n)


def batch_column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Return a batch column as a NumPy array. Nulls in double columns become NaN."""
    return batch.column(name).to_numpy(zero_copy_only=False)


def sum_over_batches(
    sources: Sequence[tuple[DataFrame, BatchFunction]], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply each function to every batch of its DataFrame and sum the resulting arrays in a single job."""

    def compute_partial_sums(df: DataFrame, batch_fn: BatchFunction) -> DataFrame:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
            nonzero_indices = np.flatnonzero(total)
            yield pa.record_batch(
                {"cell": nonzero_indices, "value": total[nonzero_indices]}
            )

        return df.mapInArrow(aggregate_partition, "cell bigint, value double")

    partials_df = union_all(compute_partial_sums(*source) for source in sources)
    sums = summarise(partials_df, ["cell"], value="sum(value)").toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result


def collect_moments(
    df: DataFrame, matrix_fn: BatchFunction, names: Sequence[str]
) -> Moments:
    """Collect the moments of the variables that `matrix_fn` builds from each batch. Nulls are not allowed."""
    pairs = _pair_moments(df, matrix_fn, len(names)).toArrow()
    i, j, n, pair_means, products = (
        pairs[name].to_numpy() for name in ("i", "j", "n", "mean_i", "products")
    )
    if not n.any():
        raise DataError("there are no rows to learn from")
    if columns_with_nulls := [names[index] for index in i[(i == j) & (n < n.max())]]:
        raise DataError(f"nulls in {', '.join(columns_with_nulls)}")
    means = np.zeros(len(names))
    scatter = np.zeros((len(names), len(names)))
    means[i[i == j]] = pair_means[i == j]
    scatter[i, j] = scatter[j, i] = products
    return Moments(tuple(names), int(n.max()), means, scatter)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for each column with itself and every later column, using pairwise-complete rows.

    `pair_rows` counts those rows. `r` is null if either column is constant or the pair has no rows.
    """
    numeric_df = project(
        df, **{name: f"double({quote_identifier(name)})" for name in columns}
    )
    pairs_df = _pair_moments(
        numeric_df,
        lambda batch: np.column_stack([batch_column(batch, name) for name in columns]),
        len(columns),
    )
    corr_expr = "IF(i = j, 1D, greatest(-1D, least(1D, products / (sqrt(squares_i) * sqrt(squares_j)))))"
    return project(
        pairs_df,
        left_column=f"{literal(columns)}[int(i)]",
        right_column=f"{literal(columns)}[int(j)]",
        pair_rows="bigint(n)",
        r=f"CASE WHEN squares_i > 0 AND squares_j > 0 THEN {corr_expr} END",
    )


def to_correlation_matrix(pairs: DataFrame) -> DataFrame:
    """Expand the output of `correlations` to a full symmetric matrix of (`column_a`, `column_b`, `r`) rows."""
    stack_rows = [
        ("left_column", "right_column", "TRUE"),
        ("right_column", "left_column", "left_column != right_column"),
    ]
    symmetric_df = pairs.selectExpr(
        stack(["column_a", "column_b", "wanted"], stack_rows), "r"
    )
    return symmetric_df.where("wanted").drop("wanted")


def _pair_moments(
    df: DataFrame, matrix_fn: BatchFunction, num_columns: int
) -> DataFrame:
    """Compute the count, mean and centred sums of squares and cross-products for each variable pair i <= j."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _partition_moments(map(matrix_fn, batches), num_columns)

    pair_window = "OVER (PARTITION BY i, j)"
    partials_df = with_columns(
        df.mapInArrow(aggregate_partition, _PARTIAL_MOMENTS_SCHEMA),
        gap_i=f"mean_i - min(mean_i) {pair_window}",
        gap_j=f"mean_j - min(mean_j) {pair_window}",
    )

    def between_scatter_expr(a: str, b: str) -> str:
        return f"(sum(n * gap_{a} * gap_{b}) - try_divide(sum(n * gap_{a}) * sum(n * gap_{b}), sum(n)))"

    return summarise(
        partials_df,
        ["i", "j"],
        n="sum(n)",
        mean_i="min(mean_i) + try_divide(sum(n * gap_i), sum(n))",
        squares_i=f"sum(squares_i) + {between_scatter_expr('i', 'i')}",
        squares_j=f"sum(squares_j) + {between_scatter_expr('j', 'j')}",
        products=f"sum(products) + {between_scatter_expr('i', 'j')}",
    )


def _partition_moments(
    matrices: Iterator[np.ndarray], num_columns: int
) -> pa.RecordBatch:
    """Compute one partition's moments, shifting by a batch median to avoid precision loss from large offsets."""
    shifts = np.full(num_columns, np.nan)
    n, sums, squares, products = np.zeros((4, num_columns, num_columns))
    for matrix in matrices:
        not_null = ~np.isnan(matrix)
        for column in np.flatnonzero(np.isnan(shifts)):
            if not_null[:, column].any():
                shifts[column] = np.median(matrix[not_null[:, column], column])
        shifted = matrix - np.nan_to_num(shifts)
        if not_null.all():
            gram = shifted.T @ shifted
            n += len(matrix)
            sums += shifted.sum(axis=0)[:, None]
            squares += np.diag(gram)[:, None]
        else:
            shifted = np.where(not_null, shifted, 0.0)
            mask = not_null.astype(float)
            gram = shifted.T @ shifted
            n += mask.T @ mask
            sums += shifted.T @ mask
            squares += (shifted**2).T @ mask
        products += gram

    shifted_means = sums / np.maximum(n, 1)
    centred_squares = squares - sums * shifted_means
    centred_squares[centred_squares <= _ROUNDING_TOLERANCE * squares] = 0.0
    means = np.where(n > 0, shifts[:, None] + shifted_means, np.nan)
    i, j = np.triu_indices(num_columns)
    stats = {
        "n": n,
        "mean_i": means,
        "mean_j": means.T,
        "squares_i": centred_squares,
        "squares_j": centred_squares.T,
        "products": products - sums * shifted_means.T,
    }
    arrays = {
        name: pa.array(values[i, j], from_pandas=True) for name, values in stats.items()
    }
    return pa.record_batch({"i": i, "j": j, **arrays})
