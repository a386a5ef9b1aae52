"""Deterministic sampling and stratified splits. Results depend only on row contents, not on row order."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.errors import DataError
from orderlens.functions.sql import is_in, literal, map_lookup, names, quote_identifier
from orderlens.operators.frames import (
    identity_exprs,
    with_columns,
    melt,
    project,
    summarise,
)
from orderlens.operators.ordering import count_duplicates, expand_duplicates
from orderlens.operators.versions import one_per_key

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5
TEST_PART = -1

_DIGEST_LENGTH = 32
_DIGITS_PER_PASS = 3
_DIGEST_UPPER_BOUND = "g"


def uniform(*inputs: object) -> str:
    """Return a SQL expression for a pseudo-random number in [0, 1) that depends only on the inputs."""
    return f"(shiftrightunsigned(xxhash64({', '.join(map(str, inputs))}), 11) / {literal(2.0**53)})"


def uniform_sample(
    df: DataFrame, sample_size: int, rows: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample `sample_size` rows without replacement, or all if there are fewer. Duplicates are sampled individually.

    Each row gets a pseudo-random score and the lowest scores are selected. The row count `rows`,
    computed if not provided, sets a score threshold that filters out most rows before the final sort.
    Only row hashes are shuffled. A second scan then fetches the selected rows, at most `sample_size`.
    """
    rows = df.count() if rows is None else rows
    # A margin of twelve standard deviations keeps the probability of too few candidates below 1e-30.
    threshold = literal(
        (sample_size + 12 * math.sqrt(sample_size) + 150) / max(rows, 1)
    )
    hashed_df = with_columns(df, _hash=f"xxhash64({names(df.columns)})")
    candidates_df = count_duplicates(project(hashed_df, "_hash")).filter(
        f"copies > 1 OR {uniform(seed, '_hash', '1L')} < {threshold}"
    )
    scored_df = with_columns(
        expand_duplicates(candidates_df), ticket=uniform(seed, "_hash", "copy_no")
    ).filter(f"ticket < {threshold}")
    sample_counts_df = summarise(
        scored_df.orderBy("ticket", "_hash").limit(sample_size),
        ["_hash"],
        _wins="count(*)",
    )
    sampled_df = one_per_key(
        hashed_df.join(F.broadcast(sample_counts_df), "_hash"), "_hash"
    )
    return project(
        with_columns(sampled_df, _win="explode(sequence(1L, _wins))"), *df.columns
    )


def split_name(is_test: str = "is_test") -> str:
    """Return a SQL expression that maps the `is_test` condition to `test` or `train`."""
    return f"IF({is_test}, 'test', 'train')"


@dataclass(frozen=True)
class Split:
    """A stratified split of keys into a test set and equal-sized training folds.

    Keys are ordered by a seeded MD5 digest. `fold_starts` stores the first digest of each fold per
    class, so rows can be assigned by comparison, without a join.
    """

    key: str
    target: str
    seed: int
    fold_starts: dict[int, list[str]]

    def digest(self) -> str:
        """Return a SQL expression for the digest used to order the keys."""
        return _digest_expr(self.key, self.seed)

    def name(self) -> str:
        """Return a SQL expression that labels each row `test` or `train`."""
        return split_name(f"{self.digest()} < {self._start_of_fold(0)}")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add an `is_test` flag and a `part` column containing the 0-based fold index or `TEST_PART`."""
        fold_count_expr = " + ".join(
            f"int(_digest >= {self._start_of_fold(fold)})" for fold in range(NUM_FOLDS)
        )
        split_exprs = {
            "is_test": f"_digest < {self._start_of_fold(0)}",
            "part": f"{fold_count_expr} + {TEST_PART}",
        }
        return project(
            with_columns(df, _digest=self.digest()), *df.columns, **split_exprs
        )

    def _start_of_fold(self, fold: int) -> str:
        start_by_label = {
            label: digests[fold] if digests else _DIGEST_UPPER_BOUND
            for label, digests in self.fold_starts.items()
        }
        return map_lookup(quote_identifier(self.target), start_by_label)


class _BoundarySearch(NamedTuple):
    """Search state for a fold boundary: its `rank` among the `size` digests of a class that start with `prefix`."""

    target: str
    value: int
    prefix: str
    rank: int
    size: int


# Maps (target, class label, prefix) to the key count for each longer prefix.
_PrefixCounts = dict[tuple[str, int, str], dict[str, int]]


def fit_splits(
    df: DataFrame,
    key: str,
    targets: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> list[Split]:
    """Fit a stratified split for each 0/1 target, with exact quotas of distinct keys per class.

    Boundary digests are found without sorting. Keys are counted by digest prefix, and each later
    pass extends only the few prefixes that contain a boundary.
    """
    label_exprs = {
        name: f"IF({quote_identifier(name)} IN (0, 1), int({quote_identifier(name)}), NULL)"
        for name in targets
    }
    keys_df = project(df, key, **label_exprs)
    digest_expr = _digest_expr(key, seed)
    prefix_length = _DIGITS_PER_PASS
    searches = _fold_boundaries(
        _count_prefixes(keys_df, targets, digest_expr, 0, prefix_length), test_fraction
    )
    while searches and prefix_length < _DIGEST_LENGTH:
        use_full_digest = (
            max(search.size for search in searches) <= 16**_DIGITS_PER_PASS
        )
        parent_length = prefix_length
        prefix_length = (
            _DIGEST_LENGTH if use_full_digest else prefix_length + _DIGITS_PER_PASS
        )
        prefix_filter = is_in(
            f"left({digest_expr}, {parent_length})",
            sorted({search.prefix for search in searches}),
        )
        counts = _count_prefixes(
            keys_df.filter(prefix_filter),
            targets,
            digest_expr,
            parent_length,
            prefix_length,
        )
        searches = [_narrow_search(search, counts) for search in searches]

    splits = {target: Split(key, target, seed, {0: [], 1: []}) for target in targets}
    for search in searches:
        splits[search.target].fold_starts[search.value].append(search.prefix)
    return list(splits.values())


def _digest_expr(key: str, seed: int) -> str:
    return f"md5(concat('{seed}:', string({quote_identifier(key)})))"


def _count_prefixes(
    keys_df: DataFrame,
    targets: Sequence[str],
    digest_expr: str,
    parent_length: int,
    prefix_length: int,
) -> _PrefixCounts:
    """Count distinct keys by their first `prefix_length` digest digits, grouped by the first `parent_length`."""
    prefixes_df = with_columns(
        keys_df.distinct(), prefix=f"left({digest_expr}, {prefix_length})"
    )
    labels_df = melt(
        prefixes_df, identity_exprs(targets), ["target", "value"], keep=["prefix"]
    )
    counts = defaultdict(dict)
    for target, label, prefix, size in summarise(
        labels_df, ["target", "value", "prefix"], size="count(*)"
    ).collect():
        counts[target, label, prefix[:parent_length]][prefix] = size
    return counts


def _fold_boundaries(
    counts: _PrefixCounts, test_fraction: float
) -> list[_BoundarySearch]:
    """Start a search for the first key of each fold in every class that has training keys."""
    searches = []
    for (target, label, _), prefix_counts in counts.items():
        if label is None:
            raise DataError(f"{target} must be 0 or 1")
        class_size = sum(prefix_counts.values())
        test_size = math.floor(class_size * test_fraction + 0.5)
        ranks = [
            test_size + (class_size - test_size) * fold // NUM_FOLDS
            for fold in range(NUM_FOLDS)
        ]
        searches += [
            _narrow_search(_BoundarySearch(target, label, "", rank, class_size), counts)
            for rank in ranks
            if rank < class_size
        ]
    return searches


def _narrow_search(search: _BoundarySearch, counts: _PrefixCounts) -> _BoundarySearch:
    rank = search.rank
    for prefix, size in sorted(
        counts[search.target, search.value, search.prefix].items()
    ):
        if rank < size:
            return search._replace(prefix=prefix, rank=rank, size=size)
        rank -= size
    raise DataError("the rows changed while they were being split")
