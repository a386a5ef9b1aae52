"""An exact Jaccard self-join of word shingles, by vertical partitioning (Rong et al., 2017).

Shingles are range-partitioned by hash into fragments, which splits every set into segments.
Overlaps are counted independently in each fragment and then summed per pair.

Candidate pairs are pruned first, with no false negatives. A shingle unique to one document adds no
overlap, so equal-sized sets that differ only in such shingles are deduplicated before the join. This
covers exact duplicates and templated pages that differ in a number or a name. Prefix and length
filters then require two sets to share one of their rarest shingles and have compatible sizes. Sets
are assigned to small groups, and candidates are verified one tile (pair of groups) at a time. This
spreads a large near-duplicate cluster over many tasks, and each tile emits only its connectivity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import (
    BATCH_BYTES,
    distinct,
    to_list_array,
    splitmix64,
    offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from orderlens.llm.components import find_connected_components
from orderlens.llm.corpus import Corpus
from orderlens.llm.frames import (
    passthrough_struct,
    column,
    map_batches,
    checkpoint_and_cleanup,
    text_column,
)
from orderlens.llm.words import Words, hash_sequences
from orderlens.operators.frames import with_columns, project, summarise
from orderlens.operators.joins import salted_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8
FRAGMENTS = 4
MAX_GROUP_SETS = 128
MAX_GROUP_SHINGLES = 250_000

_RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")
_SHINGLE_SET_SCHEMA = "id bigint, size bigint, set_key binary, shared bigint, anchor bigint, rarest array<bigint>, segments array<binary>"
_COLUMN_CHUNK_SIZE = 8192


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    doc_id: str = "doc_id",
    text: str = "text",
    fragments: int = FRAGMENTS,
    group_sets: int = MAX_GROUP_SETS,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Shingles are n-grams of `shingle_words` ASCII-lowercased words, compared by 64-bit hash; a shorter
    text is one shingle. The text column is replaced by `n_shingles`, `component_id` (the minimum
    integer ID in the row's connected component) and `n_links` (the number of other rows it matches).

    Each input row appears once in the output, and duplicate rows match each other. Null or wordless text
    has no shingles or matches. A row with a null ID matches normally but never supplies the component ID.
    Long texts are not truncated, empty input gives empty output, and existing result columns are overwritten.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and a threshold lies above 0 and at most at 1"
        )
    processor = _ShingleProcessor(
        shingle_words, Fraction(threshold).limit_denominator(10**6), fragments
    )
    ids = column(doc_id).cast("bigint").alias("id")
    input_df = docs.select(
        passthrough_struct(docs, [text, *_RESULT_COLUMNS]),
        ids,
        text_column(text).alias("text"),
    )
    corpus = Corpus.of(input_df, block_bytes)
    shingled = corpus.annotate(
        processor.describe, _SHINGLE_SET_SCHEMA, [corpus.totals(processor.count)]
    )
    shingled = checkpoint_and_cleanup(
        with_columns(shingled, row_no="monotonically_increasing_id()")
    )

    eligible = shingled.filter("shared > 0")
    pruned = shingled.filter("shared = 0")
    sets = checkpoint_and_cleanup(_deduplicate_sets(eligible, group_sets))
    overlaps = _compute_partial_overlaps(
        sets, _generate_candidates(sets, processor.threshold)
    )
    link_stats = _summarise_links_by_key(
        sets,
        checkpoint_and_cleanup(_build_edges(overlaps, processor.threshold)),
        processor.threshold,
    )

    members = salted_join(
        eligible.select("row", "size", "set_key", "id", "row_no"),
        link_stats,
        ["set_key"],
        "row_no",
    )
    clustered = project(
        members,
        "row",
        "n_links",
        n_shingles="size",
        component_id="IF(n_links > 0, least_id, id)",
    )
    singletons = project(
        pruned, "row", n_links="0L", n_shingles="size", component_id="id"
    )
    return clustered.union(singletons).select("row.*", *_RESULT_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum ID in each near-duplicate cluster, preserving all columns.

    Rows with the same ID and text are deduplicated. A cluster with only null IDs keeps all its documents.
    """
    dedup_key = F.struct(
        column(doc_id).cast("bigint").alias("id"),
        F.xxhash64(column(text)).alias("digest"),
    )
    keyed = docs.select(
        dedup_key.alias("key"),
        column(doc_id).alias("doc_id"),
        column(text).alias("text"),
    )
    canonical_keys = (
        cluster_near_duplicates(keyed, shingle_words, threshold)
        .filter("doc_id <=> component_id")
        .select("key")
    )
    deduped = summarise(
        docs.select(dedup_key.alias("key"), passthrough_struct(docs, ())),
        ["key"],
        row="first(row)",
    )
    return deduped.join(
        checkpoint_and_cleanup(canonical_keys.distinct()).hint("merge"),
        "key",
        "left_semi",
    ).select("row.*")


@dataclass(frozen=True)
class _ShingleProcessor:
    """Processes a document batch in two passes: count document frequencies, then build the shingle sets."""

    words: int
    threshold: Fraction
    fragments: int

    def count(self, docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's distinct shingles and their document frequencies."""
        keys, _, key_idx = self._sets(docs)
        return keys, np.bincount(key_idx, minlength=len(keys))

    def describe(self, docs: pa.RecordBatch, doc_freqs: np.ndarray) -> Sequence:
        """Return each set's size and the shingles it shares with other documents, if there are enough to match.

        These two determine all of its matches, and `set_key` is their fingerprint. Any matching set contains
        one of the `rarest` shingles. The `anchor` is a MinHash, so near duplicates usually share it.
        """
        keys, doc_idx, key_idx = self._sets(docs)
        n_docs = len(docs)
        sizes = np.bincount(doc_idx, minlength=n_docs)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        is_shared = doc_freqs[key_idx] > 1
        is_shared &= (np.bincount(doc_idx[is_shared], minlength=n_docs) >= min_overlap)[
            doc_idx
        ]
        doc_idx = doc_idx[is_shared]
        key_idx = key_idx[is_shared]
        shingles = keys[key_idx]
        n_shared = np.bincount(doc_idx, minlength=n_docs)
        starts = offsets(n_shared)[:-1]

        set_keys = np.tile(sizes.astype(np.uint64), (2, 1))
        np.add.at(set_keys[0], doc_idx, shingles)
        np.add.at(set_keys[1], doc_idx, splitmix64(shingles))

        prefix_lengths = np.where(n_shared > 0, n_shared - min_overlap + 1, 0)
        prefixes = shingles[
            np.lexsort((doc_freqs[key_idx], doc_idx))[
                concat_ranges(starts, prefix_lengths)
            ]
        ]
        fragment = (((shingles >> 32) * self.fragments) >> 32).view(np.int64)
        segment_bounds = offsets(
            np.bincount(
                doc_idx * self.fragments + fragment, minlength=n_docs * self.fragments
            )
        )
        return (
            docs["id"],
            sizes,
            pack_binary(set_keys.T, np.arange(n_docs + 1)),
            n_shared,
            np.append(shingles.view(np.int64), 0)[starts],
            to_list_array(prefixes.view(np.int64), offsets(prefix_lengths)),
            to_list_array(
                pack_binary(shingles, segment_bounds),
                np.arange(n_docs + 1) * self.fragments,
            ),
        )

    def _sets(self, docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct shingles and the sorted, deduplicated (document, shingle) index pairs as two arrays."""
        words = Words.of(docs["text"], lower=True)
        lengths = np.minimum(words.counts, self.words)
        starts = concat_ranges(
            words.first[:-1], np.where(lengths > 0, words.counts - lengths + 1, 0)
        )
        doc_idx = words.rows[starts]
        keys, key_idx = distinct(
            hash_sequences(words.hashes(), starts, lengths[doc_idx])
        )
        encoded_pairs = np.sort(doc_idx * len(keys) + key_idx)
        return keys, *np.divmod(
            encoded_pairs[np.diff(encoded_pairs, prepend=-1) > 0], max(len(keys), 1)
        )


def _deduplicate_sets(eligible: DataFrame, group_sets: int) -> DataFrame:
    """Deduplicate by `set_key`, assigning each set a `node` ID and a bounded-size `group` with a common anchor."""
    first_aggs = {
        name: f"first({name})"
        for name in ("size", "shared", "anchor", "rarest", "segments")
    }
    sets = summarise(
        eligible, ["set_key"], first_id="min(id)", copies="count(*)", **first_aggs
    )
    splits = summarise(
        sets,
        ["anchor"],
        parts=f"ceil(greatest(count(*) / {group_sets}, sum(size) / {MAX_GROUP_SHINGLES}))",
    )
    return with_columns(
        salted_join(sets, splits, ["anchor"], "set_key"),
        group="xxhash64(anchor, pmod(xxhash64(set_key, anchor), parts))",
        node="monotonically_increasing_id()",
    )


def _generate_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each `node` with `others`, the groups that may contain a match for it.

    Positional filter: two sets can overlap only in their rarest common shingle and more frequent
    ones. This bound gives `reach`, the size of the largest set that could still match.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    postings = sets.selectExpr(
        "node", "group", "size", "shared", "posexplode(rarest) AS (rarer, shingle)"
    )
    postings = with_columns(
        postings,
        reach=f"(shared - rarer) * {numerator + denominator} DIV {numerator} - size",
    )
    group_aggs = {
        "holders": "count(*)",
        "least_size": "min(size)",
        "most_reach": "max(reach)",
    }
    groups = summarise(postings, ["shingle", "group"], **group_aggs)
    joined = salted_join(
        postings, groups.withColumnRenamed("group", "other"), ["shingle"], "group"
    )
    candidates = joined.filter(
        "least_size <= reach AND size <= most_reach AND (other <> group OR holders > 1)"
    )
    return summarise(candidates, ["node"], others="collect_set(other)")


def _compute_partial_overlaps(sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the `members` and their partial overlap matrix for each tile and fragment.

    Matching sets list each other's groups as candidates, so a tile missing one of its two groups can be skipped.
    """
    tiled_sets = with_columns(
        sets.hint("merge").join(candidates, "node"), other="explode(others)"
    )
    segments = tiled_sets.selectExpr(
        "least(group, other) AS low",
        "greatest(group, other) AS high",
        "struct(int(group > other) AS side, node, size, copies) AS member",
        "posexplode(segments) AS (fragment, segment)",
    )
    grouped = summarise(
        segments,
        ["low", "high", "fragment"],
        all="sort_array(collect_list(struct(member, segment)))",
    )
    tiles = project(
        grouped, "low", "high", members="all.member", segments="all.segment"
    )
    tiles = tiles.filter(
        "low = high OR array_min(members.side) < array_max(members.side)"
    )
    members_type = tiles.schema["members"].dataType.simpleString()
    return map_batches(
        tiles,
        _count_overlaps,
        f"low bigint, high bigint, members {members_type}, overlaps binary",
    )


def _count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for tiles in batches:
        shingles, bounds = unpack_binary(tiles["segments"].flatten(), np.uint64)
        matrices = []
        for left, right in _tile_slices(tiles["members"]):
            tile_bounds = bounds[left.start : right.stop + 1]
            keys, key_idx = distinct(shingles[tile_bounds[0] : tile_bounds[-1]])
            member_idx = np.repeat(
                np.arange(len(tile_bounds) - 1), np.diff(tile_bounds)
            )
            overlaps = np.zeros(
                (left.stop - left.start, right.stop - right.start), np.int32
            )
            for start in range(0, len(keys), _COLUMN_CHUNK_SIZE):
                in_chunk = (key_idx >= start) & (key_idx < start + _COLUMN_CHUNK_SIZE)
                incidence = np.zeros(
                    (len(tile_bounds) - 1, min(_COLUMN_CHUNK_SIZE, len(keys) - start)),
                    np.float32,
                )
                incidence[member_idx[in_chunk], key_idx[in_chunk] - start] = 1
                overlaps += (
                    incidence[: len(overlaps)] @ incidence[right.start - left.start :].T
                ).astype(np.int32)
            matrices.append(overlaps.tobytes())
        yield tiles["low"], tiles["high"], tiles["members"], matrices


def _build_edges(overlaps: DataFrame, threshold: Fraction) -> DataFrame:
    """For each tile, return every matched `node` with its minimum reachable node (`other`) and matching row count."""
    tiles = summarise(
        overlaps,
        ["low", "high"],
        members="first(members)",
        overlaps="collect_list(overlaps)",
    )
    return map_batches(
        tiles,
        partial(_verify_candidates, threshold),
        "node bigint, other bigint, links bigint",
    )


def _verify_candidates(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for tiles in batches:
        members = tiles["members"].flatten()
        nodes, sizes, copies = (
            members.field(name).to_numpy() for name in ("node", "size", "copies")
        )
        labels = nodes.copy()
        n_links = np.zeros(len(nodes), np.int64)
        for (left, right), partials in zip(
            _tile_slices(tiles["members"]), tiles["overlaps"]
        ):
            size_sums = sizes[left, None] + sizes[right]
            overlaps = (
                unpack_binary(partials.values, np.int32)[0]
                .reshape(-1, *size_sums.shape)
                .sum(axis=0, dtype=np.int64)
            )
            is_match = (
                overlaps * threshold.denominator
                >= (size_sums - overlaps) * threshold.numerator
            )
            is_match &= nodes[left, None] != nodes[right]
            n_links[left], n_links[right] = (
                is_match @ copies[right],
                copies[left] @ is_match,
            )
            endpoints = np.nonzero(is_match)
            _propagate_min_labels(
                labels, endpoints[0] + left.start, endpoints[1] + right.start
            )
        yield nodes[n_links > 0], labels[n_links > 0], n_links[n_links > 0]


def _propagate_min_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Update `labels` in place so that each node has the minimum label in its connected component."""
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])


def _tile_slices(members: pa.Array) -> Iterator[tuple[slice, slice]]:
    """Yield each tile's left and right slices of the flattened members. They are equal for a self-joined group."""
    bounds = offsets(members.value_lengths().to_numpy())
    right_counts = np.diff(offsets(members.flatten().field("side").to_numpy())[bounds])
    for (start, end), n_right in zip(pairwise(bounds.tolist()), right_counts.tolist()):
        yield slice(start, end - n_right), slice(
            end - n_right if n_right else start, end
        )


def _summarise_links_by_key(
    sets: DataFrame, edges: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each `set_key` with its per-row match count (`n_links`) and its component's minimum ID (`least_id`).

    Rows with the same key overlap in exactly their shared shingles, so either all match each other or none do.
    """
    degrees = summarise(edges, ["node"], links="sum(links)")
    copies_match = f"shared * {threshold.denominator} >= (2 * size - shared) * {threshold.numerator}"
    nodes = project(
        sets,
        "node",
        "set_key",
        "first_id",
        inner_links=f"IF({copies_match}, copies - 1, 0)",
    )
    nodes = nodes.join(
        find_connected_components(edges).hint("merge"), "node", "left"
    ).join(degrees.hint("merge"), "node", "left")
    n_links = "inner_links + coalesce(links, 0)"
    nodes = checkpoint_and_cleanup(
        project(
            nodes, "set_key", "first_id", root="coalesce(root, node)", n_links=n_links
        )
    )
    labelled = salted_join(
        nodes, summarise(nodes, ["root"], least_id="min(first_id)"), ["root"], "set_key"
    )
    return labelled.select("set_key", "least_id", "n_links")
