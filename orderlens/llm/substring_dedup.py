"""Substring deduplication using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full
block. The blocks are indexed, and every n-gram of the same length probes the index. Each hit is
extended to its surrounding windows, and only these candidates are compared across the corpus.
Overlapping or adjacent duplicate windows are merged into maximal spans. There are no pairwise
comparisons, even for a passage shared by a million documents: each window is just mapped to the
minimum id of the documents that contain it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.arrays import (
    BATCH_BYTES,
    sum_by_group,
    distinct,
    to_list_array,
    offsets,
    pack_binary,
    concat_ranges,
    min_by_group,
)
from orderlens.llm.corpus import Corpus
from orderlens.llm.frames import passthrough_struct, column, text_column
from orderlens.llm.words import HASH_BASES, Words, hash_sequences

WINDOW_WORDS = 20

_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"
_MAX_ID = 2**63 - 1
# An n-gram is a hit if it occurs more than once and at least one occurrence is an indexed block.
_RECURS, _INDEXED = 1, 2


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs earlier in the corpus.

    "Earlier" means in a document with a smaller integer id, or at a lower offset in the same text.
    Windows are taken from the original input and compared by 128-bit fingerprint. Duplicate spans
    and their trailing whitespace are removed from the text column, which is otherwise unchanged.
    Adds `n_words` (before removal), `n_removed` and `removed_spans` (the zero-based start and end
    word offsets of each span).

    Returns one row per input row. A null text has no words and stays null. Null ids sort last. Rows
    with equal ids, including duplicate rows, are not deduplicated against each other. Long texts
    are not truncated, empty input returns no rows, and existing output columns are overwritten.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    result_cols = StructType.fromDDL(_RESULT_SCHEMA).names
    sort_key = F.coalesce(column(doc_id).cast("bigint"), F.lit(_MAX_ID))
    input_df = docs.select(
        passthrough_struct(docs, [text, *result_cols]),
        sort_key.alias("id"),
        text_column(text).alias("text"),
    )

    corpus = Corpus.of(input_df, block_bytes)
    matcher = _AnchorMatcher(window)
    # A hash collision only adds candidate windows, so 32-bit keys are enough for probing.
    probe_flags = corpus.totals(
        matcher.probe, _merge_probes, key_type=np.uint32, value_type=np.uint8
    )
    min_ids = corpus.totals(matcher.extend, min_by_group, [probe_flags])
    deduped_df = corpus.annotate(
        matcher.cut, f"text string, {_RESULT_SCHEMA}", [probe_flags, min_ids]
    )
    return deduped_df.select("row.*", F.col("text").alias(text), *result_cols)


@dataclass(frozen=True)
class _AnchorMatcher:
    """Per-batch logic for the three deduplication passes: probe, extend and cut."""

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct block-length n-gram hashes and their `_INDEXED` and `_RECURS` flags."""
        words = Words.of(docs["text"])
        starts, keys, key_indices = self._runs(words, words.hashes())
        flags = _RECURS * (np.bincount(key_indices, minlength=len(keys)) > 1)
        flags[
            key_indices[(starts - words.first[words.rows[starts]]) % self.block == 0]
        ] |= _INDEXED
        return keys, flags

    def extend(
        self, docs: pa.RecordBatch, probe_flags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct candidate window fingerprints and the minimum document id for each."""
        words = Words.of(docs["text"])
        starts, keys, key_indices = self._windows_around_hits(words, probe_flags)
        return keys, min_by_group(
            key_indices, docs["id"].to_numpy()[words.rows[starts]], len(keys)
        )

    def cut(
        self, docs: pa.RecordBatch, probe_flags: np.ndarray, min_ids: np.ndarray
    ) -> Sequence:
        """Return the deduplicated texts, the original and removed word counts, and the removed spans."""
        words = Words.of(docs["text"])
        starts, keys, key_indices = self._windows_around_hits(words, probe_flags)
        row_keys, row_key_indices = distinct(
            words.rows[starts] * len(keys) + key_indices
        )
        seen_in_row = (
            min_by_group(row_key_indices, starts, len(row_keys))[row_key_indices]
            < starts
        )
        duplicate_starts = starts[
            seen_in_row
            | (min_ids[key_indices] < docs["id"].to_numpy()[words.rows[starts]])
        ]

        is_span_start = (np.diff(duplicate_starts, prepend=0) > self.window) | (
            np.diff(words.rows[duplicate_starts], prepend=-1) > 0
        )
        span_starts = duplicate_starts[is_span_start]
        span_ends = duplicate_starts[np.roll(is_span_start, -1)] + self.window
        rows = words.rows[span_starts]
        spans = pa.StructArray.from_arrays(
            [span_starts - words.first[rows], span_ends - words.first[rows]],
            ["start", "end"],
        )
        deduped_texts = pc.if_else(
            docs["text"].is_valid(),
            _remove_word_ranges(words, span_starts, span_ends),
            None,
        )
        span_offsets = offsets(np.bincount(rows, minlength=len(docs)))
        return (
            deduped_texts,
            words.counts,
            sum_by_group(rows, span_ends - span_starts, len(docs)),
            to_list_array(spans, span_offsets),
        )

    def _runs(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = words.window_starts(self.block)
        return starts, *distinct(hash_sequences(hashes, starts, self.block))

    def _windows_around_hits(
        self, words: Words, probe_flags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate windows' start offsets, distinct fingerprints and fingerprint indices.

        A window's first full block starts within its first `block` words, so every copy of a
        duplicated window has a hit in that range.
        """
        hashes = words.hashes()
        ngram_starts, _, key_indices = self._runs(words, hashes)
        is_hit = np.zeros(len(hashes), bool)
        is_hit[ngram_starts] = (probe_flags == _RECURS | _INDEXED)[key_indices]
        cumulative_hits, starts = offsets(is_hit), words.window_starts(self.window)
        starts = starts[cumulative_hits[starts + self.block] > cumulative_hits[starts]]
        return starts, *distinct(
            np.column_stack(
                [
                    hash_sequences(hashes, starts, self.window, base)
                    for base in HASH_BASES
                ]
            )
        )


def _merge_probes(places: np.ndarray, flags: np.ndarray, count: int) -> np.ndarray:
    merged = _RECURS * (np.bincount(places, minlength=count) > 1)
    for flag in (_RECURS, _INDEXED):
        merged[places[flags & flag > 0]] |= flag
    return merged


def _remove_word_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the texts with the given word ranges removed."""
    rows = words.rows[starts]
    terminator_offsets = words.bounds[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    sizes = (
        np.minimum(next_word_starts, terminator_offsets[rows]) - words.starts[starts]
    )
    remaining_bytes = np.delete(
        words.data,
        np.concatenate(
            [concat_ranges(words.starts[starts], sizes), terminator_offsets]
        ),
    )
    lengths = (
        np.diff(words.bounds) - 1 - sum_by_group(rows, sizes, len(terminator_offsets))
    )
    return pack_binary(remaining_bytes, offsets(lengths)).view(pa.large_string())
