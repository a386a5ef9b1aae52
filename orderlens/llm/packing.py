"""Pack tokenised documents into as few training sequences as possible, splitting only oversized documents.

A single bin-packing plan covers the whole corpus. It is built from a histogram of chunk lengths, so
the chunks themselves are never collected. Each chunk is then assigned a slot by its rank among
chunks of the same length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.errors import DataError
from orderlens.llm.arrays import slice_by_bytes, pack_binary, concat_ranges
from orderlens.llm.bin_patterns import Pattern, plan_bins
from orderlens.llm.frames import (
    passthrough_struct,
    column,
    map_batches,
    checkpoint_and_cleanup,
    text_column,
)
from orderlens.llm.tokenizing import CachingEncoder, Vocabulary
from orderlens.operators.frames import (
    with_columns,
    create_local_dataframe,
    project,
    summarise,
)
from orderlens.session import get_shuffle_partitions

CAPACITY = 1024

_CHUNK_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, items bigint, first_offset bigint"


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = CAPACITY,
    text: str = "text",
) -> DataFrame:
    """Replace each text with its token ids followed by `end_id`, in chunks of at most `capacity` tokens.

    Only a document's first chunk can be shorter. Each row has the 0-based chunk index `piece`, its
    `start` offset in the document, its `length`, and its `ids` as little-endian uint32 values. A null
    or empty text gives one chunk containing only `end_id`. Duplicate rows are chunked independently.
    Empty input returns no rows. Existing columns with an output name are overwritten.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        encoder = None
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            encoder = encoder or CachingEncoder(vocabulary)
            ids, bounds = encoder.ids(sub_batch["text"])
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
            token_counts = np.diff(bounds) + 1
            chunk_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(sub_batch)), chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            ends = (
                token_counts[row_indices]
                - (chunk_counts[row_indices] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield sub_batch["row"].take(
                row_indices
            ), chunk_indices, ends - lengths, lengths, pack_binary(
                ids, np.append(0, lengths.cumsum())
            )

    output_cols = StructType.fromDDL(_CHUNK_SCHEMA).names
    rows = docs.select(
        passthrough_struct(docs, [text, *output_cols]), text_column(text).alias("text")
    )
    return map_batches(
        rows, chunk_batches, f"{rows.select('row').schema.toDDL()}, {_CHUNK_SCHEMA}"
    ).select("row.*", *output_cols)


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, length: str = "length"
) -> DataFrame:
    """Assign each chunk a 0-based `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Every row, including duplicates, is assigned exactly once, and the assignment is deterministic.
    Raises `DataError` if a length is null, below 1 or above `capacity`. Empty input returns no rows.
    Existing columns with an output name are overwritten.
    """
    hashable_cols = [
        column(name) for name, dtype in chunks.dtypes if "map<" not in dtype
    ]
    rows = chunks.select(
        passthrough_struct(chunks, ["sequence_id", "offset"]),
        column(length).cast("bigint").alias("length"),
        F.xxhash64(*hashable_cols).alias("draw"),
    )
    rows = checkpoint_and_cleanup(
        with_columns(rows, row_no="monotonically_increasing_id()")
    )

    validated_lengths = project(
        rows, length=f"IF(length BETWEEN 1 AND {capacity}, length, NULL)"
    )
    length_counts = dict(
        summarise(validated_lengths, ["length"], pieces="count(*)").collect()
    )
    if None in length_counts:
        raise DataError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    # Safe to broadcast: the slot count is bounded by the capacity, regardless of the number of chunks.
    slots = F.broadcast(
        create_local_dataframe(
            chunks.sparkSession,
            _SLOT_SCHEMA,
            _assign_slots(plan_bins(length_counts, capacity)),
        )
    )

    ranked = _rank_within_length(_add_salt(rows, sum(length_counts.values())))
    assigned = ranked.join(slots, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV items AS sequence_id",
        "first_offset + (rank - first_rank) % items * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build training sequences with the concatenated `ids` and the chunk `lengths` for attention masks."""
    grouped = summarise(
        packed_chunks,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, length, ids)))",
    )
    concat_ids_sql = (
        "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))"
    )
    return project(grouped, "sequence_id", lengths="pieces.length", ids=concat_ids_sql)


def _add_salt(rows: DataFrame, total_rows: int) -> DataFrame:
    """Add a `salt` column derived from `draw`, the hash of the row's values.

    A row with more duplicates than one task's share of `total_rows` is spread over a dedicated range
    of salts. Duplicates are interchangeable, so it does not matter which one gets which salt.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    # Safe to collect: fewer than `num_salts` hashes can exceed this threshold.
    hot_keys = summarise(rows, ["draw"], copies="count(*)").filter(
        f"copies > {max(total_rows // num_salts, 1)}"
    )
    hot_hashes = sorted(row.draw for row in hot_keys.collect())
    salt_range = F.array_position(
        F.lit(hot_hashes).cast("array<bigint>"), F.col("draw")
    )
    salt_key = F.when(salt_range > 0, F.xxhash64("row_no")).otherwise(F.col("draw"))
    return rows.withColumn(
        "salt", salt_range * num_salts + F.pmod(salt_key, F.lit(num_salts))
    )


def _rank_within_length(rows: DataFrame) -> DataFrame:
    """Add a 0-based `rank` within each length. Ranking per salt stops a common length from becoming a hot key."""
    sizes = summarise(rows, ["length", "salt"], size="count(*)")
    rank_offsets = project(
        sizes,
        "length",
        "salt",
        earlier="sum(size) OVER (PARTITION BY length ORDER BY salt) - size",
    )
    joined = rows.join(rank_offsets.hint("merge"), ["length", "salt"])
    return with_columns(
        joined,
        rank="earlier + row_number() OVER (PARTITION BY length, salt ORDER BY draw) - 1",
    )


def _assign_slots(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield slot rows that map each length's rank ranges to sequences and offsets."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, items in pattern.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + items * pattern.bins
            yield length, first_rank, next_rank[length], first_sequence, items, offset
            offset += length * items
        first_sequence += pattern.bins
