"""Aggregate n-grams across a corpus and map the totals back to the documents that contain them.

A corpus-wide n-gram table has about one row per word, so it is too large to broadcast or join
cheaply. Instead, documents are stored in blocks of a few megabytes. Each block pre-aggregates its
n-grams and fetches their global totals through an `Exchange`. A task holds one block or one bucket
of keys in memory at a time, and neither grows with the corpus.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import (
    BATCH_BYTES,
    sum_by_group,
    slice_by_bytes,
    compress_batch,
    decompress_batch,
)
from orderlens.llm.exchange import REQUEST_SCHEMA, Exchange, resolve_requests
from orderlens.llm.frames import map_batches, map_groups, checkpoint_and_cleanup
from orderlens.operators.frames import union_all
from orderlens.session import get_shuffle_partitions


@dataclass(frozen=True)
class CorpusTotals:
    """Corpus-wide totals for the keys in each block."""

    frame: DataFrame

    def summary(self) -> tuple[int, int]:
        """Return the number of distinct keys with a non-zero total, and the sum of those totals."""
        n_keys, grand_total = self.frame.selectExpr(
            "sum(keys_seen)", "sum(mass)"
        ).first()
        return n_keys or 0, grand_total or 0


@dataclass(frozen=True)
class Corpus:
    """Documents stored in blocks, which are checkpointed so that task retries read the same data."""

    blocks: DataFrame
    row_ddl: str
    buckets: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BATCH_BYTES) -> "Corpus":
        """Build a corpus from documents with a `text` column, a passthrough `row` struct, and any extra columns."""

        def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for batch in batches:
                for block_slice in slice_by_bytes(batch["text"], block_bytes):
                    yield [compress_batch(batch[block_slice])], [
                        batch["text"][block_slice].nbytes
                    ]

        blocks = map_batches(docs, split_into_blocks, "payload binary, size bigint")
        blocks = checkpoint_and_cleanup(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        total_bytes = blocks.selectExpr("coalesce(sum(size), 0)").first()[0]
        n_buckets = max(
            get_shuffle_partitions(docs.sparkSession), total_bytes // block_bytes
        )
        return cls(blocks, docs.select("row").schema.toDDL(), n_buckets)

    def totals(
        self,
        aggregate: Callable[..., tuple[np.ndarray, np.ndarray]],
        combine: Callable = sum_by_group,
        given: Sequence[CorpusTotals] = (),
        key_type: type = np.uint64,
        value_type: type = np.int64,
    ) -> CorpusTotals:
        """Combine the partial aggregates of all blocks by key.

        `aggregate(documents, *given)` returns a block's distinct hashes in ascending order, and an integer for each.
        """
        exchange = Exchange.to(self.buckets, combine, key_type, value_type)
        requests = self._each_block(
            lambda block, *args: exchange.ask(block, *aggregate(*args)),
            REQUEST_SCHEMA,
            given,
        )
        return CorpusTotals(
            resolve_requests(requests, exchange).withColumnRenamed("asker", "block")
        )

    def annotate(
        self, work: Callable[..., Sequence], ddl: str, given: Sequence[CorpusTotals]
    ) -> DataFrame:
        """Return each document's `row`, followed by the columns from `work(documents, *given)`.

        Each entry in `given` is passed as an array of totals aligned with the block's keys.
        """
        output_ddl = f"{self.row_ddl}, {ddl}"
        return self._each_block(
            lambda _, docs, *totals: [docs["row"], *work(docs, *totals)],
            output_ddl,
            given,
        )

    def _each_block(
        self, work: Callable[..., Sequence], ddl: str, given: Sequence[CorpusTotals]
    ) -> DataFrame:
        sources = enumerate([self.blocks, *(totals.frame for totals in given)])
        parts = union_all(
            df.select("block", "payload", F.lit(part).alias("part"))
            for part, df in sources
        )
        process_block = partial(_process_block, work, len(given))
        if given:
            return map_groups(parts, "block", process_block, ddl)

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            return (
                process_block(batch.slice(i, 1))
                for batch in batches
                for i in range(len(batch))
            )

        return map_batches(parts, process_partition, ddl)


def _process_block(
    work: Callable[..., Sequence], n_given: int, parts: pa.Table | pa.RecordBatch
) -> Sequence:
    """Call `work` with the block's ID, documents and totals. Totals are empty for a block with no keys."""
    batches = {
        row["part"]: decompress_batch(row["payload"]) for row in parts.to_pylist()
    }
    totals = [
        batches[i][0].to_numpy() if i in batches else np.zeros(0, np.int64)
        for i in range(1, n_given + 1)
    ]
    return work(parts["block"][0].as_py(), batches[0], *totals)
