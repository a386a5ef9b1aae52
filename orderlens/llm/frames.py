"""DataFrame helpers for selecting input columns, applying Arrow functions and checkpointing."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.functions.sql import quote_identifier
from orderlens.llm.arrays import BATCH_BYTES, slice_by_bytes, to_record_batch
from orderlens.sources.workspace import checkpointed

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Return the named column, quoting the name to allow special characters."""
    return F.col(quote_identifier(name))


def text_column(name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 so that Arrow and Python can read it."""
    return F.make_valid_utf8(column(name).cast("string"))


def passthrough_struct(df: DataFrame, exclude: Iterable[str]) -> Column:
    """Pack all columns not in `exclude` into a `row` struct to avoid name collisions with intermediate columns."""
    excluded_names = {name.lower() for name in exclude}
    return F.struct(
        *(column(name) for name in df.columns if name.lower() not in excluded_names)
    ).alias("row")


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and clean up its upstream shuffle files.

    A multi-step job then only needs enough scratch disk for its largest step.
    """
    return checkpointed(df)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of columns in schema order."""
    _limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _to_output_batches(arrow_schema, func(batches)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Sequence], ddl: str
) -> DataFrame:
    """Run `applyInArrow` with a function that returns a sequence of columns. Each group must fit in memory."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_record_batch(arrow_schema, func(group))])

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_text_batches(
    docs: DataFrame,
    text: str,
    func: Callable[[Iterator[pa.Array]], Iterable[Sequence]],
    ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each partition's text batches and append the resulting columns, without a shuffle."""
    _limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def text_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = func(
            texts[chunk]
            for texts in batches
            for chunk in slice_by_bytes(texts, batch_bytes)
        )
        return (
            batch.to_struct_array()
            for batch in _to_output_batches(arrow_schema, results)
        )

    results = text_results(text_column(text))
    # Expand the struct with `inline` so that a downstream filter does not evaluate the UDF a second time.
    return docs.select(
        passthrough_struct(docs, schema.names), F.inline(F.array(results))
    ).select("row.*", *schema.names)


def _to_output_batches(
    schema: pa.Schema, results: Iterable[Sequence]
) -> Iterator[pa.RecordBatch]:
    """Yield a task's results as record batches, then release unused memory to the OS, as workers are reused."""
    for columns in results:
        yield to_record_batch(schema, columns)
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set an Arrow batch size limit suited to text, unless one is already configured. Results are unaffected.

    A task holds several copies of each batch off-heap, and a batch of 10,000 documents can be large.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(BATCH_BYTES))
