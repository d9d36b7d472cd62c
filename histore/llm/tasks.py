"""Helpers for running NumPy and Arrow code inside Spark tasks on chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from histore.llm.frames import unique_column_name
from histore.session import repartition_by_key

Built = TypeVar("Built")
Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Any]

# Small enough that the arrays derived from one chunk of text fit in a CPU core's cache.
CHUNK_BYTES = 1 << 18
_BATCH_ROWS = 2048


class CachedBroadcast(Generic[Built]):
    """Broadcast plain data of bounded size, and build an object from it once per Python worker."""

    def __init__(
        self, spark: SparkSession, build: Callable[..., Built], *arguments: Any
    ):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def iter_text_chunks(
    batches: Batches, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows with at most ``limit`` bytes of ``text``. An oversized row gets its own chunk."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            start_offset = end_offsets[start - 1] if start else 0
            stop = max(
                start + 1,
                int(np.searchsorted(end_offsets, start_offset + limit, "right")),
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk from `iter_text_chunks` to produce the columns of ``schema``."""
    return map_batches(
        df, lambda batches: map(func, iter_text_chunks(batches, limit)), schema
    )


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **inputs: Column,
) -> DataFrame:
    """Like `map_texts` over ``inputs``, but add the output columns to ``docs``. Requires one result per input row."""
    spark_schema = StructType.fromDDL(schema)
    input_names = list(inputs)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch(list(columns), names=input_names)])
        results = [
            pa.record_batch(list(func(chunk)), schema=arrow_schema).to_struct_array()
            for chunk in chunks
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    result_col = unique_column_name(docs, "result")
    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    result_df = docs.withColumn(
        result_col,
        F.arrow_udf(process_batch, spark_schema).asNondeterministic()(*inputs.values()),
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_small_groups(
    df: DataFrame,
    key: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Map each group's non-key columns, as tuples, to rows of ``schema``. The caller must bound the group size.

    This avoids ``applyInArrow``, whose round trip per group would dominate the runtime for small groups.
    """
    num_keys = len(key)
    reordered_df = df.select(
        *key, *(column for column in df.columns if column not in key)
    )

    def iter_rows(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _BATCH_ROWS).columns
                    )
                )

    def process_partition(batches: Batches) -> Iterator[Columns]:
        groups = groupby(iter_rows(batches), lambda row: row[:num_keys])
        results = (
            result
            for _, group in groups
            for result in func([row[num_keys:] for row in group])
        )
        while output_rows := list(islice(results, _BATCH_ROWS)):
            yield [list(column) for column in zip(*output_rows)]

    return map_batches(
        repartition_by_key(reordered_df, *key).sortWithinPartitions(*key),
        process_partition,
        schema,
    )


def sum_by_key(chunks: Iterable[Columns], limit: int = 1 << 19) -> Iterator[Columns]:
    """Group by the first column and sum the others, flushing partial sums when they exceed ``limit`` keys."""
    buffer: list[pa.Table] = []

    def aggregate_buffer() -> pa.Table:
        key, *value_cols = buffer[0].column_names
        sums = (
            pa.concat_tables(buffer)
            .group_by(key, use_threads=False)
            .aggregate([(name, "sum") for name in value_cols])
        )
        return sums.select(
            [key, *(f"{name}_sum" for name in value_cols)]
        ).rename_columns([key, *value_cols])

    for chunk in chunks:
        buffer.append(pa.table(list(chunk), names=[str(i) for i in range(len(chunk))]))
        if sum(map(len, buffer)) > 2 * limit:
            buffer = [aggregate_buffer()]
            pa.default_memory_pool().release_unused()
            if len(buffer[0]) > limit:
                yield from (batch.columns for batch in buffer.pop().to_batches())
    if buffer:
        yield from (batch.columns for batch in aggregate_buffer().to_batches())
