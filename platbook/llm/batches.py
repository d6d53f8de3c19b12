"""Helpers for processing text in Python workers in size-limited Arrow chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platbook.llm.arrays import lengths_to_offsets
from platbook.llm.columns import sanitize_utf8

# Intermediate arrays use tens of times this much memory and mostly stay in the CPU cache.
MAX_CHUNK_BYTES = 2**20

# Buffered results stay in memory up to this size, then spill to a temporary file.
WAITING_BYTES = 32 * 2**20


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices with at most `MAX_CHUNK_BYTES` of text. A longer text gets its own chunk and is not split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + MAX_CHUNK_BYTES, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their `text` column."""
    for batch in batches:
        for chunk in _chunk_slices(batch["text"]):
            yield batch[chunk]


def map_in_arrow_buffered(
    rows: DataFrame,
    transform: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` for large results, buffering each task's output until it has read all its input.

    If Spark and the Python worker fill their socket buffers at the same time, the connection and task can stall.
    """
    max_buffer_bytes = WAITING_BYTES

    def transform_buffered(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with SpooledTemporaryFile(max_buffer_bytes) as spool:
            batch_metadata = [
                (spool.write(result.serialize()), result.schema)
                for result in transform(batches)
            ]
            spool.seek(0)
            for size, batch_schema in batch_metadata:
                yield pa.ipc.read_record_batch(
                    pa.py_buffer(spool.read(size)), batch_schema
                )

    return rows.mapInArrow(transform_buffered, schema)


def with_computed_columns(
    rows: DataFrame,
    source: str,
    schema: str,
    compute: Callable[[pa.Array], Mapping[str, Sequence]],
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each chunk of the text column `source`.

    Only that column is serialized to Python. Existing columns with the same names are replaced.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    @F.arrow_udf(result_schema)
    def compute_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(compute(texts[chunk])), schema=arrow_schema)
            for chunk in _chunk_slices(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Expand the struct with a generator so that Spark doesn't re-evaluate the UDF for a filter on its output.
    return rows.drop(*result_schema.names).select(
        "*", F.inline(F.array(compute_udf(sanitize_utf8(source))))
    )
