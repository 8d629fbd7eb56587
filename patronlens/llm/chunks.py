"""Apply NumPy and Arrow functions to texts in size-bounded chunks, never splitting a text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from patronlens.llm.arrays import sizes_to_offsets, run_starts

Batches = Iterator[pa.RecordBatch]

# Character-level operations are fastest when a chunk fits in the CPU cache. Word-level operations
# benefit from larger chunks, which contain more repeated words.
CHARACTER_CHUNK_BYTES = 2**18
WORD_CHUNK_BYTES = 2**22

# Per-row overhead added to the text size, which also caps the number of rows per chunk.
_ROW_BYTES = 256
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 7 * 2**20


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    chunk_bytes: int,
) -> Column:
    """Apply `func` to chunks of `text` in an Arrow UDF, passing nulls as empty strings."""
    _set_default_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(func, text_chunks(texts.fill_null(""), chunk_bytes)))
        )

    return apply_in_chunks(text)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Call `mapInArrow` with a default batch size suited to large rows."""
    _set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_batches(batches: Iterable[pa.RecordBatch], chunk_bytes: int) -> Batches:
    """Split batches by row into chunks of about `chunk_bytes` of `text`, which must be non-null."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        chunk_starts = run_starts(sizes_to_offsets(row_sizes)[:-1] // chunk_bytes)
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def text_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int
) -> Iterator[pa.Array]:
    """Split `texts`, which must not contain nulls, into chunks of about `chunk_bytes`."""
    return (
        chunk["text"]
        for chunk in split_batches(pa.table({"text": texts}).to_batches(), chunk_bytes)
    )


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the session sets it explicitly.

    A default 64 MiB batch uses several times that much off-heap memory when transferred to Python.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))
