"""Helpers shared by the text operators: Arrow batches, checkpoints, keys.

Texts reach Python in Arrow batches. An operator works on slices of bounded
size, so that memory follows the slice and not the number of rows in a batch;
one row is never split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.session import storage_root

SLICE_BYTES = 8 << 20


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once under the session's shared checkpoint folder.

    A lost executor then costs a re-read of the file, not a re-run of the plan.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, which the caller knows to be short; else as it is.

    Checkpointed tables have no statistics by which Spark could tell. ``df`` should be cheap to count.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def utf8(texts: pa.Array) -> list[bytes]:
    """The column's UTF-8 bytes, null as empty."""
    return [x or b"" for x in texts.cast(pa.large_binary()).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``SLICE_BYTES`` in each."""
    for batch in batches:
        start = size = 0
        for i, value in enumerate(batch.column(column)):
            length = value.as_buffer().size if value.is_valid else 0
            if size and size + length > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def map_texts(
    df: DataFrame, column: str, compute: Callable[[list[bytes]], dict[str, pa.Array]], added: str
) -> DataFrame:
    """Add columns computed from one text column; every other column passes through.

    ``compute`` gets the UTF-8 texts of a slice and returns one array per column
    of ``added`` (a DDL string). A column that has the name of an added one is replaced.
    """
    from pyspark.sql.types import StructType

    names = StructType.fromDDL(added).names
    df = df.drop(*names)

    def run(batches):
        for batch in slices(batches, column):
            made = compute(utf8(batch.column(column)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(made[n] for n in names)], names=[*batch.schema.names, *names]
            )

    schema = StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
    return df.mapInArrow(run, schema)


def free_prefix(df: DataFrame) -> str:
    """Underscores that no column of ``df`` begins with, for the names of helper columns."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def crc_remainder(key: str, modulus: int) -> Column:
    """``crc32`` of a key's text modulo ``modulus``; splits rows for training and testing."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(modulus))
