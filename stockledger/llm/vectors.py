"""Embedding columns as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        size = np.diff(np.asarray(vectors.offsets))
        flat = np.asarray(vectors.flatten().fill_null(np.nan), np.float64)
        row = np.repeat(np.arange(len(size)), size)
        bad = np.bincount(row, ~np.isfinite(flat), len(size)) > 0
        zero = np.bincount(row, np.nan_to_num(flat) != 0, len(size)) == 0
        keep = np.flatnonzero(~bad & ~zero)
        ends = np.concatenate([[0], np.cumsum(size)])
        data = [flat[ends[k] : ends[k + 1]].tobytes() for k in keep]
        kept = batch.take(pa.array(keep))
        yield pa.record_batch([*kept.columns[:-1], pa.array(data, pa.binary())], kept.schema.names)


def usable_vectors(df: DataFrame, vector: str, **columns: Column | str) -> DataFrame:
    """The named columns and `vector` as bytes of doubles, for every row with a proper vector.

    Rows are left out whose vector is null, empty, all zero, or holds a null, NaN or infinity.
    """
    chosen = df.select(*[F.col(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in columns.items()],
                       F.col(vector).cast("array<double>").alias("vector"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema[:-1]) + ", vector binary"
    return chosen.filter(F.size("vector") > 0).mapInArrow(_usable, schema)


def matrix(column: pa.Array) -> np.ndarray:
    """Byte vectors of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
