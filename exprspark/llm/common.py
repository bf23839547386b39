"""Helpers shared by the training-data operators: tables, saved steps and grouped Arrow work."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.session import scratch_path

# Rows of small group results that one Arrow batch gathers before it is sent back.
OUTPUT_ROWS = 20_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage and lets several later steps read the same rows, also
    after an executor has been lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_groups(df: DataFrame, key: str, fn: Callable[[pa.Table], tuple], schema: str) -> DataFrame:
    """Apply ``fn`` to the rows of each value of the long column ``key``.

    ``fn`` gets an Arrow table and returns one NumPy array per column of ``schema``.
    Groups are read one after another from partitions sorted by key, so a task holds a
    single group at a time, and thousands of small groups share one Arrow batch.
    """
    names = [part.strip().split(" ")[0] for part in schema.split(",")]

    def flush(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*done)], names=names)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            k = batch.column(key).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(k[1:] != k[:-1]) + 1).tolist(), len(k)]
            for start, end in zip(cuts, cuts[1:]):
                if held and k[start] != last:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
                last = k[start]
        if held:
            yield pa.Table.from_batches(held)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        rows = 0
        for group in groups(batches):
            out = fn(group)
            if len(out[0]):
                done.append(out)
                rows += len(out[0])
            if rows >= OUTPUT_ROWS:
                yield flush(done)
                done, rows = [], 0
        if done:
            yield flush(done)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(work, schema)


def blocks_of(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about ``size`` characters of ``column``."""
    held: list[pa.RecordBatch] = []
    chars = 0
    for batch in batches:
        lengths = np.cumsum([len(t or "") for t in batch.column(column).to_pylist()])
        start = 0
        while start < batch.num_rows:
            before = lengths[start - 1] if start else 0
            end = min(int(np.searchsorted(lengths, before + size - chars)) + 1, batch.num_rows)
            held.append(batch.slice(start, end - start))
            chars += lengths[end - 1] - before
            start = end
            if chars >= size:
                yield pa.Table.from_batches(held)
                held, chars = [], 0
    if held:
        yield pa.Table.from_batches(held)


def meetings(group: str, own: str, blocks: str) -> Column:
    """Keys under which a member's block meets each block of its group."""
    return F.transform(F.sequence(F.lit(0), F.col(blocks) - 1), lambda other: F.xxhash64(
        F.col(group), F.least(F.col(own), other), F.greatest(F.col(own), other)))


def local_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the smallest row index it reaches."""
    n = len(linked)
    label = np.arange(n)
    while True:
        lowest = np.minimum(label, np.where(linked, label[None, :], n).min(axis=1))
        lowest = lowest[lowest]
        if np.array_equal(lowest, label):
            return label
        label = lowest
