"""Exact duplicates through an extendible-hash index on shared files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.selection import keep_rows, text_key
from intakeflow.operators.common import materialise
from intakeflow.session import scratch_path

# The directory has at most 2 ** MAX_DEPTH slots (128 MB of bucket numbers).
MAX_DEPTH = 24
# A task merges the copies among about so many bytes of its texts at a time.
MERGED_BYTES = 1 << 25
ENTRY = pa.schema([("bucket", pa.int64()), ("key", pa.int64()), ("chain", pa.int32()),
                   ("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def split_buckets(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of each slot of the finest directory.

    ``counts`` holds the keys per slot; its length is a power of two.  It
    starts with one bucket for all keys.  While a bucket holds more than
    ``capacity`` keys the directory doubles, and the overfull buckets split on
    the next bit of the key; the others are shared by both new slots.  A
    bucket is named by its first slot.
    """
    size = len(counts)
    bucket = np.zeros(size, np.int64)
    width = size
    while width > 1:
        totals = counts.reshape(-1, width).sum(axis=1)
        overfull = np.repeat(totals > capacity, width) & (bucket == np.arange(size) // width * width)
        if not overfull.any():
            break
        width //= 2
        bucket = np.where(overfull, np.arange(size) // width * width, bucket)
    return bucket


def slot(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def content_keys(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (see :mod:`~intakeflow.llm.selection`), 64-bit ``key``
    and ``text_sha256`` of every row's text (null counts as empty)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(), F.xxhash64(text).alias("key"),
                       F.sha2(text.cast("binary"), 256).alias("text_sha256"))


def merged_copies(docs: DataFrame) -> DataFrame:
    """Entries ``content``, ``keep_id`` and ``group_size`` of the texts of ``docs``,
    with the copies merged that one task sees together."""

    def merged(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = pa.Table.from_batches(held).group_by("content").aggregate([("doc_id", "max"), ([], "count_all")])
        yield from entries.select(["content", "doc_id_max", "count_all"]).rename_columns(
            ["content", "keep_id", "group_size"]).to_batches(max_chunksize=1000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= MERGED_BYTES:
                yield from merged(held)
                held, size = [], 0
        if held:
            yield from merged(held)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.cast("binary").alias("content")).mapInArrow(
        run, "content binary, keep_id long, group_size long")


def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert entries, sorted by bucket and key, into the chains of their keys.

    A new entry is compared byte by byte with those in its chain, and either
    joins an equal one or is added at the end.  Only one key's chain is held.
    """
    place, chain, done = None, [], []

    def close() -> None:
        done.extend((*place, number, hashlib.sha256(content).hexdigest(), keep_id, size)
                    for number, (content, keep_id, size) in enumerate(chain, 1))

    for batch in batches:
        for bucket, key, content, keep_id, size in zip(*(column.to_pylist() for column in batch.columns)):
            if place != (bucket, key):
                if chain:
                    close()
                place, chain = (bucket, key), []
            equal = next((entry for entry in chain if entry[0] == content), None)
            if equal is None:
                chain.append([content, keep_id, size])
            else:
                equal[1:] = max((i for i in (equal[1], keep_id) if i is not None), default=None), equal[2] + size
        yield _entries(done)
        done = []
    if chain:
        close()
    yield _entries(done)


def _entries(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(
        zip(*rows) if rows else [()] * len(ENTRY), ENTRY)], schema=ENTRY)


def write_index(docs: DataFrame, keys: DataFrame, path: str, capacity: int = 100_000) -> None:
    """Write the index of the distinct texts of ``docs`` to a new folder.

    One entry for each text: ``bucket``, ``key``, ``chain`` (its place among
    texts with the same key), ``text_sha256``, ``keep_id`` (largest doc_id) and
    ``group_size``.  A bucket is a range of keys with one owner task, which finds
    equal texts by inserting them (see :func:`chained`).  Copies are merged
    before they are sent there, so a text with most of the rows reaches its owner
    once for each ``MERGED_BYTES`` of text.

    The directory may double until buckets of ``capacity`` evenly spread keys are
    eight times as fine as needed.  Its counts, one for each slot, are all that
    the driver sees.
    """
    distinct = materialise(keys.select("key").distinct())
    depth = min(MAX_DEPTH, (distinct.count() // capacity).bit_length() + 3)
    counts = np.zeros(1 << depth, np.int64)
    for row in distinct.groupBy(slot(F.col("key"), depth).alias("slot")).count().toLocalIterator():
        counts[row["slot"]] = row["count"]
    buckets = split_buckets(counts, capacity)
    directory = F.broadcast(docs.sparkSession.createDataFrame(
        pd.DataFrame({"slot": np.arange(len(buckets)), "bucket": buckets})))
    key = F.xxhash64(F.col("content").cast("string"))
    entries = merged_copies(docs).withColumn("key", key).withColumn("slot", slot(F.col("key"), depth))
    (entries.join(directory, "slot").select("bucket", "key", "content", "keep_id", "group_size")
     .repartition("bucket").sortWithinPartitions("bucket", "key")
     .mapInArrow(chained, "bucket long, key long, chain int, text_sha256 string, keep_id long, group_size long")
     .write.parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The entries that :func:`write_index` wrote."""
    return spark.read.parquet(path)


def exact_duplicate_groups(docs: DataFrame, index_path: str | None = None,
                           capacity: int = 100_000) -> DataFrame:
    """Find documents with identical texts.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    for each row: ``doc_id``, ``keep_id`` (the largest doc_id of those with
    this text), ``group_size``, ``kept`` and ``text_sha256``.  A null text
    equals an empty one.  Rows that repeat a doc_id with the same text are all
    kept or all not; rows with a null doc_id are kept only when no row of
    their group has an id.  An empty table gives an empty table.

    The index goes to ``index_path``, a folder that must not exist yet, or to
    a new one under the shared checkpoint folder.
    """
    return _indexed(docs, index_path, capacity).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _indexed(docs: DataFrame, index_path: str | None, capacity: int) -> DataFrame:
    """Every row with the index entry of its text."""
    spark = docs.sparkSession
    path = index_path or scratch_path(spark, f"text-index-{uuid4().hex}")
    keys = materialise(content_keys(docs))
    write_index(docs, keys, path, capacity)
    entries = read_index(spark, path).select("key", "text_sha256", "keep_id", "group_size")
    return keys.join(entries, ["key", "text_sha256"]).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, that with the largest doc_id, and all
    columns."""
    return keep_rows(docs, _indexed(docs, None, 100_000), one_of_each=True)
