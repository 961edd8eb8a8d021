"""Draw the documents that resemble a target text collection most."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.operators.common import materialise

# Digits, letters and everything beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
# Long texts are read in blocks of about so many bytes.
BLOCK_BYTES = 1 << 20
# At most so many sorted runs; the driver sees the square of it in sample rows.
MOST_RUNS = 1024
LAST_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Settings:
    """Features are runs of up to ``longest`` words, counted in ``buckets``.

    ``share`` percent of the documents with at least ``fewest_words`` words are
    drawn.  ``seed`` goes into each document's chance."""

    longest: int = 2
    buckets: int = 10_000
    share: int = 25
    fewest_words: int = 20
    seed: int = 7


def word_runs(text: bytes | None, settings: Settings) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the buckets of the word runs, block by block.

    A-Z count as lower case.  A run that crosses into a block is counted there.
    """
    text, at, before = (text or b"").lower(), 0, []
    while at < len(text):
        gap = GAP.search(text, at + BLOCK_BYTES)
        end = gap.start() if gap else len(text)
        new = WORD.findall(text, at, end)
        words = before + new
        spaced = [b" " + word for word in words]
        hashes = list(map(crc32, words))
        found = hashes[len(before):]
        for length in range(2, settings.longest + 1):
            hashes = list(map(crc32, spaced[length - 1:], hashes))
            found += hashes[max(0, len(before) - length + 1):]
        yield len(new), np.array(found, np.int64) % settings.buckets
        before = words[max(0, len(words) - settings.longest + 1):]
        at = end


def bucket_counts(texts: DataFrame, settings: Settings) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket.

    A task adds its texts up before anything is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(settings.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in word_runs(text.as_py(), settings):
                    counts += np.bincount(found, minlength=settings.buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "times"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, times long")
    totals = np.zeros(settings.buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("times").alias("times")).collect():
        totals[row["bucket"]] = row["times"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the
    target to that in the source, rounded down."""
    s_total, t_total = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_total / ((s + 1.0) * t_total)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def chance(doc_id: int | None, seed: int) -> int:
    """A thousand times a Gumbel-distributed number that depends on the id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, settings: Settings) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def measure(doc_id: int | None, text: bytes | None) -> tuple:
        words = features = total = 0
        for count, found in word_runs(text, settings):
            words, features, total = words + count, features + len(found), total + int(gains[found].sum())
        weight = total // features if features else 0
        return doc_id, words, features, weight, weight + chance(doc_id, settings.seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(i.as_py(), text.as_py()) for i, text in zip(*batch.columns)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def with_rank(rows: DataFrame, runs: int) -> DataFrame:
    """Number all rows by falling ``score``, then ``doc_id``, from 1 in ``rank``.

    Parallel sorting by regular sampling: every run is sorted where it lies and
    gives ``runs`` evenly spaced rows.  Evenly spaced ones of these cut the order
    into segments, each at most about twice the average, whatever the scores.
    A segment's parts meet in one task, which merges and counts them from the
    number of rows in the segments before.  Equal rows are told apart by their
    place, so many of them do not fall into one segment.
    """
    order = [F.desc("score"), F.col("order_id"), F.col("place")]
    local = materialise(rows.withColumn("order_id", F.coalesce("doc_id", F.lit(LAST_ID)))
                        .coalesce(runs).sortWithinPartitions(*order[:2])
                        .withColumn("place", F.monotonically_increasing_id()))
    placed = local.withColumn("run", F.shiftright("place", 33)).withColumn(
        "nth", F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
    # One row for each run.
    sizes = F.broadcast(placed.groupBy("run").agg(F.count(F.lit(1)).alias("size")))
    drawn = placed.join(sizes, "run").where((F.col("nth") * runs) % F.col("size") < runs)
    samples = [c.to_numpy() for c in drawn.select("score", "order_id", "place").toArrow().combine_chunks().columns]
    spaced = np.lexsort((samples[2], samples[1], -samples[0]))
    spaced = spaced[np.arange(1, runs) * len(spaced) // runs] if len(spaced) else spaced
    cuts = [column[np.unique(spaced)] for column in samples]

    @F.pandas_udf("int")
    def segment(score: pd.Series, order_id: pd.Series, place: pd.Series) -> pd.Series:
        score, order_id, place = (np.concatenate([cut, column.to_numpy()])
                                  for cut, column in zip(cuts, (score, order_id, place)))
        sorted_rows = np.lexsort((place, order_id, -score))
        before = np.empty(len(score), np.int32)
        before[sorted_rows] = np.cumsum(sorted_rows < len(cuts[0]))
        return pd.Series(before[len(cuts[0]):])

    dealt = local.withColumn("segment", segment("score", "order_id", "place"))
    # One row for each segment.
    counts = dealt.groupBy("segment").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("segment")) - F.col("size")
    offsets = F.broadcast(counts.select("segment", before.alias("before")))
    within = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    return (dealt.withColumn("within", within).join(offsets, "segment")
            .withColumn("rank", F.col("before") + F.col("within")).select(*rows.columns, "rank"))


def draw_like_target(docs: DataFrame, target: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Resample ``docs`` by importance towards the texts of ``target``.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``; other
    columns are ignored.  A document's ``weight`` is the mean gain of its
    features: how much more common their buckets are in the target than among
    the documents.  ``score`` adds a random number that follows from the id, so
    that taking the highest scores draws without replacement by weight.

    Returns one row for each row: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``, from 1 for the highest score, ties to the smaller
    doc_id; null for documents not drawn.  Null and empty texts have no features
    and weight 0.  Rows that repeat a document are scored alike and ranked one
    after the other; null ids come last among equal scores.  Without a target
    text all buckets count as equally common there.  An empty table gives an
    empty table.
    """
    gains = bucket_gains(bucket_counts(docs, settings), bucket_counts(target, settings))
    rows = materialise(scored(docs, gains, settings))
    long_enough = F.col("n_words") >= settings.fewest_words
    wanted = rows.where(long_enough).count() * settings.share // 100
    spark = docs.sparkSession
    runs = min(MOST_RUNS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranked = with_rank(rows.where(long_enough), runs)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")).unionByName(
        rows.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))
