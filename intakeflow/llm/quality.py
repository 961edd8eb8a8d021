"""Choose documents that resemble good text, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.selection import keep_rows, text_key
from intakeflow.operators.common import materialise, sequential_ids

# Hashed n-grams are counted in so many buckets.
BUCKETS = 1 << 14
# Texts are hashed together in groups of about so many bytes.
GROUP_BYTES = 1 << 21
# Occurrences that are added to each bucket's count.
PRIOR = 20.0
# The least log weight of text that counts as good, chosen on held-out labels.
FLOOR = -2.5
# A byte's kind: 0 white space, 1 part of a word, 2 punctuation or symbol.
KIND = np.full(256, 2, np.uint8)
KIND[[*range(0x09, 0x0E), 0x20]] = 0
KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), 0x5F, *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
FACTOR = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(256, FACTOR))


def hashed_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, runs of symbols, and pairs of neighbours, and the
    position in ``texts`` that each comes from."""
    raw = np.frombuffer(b"".join(text.lower() + b"\n" for text in texts), np.uint8)
    ends = np.cumsum([len(text) + 1 for text in texts])
    kind = KIND[raw]
    starts = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]])
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.r_[starts, len(raw)]))
    values = (raw + np.uint64(1)) * POWERS[place & 255]
    token = kind[starts] > 0
    hashes = np.add.reduceat(values, starts)[token]
    origin = np.searchsorted(ends, starts[token], side="right")
    pair = origin[1:] == origin[:-1]
    pairs = ((hashes[:-1] * FACTOR) ^ hashes[1:])[pair]
    every = np.concatenate([hashes, pairs])
    mixed = (every ^ (every >> np.uint64(31))) * FACTOR
    return ((mixed >> np.uint64(50)).astype(np.int64),
            np.concatenate([origin, origin[1:][pair]]))


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about GROUP_BYTES, with the first one's position."""
    first, held, size = 0, [], 0
    for i, value in enumerate(batch.column(1)):
        held.append(value.as_py() or b"")
        size += len(held[-1])
        if size >= GROUP_BYTES:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def fit(docs: DataFrame, labels: DataFrame, examples: int = 20_000, seed: int = 5) -> np.ndarray:
    """Log ratio of each bucket's share in good text and in all text.

    The raw model counts every row of ``docs``.  The target model counts the
    documents labelled with quality 1, at most ``examples`` of them, drawn by a
    seeded hash.  Without any such document all ratios are 0.
    """
    good = (labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(examples)
            .select(F.col("doc_id").alias("good_id")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            chosen = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            for first, texts in _groups(batch):
                buckets, origin = hashed_ngrams(texts)
                raw += np.bincount(buckets, minlength=BUCKETS)
                target += np.bincount(buckets[chosen[first:][origin]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, raw[seen], target[seen])],
                                         ["bucket", "raw", "target"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    marked = texts.join(F.broadcast(good), texts["doc_id"] == good["good_id"], "left").select(
        F.col("good_id").isNotNull(), "text")
    counts = np.zeros((2, BUCKETS))
    for row in (marked.mapInArrow(count, "bucket long, raw long, target long")
                .groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()):
        counts[:, row[0]] += row[1], row[2]
    # What the target would count if good text were like all text.  The added
    # count keeps rare n-grams, of which little is known, near a ratio of 1.
    expected = counts[0] * (counts[1].sum() / max(counts[0].sum(), 1))
    return np.log((counts[1] + PRIOR) / (expected + PRIOR))


def log_weights(docs: DataFrame, ratios: np.ndarray, evidence: int = 50) -> DataFrame:
    """``doc_id``, ``text_key`` and ``log_weight`` of every row.

    A text's weight is its mean log ratio over all n-grams, counted
    ``evidence`` times, so that long and short texts compare.  It is null for
    texts without any n-gram.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = []
            for _, texts in _groups(batch):
                buckets, origin = hashed_ngrams(texts)
                total = np.bincount(origin, ratios[buckets], minlength=len(texts))
                grams = np.bincount(origin, minlength=len(texts))
                weights.append(np.where(grams, evidence * total / np.maximum(grams, 1), np.nan))
            values = np.concatenate(weights or [np.empty(0)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(values, pa.float64(), from_pandas=True)],
                ["doc_id", "text_key", "log_weight"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), text_key())
    return rows.mapInArrow(run, "doc_id long, text_key long, log_weight double")


def _drawn(docs: DataFrame, labels: DataFrame, size: int | None, floor: float, seed: int) -> DataFrame:
    """:func:`resample`, with the key of each text."""
    weighted = materialise(log_weights(docs, fit(docs, labels)))
    if size is None:
        size = weighted.where(F.col("log_weight") >= floor).count()
    uniform = ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5))
               / F.lit(float(1 << 53)))
    drawn = weighted.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
    ranked = sequential_ids(drawn, [F.col("draw").desc_nulls_last(), F.col("doc_id")], "place")
    return ranked.withColumn("sampled", F.col("log_weight").isNotNull() & (F.col("place") <= size))


def resample(docs: DataFrame, labels: DataFrame, size: int | None = None,
             floor: float = FLOOR, seed: int = 7) -> DataFrame:
    """Draw documents without replacement, in proportion to how much more
    likely good text is to hold them than all text.

    Reads ``doc_id`` and ``text`` of ``docs``, ``doc_id`` and ``quality`` of
    ``labels``; other columns are ignored.  Returns one row for each row:
    ``doc_id``, ``log_weight`` and ``sampled``.  The ``size`` rows with the
    largest sum of log weight and Gumbel noise, seeded by the row's doc_id,
    are sampled; by default as many as have a log weight of ``floor`` or more.
    Texts without a word or symbol (null and empty ones too) have no weight and
    are not sampled.  Ties go to the smaller doc_id.  An empty table gives an
    empty table.
    """
    return _drawn(docs, labels, size, floor, seed).select("doc_id", "log_weight", "sampled")


def keep_good(docs: DataFrame, labels: DataFrame, floor: float = FLOOR, seed: int = 7) -> DataFrame:
    """``docs`` without the rows that :func:`resample` leaves out, with all
    columns."""
    drawn = _drawn(docs, labels, None, floor, seed)
    return keep_rows(docs, drawn.withColumnRenamed("sampled", "kept"))
