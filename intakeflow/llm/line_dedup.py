"""Remove passages that repeat across documents: lines, sentences, runs of words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.common import materialise

LINES = 3
# Three sentences count from so many words on, so that initials and numbered
# items, which look like sentences, stay.
SENTENCE_WORDS = 10
# Runs of RUN_WORDS words are compared.  Of every RUN_STARTS neighbouring ones a
# run is chosen by its words, so equal passages of 50 words share one.
RUN_WORDS = 26
RUN_STARTS = 25
# Texts are hashed together in groups of about so many bytes.
GROUP_BYTES = 1 << 17
# A task looks for repeats among so many passages of its own at a time.
TASK_PASSAGES = 1 << 20
# Stands for a null doc_id, which comes first in the order.
NO_ID = -(1 << 63)
# Hashes of 64 and 32 bits, the document, the first word and the one after the last.
PASSAGE = np.dtype([("h1", "i8"), ("h2", "i4"), ("doc_id", "i8"), ("text_key", "i8"), ("start", "i4"),
                    ("stop", "i4")])
STOP = np.isin(np.arange(256), list(b".!?"))
CLOSING = np.isin(np.arange(256), list(b"\"')]"))
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def word_places(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last.

    Words are runs without ASCII white space; a Chinese or Japanese character
    (first byte 0xE3 to 0xE9) starts a word of its own.
    """
    blank = (raw == 0x20) | (raw - np.uint8(9) < 5)
    single = raw - np.uint8(0xE3) < 7
    starts, ends = ~blank, ~blank
    starts[1:] &= blank[:-1] | single[1:]
    ends[:-1] &= blank[1:] | single[1:]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


@lru_cache(maxsize=16)
def _powers(factor: int, bits: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, factor, np.uint64)])


def powers(factor: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``factor``, from 0 on, modulo 2 ** 64."""
    return _powers(factor, count.bit_length())[:count]


def run_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray, factor: int) -> np.ndarray:
    """Polynomial hash of ``values[begin:end]`` for each pair, wherever it lies."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(factor, len(values)), out=total[1:])
    return (total[end] - total[begin]) * powers(pow(factor, -1, 1 << 64), len(values))[begin]


def mixed(values: np.ndarray, factor: int) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(factor)
    return values ^ (values >> np.uint64(29))


def over_window(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or largest value of every ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = choose(values[:-step], values[step:])
        size += step
    return values


def run_starts(words: np.ndarray, left: np.ndarray) -> np.ndarray:
    """First words of the runs to compare: of every ``RUN_STARTS`` neighbouring
    runs the one whose first four words have the smallest hash.

    ``left`` is the number of words from each one to the end of its text.
    """
    if len(words) < RUN_STARTS + 3:
        return np.empty(0, np.int64)
    count = len(words) - 3
    order = mixed(sum(words[i:i + count] * np.uint64(f) for i, f in enumerate(FACTORS)), FACTORS[1])
    order |= np.uint64(1)
    least = over_window(np.minimum, order, RUN_STARTS)
    least[left[:len(least)] < RUN_STARTS + RUN_WORDS - 1] = 0
    around = np.zeros(RUN_STARTS - 1, np.uint64)
    return np.flatnonzero(over_window(np.maximum, np.r_[around, least, around], RUN_STARTS) == order)


def passages(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Passages to compare with others: the position in ``texts``, the first
    word, the word after the last, and a hash of 64 and one of 32 bits."""
    raw = np.frombuffer(b"".join(text + b"\n" for text in texts), np.uint8)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    starts, ends = word_places(raw)
    if not len(starts):
        return tuple(np.empty(0, t) for t in (np.int64, np.int32, np.int32, np.int64, np.int32))
    words = mixed(run_hashes(raw + np.uint64(1), starts, ends, FACTORS[0]), FACTORS[3])
    last_words = np.searchsorted(starts, text_ends)
    origin = np.searchsorted(text_ends, starts, side="right")
    left = last_words[origin] - np.arange(len(starts))

    final = raw[ends - 1]
    before = raw[np.maximum(ends - 2, 0)]
    stop = STOP[final] | (CLOSING[final] & STOP[before])
    third = raw[np.maximum(ends - 3, 0)]
    stop |= (third == 0xE3) & (before == 0x80) & (final == 0x82)
    stop |= (third == 0xEF) & (before == 0xBC) & ((final == 0x81) | (final == 0x9F))

    breaks = np.flatnonzero(raw == 0x0A)
    line_edges = np.r_[0, np.searchsorted(starts, breaks)]
    line_text = np.searchsorted(text_ends, breaks, side="right")
    edges = np.unique(np.r_[line_edges, np.flatnonzero(stop) + 1])
    begin, end = edges[:-LINES], edges[LINES:]
    inside = end - begin <= left[begin]
    long = end - begin >= SENTENCE_WORDS
    found = [(begin[inside & long], end[inside & long])]

    # Three lines count whatever their length; where they consist of long
    # enough sentences, those cover them.
    begin, end = line_edges[:-LINES], line_edges[LINES:]
    short = np.r_[0, np.cumsum(~long), np.full(LINES, np.count_nonzero(~long))]
    first, after = np.searchsorted(edges, begin), np.searchsorted(edges, end)
    covered = (after - first >= LINES) & (short[np.maximum(after - LINES + 1, 0)] == short[first])
    chosen = (line_text[:-LINES + 1] == line_text[LINES - 1:]) & (begin < end) & ~covered
    found.append((begin[chosen], end[chosen]))

    runs = run_starts(words, left)
    found.append((runs, runs + RUN_WORDS))
    begin, end = (np.concatenate(part) for part in zip(*found))
    hashes = [mixed(run_hashes(mixed(words, mixer), begin, end, factor), mixer)
              for factor, mixer in (FACTORS[:2], FACTORS[2:])]
    text = origin[begin]
    offset = np.r_[0, last_words][text]
    return (text, (begin - offset).astype(np.int32), (end - offset).astype(np.int32),
            hashes[0].view(np.int64), (hashes[1] >> np.uint64(32)).astype(np.uint32).view(np.int32))


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about GROUP_BYTES, with the first one's position."""
    first, held, size = 0, [], 0
    for i, value in enumerate(batch.column(2)):
        held.append(value.as_py())
        size += len(held[-1])
        if size >= GROUP_BYTES:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def later_occurrences(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of passages that occur before, and the first word each loses.

    ``found`` is an array of :data:`PASSAGE`.  The first occurrence is the one with
    the smallest doc_id, then text and place.  A later one that overlaps it in
    the same document loses only the words beyond it.
    """
    order = np.argsort(found["h1"])
    hashes = found["h1"][order]
    same = hashes[1:] == hashes[:-1]
    order = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
    order = order[np.lexsort([found[name][order] for name in ("start", "text_key", "doc_id", "h2", "h1")])]
    ordered = found[order]
    new = np.ones(len(order), bool)
    new[1:] = (ordered["h1"][1:] != ordered["h1"][:-1]) | (ordered["h2"][1:] != ordered["h2"][:-1])
    first = ordered[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    same = (ordered["doc_id"] == first["doc_id"]) & (ordered["text_key"] == first["text_key"])
    later = ~same | (ordered["start"] != first["start"])
    begin = np.where(same, np.maximum(ordered["start"], first["stop"]), ordered["start"])
    return order[later], begin[later]


def packed(rows: np.ndarray) -> bytes:
    """The rows as bytes, all first ones together, then all second ones, and so
    on, which compresses well."""
    return rows.view(np.uint8).reshape(len(rows), -1).T.tobytes()


def unpacked(parts: list[bytes]) -> np.ndarray:
    """The rows of several :func:`packed` parts."""
    if not parts:
        return np.empty(0, PASSAGE)
    columns = np.concatenate([np.frombuffer(part, np.uint8).reshape(PASSAGE.itemsize, -1) for part in parts], axis=1)
    return np.ascontiguousarray(columns.T).view(PASSAGE)[:, 0]


def dealt_passages(docs: DataFrame, buckets: int) -> DataFrame:
    """The :func:`passages` of all documents, packed by ``bucket``.

    Equal passages meet in one bucket.  Before that each task settles those that
    repeat among its own documents: a passage that most documents share leaves a
    task once for each ``TASK_PASSAGES`` passages.  What is settled already has
    ``known`` set and goes to a bucket chosen by its document.
    """

    def found_in(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        ids = batch.column(0).fill_null(NO_ID).to_numpy()
        keys = batch.column(1).to_numpy()
        for first, texts in _groups(batch):
            text, start, stop, h1, h2 = passages(texts)
            found = np.empty(len(text), PASSAGE)
            for name, values in zip(PASSAGE.names, (h1, h2, ids[first + text], keys[first + text], start, stop)):
                found[name] = values
            yield found

    def dealt(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = np.concatenate(held)
        later, begin = later_occurrences(found)
        settled = found[later]
        settled["start"] = begin
        for rows, by, known in ((np.delete(found, later), "h1", False), (settled, "text_key", True)):
            bucket = rows[by].astype(np.uint64) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            names, starts = np.unique(bucket[order], return_index=True)
            parts = [packed(part) for part in np.split(rows[order], starts[1:])] if len(names) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.astype(np.int32)), pa.array([known] * len(parts), pa.bool_()),
                 pa.array(parts, pa.binary())], ["bucket", "known", "passages"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in found_in(batch):
                held.append(found)
                size += len(found)
                if size >= TASK_PASSAGES:
                    yield from dealt(held)
                    held, size = [], 0
        if held:
            yield from dealt(held)

    rows = docs.where("text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
        F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "bucket int, known boolean, passages binary")


def repeated_words(docs: DataFrame) -> DataFrame:
    """Words to remove: ``doc_id``, ``text_key`` and ``ranges`` (first word,
    word after the last) for each document that repeats a passage."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(bucket: pa.Table) -> pa.Table:
        known = bucket.column("known").to_numpy()
        parts = bucket.column("passages").to_pylist()
        found = unpacked([part for part, settled in zip(parts, known) if not settled])
        later, begin = later_occurrences(found)
        gone = found[later]
        gone["start"] = begin
        gone = np.concatenate([gone, unpacked([part for part, settled in zip(parts, known) if settled])])
        gone = gone[(gone["start"] < gone["stop"]) & (gone["doc_id"] != NO_ID)]
        names = ["doc_id", "text_key", "start", "stop"]
        return pa.Table.from_arrays([pa.array(np.ascontiguousarray(gone[name])) for name in names], names)

    gone = dealt_passages(docs, buckets).groupBy("bucket").applyInArrow(
        run, "doc_id long, text_key long, start int, stop int")
    # A set: rows that repeat a document give the same ranges.
    return gone.groupBy("doc_id", "text_key").agg(F.collect_set(F.array("start", "stop")).alias("ranges"))


def without_words(text: str, ranges: list) -> tuple[str, int]:
    """The text without the words in ``ranges``, and how many lines lost any.

    Where words are gone, a line break stays if there was one, else a blank.
    """
    raw = text.encode("utf-8", "replace")
    codes = np.frombuffer(raw, np.uint8)
    starts, ends = word_places(codes)
    change = np.zeros(len(starts) + 1, np.int64)
    for begin, end in ranges:
        if begin < end:
            change[begin] += 1
            change[end] -= 1
    gone = np.cumsum(change)[:-1] > 0
    if not gone.any():
        return text, 0
    edges = np.flatnonzero(np.diff(np.r_[True, gone, True].astype(np.int8)))
    parts, last = [], None
    for first, after in zip(edges[::2], edges[1::2]):
        begin = starts[first] if first else 0
        end = ends[after - 1] if after < len(starts) else len(raw)
        if last is not None:
            parts.append(b"\n" if b"\n" in raw[last:begin] else b" ")
        parts.append(raw[begin:end])
        last = end
    lines = np.searchsorted(np.flatnonzero(codes == 0x0A), starts[gone])
    return b"".join(parts).decode("utf-8"), len(np.unique(lines))


def _without(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, ranges in parts:
        yield pd.DataFrame([(text, 0) if text is None or spans is None else without_words(text, spans)
                            for text, spans in zip(texts, ranges)], columns=["text", "removed_lines"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove later occurrences of passages that occur before.

    A passage is three lines, three sentences of together ten or more words, or
    a run of words within or across lines.  Of a repeated run of 50 or more words
    at most 24 stay at either end.  Overlapping passages are merged, so a longer
    one goes as a whole.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    for each row: ``doc_id``, ``text`` and ``removed_lines``, the number of lines
    that lost all or some of their words.  Null texts stay null.  Rows that
    repeat both doc_id and text count as one document.  Documents with a null
    doc_id come first in the order, so their text is not shortened for others'
    sake.  An empty table gives an empty table.
    """
    ranges = materialise(repeated_words(docs)).withColumnsRenamed(
        {"doc_id": "range_id", "text_key": "range_key"})
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    joined = rows.join(ranges, (rows["doc_id"] == ranges["range_id"])
                       & (F.xxhash64(rows["text"]) == ranges["range_key"]), "left")
    without = F.pandas_udf(_without, "text string, removed_lines int")
    return joined.select("doc_id", without("text", "ranges").alias("result")).select(
        "doc_id", "result.*")
