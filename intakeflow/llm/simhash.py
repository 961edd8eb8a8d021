"""Near-duplicate documents from 64-bit SimHash fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.components import connected_components
from intakeflow.llm.selection import keep_rows, text_key
from intakeflow.operators.common import materialise

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of the word shingles of a UTF-8 text, as an unsigned integer.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    of fewer words than a shingle is one shingle; a text without words (null
    too) gives 0.  A bit is set when over half of the shingle hashes set it.
    """
    words = WORD.findall((text or b"").lower())
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``text_key`` and ``fingerprint`` (bigint holding the 64 bits) of
    every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(values.view(np.int64))],
                ["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), text_key())
    return rows.mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def block_masks(max_distance: int, extra_blocks: int = 3) -> list[int]:
    """Bit masks of which every two fingerprints within ``max_distance`` bits
    agree on at least one.

    The 64 bits are cut into ``max_distance + extra_blocks`` blocks.  At most
    ``max_distance`` of them can differ, so ``extra_blocks`` of them are
    equal.  There is a mask for each choice of that many blocks: more extra
    blocks make more copies of each fingerprint and fewer chance meetings.
    """
    count = max_distance + extra_blocks
    cuts = [round(64 * i / count) for i in range(count + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, extra_blocks)]


def spanning_links(members: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect ``members`` exactly as all close pairs would.

    A reached member is compared with those not yet reached only, so a dense
    group costs about its size, and gives fewer links than members.
    """
    left, queue, ends = members[1:], [members[0]], ([], [])
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        here = queue.pop()
        near = np.bitwise_count(left ^ here) <= max_distance
        if near.any():
            found, left = left[near], left[~near]
            queue.extend(found)
            ends[0].append(np.full(len(found), here))
            ends[1].append(found)
    if not ends[0]:
        return members[:0], members[:0]
    return np.concatenate(ends[0]), np.concatenate(ends[1])


def close_fingerprints(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within the distance.

    ``distinct`` has one bigint column without repeats.  Fingerprints that
    agree on a mask meet in one bucket, which holds each fingerprint once
    however many documents carry it, and are compared there bit by bit.
    """

    def links(mask: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        key = value & mask
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (mask[1:] != mask[:-1])])
        sizes = np.diff(np.r_[starts, len(value)])
        first = starts[sizes == 2]
        a, b = value[first], value[first + 1]
        near = np.bitwise_count(a ^ b) <= max_distance
        parts = [(a[near], b[near])]
        parts += [spanning_links(value[s:s + n], max_distance)
                  for s, n in zip(starts[sizes > 2], sizes[sizes > 2])]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64)) for x in zip(*parts)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = value = np.empty(0, np.uint64)
        for batch in batches:
            mask, value = (np.concatenate([kept, new.to_numpy().view(np.uint64)])
                           for kept, new in zip((mask, value), batch.columns))
            if not len(value):
                continue
            key = value & mask
            # The last bucket may go on in the next batch.
            other = np.flatnonzero((key != key[-1]) | (mask != mask[-1]))
            whole = other[-1] + 1 if len(other) else 0
            if whole:
                yield links(mask[:whole], value[:whole])
            mask, value = mask[whole:], value[whole:]
        if len(value):
            yield links(mask, value)

    signed = np.array(block_masks(max_distance), np.uint64).view(np.int64).tolist()
    value = F.col(distinct.columns[0])
    copies = distinct.select(F.explode(F.array(*map(F.lit, signed))).alias("mask"),
                             value.alias("value"))
    bucket = F.col("value").bitwiseAND(F.col("mask"))
    return (copies.repartition("mask", bucket).sortWithinPartitions("mask", bucket)
            .mapInArrow(run, "a long, b long").distinct())


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Every row's ``doc_id``, ``text_key`` and ``fingerprint``, and the ``first`` row
    of its group: that with the smallest doc_id, then text."""
    marked = materialise(fingerprints(docs, shingle_words))
    # Of rows without an id one comes first only where no row has an id.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    distinct = marked.groupBy("fingerprint").agg(first)
    joined = materialise(connected_components(
        close_fingerprints(distinct.select("fingerprint"), max_distance)))
    members = joined.unionByName(joined.select(F.col("component").alias("node"),
                                               "component").distinct())
    # Only fingerprints that are linked to another one go through these joins.
    linked = members.join(distinct, members["node"] == distinct["fingerprint"])
    named = linked.groupBy("component").agg(F.min("first").alias("group_first"))
    groups = members.join(named, "component").select(F.col("node").alias("fingerprint"), "group_first")
    labels = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_first", "first").alias("first"))
    return marked.join(labels, "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4,
                          max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in few bits, also in steps.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Returns one row for each row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest doc_id of the group.  Null and empty
    texts have fingerprint zero and are linked like any other.  Rows with a
    null doc_id belong to a group but never name it (``component_id`` is null
    when no row of the group has an id).  An empty table gives an empty table.
    """
    return _grouped(docs, shingle_words, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4,
                         max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest
    doc_id, and all columns."""
    grouped = _grouped(docs, shingle_words, max_distance)
    is_first = (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                & F.col("text_key").eqNullSafe(F.col("first.text_key")))
    return keep_rows(docs, grouped.select("doc_id", "text_key", is_first.alias("kept")), one_of_each=True)
