"""Pack tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from intakeflow.session import scratch_path

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, ids binary, "
          "sequence_id long, offset long")
ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                   ("doc_tokens", pa.int64()), ("ids", pa.binary()), ("sequence_id", pa.int64()),
                   ("offset", pa.int64())])
# How a byte-level vocabulary with contractions splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The fast encoder gives up on longer runs of white space; texts with such a run
# take the slower one, which gives the same ids.
BLANK_RUN = 100_000
LONG_BLANKS = re.compile(rf"\s{{{BLANK_RUN}}}")
# Output is handed to Spark after about so many token ids.
FLUSH_TOKENS = 1 << 20
# Pieces of open sequences that one task of the next round takes over.
TAKEN_OVER = 1 << 16


def vocabulary(tokenizer_file: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and ids of a byte-level BPE tokenizer file (JSON), and its
    added tokens, whose strings are one id wherever they stand in a text.

    Such files write a byte as a printable character: printable Latin-1
    characters stand for themselves, the other bytes for the characters from
    256 on.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
    return {bytes(value[c] for c in token): rank
            for token, rank in content["model"]["vocab"].items() if token not in added}, added


def cut(tokens: int, capacity: int, fill: float = 0.97) -> Iterator[int]:
    """Lengths of the pieces of a document with ``tokens`` ids.

    Whole sequences are cut off first.  A rest stays in one piece when as many
    pieces of its length as fit fill a sequence to ``fill`` or more; otherwise
    the largest length that fills one evenly is cut off.
    """
    while tokens:
        count = max(1, capacity // tokens)
        even = tokens <= capacity and count * tokens >= fill * capacity
        piece = tokens if even else capacity // (count + (tokens < capacity))
        yield piece
        tokens -= piece


class Sequences:
    """Fills the open sequences of one task.

    A piece belongs to class k when k, but not k + 1, of its length fit into a
    sequence.  Each class has one open sequence, which is full with k pieces.
    """

    def __init__(self, capacity: int, level: int):
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.next_id = level << 56 | TaskContext.get().partitionId() << 32

    def add(self, piece: tuple) -> Iterator[tuple]:
        count = self.capacity // piece[2]
        pieces = self.open[count]
        pieces.append(piece)
        if len(pieces) == count:
            yield from self.close(self.open.pop(count))

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece, self.next_id, offset
            offset += piece[2]
        self.next_id += 1

    def rest(self) -> Iterator[tuple]:
        return (piece for pieces in self.open.values() for piece in pieces)

    def first_fit(self) -> Iterator[tuple]:
        """Close all: long pieces first, each into the first sequence with room."""
        bins: list[list] = []
        for piece in sorted(self.rest(), key=lambda x: -x[2]):
            place = next((b for b in bins if b[0] >= piece[2]), None)
            if place is None:
                bins.append(place := [self.capacity, []])
            place[0] -= piece[2]
            place[1].append(piece)
        for _, pieces in bins:
            yield from self.close(pieces)


def _batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    held, tokens = [], 0
    for row in rows:
        held.append(row)
        tokens += row[2]
        if tokens >= FLUSH_TOKENS:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*held), ARROW.types)], schema=ARROW)
            held, tokens = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*held), ARROW.types)], schema=ARROW)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` token ids.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A document is
    its text's ids and then ``end_id``; a null or empty text is ``end_id``
    alone.  Returns one row for each piece: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``doc_tokens``, ``ids`` (little-endian
    unsigned 32-bit), ``sequence_id`` and ``offset`` in the sequence.  A row
    whose doc_id is null or repeated is packed like any other.  An empty table
    gives an empty table.

    Every task fills its sequences on its own, class by class.  Sequences that
    are still open when a task ends, a bounded number, go to the next round, in
    which fewer tasks take them over; the last round's only task closes all.
    Each round's rows are stored under the shared checkpoint folder, so text is
    tokenized once.
    """
    spark = docs.sparkSession
    ranks, added = vocabulary(tokenizer_file)
    folder = scratch_path(spark, f"packed-{uuid4().hex}")

    with open(tokenizer_file, encoding="utf-8") as file:
        plain = file.read()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                     special_tokens=added)

        def encode(text: str) -> list[int]:
            if len(text) > BLANK_RUN and LONG_BLANKS.search(text):
                return Tokenizer.from_str(plain).encode(text, add_special_tokens=False).ids
            return encoding.encode(text, allowed_special="all")

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                start = 0
                for length in cut(len(ids), capacity):
                    yield doc_id, start, length, len(ids), ids[start:start + length].tobytes()
                    start += length

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns[:5]))

    def filled(pieces, level: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sequences = Sequences(capacity, level)

            def rows() -> Iterator[tuple]:
                for piece in pieces(batches):
                    yield from sequences.add(piece)
                if last:
                    yield from sequences.first_fit()
                else:
                    yield from ((*piece, None, None) for piece in sequences.rest())

            yield from _batches(rows())
        return run

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces, tasks, level, done = tokenize, None, 0, []
    while True:
        path = os.path.join(folder, f"round-{level}")
        rows.mapInArrow(filled(pieces, level, tasks == 1), SCHEMA).write.parquet(path)
        result = spark.read.schema(SCHEMA).parquet(path)
        done.append(result.where("sequence_id is not null"))
        if tasks == 1:
            break
        rest = result.where("sequence_id is null")
        tasks = max(1, -(-rest.count() // TAKEN_OVER))
        rows, pieces, level = rest.repartition(tasks), stored, level + 1
    packed = done[0]
    for part in done[1:]:
        packed = packed.unionByName(part)
    return packed
