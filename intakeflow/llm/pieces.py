"""Sampled SentencePiece segmentations, and lossless decoding."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
# Stands for a blank sign that is part of a text.  UTF-8 text holds no surrogate.
REAL_BLANK = "\udc81"
PARTS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Characters from which a word is long: text without blanks, for example.
LONG_WORD = 64
# Cells of one lattice block, the same for long words, whose many steps are shared
# by more of them, and characters of text handled together.
BLOCK_CELLS = 1 << 18
LONG_BLOCK_CELLS = 1 << 22
GROUP_CHARS = 1 << 22


@dataclass(frozen=True)
class Vocabulary:
    """Pieces sorted by hash, with ids and log probabilities; which first 20
    bits of a hash occur; the id of each byte's piece; and the bytes that each
    id stands for."""

    hashes: np.ndarray
    occurs: np.ndarray
    ids: np.ndarray
    logs: np.ndarray
    byte_ids: np.ndarray
    content: list[bytes]
    longest: int


def _hash(codes: np.ndarray, before: np.ndarray | np.uint64) -> np.ndarray:
    mixed = (before ^ (codes.astype(np.uint64) + np.uint64(1))) * FACTOR
    return mixed ^ (mixed >> np.uint64(29))


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model with byte fallback.

    Unigram models state log probabilities.  Merge models state ranks only
    (whole numbers); there a piece of rank r gets the probability that Zipf's
    law gives it, in proportion to 1 / (r + 2).
    """
    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    content, byte_ids, found = [b""] * size, np.full(256, -1, np.int64), []
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:5], 16)
            content[i], byte_ids[value] = bytes([value]), i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            content[i] = piece.replace(BLANK, " ").encode()
            found.append((piece, i, model.get_score(i)))
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte pieces, so decoding could not restore every text")
    scores = np.array([score for *_, score in found])
    if (scores == np.round(scores)).all():
        weights = 1 / (2 - scores)
        scores = np.log(weights / weights.sum())
    hashes = np.zeros(len(found), np.uint64)
    for k, (piece, *_) in enumerate(found):
        value = np.zeros(1, np.uint64)
        for letter in piece:
            value = _hash(np.array([ord(letter)]), value)
        hashes[k] = value[0]
    order = np.argsort(hashes)
    occurs = np.zeros(1 << 20, bool)
    occurs[hashes >> np.uint64(44)] = True
    return Vocabulary(hashes[order], occurs, np.array([i for _, i, _ in found])[order], scores[order],
                      byte_ids, content, max(len(piece) for piece, *_ in found))


def _uniform(seeds: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that depend on nothing but the two arguments."""
    x = seeds + (step.astype(np.uint64) + np.uint64(1)) * FACTOR
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def independent_parts(word: str, vocabulary: Vocabulary) -> list[str]:
    """Cut a word wherever no piece of the vocabulary reaches across.

    Every segmentation of the word has an edge there, so sampling the parts on
    their own draws from the same distribution.
    """
    codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4")
    value = _hash(codes, np.zeros(len(codes), np.uint64))
    # How many more pieces reach across each place than across the one before.
    change = np.zeros(len(codes) + 1, np.int64)
    for n in range(1, min(len(codes), vocabulary.longest)):
        value = _hash(codes[n:], value[:-1])
        start = np.flatnonzero(vocabulary.occurs[value >> np.uint64(44)])
        place = np.minimum(np.searchsorted(vocabulary.hashes, value[start]), len(vocabulary.hashes) - 1)
        start = start[vocabulary.hashes[place] == value[start]]
        change[start + 1] += 1
        change[start + n + 1] -= 1
    cuts = [0, *(np.flatnonzero(np.cumsum(change)[1:-1] == 0) + 1).tolist(), len(codes)]
    return [word[start:end] for start, end in zip(cuts, cuts[1:])]


class Lattice:
    """All segmentations of some words, filtered forward.

    ``choice[w, end, n]`` is the probability that the piece that ends at
    ``end`` has at most n + 1 characters; ``piece`` is that piece's id, or -1
    minus the code point of a character without a piece.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary, sharpness: float):
        self.lengths = np.array([len(word) for word in words])
        count, size = len(words), int(self.lengths.max())
        wide = min(size, vocabulary.longest)
        codes = np.zeros((count, size), np.uint32)
        inside = np.arange(size) < self.lengths[:, None]
        codes[inside] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        logs = np.full((count, size + 1, wide), -np.inf, np.float32)
        self.piece = np.zeros((count, size + 1, wide), np.int32)
        value = np.zeros((count, size), np.uint64)
        for n in range(wide):
            # value: hashes of the n + 1 characters from each place on.
            value = _hash(codes[:, n:], value[:, :size - n])
            row, start = np.nonzero(vocabulary.occurs[value >> np.uint64(44)] & inside[:, n:])
            wanted = value[row, start]
            place = np.minimum(np.searchsorted(vocabulary.hashes, wanted), len(vocabulary.hashes) - 1)
            known = vocabulary.hashes[place] == wanted
            row, start, place = row[known], start[known], place[known]
            logs[row, start + n + 1, n] = sharpness * vocabulary.logs[place]
            self.piece[row, start + n + 1, n] = vocabulary.ids[place]
            if n == 0:
                row, start = np.nonzero(inside & (self.piece[:, 1:, 0] == 0))
                logs[row, start + 1, 0] = sharpness * (vocabulary.logs.min() - 10)
                self.piece[row, start + 1, 0] = -1 - codes[row, start].astype(np.int64)
        total = np.full((count, size + 1), -np.inf, np.float32)
        total[:, 0] = 0
        self.choice = np.ones((count, size + 1, wide), np.float32)
        for end in range(1, size + 1):
            reach = min(end, wide)
            terms = logs[:, end, :reach] + total[:, end - reach:end][:, ::-1]
            best = terms.max(axis=1, keepdims=True)
            best[~np.isfinite(best)] = 0
            sums = np.cumsum(np.exp(terms - best), axis=1)
            whole = np.maximum(sums[:, -1:], 1e-30)
            total[:, end] = (np.log(whole) + best)[:, 0]
            self.choice[:, end, :reach] = sums / whole

    def sample(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Walk back from each word's end.  Returns of every piece drawn the place
        in ``words``, its number from the word's end and its id."""
        active, end, found = np.arange(len(words)), self.lengths[words], []
        while len(active):
            word = words[active]
            drawn = _uniform(seeds[active], end)
            n = (self.choice[word, end] <= drawn[:, None]).sum(axis=1)
            # Rounding may leave the last sum below the number drawn, or let an
            # impossible piece share the edge of a possible one.
            n = np.minimum(n, self.choice.shape[2] - 1)
            while (bad := self.piece[word, end, n] == 0).any():
                n[bad] -= 1
            found.append((active, np.full(len(active), len(found)), self.piece[word, end, n]))
            end = end - n - 1
            active, end = active[end > 0], end[end > 0]
        return tuple(map(np.concatenate, zip(*found)))


def encode_texts(texts: list[str], seeds: np.ndarray, vocabulary: Vocabulary,
                 sharpness: float = 1.0) -> list[np.ndarray]:
    """Sampled piece ids of each text; ``seeds`` holds one number per text.

    Pieces never reach over the start of a word, so words are sampled on their
    own, and each distinct word's lattice is filtered once.  Long words are cut
    further where that changes no probability.
    """
    index: dict[str, int] = defaultdict()
    index.default_factory = index.__len__
    parts = []
    for text in texts:
        words = PARTS.findall(BLANK + text.replace(BLANK, REAL_BLANK).replace(" ", BLANK))
        if max(map(len, words)) > LONG_WORD:
            words = [part for word in words for part in (
                independent_parts(word, vocabulary) if len(word) > LONG_WORD else (word,))]
        parts.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
    distinct, codes = list(index), np.concatenate(parts)
    counts = np.array([len(words) for words in parts])
    owner = np.repeat(np.arange(len(texts)), counts)
    position = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    word_seeds = seeds[owner] ^ (position.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))

    lengths = np.array([len(word) for word in distinct])
    by_length = np.argsort(lengths, kind="stable")
    uses = np.argsort(codes, kind="stable")
    bounds = np.r_[0, np.cumsum(np.bincount(codes, minlength=len(distinct)))]
    found, first = [], 0
    while first < len(by_length):
        # Words of similar lengths share a block of bounded size.
        size = lengths[by_length[first:first + (1 << 14)]]
        cells = np.arange(1, len(size) + 1) * (size + 1) * np.minimum(size, vocabulary.longest)
        fits = cells <= np.where(size > LONG_WORD, LONG_BLOCK_CELLS, BLOCK_CELLS)
        last = first + max(1, len(size) if fits.all() else int(fits.argmin()))
        block = by_length[first:last]
        lattice = Lattice([distinct[i] for i in block], vocabulary, sharpness)
        sizes = bounds[block + 1] - bounds[block]
        word = np.repeat(np.arange(len(block)), sizes)
        place = uses[np.repeat(bounds[block] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(word))]
        drawn, number, piece = lattice.sample(word, word_seeds[place])
        found.append((place[drawn], number, piece))
        first = last
    place, number, drawn = map(np.concatenate, zip(*found))
    ends = np.cumsum(np.bincount(place, minlength=len(codes)))
    piece = np.empty(len(drawn), np.int32)
    piece[ends[place] - 1 - number] = drawn
    ascii_byte = (piece < 0) & (piece >= -0x80)
    piece[ascii_byte] = vocabulary.byte_ids[-1 - piece[ascii_byte]]
    rows = np.split(piece, ends[np.cumsum(counts)[:-1] - 1])
    return [_with_bytes(row, vocabulary) if (row < 0).any() else row for row in rows]


def _with_bytes(piece: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Replace characters without a piece by the pieces of their UTF-8 bytes."""
    out = []
    for value in piece.tolist():
        if value >= 0:
            out.append(value)
        else:
            letter = chr(-1 - value).replace(REAL_BLANK, BLANK)
            out.extend(vocabulary.byte_ids[list(letter.encode())].tolist())
    return np.array(out, np.int32)


def sample_pieces(docs: DataFrame, model_file: str, seed: int = 3, sharpness: float = 1.0,
                  decoded: bool = False) -> DataFrame:
    """Encode every row's text with a segmentation drawn from its lattice.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id`` and ``ids``.  Forward filtering sums the probability of all
    segmentations, backward sampling draws one of them in proportion to its own
    to the power of ``sharpness``.  The draw depends on ``seed`` and ``doc_id``
    alone, so a run repeats it on any number of tasks.  A null text has null
    ids, an empty one the blank with which every text begins.  An empty table
    gives an empty table.  With ``decoded``, a column ``text`` holds what the ids
    decode to, made in the same task.
    """
    vocabulary = load_vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch.column(2).to_numpy().view(np.uint64)
            first, size, held = 0, 0, []
            for i, value in enumerate(batch.column(1)):
                held.append(value.as_py())
                size += len(held[-1] or "")
                if size >= GROUP_CHARS or i == batch.num_rows - 1:
                    ids = encode_texts([text or "" for text in held], seeds[first:i + 1],
                                       vocabulary, sharpness)
                    ends = np.cumsum([0] + [len(row) for row in ids])
                    column = pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()),
                        mask=pa.array([text is None for text in held]))
                    columns = {"doc_id": batch.column(0).slice(first, len(held)), "ids": column}
                    if decoded:
                        columns["text"] = pa.array(
                            [None if text is None else decode(row.tolist(), vocabulary)
                             for text, row in zip(held, ids)], pa.string())
                    yield pa.RecordBatch.from_pydict(columns)
                    first, size, held = i + 1, 0, []

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.xxhash64(F.lit(seed), "doc_id"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The exact text that was encoded."""
    return b"".join(map(vocabulary.content.__getitem__, ids))[1:].decode()


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``text`` from ``ids``, beside the other columns of ``encoded``.

    Null ids give a null text.
    """
    vocabulary = load_vocabulary(model_file)

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else decode(ids.tolist(), vocabulary) for ids in column],
                         dtype=object)

    return encoded.withColumn("text", texts("ids"))
