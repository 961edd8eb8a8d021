"""Language identification by cross-parsing against labelled text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.llm.selection import keep_rows, text_key

UNDETERMINED = "und"
# Symbols parsed side by side: rows of this many, so many rows at once.
SEGMENT = 1024
LANES = 4096


def symbols(text: str) -> np.ndarray:
    """UTF-8 bytes of the text in lower case; each run of ASCII characters
    other than letters is one blank."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    letter = (raw >= 0x80) | ((raw >= 0x61) & (raw <= 0x7A))
    kept = letter | np.r_[True, letter[:-1]][:len(raw)]
    return np.where(letter, raw, 0x20).astype(np.uint8)[kept]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that reads exactly the parts of ``text``.
    State 0 is the start."""
    edges, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new = len(edges)
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = edges[state][symbol]
            if length[target] != length[state] + 1:
                copy = len(edges)
                edges.append(dict(edges[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and edges[state].get(symbol) == target:
                    edges[state][symbol] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return edges


@dataclass(frozen=True)
class LanguageModel:
    """Parsing tables of all languages.

    ``column`` gives each byte's column.  ``table`` holds, for state * width +
    column, twice the next state's first cell, plus one when a phrase starts
    there.  ``start`` is each language's first cell, ``cost`` what a phrase
    counts.
    """

    languages: tuple[str, ...]
    column: np.ndarray
    table: np.ndarray
    start: np.ndarray
    cost: np.ndarray


def train(texts: dict[str, bytes]) -> LanguageModel:
    """Build a suffix automaton of each language's text.

    A phrase names a place in the labelled text, so it counts the logarithm of
    that text's length.
    """
    texts = {lang: text for lang, text in sorted(texts.items()) if text}
    used = sorted(set(b"".join(texts.values())))
    width = len(used) + 2  # the last two: bytes never seen, and padding
    column = np.full(257, width - 2, np.int64)
    column[used] = range(len(used))
    column[256] = width - 1
    tables, start, base = [], [], 0
    for text in texts.values():
        edges = suffix_automaton(text)
        cells = np.full((len(edges), width), -1, np.int64)
        for state, row in enumerate(edges):
            for symbol, target in row.items():
                cells[state, column[symbol]] = target
        # A phrase starts where none is open, and where a match does not go on.
        ended = cells < 0
        ended[0] = True
        cells = np.where(ended, np.maximum(cells[0], 0), cells)
        cells = 2 * (base + cells * width) + ended
        cells[:, -1] = 2 * (base + np.arange(len(edges)) * width)
        tables.append(cells.ravel())
        start.append(base)
        base += cells.size
    return LanguageModel(tuple(texts), column,
                         np.concatenate(tables or [np.empty(0)]).astype(np.int32),
                         np.array(start, np.int32),
                         np.log2([len(text) + 1 for text in texts.values()]))


def phrase_costs(model: LanguageModel, texts: list[np.ndarray]) -> np.ndarray:
    """Cost of each text's phrases in each language (texts x languages).

    Texts are parsed whole, in segments of 1,024 symbols at which a phrase
    ends; all segments and languages advance together.
    """
    counts = np.zeros((len(texts), len(model.languages)))
    lanes = [(i, at) for i, text in enumerate(texts) for at in range(0, len(text), SEGMENT)]
    for first in range(0, len(lanes), LANES):
        part = lanes[first:first + LANES]
        codes = np.full((len(part), SEGMENT), 256, np.int64)
        for row, (i, at) in enumerate(part):
            piece = texts[i][at:at + SEGMENT]
            codes[row, :len(piece)] = piece
        steps = np.ascontiguousarray(model.column[codes].T.astype(np.int32))
        cell = np.repeat(model.start[:, None], len(part), axis=1)
        phrases = np.zeros(cell.shape, np.int32)
        for step in steps:
            found = model.table[cell + step]
            phrases += found & 1
            cell = found >> 1
        np.add.at(counts, [i for i, _ in part], phrases.T)
    return counts * model.cost


def even_cut(texts: list[bytes], total: int) -> list[bytes]:
    """The texts' beginnings, of together at most ``total`` bytes: long ones are
    cut to the same length, as late as the short ones leave room for."""
    lengths, left = sorted(map(len, texts)), total
    most = 0
    for taken, length in enumerate(lengths):
        most = left // (len(lengths) - taken)
        if length > most:
            break
        left, most = left - length, length
    return [text[:most] for text in texts]


def sample_texts(labelled: DataFrame, documents: int = 64, language_bytes: int = 30_000,
                 seed: int = 11) -> dict[str, bytes]:
    """Labelled text to learn from, bounded for each language: up to ``documents``
    rows, drawn by a seeded hash, and ``language_bytes`` of them (see
    :func:`even_cut`).

    Reads ``doc_id``, ``text`` and ``lang``; rows with a null text or language
    are left out.
    """
    known = labelled.where("lang is not null and text is not null").select(
        F.col("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    chosen = (known.select("doc_id", "lang").withColumn("place", F.row_number().over(drawn))
              .where(F.col("place") <= documents).select("doc_id", "lang").distinct())
    # No text gives more than the language may hold, so no more leaves Spark.
    rows = known.withColumn("text", F.left("text", F.lit(language_bytes))).join(
        F.broadcast(chosen), ["doc_id", "lang"]).collect()
    found: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"], r["text"])):
        found.setdefault(row["lang"], []).append(symbols(row["text"]).tobytes())
    return {lang: b" ".join(even_cut(texts, language_bytes - len(texts))) for lang, texts in found.items()}


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every row's whole text.  ``text_key`` tells rows
    apart that share a doc_id.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``text_key``, ``lang_pred`` and ``score``: by how much of the runner-up's cost
    the winner is cheaper (1 when only one language is known).  Ties go to the
    first name.  A null text, a text without a letter, and every text when the
    model knows no language give ``und`` with score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            parsed, places = [], []
            for i, value in enumerate(batch.column(1)):
                text = value.as_py()
                if model.languages and text and any(map(str.isalpha, text)):
                    parsed.append(symbols(text))
                    places.append(i)
            if parsed:
                costs = phrase_costs(model, parsed)
                best = costs.argmin(axis=1)
                ordered = np.sort(costs, axis=1)
                scores[places] = (1 - ordered[:, 0] / ordered[:, 1]
                                  if len(model.languages) > 1 else 1.0)
                for i, winner in zip(places, best):
                    names[i] = model.languages[winner]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(names), pa.array(scores)],
                ["doc_id", "text_key", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_key())
    return rows.mapInArrow(run, "doc_id long, text_key long, lang_pred string, score double")


def keep_languages(docs: DataFrame, model: LanguageModel,
                   languages: list[str] | None = None) -> DataFrame:
    """``docs`` whose text is in one of ``languages`` (default: any that the
    model knows), with all columns.  A model that knows no language keeps
    everything."""
    if not model.languages:
        return docs
    found = identify(docs, model)
    return keep_rows(docs, found.withColumn("kept", F.col("lang_pred").isin(*(languages or model.languages))))
