"""Named corpus queries: functions of a session and the folder of the tables.

Each applies one operator to a whole table and reports its result row by row,
with digests in place of long texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm import (chat, embedding_dedup, exact_dedup, language, line_dedup, nearest, packing,
                            pieces, quality, resampling, simhash, structure, warc)
from intakeflow.operators.common import materialise
from intakeflow.session import scratch_path
from intakeflow.sources import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Every fifth document by checksum of its id; language models never see it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's sampled segmentation, and the digest of what decoding it
    gives."""
    docs, model = _table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model")
    return pieces.sample_pieces(docs, model, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"),
        F.xxhash64("ids").alias("ids_hash"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of identical texts, and whether it is the one kept."""
    return exact_dedup.exact_duplicate_groups(_table(spark, data_dir, "documents"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's importance weight, and whether resampling chose it."""
    return quality.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what reading them back gives.

    ``turns_sha256`` covers role, newline, text, newline of every turn,
    ``loss_sha256`` the texts under the loss mask without anything between.
    """
    read = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat.read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.pack(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, and report what the archives hold of each.

    A revisit's payload is that of the response it refers to.
    """
    path = scratch_path(spark, f"archives-{uuid4().hex}")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path).where("complete")

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"(-?\d+)>$", 1).cast("long")

    # Digests are stored once, so that the archives are not parsed for each use.
    payloads = materialise(records.select(
        page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest")))
    held = payloads.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = payloads.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return payloads.where("record_type = 'response'").select(*columns).unionByName(
        revisits.join(held, "refers_to").select(*columns))


def language_model(docs: DataFrame) -> language.LanguageModel:
    """Learn languages from the documents that are not held out."""
    return language.train(language.sample_texts(docs.where(~held_out())))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language."""
    docs = _table(spark, data_dir, "documents")
    return language.identify(docs, language_model(docs)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without passages that occur before."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's resemblance to the benchmark texts, and the rank of those
    drawn for it."""
    return resampling.draw_like_target(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near-duplicates, and its group."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def _turn_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each conversation's lines, which follow each other."""
    digests, current, names = [], None, ["conv_id", "repaired_sha256"]
    for batch in batches:
        for conv_id, position, line in zip(*(column.to_pylist() for column in batch.columns)):
            if not position:
                if current:
                    digests.append((current[0], current[1].hexdigest()))
                current = conv_id, hashlib.sha256()
            current[1].update((b"\n" if position else b"") + line)
        if digests:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*digests)], names)
            digests = []
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([current[0]], pa.int64()), [current[1].hexdigest()]], names)


def repair_reports(turns: DataFrame) -> DataFrame:
    """Each conversation's faults and cheapest edits, and the digest of what they
    give: ``role:text`` of every turn, with line breaks between."""
    reports, repaired = structure.repair_conversations(turns)
    line = F.concat("role", F.lit(":"), "text").cast("binary")
    digests = repaired.select("conv_id", "position", line).mapInArrow(
        _turn_digests, "conv_id long, repaired_sha256 string").withColumnRenamed("conv_id", "digest_id")
    empty = F.lit(hashlib.sha256().hexdigest())
    return reports.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left").select(
        *reports.columns, F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
