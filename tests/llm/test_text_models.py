"""Quality, language, segmentation, packing, chat, archives and neighbours."""

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from intakeflow.llm import chat, language, nearest, packing, pieces, quality, warc

# Made up for these tests: characters of many kinds and control strings.
ODD = [None, "", " ", "\n\n", "a  b\tc ", "▁ ▁x", "nul\0byte", "漢字 𝄞 ñandú", "<|endoftext|> </turn>", "y" * 5000,
       "It's 12,5 % — n'est-ce pas? !", "é" * 3]
SCHEMA = "doc_id long, text string, ids string, lang string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture()
def docs(spark):
    rng = random.Random(4)
    rows = [(i, text, "x", None) for i, text in enumerate(ODD)]
    rows += [(100 + i, prose(rng, ["ba", "no", "ti", "re"], rng.randint(1, 3000)), "x", None) for i in range(30)]
    return spark.createDataFrame([*rows, (None, "no id", None, None)], SCHEMA)


def test_sampled_segmentation_decodes_to_the_text(docs):
    model = tokenizer("piece_bpe_32k.model")
    first = pieces.sample_pieces(docs, model)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {r["doc_id"]: r["text"] for r in pieces.decode_pieces(first, model).collect()} == texts
    ids = {r["doc_id"]: r["ids"] for r in first.collect()}
    again = {r["doc_id"]: r["ids"] for r in pieces.sample_pieces(docs.repartition(5), model).collect()}
    assert again == ids
    assert {r["doc_id"]: r["ids"] for r in pieces.sample_pieces(docs, model, seed=9).collect()} != ids


def test_segmentations_are_drawn_by_their_probability():
    vocabulary = pieces.load_vocabulary(tokenizer("piece_bpe_32k.model"))
    log = dict(zip(vocabulary.ids.tolist(), vocabulary.logs.tolist()))
    word, draws = "▁then", 20_000
    names = {content.decode(): i for i, content in enumerate(vocabulary.content) if i in log}

    def splits(rest):
        if not rest:
            yield ()
        for n in range(1, len(rest) + 1):
            if rest[:n] in names:
                yield from ((names[rest[:n]], *more) for more in splits(rest[n:]))

    weights = {ids: np.exp(sum(log[i] for i in ids)) for ids in splits(word.replace("▁", " "))}
    drawn = pieces.encode_texts(["then"] * draws, np.random.default_rng(0).integers(
        0, 1 << 63, draws).astype(np.uint64), vocabulary)
    counts = {}
    for ids in drawn:
        counts[tuple(ids.tolist())] = counts.get(tuple(ids.tolist()), 0) + 1
    total = sum(weights.values())
    assert set(counts) <= set(weights)
    for ids, weight in weights.items():
        assert counts.get(ids, 0) / draws == pytest.approx(weight / total, abs=0.015)


def test_long_words_are_cut_where_no_piece_reaches_across():
    vocabulary = pieces.load_vocabulary(tokenizer("piece_bpe_32k.model"))
    known = {vocabulary.content[i].decode().replace(" ", "▁") for i in vocabulary.ids.tolist()}
    rng = random.Random(8)
    for letters in ("abcdeXQ漢字的是", "的一是不了人我在有他这中大来上", "▁a", "\udc81Żq7"):
        word = "".join(rng.choices(letters, k=300))
        parts = pieces.independent_parts(word, vocabulary)
        assert "".join(parts) == word
        cuts = set(np.cumsum([len(part) for part in parts]).tolist())
        crossed = {place for start in range(300) for end in range(start + 2, min(300, start + vocabulary.longest) + 1)
                   if word[start:end] in known for place in range(start + 1, end)}
        assert cuts == set(range(1, 301)) - crossed


def test_texts_without_blanks_are_restored():
    vocabulary = pieces.load_vocabulary(tokenizer("piece_bpe_32k.model"))
    rng = random.Random(9)
    texts = ["".join(rng.choices("的一是不了人我在有他这，。▁", k=30_000)), " " * 3000, "ab" * 2000, "x",
             *("".join(rng.choices("etaoin", k=rng.randint(60, 70))) for _ in range(300))]
    ids = pieces.encode_texts(texts, np.arange(len(texts), dtype=np.uint64), vocabulary)
    assert [pieces.decode(row.tolist(), vocabulary) for row in ids] == texts


def test_packing_places_every_token_once(docs):
    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, capacity=256).collect()
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["start"] == len(found.get(r["doc_id"], []))
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for r in docs.collect():
        assert found[r["doc_id"]] == [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    tokens = sum(map(len, found.values()))
    assert len(sequences) * 256 - tokens < 0.05 * tokens + 256


def test_long_runs_of_blanks_give_the_same_ids(spark):
    path = tokenizer("byte_bpe_50k.json")
    texts = ["a" + " " * 150_001 + "b\n", "\n" * 120_000]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    for i, text in enumerate(texts):
        pieces_of = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == i)
        ids = np.frombuffer(b"".join(part for _, part in pieces_of), "<u4").tolist()
        assert ids == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]


def test_without_labelled_languages_everything_stays(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    assert language.keep_languages(docs, language.train({})).count() == 2


def test_texts_without_letters_go_alone(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "12 %"), (None, "!"), (None, "more text")],
                                 "doc_id long, text string")
    left = language.keep_languages(docs, language.train({"x": b"some text or other"}))
    assert sorted(r["text"] for r in left.collect()) == ["more text", "some text"]


def test_long_training_texts_make_room_for_others():
    assert [len(t) for t in language.even_cut([b"a" * 90, b"b" * 5, b"c" * 50], 65)] == [30, 5, 30]
    assert language.even_cut([b"ab", b"c"], 10) == [b"ab", b"c"]


def test_language_on_held_out_text(spark):
    rng = random.Random(5)
    sounds = {"aa": ["ka", "to", "mi", "re"], "bb": ["ka", "sch", "ung", "ei"], "cc": ["éa", "oux", "que", "re"]}
    rows = [(i, prose(rng, sounds[lang], 60), lang) for i, lang in enumerate(list(sounds) * 40)]
    train, test = rows[:90], rows[90:]
    model = language.train(language.sample_texts(spark.createDataFrame(
        [*train, (900, None, "aa"), (901, "text", None)], "doc_id long, text string, lang string")))
    odd = [(500, None, ""), (501, "12 %!", ""), (502, "", "")]
    found = {r["doc_id"]: r for r in language.identify(
        spark.createDataFrame(test + odd, "doc_id long, text string, lang_pred string"), model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in test)
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0) for i, *_ in odd)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_cross_parsing_takes_the_longest_matches():
    text = b"abracadabra"
    model = language.train({"x": text})
    for sample in (b"abrabra", b"cadabzzra", b"zabra", b"a"):
        phrases, at = 0, 0
        while at < len(sample):
            end = at + 1
            while end < len(sample) and sample[at:end + 1] in text:
                end += 1
            phrases, at = phrases + 1, end
        cost = language.phrase_costs(model, [np.frombuffer(sample, np.uint8)])[0, 0]
        assert cost / model.cost[0] == phrases


def test_quality_keeps_good_and_drops_junk(spark):
    rng = random.Random(6)
    good = [prose(rng, ["ba", "no", "ti", "re"], 80) for _ in range(200)]
    texts = good + [text.replace(" ", "%%% ") for text in good[:40]] + [None, "", " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"draw": F.lit(1), "good_id": F.lit(2)})
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 240, 2)] + [(None, 1)],
                                   "doc_id long, quality int")
    rows = quality.resample(docs, labels).collect()
    assert {r["doc_id"] for r in rows if r["sampled"]} == set(range(200)) and len(rows) == len(texts)
    assert sum(r["sampled"] for r in quality.resample(docs, labels, size=50).collect()) == 50


def test_chat_restores_every_turn(spark):
    # Made-up turns, some with the format's own control strings.
    tricky = ["</turn>", "<\\/turn>\n<turn user>\n", "\\", "<part><\\\\part>", "<", "", None]
    turns = [(1, i, role, text) for i, (role, text) in enumerate(
        zip(["user", "user", "assistant", "assistant", None, "a>b%3E<", "assistant"], tricky))]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(table.withColumn("pieces", F.lit(1))).select(
        "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert [(r or "", t or "") for *_, r, t in turns] == [tuple(t) for t in row["turns"]]
    assert row["learned"] == [t or "" for *_, r, t in turns if r == "assistant"]
    assert row["formatted"].count("<turn ") == 5


def test_archives_restore_payloads(spark, tmp_path):
    html = ["<p>é</p>" * 900, "", None, "<p>é</p>" * 900, "WARC/1.1\r\n\r\n0\r\n\r\n", "x" * 100]
    pages = spark.createDataFrame([(i, None if i else "http://a b\r\nX: y", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path, segment_bytes=1000, chunk_bytes=300, file_bytes=3000)
    assert warc.read_records(spark, path).where("record_type = 'continuation'").count() > 5
    read = {r["record_id"]: r for r in warc.read_archives(spark, path)
            .withColumn("digest", warc.base32_sha1(F.col("payload"))).collect()}
    first = {}
    for i, text in enumerate(html):
        r, payload = read[f"<urn:page:{i}>"], (text or "").encode()
        origin = first.setdefault(payload, i)
        assert r["complete"] and (r["record_type"] == "response") == (origin == i)
        if origin == i:
            assert r["payload"] == payload
            assert r["digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        else:
            assert r["refers_to"] == f"<urn:page:{origin}>"


def test_cut_off_archives(spark, tmp_path):
    """Whatever is whole is read; what is cut off is marked."""
    pages = spark.createDataFrame([(i, "u", f"<p>{i}</p>" * 50) for i in range(4)], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(pages.coalesce(1), path)
    content = b"".join(warc.decompressed(r["content"]) for r in spark.read.format("binaryFile").load(path).collect())
    cut = tmp_path / "cut"
    cut.mkdir()
    last = content.rindex(b"WARC/1.1")
    for name, end in (("header", last + 30), ("block", len(content) - 200)):
        (cut / name).write_bytes(content[:end])
    (cut / "member.gz").write_bytes(gzip.compress(content)[:-9])
    for name, whole, broken in (("header", 3, 0), ("block", 3, 1)):
        rows = warc.read_archives(spark, str(cut / name)).collect()
        assert [r["complete"] for r in rows].count(True) == whole and len(rows) == whole + broken
        assert all((r["payload"] is None) != r["complete"] for r in rows)
    assert warc.read_archives(spark, str(cut / "member.gz")).where("complete").count() >= 3
    assert warc.http_payload(b"Transfer-Encoding: chunked\r\n\r\nzz\r\n") is None


def test_neighbours_with_unsearched_lists(spark):
    """Made-up clusters: a quarter of the lists holds nearly all neighbours."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    vectors = (centres[rng.integers(0, 40, 4000)] + rng.standard_normal((4000, 16)) * 0.3).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    settings = nearest.Settings(probed=0.25, fewest_probed=2)
    found = {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0, settings=settings).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for query in range(0, 4000, 50):
        scores = nearest.cosines(vectors[query], vectors)
        hits += len(found[query] & {i for i in np.argsort(-scores)[:6].tolist() if i != query})
    assert hits >= 0.9 * 5 * 80


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(700, None), (750, [0.0] * 16), (800, [float("nan")] * 16), (850, [1.0]), (900, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("rank", F.lit(0))
    found = {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 600, 50))
    hits = 0
    for query, answer in found.items():
        scores = nearest.cosines(vectors[query], vectors)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:5]
        hits += len(set(best) & {i for i, _ in answer})
        assert len(answer) == 5 and all(score == pytest.approx(scores[i], abs=1e-12) for i, score in answer)
    assert [i for i, _ in found[100]] == [101, 102, 103, 104, 105]
    assert hits >= 0.9 * 5 * len(found)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.resample(docs, labels).count() == 0
    assert language.identify(docs, language.train(language.sample_texts(docs))).count() == 0
    assert packing.pack(docs, tokenizer("byte_bpe_50k.json")).count() == 0
    assert pieces.sample_pieces(docs, tokenizer("piece_bpe_32k.model")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).count() == 0
