"""Importance resampling against a plain version, on small made-up texts."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from intakeflow.llm import resampling
from intakeflow.llm.resampling import Settings

WORDS = "ant bee cat dog elk fox gnu hen ibis jay kite lynx Étude x9".split()
SCHEMA = "doc_id long, text string, weight string, rank int"


def plain_features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split("[\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered) if w]
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_resampling(docs, target, settings):
    source = Counter(crc32(f.encode()) % settings.buckets for _, t in docs for f in plain_features(t)[1])
    wanted = Counter(crc32(f.encode()) % settings.buckets for t in target for f in plain_features(t)[1])
    s_all, t_all = sum(source.values()) + settings.buckets, sum(wanted.values()) + settings.buckets
    rows, drawn = [], []
    for doc_id, text in docs:
        n_words, features = plain_features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))
                 for b in (crc32(f.encode()) % settings.buckets for f in features)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((doc_id, len(features), weight, score))
        if n_words >= settings.fewest_words:
            drawn.append(rows[-1])
    drawn.sort(key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    ranks = [(*row, rank) for rank, row in enumerate(drawn[:len(drawn) * settings.share // 100], 1)]
    left = Counter(rows) - Counter(row[:4] for row in ranks)
    return ranks + [(*row, None) for row in left.elements()]


def made_up_documents():
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(WORDS, rng.integers(1, 60))) for _ in range(150)]
    return [*enumerate(texts), (200, None), (201, ""), (202, "...!"), (203, "one"), (204, "BEE-cat_dog\n" * 30),
            (204, "BEE-cat_dog\n" * 30), (None, texts[0] * 3), (None, texts[0] * 3), (205, "gnu elk " * 5000)]


def test_equals_plain_resampling(spark):
    docs, target = made_up_documents(), ["fox gnu hen", None, "hen ibis Étude " * 9]
    table = spark.createDataFrame([(*row, "w", 0) for row in docs], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.draw_like_target(table, wanted)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == Counter(plain_resampling(docs, target, Settings()))


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = " ".join(WORDS * 9).encode()
    whole = [np.concatenate([b for _, b in resampling.word_runs(text, Settings(longest=3))])]
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 11)
    blocks = list(resampling.word_runs(text, Settings(longest=3)))
    assert len(blocks) > 10 and sum(count for count, _ in blocks) == len(WORDS) * 9
    assert Counter(np.concatenate([b for _, b in blocks]).tolist()) == Counter(whole[0].tolist())


def test_ranks_with_many_equal_scores(spark):
    rows = spark.range(3000).selectExpr("id % 700 as doc_id", "if(id % 3 = 0, 5, id % 11) as score")
    found = resampling.with_rank(rows.repartition(6), 7).collect()
    ordered = sorted(found, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, 3001))
    keys = [(-r["score"], r["doc_id"]) for r in ordered]
    assert keys == sorted(keys)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resampling.draw_like_target(empty, empty).count() == 0
    assert resampling.draw_like_target(spark.createDataFrame([(1, "a b", "", 0)], SCHEMA), empty).count() == 1
