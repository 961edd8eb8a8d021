"""Near, exact and line dedup against plain versions, on small made-up texts."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from intakeflow.llm import exact_dedup, line_dedup, simhash
from intakeflow.llm.components import connected_components

BASE = " ".join(f"word{i}" for i in range(400))
TEXTS = [BASE, BASE.upper(), BASE.replace("word7 ", "other "), BASE + " end", None, "", " \n\t ", "one",
         "one two", "One  TWO", "a b c d e", "lone text of its own with some words", BASE,
         "x" * 50_000, "É é " * 300]
VOCABULARY = [f"v{i}" for i in range(500)]
SCHEMA = "doc_id long, text string, fingerprint string, keep_id string, text_key int"


@pytest.fixture()
def docs(spark):
    """Odd texts; other columns carry names that the operators use themselves."""
    rows = [(i, text, "f", "k", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, BASE, None, None, 1)], SCHEMA)


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c
                                for c in text or "").split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparing_all(docs):
    rows = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for _ in rows:  # repeated passes reach every document in steps
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    first = {g: min(i for (i, _), h in zip(rows, group) if h == g and i is not None) for g in set(group)}
    expected = sorted((str(i), f"{f:016x}", first[g]) for (i, f), g in zip(rows, group))
    found = simhash.near_duplicate_groups(docs).collect()
    assert sorted((str(r[0]), r[1], r[2]) for r in found) == expected


def test_masks_catch_every_close_pair():
    masks = simhash.block_masks(4)
    rng = np.random.default_rng(1)
    for _ in range(2000):
        change = sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False))
        assert any(change & mask == 0 for mask in masks)


def test_spanning_links_connect_like_all_pairs():
    rng = np.random.default_rng(2)
    members = np.unique(np.bitwise_xor(np.uint64(1 << 40), np.array(
        [sum(1 << int(b) for b in rng.choice(20, 3)) for _ in range(300)], np.uint64)))
    a, b = simhash.spanning_links(members, 4)
    assert (np.bitwise_count(a ^ b) <= 4).all() and len(a) == len(members) - 1


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    hub = [(1000, 100 + i) for i in range(60)] + [(5000, 5000), (None, 3), (7, None)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in (*range(101, 160), 1000)}}


def test_exact_duplicates(docs):
    rows = docs.collect()
    members = {}
    for r in rows:
        members.setdefault(r["text"] or "", []).append(r["doc_id"])
    for r in exact_dedup.exact_duplicate_groups(docs, capacity=2).collect():
        text = next(t for t in members if hashlib.sha256(t.encode()).hexdigest() == r["text_sha256"])
        ids = members[text]
        keep = max(i for i in ids if i is not None)
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(ids), r["doc_id"] == keep)


def test_only_overfull_buckets_split():
    bucket = exact_dedup.split_buckets(np.array([9, 9, 1, 1, 1, 1, 1, 1]), 10)
    assert bucket.tolist() == [0, 1, 2, 2, 4, 4, 4, 4]


def test_dropping_leaves_one_row_of_each_group(docs):
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    rows = [(r["doc_id"], r["text"] or "") for r in left.collect()]
    assert sorted(text for _, text in rows) == sorted({text or "" for text in TEXTS})
    assert (12, BASE) in rows
    near = [r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()]
    assert 0 in near and not {None, 1, 12} & set(near) and len(near) == len(set(near))


def test_rows_are_dropped_not_ids(spark):
    """An id may stand on two texts, be missing, or repeat with its text."""
    rows = [(1, "copied text here"), (1, "a text of its own"), (2, "copied text here"), (None, "no id at all"),
            (None, "no id at all"), (3, "stored two times"), (3, "stored two times"), (None, "copied text here")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, kept string")

    def left(table):
        return sorted((str(r["doc_id"]), r["text"]) for r in table.collect())

    others = [("1", "a text of its own"), ("3", "stored two times"), ("None", "no id at all")]
    assert left(exact_dedup.drop_exact_duplicates(docs)) == sorted([("2", "copied text here"), *others])
    assert left(simhash.drop_near_duplicates(docs)) == sorted([("1", "copied text here"), *others])


def test_equal_keys_are_told_apart_by_bytes():
    columns = [[0] * 4 + [1], [7] * 4 + [7], [b"x", b"y", b"x", b"y", b"x"], [1, 5, 3, None, 4], [1, 1, 2, 1, 1]]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    batch = pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), list("abcde"))
    found = [row for part in exact_dedup.chained(iter([batch[:2], batch[2:]])) for row in part.to_pylist()]
    assert [(r["bucket"], r["chain"], r["keep_id"], r["group_size"]) for r in found] == [
        (0, 1, 3, 3), (0, 2, 5, 2), (1, 1, 4, 1)]


def test_removed_words_equal_comparing_all_passages(spark):
    """Documents of made-up words that share passages; each passage of each document
    is looked up among those of all others."""
    rng = np.random.default_rng(8)
    shared = [" ".join(rng.choice(VOCABULARY, 70)) + ".\n" for _ in range(6)]
    texts = ["".join(rng.choice([*shared, " ".join(rng.choice(VOCABULARY, 30)) + ".\n"], 5)) for _ in range(40)]
    first, words = {}, [[] for _ in texts]
    for i, text in enumerate(texts):
        _, *columns = line_dedup.passages([text.encode()])
        for start, stop, h1, h2 in sorted(zip(*(column.tolist() for column in columns))):
            origin, _, end = first.setdefault((h1, h2), (i, start, stop))
            if (origin, end) != (i, stop):
                words[i] += range(max(start, end) if origin == i else start, stop)
    found = {r["doc_id"]: r["text"].split() for r in line_dedup.remove_repeated_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)).collect()}
    assert sum(map(len, words)) > 1000
    for i, text in enumerate(texts):
        assert found[i] == [word for at, word in enumerate(text.split()) if at not in set(words[i])]


def test_repeated_passages(spark):
    passage = "p1\np2\np3\np4"
    texts = {1: f"start\n{passage}\nend", 2: f"{passage}\nown", 3: "p1\np2", 4: "r\nr\nr\nr\nr\nr",
             5: None, 6: "", 7: f"new\n{passage}"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")
    found = {r["doc_id"]: (r["text"], r["removed_lines"])
             for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {1: (texts[1], 0), 2: ("own", 4), 3: ("p1\np2", 0), 4: ("r\nr\nr", 3), 5: (None, 0),
                     6: ("", 0), 7: ("new", 4)}


def test_passages_inside_lines(spark):
    words = [f"w{i * i}" for i in range(120)]
    run, three = " ".join(words), "The first one is here. Then comes a second. And a third one follows."
    texts = {1: f"own start {run} own end", 2: f"other {run} rest\nlast", 3: f"Before this. {three} Between.",
             4: f"Something else. {three} After it.", 5: "J. R. R. Miller", 6: "by J. R. R. Smith",
             7: "".join(map(chr, range(0x4E00, 0x4E50))), 8: "".join(map(chr, range(0x4DFE, 0x4E50)))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["removed_lines"])
             for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert all(found[i] == (texts[i], 0) for i in (1, 3, 5, 6, 7))
    left = found[2][0].split()
    assert left[0] == "other" and found[2][0].endswith(" rest\nlast") and found[2][1] == 1
    assert len(left) <= 3 + 2 * 24 and not set(words[24:-24]) & set(left)
    assert found[4] == ("Something else. After it.", 1)
    assert len(found[8][0].replace(" ", "")) <= 2 + 2 * 24


def test_chosen_passages_do_not_depend_on_neighbours():
    texts = [t.encode() for t in (BASE, "a\n\nb\nc", "", " \n\n\n", BASE + "\n" + BASE, "It is. " * 40, "x" * 50_000)]
    together = list(zip(*(c.tolist() for c in line_dedup.passages(texts))))
    alone = [(i, *row[1:]) for i, text in enumerate(texts)
             for row in zip(*(c.tolist() for c in line_dedup.passages([text])))]
    assert sorted(together) == sorted(alone)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for operator in (simhash.near_duplicate_groups, simhash.drop_near_duplicates,
                     exact_dedup.exact_duplicate_groups, line_dedup.remove_repeated_lines):
        assert operator(empty).count() == 0
