"""Near-duplicate vectors against comparing all pairs."""

import numpy as np
import pytest

from intakeflow.llm.embedding_dedup import Settings, near_duplicate_vectors, tile_reach

SCHEMA = "vec_id long, embedding array<float>, n_links string, node int"


def made_up_vectors():
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 24))
    near = base[:1] + rng.standard_normal((90, 24)) * 0.12
    chain = [base[1] + step * 0.25 * np.roll(base[1], 1) for step in range(8)]
    vectors = np.concatenate([base, near, np.array(chain), base[2:3].repeat(40, axis=0), base[3:4] * 7])
    return vectors.astype(np.float32)[rng.permutation(len(vectors))]


def plain_groups(vectors, threshold):
    units = vectors.astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= threshold
    group = np.arange(len(units))
    while True:
        lower = np.where(linked, group, len(units)).min(axis=1)
        if (lower == group).all():
            return linked.sum(axis=1) - 1, group
        group = lower


@pytest.mark.parametrize("settings", [Settings(), Settings(tile=32, leading=3, block=10)])
def test_equals_comparing_all(spark, settings):
    vectors = made_up_vectors()
    links, group = plain_groups(vectors, settings.threshold)
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0])]
    rows = [*enumerate(vectors.tolist()), *odd]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    found = sorted(map(tuple, near_duplicate_vectors(table, settings).collect()))
    expected = [(i, int(n), int(g), i == g) for i, (n, g) in enumerate(zip(links, group))]
    assert max(links) > 60
    assert found == expected + [(i, 0, i, True) for i, _ in odd]


def test_repeated_and_null_ids(spark):
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.0]), (4, [0.0, 1.0]), (4, [0.0, 2.0]), (None, [0.0, 1.0])]
    table = spark.createDataFrame([(*row, "", 0) for row in rows], SCHEMA)
    found = sorted(map(tuple, near_duplicate_vectors(table).collect()), key=str)
    assert found == sorted([(None, 1, None, True)] * 2 + [(4, 2, 4, True)] * 2 + [(None, 2, 4, False)], key=str)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tiles_out_of_reach_are_not_compared():
    low, high = np.array([-1.0, -0.5, 0.0, 0.5]), np.array([-0.6, -0.1, 0.4, 0.9])
    assert tile_reach(low, high, 0.95).tolist() == [1, 2, 3, 3]
